"""SQL-injection signatures of web request paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

# The four injection signatures, as regular expressions: tautology, union select, comment and
# stacked drop table. A path is an injection when any of them matches anywhere in it, letters in
# any ASCII case. Paths are not URL-decoded.
INJECTION_SIGNATURES = (
    r"'\s*or\s*'?1'?\s*=\s*'?1",
    r"union\s+select",
    r"--",
    r";\s*drop\s+table",
)


def injection_regex(signatures: Sequence[str] = INJECTION_SIGNATURES) -> str:
    """One case-insensitive alternation of the signatures. Java's ``(?i)`` folds ASCII letters
    only, and its ``\\s`` is space, tab, CR, LF, FF and VT."""
    return "(?i)(" + "|".join(f"(?:{s})" for s in signatures) + ")"


def is_injection(path: Column, signatures: Sequence[str] = INJECTION_SIGNATURES) -> Column:
    """True when the path matches a signature; a null path is false."""
    return path.isNotNull() & path.rlike(injection_regex(signatures))
