"""The injection match against Python's regular expressions with ASCII-only case folding, on
random paths built from signature fragments, whitespace and look-alike letters."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logwarden.functions.signatures import INJECTION_SIGNATURES, is_injection

TOKENS = ["union", "UNION", "UnIoN", "select", "SELECT", "selecT", "or", "OR", "drop", "DROP",
          "table", "TABLE", "'", "1", "=", "-", "--", ";", " ", "\t", "\n", "\r", "\x0b", "\x0c",
          "\xa0", "%20", "+", "/", "?", "a", "ſ", "K", "ı", "é", "ÜNION"]

PYTHON = re.compile("|".join(INJECTION_SIGNATURES), re.IGNORECASE | re.ASCII)

paths = st.lists(st.lists(st.sampled_from(TOKENS), max_size=12).map("".join),
                 min_size=50, max_size=50)


@settings(max_examples=6, deadline=None)
@given(paths)
def test_matches_python_ascii_regex(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_injection(df.v)).collect()]
    assert got == [PYTHON.search(v) is not None for v in values]
