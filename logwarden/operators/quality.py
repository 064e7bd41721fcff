"""Ordered data-quality rules, quarantine routing and valid-event selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.config import VALID_SOURCES
from logwarden.operators.parsing import parse_landed
from logwarden.schemas import QUARANTINE_COLUMNS, VALID_COLUMNS

Rule = tuple[str, Callable[[], Column]]

# Rules in order; the first whose failure test is true names the rejection. An empty src_ip
# passes, and source is compared exactly (case and spaces count).
QUALITY_RULES: tuple[Rule, ...] = (
    ("missing_event_id", lambda: F.col("event_id").isNull()),
    ("unparseable_timestamp", lambda: F.col("event_ts").isNull()),
    ("missing_src_ip", lambda: F.col("src_ip").isNull()),
    ("unknown_source",
     lambda: ~F.coalesce(F.col("source").isin(*VALID_SOURCES), F.lit(False))),
)


def rejection_reason(rules: Sequence[Rule] = QUALITY_RULES) -> Column:
    """The first failed rule's name, or null when every rule passes."""
    expr = None
    for reason, failed in rules:
        expr = (F.when(failed(), reason) if expr is None else expr.when(failed(), reason))
    return expr if expr is not None else F.lit(None).cast("string")


def classify(parsed: DataFrame, rules: Sequence[Rule] = QUALITY_RULES) -> DataFrame:
    return parsed.withColumn("rejection_reason", rejection_reason(rules))


def checked_messages(landed: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Landed messages decoded (all fields, or only some) and classified, with their position. Only rejected
    ones keep their text."""
    rows = classify(parse_landed(landed, fields=fields))
    return rows.withColumn("raw_json", F.when(F.col("rejection_reason").isNotNull(), F.col("raw_json")))


def quarantine_rows(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected messages with their original text and reason."""
    return (classified.filter(F.col("rejection_reason").isNotNull())
            .select(*keep, *QUARANTINE_COLUMNS))


def valid_rows(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Messages that pass every rule, typed, without the raw text and the ``ts`` text. When the
    parse decoded only some fields, only those are carried."""
    return (classified.filter(F.col("rejection_reason").isNull())
            .select(*keep, *[c for c in VALID_COLUMNS if c in classified.columns]))

