"""Data assertions on the staged alerts and the marts, and the freshness check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.config import ACCEPTED_ALERT_TYPES, ACCEPTED_SEVERITIES
from logwarden.functions.times import minute_floor

CHECK_COLUMNS = ["model", "column_name", "test", "failures", "passed"]


class StaleDataError(RuntimeError):
    """The clean table is older than the freshness limit, or empty."""


def _listed(df: DataFrame, model: str, failures: Mapping[tuple[str, str], Column]) -> DataFrame:
    """One row per (column, test) of a model, all from one aggregate over it."""
    names = {key: f"f{k}" for k, key in enumerate(failures)}
    counted = df.agg(*[failures[key].alias(name) for key, name in names.items()])
    return counted.select(F.inline(F.array(*[F.struct(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
        F.coalesce(F.col(name), F.lit(0)).cast("long").alias("failures"))
        for (column, test), name in names.items()])))


def _nulls(column: str) -> Column:
    """Rows where ``column`` is null."""
    return F.count_if(F.col(column).isNull())


def _outside(column: str, values: Sequence[str]) -> Column:
    """Distinct non-null values of ``column`` that are not in ``values``; nulls pass."""
    return F.count_distinct(F.when(~F.col(column).isin(*values), F.col(column)))


def _unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    repeated = (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    return _listed(repeated, model, {(column, "unique"): F.count(F.lit(1))})


def quality_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The fourteen assertions, one row each, on ``stg_alerts_bruteforce``,
    ``stg_alerts_portscan``, ``stg_alerts_sqli``, ``fct_security_alerts`` and
    ``dim_threat_actors``. An empty model passes."""
    staged = {("detected_at", "not_null"): _nulls("detected_at"), ("src_ip", "not_null"): _nulls("src_ip"),
              ("severity", "accepted_values"): _outside("severity", ACCEPTED_SEVERITIES)}
    parts = [_listed(models[m], m, staged)
             for m in ("stg_alerts_bruteforce", "stg_alerts_portscan", "stg_alerts_sqli")]
    facts, actors = "fct_security_alerts", "dim_threat_actors"
    parts += [_listed(models[facts], facts, {
                  ("alert_id", "not_null"): _nulls("alert_id"),
                  ("alert_type", "accepted_values"): _outside("alert_type", ACCEPTED_ALERT_TYPES)}),
              _unique(models[facts], facts, "alert_id"),
              _listed(models[actors], actors, {("src_ip", "not_null"): _nulls("src_ip")}),
              _unique(models[actors], actors, "src_ip")]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("passed", F.col("failures") == 0).select(*CHECK_COLUMNS))


def freshness(clean: DataFrame, as_of: Column, limit_minutes: int = 15) -> DataFrame:
    """Newest event time, minute boundaries from it to ``as_of`` and whether that is stale.

    Both times are truncated to the minute first, so 00:00:59 to 00:16:00 is 16 minutes. No
    events gives a null lag, which counts as stale; future-dated events give a negative lag.
    """
    newest = clean.agg(F.max("event_ts").alias("newest_event_ts"))
    lag = ((F.unix_micros(minute_floor(as_of)) - F.unix_micros(minute_floor(F.col("newest_event_ts"))))
           / F.lit(60_000_000)).cast("long")
    return newest.select("newest_event_ts", lag.alias("lag_minutes")).withColumn(
        "stale", F.coalesce(F.col("lag_minutes") > F.lit(limit_minutes), F.lit(True)))


def assert_fresh(result: DataFrame) -> int | None:
    """Raise :class:`StaleDataError` if the freshness row is stale; return the lag."""
    row = result.first()
    if row is None or row["stale"]:
        lag = None if row is None else row["lag_minutes"]
        raise StaleDataError(f"clean events are stale: lag {lag} minutes")
    return row["lag_minutes"]
