"""Monitoring reports over the clean events, the quarantine and the alert feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.config import VALID_SOURCES
from logwarden.functions.times import hour_floor, minute_floor, utc_date

_MICROS = 1_000_000.0


def _seconds_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS)).cast("double")


def one_row(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Combine one-row count frames (a column ``n`` each) into one row, one column per name,
    by a union and one aggregate rather than a join."""
    parts = [df.select(F.lit(name).alias("_metric"), F.col("n").cast("long").alias("_n"))
             for name, df in counts.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.sum(F.when(F.col("_metric") == name, F.col("_n"))),
                                  F.lit(0)).cast("long").alias(name) for name in counts])


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def overview_counts(clean: DataFrame, quarantine: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean events, their distinct non-null source IPs, quarantined records, alerts raised."""
    events = clean.agg(F.count(F.lit(1)).alias("events"),
                       F.count_distinct("src_ip").alias("unique_source_ips"))
    every = (events.unionByName(quarantine.agg(F.count(F.lit(1)).alias("quarantined")), True)
             .unionByName(feed.agg(F.count(F.lit(1)).alias("alerts")), True))
    return every.agg(*[F.sum(c).alias(c) for c in every.columns])


def count_by(df: DataFrame, column: str, name: str = "alerts") -> DataFrame:
    """Rows per distinct value (null its own row), most frequent first, ties by value."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(column).asc()))


def volume_by_minute(clean: DataFrame) -> DataFrame:
    """Clean events per UTC minute and source; empty minutes are absent."""
    return (clean.groupBy(minute_floor(F.col("event_ts")).alias("minute"), "source")
            .agg(F.count(F.lit(1)).alias("events")).orderBy("minute", "source"))


def volume_pivot(volume: DataFrame, sources: Sequence[str] = VALID_SOURCES) -> DataFrame:
    """One row per minute, one column per source; a missing cell is null, not 0. The source
    values are given, so Spark needs no job to discover them."""
    return (volume.groupBy("minute").pivot("source", list(sources)).agg(F.sum("events"))
            .select("minute", *[F.col(s).cast("long").alias(s) for s in sources])
            .orderBy("minute"))


def latest_alerts(feed: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest feed rows, numbered from 1. Spark keeps the top ``k`` per partition and
    merges them, so no task ever holds more than ``k`` rows per input partition."""
    order = [F.col("detected_at").desc(), F.col("src_ip").asc_nulls_last(),
             F.col("alert_type").asc_nulls_last(), F.col("severity").asc_nulls_last()]
    top = feed.orderBy(*order).limit(k)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("position", "detected_at", "src_ip", "alert_type", "severity")
            .orderBy("position"))


def critical_alerts(facts: DataFrame, as_of: Column, lookback: str = "1 hour") -> DataFrame:
    """Critical facts detected at or after ``as_of`` minus ``lookback``, newest first. There is
    no upper bound, so runs whose windows overlap report an alert again."""
    since = as_of - F.expr(f"INTERVAL {lookback}")
    return (facts.filter((F.col("severity") == "critical") & (F.col("detected_at") >= since))
            .select("alert_type", "src_ip", "evidence", "detected_at")
            .orderBy(F.col("detected_at").desc()))


def late_rows(valid: DataFrame, horizon_seconds: int = 600) -> DataFrame:
    """Rows whose broker time is more than ``horizon_seconds`` after the event time."""
    delay = _seconds_between(F.col("kafka_ts"), F.col("event_ts"))
    return valid.filter(delay > F.lit(float(horizon_seconds)))


def late_arrivals(valid: DataFrame, horizon_seconds: int = 600) -> DataFrame:
    """The late ones of valid rows, with their delay."""
    delay = _seconds_between(F.col("kafka_ts"), F.col("event_ts"))
    return late_rows(valid, horizon_seconds).select(
        "event_id", "source", "src_ip", "event_ts", "kafka_ts", delay.alias("delay_seconds"))


def redelivered_events(valid: DataFrame) -> DataFrame:
    """Event IDs with two or more valid rows: copies and the spread of their broker times."""
    grouped = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"))
    return (grouped.filter(F.col("copies") >= 2)
            .withColumn("spread_seconds",
                        _seconds_between(F.col("last_kafka_ts"), F.col("first_kafka_ts"))))


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    return (quarantine.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("records"))
            .orderBy(F.col("records").desc(), "rejection_reason"))


def alerts_hourly(facts: DataFrame) -> DataFrame:
    """Alerts and exact distinct attackers per UTC hour, alert type and severity: the incident
    view between the live feed and the daily summary."""
    return (facts.groupBy(hour_floor(F.col("detected_at")).alias("alert_hour"), "alert_type",
                          "severity")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.count_distinct("src_ip").alias("distinct_attackers")))


def landing_progress(raw: DataFrame) -> DataFrame:
    """Per topic partition of the raw table: messages landed, lowest and highest offset, how
    many offsets in between are missing (lost to retention or not yet landed) and the newest
    broker time. A partition whose newest broker time lags the others is stalled."""
    grouped = raw.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("kafka_ts").alias("latest_kafka_ts"))
    gaps = F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("messages")
    return grouped.select("topic", "partition", "messages", "first_offset", "last_offset",
                          gaps.alias("missing_offsets"), "latest_kafka_ts")


#: Binary logarithm of the size of a source-IP summary; 12 gives a standard error below 2%.
SUMMARY_SIZE = 12


def source_ip_summaries(clean: DataFrame) -> DataFrame:
    """Per minute and log source, the events and a small sketch of the distinct source IPs."""
    return (clean.groupBy(minute_floor(F.col("event_ts")).alias("minute"), "source")
            .agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("src_ip", F.lit(SUMMARY_SIZE)).alias("ips")))


def unique_ips_over_time(summaries: DataFrame) -> DataFrame:
    """Events and estimated distinct source IPs per hour, day and whole history, for each log source and for
    ``any``, from minute summaries. An address seen in several minutes or sources counts once."""
    spans = {"hour": hour_floor(F.col("minute")), "day": utc_date(F.col("minute")).cast("timestamp"),
             "all": F.lit(None).cast("timestamp")}
    groups = F.array(*[F.struct(F.lit(span).alias("span"), start.alias("span_start"), source.alias("source"))
                       for span, start in spans.items() for source in (F.col("source"), F.lit("any"))])
    return (summaries.select("events", "ips", F.inline(groups)).groupBy("span", "span_start", "source")
            .agg(F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("unique_source_ips")))
