"""The three attack detections.

Brute force and port scan are one operator, a per-minute, per-source-IP threshold over a slice
of the events; SQL injection is a stateless filter. Each takes valid events and works on tables
and streams. ``distinct_on`` names columns whose equal values mark copies of one message; the
copies are removed *after* the slice is taken, so only the slice is shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.severity import (brute_force_severity, port_scan_severity,
                                          sqli_severity)
from logwarden.functions.signatures import INJECTION_SIGNATURES, is_injection

BRUTE_FORCE_COLUMNS = ["window_start", "window_end", "src_ip", "failed_attempts",
                       "distinct_users", "targeted_users", "alert_type", "severity"]
PORT_SCAN_COLUMNS = ["window_start", "window_end", "src_ip", "distinct_ports",
                     "connection_attempts", "target_hosts", "alert_type", "severity"]
SQLI_COLUMNS = ["event_ts", "src_ip", "host", "http_method", "http_path", "http_status",
                "user_agent", "alert_type", "severity"]


def _slice(events: DataFrame, condition: Column, distinct_on: Sequence[str] | None,
           watermark: str | None) -> DataFrame:
    rows = events.filter(condition)
    if watermark:
        rows = rows.withWatermark("event_ts", watermark)
    if distinct_on:
        rows = (rows.dropDuplicatesWithinWatermark(list(distinct_on)) if watermark
                else rows.dropDuplicates(list(distinct_on)))
    return rows


def windowed_threshold(rows: DataFrame, *, metrics: dict[str, Column], metric: str,
                       threshold: int, window: str = "1 minute") -> DataFrame:
    """Group rows by source IP and tumbling event-time window, keep groups whose ``metric``
    reaches ``threshold`` (inclusive). Windows are aligned to the epoch, so to whole minutes."""
    grouped = rows.groupBy(F.window("event_ts", window).alias("w"), F.col("src_ip")).agg(
        *[expr.alias(name) for name, expr in metrics.items()])
    return (grouped.filter(F.col(metric) >= F.lit(threshold))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "src_ip", *metrics))


def brute_force(events: DataFrame, threshold: int = 10, window: str = "1 minute",
                distinct_on: Sequence[str] | None = None,
                watermark: str | None = None) -> DataFrame:
    """Failed logins per minute and IP; an alert at ``threshold`` or more, ``critical`` at three
    times it. Users are counted exactly, case and spaces significant, and listed in order."""
    rows = _slice(events, (F.col("source") == "auth") & (F.col("outcome") == "failure"),
                  distinct_on, watermark)
    found = windowed_threshold(rows, metric="failed_attempts", threshold=threshold,
                               window=window, metrics={
                                   "failed_attempts": F.count(F.lit(1)),
                                   "targeted_users": F.array_sort(F.collect_set("user")),
                               })
    return (found.withColumn("distinct_users", F.size("targeted_users").cast("long"))
            .withColumn("alert_type", F.lit("brute_force"))
            .withColumn("severity", brute_force_severity(F.col("failed_attempts"), threshold))
            .select(*BRUTE_FORCE_COLUMNS))


def port_scan(events: DataFrame, threshold: int = 20, window: str = "1 minute",
              exact: bool = True, distinct_on: Sequence[str] | None = None,
              watermark: str | None = None) -> DataFrame:
    """Distinct destination ports per minute and IP over allowed and denied flows; an alert at
    ``threshold`` or more, ``high`` at twice it.

    ``exact=False`` decides on Spark's HyperLogLog++ estimate (2% relative standard deviation),
    which is deterministic for the same input. The exact count is a distinct set, bounded by
    the 65,536 possible ports per group, so it also works on streams.
    """
    rows = _slice(events, F.col("source") == "firewall", distinct_on, watermark)
    ports = (F.size(F.collect_set("dst_port")) if exact
             else F.approx_count_distinct("dst_port", 0.02))
    found = windowed_threshold(rows, metric="distinct_ports", threshold=threshold,
                               window=window, metrics={
                                   "distinct_ports": ports.cast("long"),
                                   "connection_attempts": F.count(F.lit(1)),
                                   "target_hosts": F.array_sort(F.collect_set("dst_ip")),
                               })
    return (found.withColumn("alert_type", F.lit("port_scan"))
            .withColumn("severity", port_scan_severity(F.col("distinct_ports"), threshold))
            .select(*PORT_SCAN_COLUMNS))


def sql_injection(events: DataFrame, signatures: Sequence[str] = INJECTION_SIGNATURES,
                  distinct_on: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One alert per web request whose path matches a signature; no window, no threshold. ``keep`` names
    further columns of the request to carry."""
    rows = events.filter((F.col("source") == "web") & is_injection(F.col("http_path"),
                                                                   signatures))
    if distinct_on:
        rows = rows.dropDuplicates(list(distinct_on))
    return (rows.withColumn("alert_type", F.lit("sql_injection"))
            .withColumn("severity", sqli_severity(F.col("http_status")))
            .select(*SQLI_COLUMNS, *keep))


def signature_matches(events: DataFrame,
                      signatures: Sequence[str] = INJECTION_SIGNATURES) -> DataFrame:
    """Each distinct web request path (null included) with whether it is an injection. Paths
    are de-duplicated before the regular expression runs, so each is matched once."""
    paths = events.filter(F.col("source") == "web").select("http_path").dropDuplicates()
    return paths.select("http_path",
                        is_injection(F.col("http_path"), signatures).alias("is_injection"))
