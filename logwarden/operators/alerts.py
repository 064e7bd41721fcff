"""Alert modelling: staging of the three alert kinds, the live feed, the fact table, the daily
summary, the threat-actor profile and the risk ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.severity import severity_rank
from logwarden.functions.times import timestamp_text, utc_date
from logwarden.operators.ordering import with_position

STAGED_COLUMNS = ["detected_at", "src_ip", "alert_type", "severity", "event_count", "evidence"]
FEED_COLUMNS = ["detected_at", "src_ip", "alert_type", "severity"]
FACT_COLUMNS = ["alert_id", *STAGED_COLUMNS, "severity_rank"]


def _digits(c: str):
    return F.col(c).cast("string")


def stage_brute_force(alerts: DataFrame) -> DataFrame:
    """Window start as detection time, failed attempts as count and the counts as evidence."""
    return alerts.select(
        F.col("window_start").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.col("failed_attempts").cast("long").alias("event_count"),
        F.concat(F.lit("failed logins: "), _digits("failed_attempts"),
                 F.lit(", users targeted: "), _digits("distinct_users")).alias("evidence"))


def stage_port_scan(alerts: DataFrame) -> DataFrame:
    """Window start as detection time, connection attempts as count, ports as evidence."""
    return alerts.select(
        F.col("window_start").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.col("connection_attempts").cast("long").alias("event_count"),
        F.concat(F.lit("distinct ports probed: "), _digits("distinct_ports")).alias("evidence"))


def stage_sql_injection(alerts: DataFrame) -> DataFrame:
    """Request time as detection time, count 1, and ``<method> <path> -> <status>`` as evidence
    (null when any part is null)."""
    return alerts.select(
        F.col("event_ts").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.lit(1).cast("long").alias("event_count"),
        F.concat(F.col("http_method"), F.lit(" "), F.col("http_path"), F.lit(" -> "),
                 _digits("http_status")).alias("evidence"))


def alert_feed(brute_force: DataFrame, port_scan: DataFrame, sql_injection: DataFrame) -> DataFrame:
    """All stored alerts in one shape, repeats kept; works on three streams as well."""
    return (brute_force.select(F.col("window_start").alias("detected_at"), "src_ip",
                               "alert_type", "severity")
            .unionByName(port_scan.select(F.col("window_start").alias("detected_at"), "src_ip",
                                          "alert_type", "severity"))
            .unionByName(sql_injection.select(F.col("event_ts").alias("detected_at"), "src_ip",
                                              "alert_type", "severity")))


def alert_facts(staged_brute_force: DataFrame, staged_port_scan: DataFrame,
                staged_sql_injection: DataFrame) -> DataFrame:
    """Union of the staged alerts, repeats kept, with an MD5 alert ID and a severity rank.

    The ID hashes type, IP, detection time as text and evidence, concatenated without
    separators; it is null when any part is null, and identical alerts share it.
    """
    staged = (staged_brute_force.select(*STAGED_COLUMNS)
              .unionByName(staged_port_scan.select(*STAGED_COLUMNS))
              .unionByName(staged_sql_injection.select(*STAGED_COLUMNS)))
    alert_id = F.md5(F.concat(F.col("alert_type"), F.col("src_ip"),
                              timestamp_text(F.col("detected_at")), F.col("evidence")))
    return staged.select(alert_id.alias("alert_id"), *STAGED_COLUMNS,
                         severity_rank(F.col("severity")).alias("severity_rank"))


def alerts_daily(facts: DataFrame) -> DataFrame:
    """Alerts and exact distinct attackers per UTC day, alert type and severity."""
    return (facts.groupBy(utc_date(F.col("detected_at")).alias("alert_date"), "alert_type",
                          "severity")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.count_distinct("src_ip").alias("distinct_attackers")))


def threat_actors(facts: DataFrame) -> DataFrame:
    """Per source IP: alerts, distinct techniques and their sorted list, first and last seen,
    and ``risk_score`` = sum of severity ranks x number of techniques."""
    grouped = facts.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.array_sort(F.collect_set("alert_type")).alias("alert_types"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        F.sum("severity_rank").cast("long").alias("_rank_sum"))
    techniques = F.size("alert_types").cast("long")
    return grouped.select(
        "src_ip", "total_alerts", techniques.alias("attack_techniques"), "alert_types",
        "first_seen", "last_seen", (F.col("_rank_sum") * techniques).alias("risk_score"))


def risk_ranking(actors: DataFrame) -> DataFrame:
    """Threat actors by risk score, highest first, ties by source IP (null last), numbered."""
    return with_position(actors, [F.col("risk_score").desc(), F.col("src_ip").asc_nulls_last()])
