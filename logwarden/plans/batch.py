"""Batch jobs over an exported topic and the stored alert tables.

Each job takes ``(spark, root)``: ``root`` is a folder holding ``<table>.parquet`` for
``log_messages`` (the topic), ``landed_messages`` (a raw archive) and the three stored alert
tables. Jobs that must keep a lake table write it to a fresh lake folder under the session's
``spark.checkpoint.dir`` and return what the lake then reads back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.config import DEFAULTS
from logwarden.operators import (alerts, checks, dedup, detect, investigate, publish, recovery, reports,
                                 stream_health)
from logwarden.operators.landing import land_messages
from logwarden.operators.quality import quarantine_rows
from logwarden.plans import marts
from logwarden.plans.layers import MessageLayers
from logwarden.plans.marts import MART_TABLES
from logwarden.plans.streamed_lake import CLEAN_LAYOUT, day_counts, rebuild
from logwarden.schemas import (ALERTS_BRUTEFORCE, ALERTS_PORTSCAN, ALERTS_SQLI, BRUTE_FORCE_FIELDS,
                               CLEAN_EVENTS, INJECTION_FIELDS, PORT_SCAN_FIELDS, POSITION, QUARANTINE, RAW_EVENTS,
                               RULE_FIELDS)
from logwarden.session import materialize, new_run_dir, use_utc
from logwarden.sources.lake import Lake, read_or_empty
from logwarden.sources.tables import read_messages, table_path

def layers(spark: SparkSession, root: str, missing_ok: bool = False) -> MessageLayers:
    use_utc(spark)
    return MessageLayers.from_messages(read_messages(spark, root, missing_ok))


def stored_alerts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored alert tables; one not written yet reads as empty."""
    use_utc(spark)
    return (read_or_empty(spark, table_path(root, "alerts_bruteforce"), ALERTS_BRUTEFORCE),
            read_or_empty(spark, table_path(root, "alerts_portscan"), ALERTS_PORTSCAN),
            read_or_empty(spark, table_path(root, "alerts_sqli"), ALERTS_SQLI))


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    return marts.alert_facts(stored_alerts(spark, root))


def stored_feed(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_feed(*stored_alerts(spark, root))


def _lake(spark: SparkSession, job: str) -> Lake:
    return Lake(spark, new_run_dir(spark, job))


# -- ingest -----------------------------------------------------------------------------------
def parse_events_job(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).parsed()


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages, appended to ``silver/quarantine``."""
    lake = _lake(spark, "quarantine")
    lake.append(layers(spark, root).quarantine(), "silver", "quarantine")
    return lake.read("silver", "quarantine", QUARANTINE)


def valid_events_job(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).valid_events()


def clean_events_job(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated events, written to ``silver/events`` laid out by date and source."""
    lake = _lake(spark, "clean_events")
    lake.append(layers(spark, root).clean_events(), "silver", "events",
                partition_by=CLEAN_LAYOUT)
    return lake.read("silver", "events", CLEAN_EVENTS)


def lake_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean events replaced into the lake table and read back from its committed version."""
    lake = _lake(spark, "lake_round_trip")
    clean = layers(spark, root).clean_events()
    lake.replace({("silver", "events"): clean}, partition_by={("silver", "events"): CLEAN_LAYOUT})
    return lake.read("silver", "events", CLEAN_EVENTS)


def publish_event_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean events as keyed JSON messages, written to a folder sink and read back."""
    from logwarden.sources.topic import write_messages

    folder = new_run_dir(spark, "published_messages")
    write_messages(publish.encode_messages(layers(spark, root).clean_events()), folder=folder)
    return spark.read.parquet(folder)


def ingest_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).counts()


def quarantine_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarantine_by_reason(layers(spark, root).quarantine())


def redelivered_events_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.redelivered_events(layers(spark, root).valid_events(RULE_FIELDS))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    late = reports.late_rows(lay.valid_with_positions(RULE_FIELDS))  # few, so copies go afterwards
    return reports.late_arrivals(lay.one_per_position(late))


# -- detections -------------------------------------------------------------------------------
def _append_alerts(spark: SparkSession, job: str, name: str, df: DataFrame, schema) -> DataFrame:
    lake = _lake(spark, job)
    lake.append(df, "gold", name)
    return lake.read("gold", name, schema)


def detect_brute_force_job(spark: SparkSession, root: str,
                           threshold: int = DEFAULTS.brute_force_threshold) -> DataFrame:
    found = layers(spark, root).brute_force(threshold)
    return _append_alerts(spark, "detect_brute_force", "alerts_bruteforce", found,
                          ALERTS_BRUTEFORCE)


def detect_port_scan_job(spark: SparkSession, root: str,
                         threshold: int = DEFAULTS.port_scan_threshold) -> DataFrame:
    found = layers(spark, root).port_scan(threshold)
    return _append_alerts(spark, "detect_port_scan", "alerts_portscan", found, ALERTS_PORTSCAN)


def detect_port_scan_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).port_scan(exact=False)


def detect_sql_injection_job(spark: SparkSession, root: str) -> DataFrame:
    found = layers(spark, root).sql_injection()
    return _append_alerts(spark, "detect_sql_injection", "alerts_sqli", found, ALERTS_SQLI)


def injection_signature_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct web path of the valid events with its verdict. Copies of a message carry
    the same path, so the distinct paths are taken straight from the valid rows."""
    return detect.signature_matches(layers(spark, root).valid_with_positions(INJECTION_FIELDS))


def dedup_first_detections_job(spark: SparkSession, root: str) -> DataFrame:
    """The three detections on clean events: a redelivered message cannot inflate a count."""
    lay = layers(spark, root)
    fields = tuple(dict.fromkeys(BRUTE_FORCE_FIELDS + PORT_SCAN_FIELDS + INJECTION_FIELDS))
    clean = materialize(lay.clean_events(fields), "clean_events")
    bf = lay.brute_force(events=clean).select(
        F.col("window_start").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.col("failed_attempts").alias("event_count"))
    ps = lay.port_scan(events=clean).select(
        F.col("window_start").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.col("connection_attempts").alias("event_count"))
    sqli = lay.sql_injection(events=clean).select(
        F.col("event_ts").alias("detected_at"), "src_ip", "alert_type", "severity",
        F.lit(1).cast("long").alias("event_count"))
    return bf.unionByName(ps).unionByName(sqli)


# -- alert modelling --------------------------------------------------------------------------
def stage_brute_force_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.stage_brute_force(stored_alerts(spark, root)[0])


def stage_port_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.stage_port_scan(stored_alerts(spark, root)[1])


def stage_sql_injection_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.stage_sql_injection(stored_alerts(spark, root)[2])


def alert_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return stored_feed(spark, root)


def _replace_mart(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    lake = _lake(spark, job)
    lake.replace({("marts", name): df})
    return lake.read("marts", name, MART_TABLES[name])


def alert_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return _replace_mart(spark, "alert_facts", "fct_security_alerts", stored_facts(spark, root))


def alerts_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return _replace_mart(spark, "alerts_daily", "agg_alerts_daily",
                         alerts.alerts_daily(stored_facts(spark, root)))


def threat_actors_job(spark: SparkSession, root: str) -> DataFrame:
    return _replace_mart(spark, "threat_actors", "dim_threat_actors",
                         alerts.threat_actors(stored_facts(spark, root)))


def risk_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts.risk_ranking(alerts.threat_actors(stored_facts(spark, root)))


def messages_to_threat_actors_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages to risk-scored attackers, without the stored alert tables. The rows the
    three detections need are parsed once and kept as a table they all read."""
    lay = layers(spark, root)
    return alerts.threat_actors(lay.alert_facts(materialize(lay.detection_rows(), "detection_rows")))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the staging models and the marts as temporary views, so they can be queried
    with SQL by name (``stg_alerts_bruteforce``, ``fct_security_alerts``, ...). Views are lazy:
    each query over them plans from the stored alert tables."""
    facts = stored_facts(spark, root)
    views = {**marts.models(stored_alerts(spark, root), facts, alerts.threat_actors(facts)),
             "agg_alerts_daily": alerts.alerts_daily(facts)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Facts and attackers are built once and kept as tables that all their checks read."""
    facts = materialize(stored_facts(spark, root), "facts")
    actors = materialize(alerts.threat_actors(facts), "actors")
    return checks.quality_checks(marts.models(stored_alerts(spark, root), facts, actors))


# -- reports ----------------------------------------------------------------------------------
def overview_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts; every input that does not exist yet counts as empty."""
    lay = layers(spark, root, missing_ok=True).parsed_once(RULE_FIELDS)
    return reports.overview_counts(lay.clean_events(RULE_FIELDS), lay.quarantine(),
                                   stored_feed(spark, root))


def alerts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.alerts_hourly(stored_facts(spark, root))


def landing_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Offsets landed per topic partition, from the raw landing of the exported topic."""
    return reports.landing_progress(layers(spark, root).raw())


def alerts_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by(stored_feed(spark, root), "alert_type")


def alerts_by_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by(stored_feed(spark, root), "severity")


def unique_ips_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Minute summaries are kept as a table, and every longer span is answered from it alone."""
    minutes = reports.source_ip_summaries(layers(spark, root).clean_events(RULE_FIELDS))
    return reports.unique_ips_over_time(materialize(minutes, "source_ip_summaries"))


def volume_by_minute_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.volume_by_minute(layers(spark, root).clean_events(RULE_FIELDS))


def volume_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.volume_pivot(reports.volume_by_minute(
        layers(spark, root).clean_events(RULE_FIELDS)))


def latest_alerts_job(spark: SparkSession, root: str, k: int = DEFAULTS.latest_alerts_k) -> DataFrame:
    return reports.latest_alerts(stored_feed(spark, root), k)


def critical_alerts_job(spark: SparkSession, root: str, as_of=None,
                        lookback: str = DEFAULTS.report_lookback,
                        log_lines: bool = True) -> DataFrame:
    """Critical alerts since ``as_of`` minus the look-back, newest first; logs one line each."""
    found = reports.critical_alerts(stored_facts(spark, root), marts.fixed_time(spark, as_of), lookback)
    if log_lines:
        marts.log_critical_alerts(found)
    return found


def freshness_job(spark: SparkSession, root: str, as_of=None,
                  limit_minutes: int = DEFAULTS.freshness_limit_minutes) -> DataFrame:
    return checks.freshness(layers(spark, root).clean_events(RULE_FIELDS), marts.fixed_time(spark, as_of),
                            limit_minutes)


# -- investigation ----------------------------------------------------------------------------
LOGIN_FIELDS = (*BRUTE_FORCE_FIELDS, "host")


def archive(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_or_empty(spark, table_path(root, "landed_messages"), RAW_EVENTS)


def _compromised(lay: MessageLayers, clean: DataFrame, threshold: int) -> DataFrame:
    failures = lay.one_per_position(lay.valid_with_positions(BRUTE_FORCE_FIELDS).filter(
        (F.col("source") == "auth") & (F.col("outcome") == "failure")))
    return investigate.compromised_logins(clean, failures, threshold)


def compromised_logins_job(spark: SparkSession, root: str,
                           threshold: int = DEFAULTS.brute_force_threshold) -> DataFrame:
    lay = layers(spark, root).parsed_once(LOGIN_FIELDS)
    return _compromised(lay, lay.clean_events(LOGIN_FIELDS), threshold)


def compromised_account_access_job(spark: SparkSession, root: str,
                                   threshold: int = DEFAULTS.brute_force_threshold) -> DataFrame:
    lay = layers(spark, root).parsed_once(LOGIN_FIELDS)
    logins = materialize(investigate.successful_logins(lay.clean_events(LOGIN_FIELDS)), "logins")
    compromised = materialize(_compromised(lay, logins, threshold), "compromised_logins")
    return investigate.compromised_account_access(logins, compromised)


def new_host_logins_job(spark: SparkSession, root: str) -> DataFrame:
    """The topic's logins against those of the landed archive, which holds the period before."""
    return investigate.new_host_logins(
        layers(spark, root).clean_events(LOGIN_FIELDS),
        MessageLayers.from_archive(archive(spark, root)).clean_events(LOGIN_FIELDS))


def returning_attackers_job(spark: SparkSession, root: str) -> DataFrame:
    return investigate.returning_attackers(layers(spark, root).clean_events((*RULE_FIELDS, "host")),
                                           alerts.threat_actors(stored_facts(spark, root)))


def slow_port_scans_job(spark: SparkSession, root: str,
                        threshold: int = DEFAULTS.port_scan_threshold) -> DataFrame:
    return investigate.slow_port_scans(layers(spark, root).clean_events(PORT_SCAN_FIELDS), threshold)


def alert_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return investigate.alert_incidents(stored_facts(spark, root))


def attack_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return investigate.attack_targets(*stored_alerts(spark, root))


def threshold_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Both detections' groups come from one parse of the messages."""
    lay = layers(spark, root)
    rows = lay.valid_with_positions((*RULE_FIELDS, "outcome", "dst_port")).filter(
        ((F.col("source") == "auth") & (F.col("outcome") == "failure")) | (F.col("source") == "firewall"))
    return investigate.threshold_tuning(lay.one_per_position(rows))


# -- health of the stream ---------------------------------------------------------------------
def longest_silences_job(spark: SparkSession, root: str) -> DataFrame:
    clean = layers(spark, root).clean_events((*RULE_FIELDS, "host"))
    return stream_health.longest_silences(materialize(clean.select("host", "kafka_ts"), "arrivals"))


def watermark_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    valid = lay.one_per_position(lay.valid_with_positions((*RULE_FIELDS, "outcome")))
    columns = [*POSITION, "kafka_ts", "event_ts", "source", "outcome"]
    return stream_health.watermark_tuning(materialize(valid.select(*columns), "valid_times"))


def recover_quarantined_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Misspelled messages won back from quarantine and added to the clean table, which is written first
    if the lake has none. Returns the events added."""
    lay = layers(spark, root).parsed_once()
    lake = Lake(spark, lake_root or new_run_dir(spark, "recovered"))
    if not lake.exists("silver", "events"):
        lake.append(lay.clean_events(), "silver", "events", CLEAN_LAYOUT)
    found = materialize(recovery.recovered_events(
        quarantine_rows(lay.classified_fields(), keep=POSITION),
        lake.read("silver", "events", CLEAN_EVENTS)), "recovered_events")
    lake.append(found.drop("rejection_reason"), "silver", "events", CLEAN_LAYOUT)
    return found


# -- replay -----------------------------------------------------------------------------------
def replay_raw_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the clean, quarantine and alert tables from the landed archive, in batch, into a
    new lake folder (never into tables a stream writes). Re-landed positions count once, the
    earliest landing standing for them."""
    built = rebuild(MessageLayers.from_archive(archive(spark, root)), Lake(spark, out or new_run_dir(spark, "replay_raw")),
                    ("events", "quarantine", "alerts_bruteforce", "alerts_portscan", "alerts_sqli"))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit({"events": "clean_events"}.get(name, name)).alias("table_name"), "row_count")
        for name, df in built.items()]
    return reduce(DataFrame.unionByName, counts)


def backfill_lake_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A new lake from the landed archive and the topic as one history. Where both hold a position, its
    earliest landing in the archive stands for the message. Returns the rows of each table and day."""
    landed = (archive(spark, root).withColumn("_again", F.lit(False))
              .unionByName(land_messages(read_messages(spark, root)).withColumn("_again", F.lit(True))))
    raw = dedup.keep_first(landed, POSITION, ["_again", "ingested_at"]).drop("_again")
    lake = Lake(spark, out or new_run_dir(spark, "backfilled"))
    lake.replace({("bronze", "raw_events"): raw})
    raw = lake.read("bronze", "raw_events", RAW_EVENTS)
    built = rebuild(MessageLayers(raw, positions_unique=True), lake,
                    ("quarantine", "events", "alerts_bruteforce", "alerts_portscan", "alerts_sqli"))
    return day_counts({"raw_events": raw, **built})


# -- gated mart refresh -----------------------------------------------------------------------
def refresh_marts_job(spark: SparkSession, root: str, as_of=None, lake_root: str | None = None,
                      limit_minutes: int = DEFAULTS.freshness_limit_minutes) -> DataFrame:
    """The gated refresh over exported tables; ``streamed_lake.refresh_marts`` reads a lake's own."""
    lake = Lake(spark, lake_root or new_run_dir(spark, "marts"))
    return marts.refresh(lake, layers(spark, root).clean_events(RULE_FIELDS), stored_alerts(spark, root),
                         as_of, limit_minutes)
