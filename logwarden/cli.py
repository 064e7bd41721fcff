"""Command line: run a batch job, the streaming lake or the gated mart refresh.

    python -m logwarden batch detect_brute_force --root /data/export --out /data/out/bf
    python -m logwarden stream --feed /data/topic-export --lake /data/lake
    python -m logwarden stream --bootstrap-servers kafka:9092 --topic security-logs \\
        --lake /data/lake
    python -m logwarden refresh --lake /data/lake
    python -m logwarden publish --lake /data/lake --out /data/messages
    python -m logwarden repair --lake /data/lake
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from logwarden.config import DEFAULTS, Settings
from logwarden.operators.checks import StaleDataError, assert_fresh
from logwarden.plans import batch, streamed_lake
from logwarden.session import build_session, use_utc
from logwarden.sources.lake import Lake
from logwarden.sources.topic import read_topic_stream
from logwarden.streaming.compaction import compact
from logwarden.streaming.lake_job import SecurityLakeJob

log = logging.getLogger("logwarden")

BATCH_JOBS = {
    "parse_events": batch.parse_events_job,
    "quarantine_records": batch.quarantine_job,
    "valid_events": batch.valid_events_job,
    "clean_events": batch.clean_events_job,
    "detect_brute_force": batch.detect_brute_force_job,
    "detect_port_scan": batch.detect_port_scan_job,
    "detect_port_scan_approx": batch.detect_port_scan_approx_job,
    "detect_sql_injection": batch.detect_sql_injection_job,
    "dedup_first_detections": batch.dedup_first_detections_job,
    "injection_signature_match": batch.injection_signature_match_job,
    "alert_feed": batch.alert_feed_job,
    "alert_facts": batch.alert_facts_job,
    "alerts_daily": batch.alerts_daily_job,
    "alerts_hourly": batch.alerts_hourly_job,
    "landing_progress": batch.landing_progress_job,
    "threat_actors": batch.threat_actors_job,
    "risk_ranking": batch.risk_ranking_job,
    "messages_to_threat_actors": batch.messages_to_threat_actors_job,
    "quality_checks": batch.quality_checks_job,
    "overview_counts": batch.overview_counts_job,
    "alerts_by_type": batch.alerts_by_type_job,
    "alerts_by_severity": batch.alerts_by_severity_job,
    "volume_by_minute": batch.volume_by_minute_job,
    "volume_pivot": batch.volume_pivot_job,
    "latest_alerts": batch.latest_alerts_job,
    "critical_alerts": batch.critical_alerts_job,
    "freshness": batch.freshness_job,
    "late_arrivals": batch.late_arrivals_job,
    "redelivered_events": batch.redelivered_events_job,
    "quarantine_by_reason": batch.quarantine_by_reason_job,
    "ingest_reconciliation": batch.ingest_reconciliation_job,
    "publish_event_messages": batch.publish_event_messages_job,
    "replay_raw": batch.replay_raw_job,
    "compromised_logins": batch.compromised_logins_job,
    "alert_incidents": batch.alert_incidents_job,
    "attack_targets": batch.attack_targets_job,
    "threshold_tuning": batch.threshold_tuning_job,
    "unique_ips_over_time": batch.unique_ips_over_time_job,
    "compromised_account_access": batch.compromised_account_access_job,
    "new_host_logins": batch.new_host_logins_job,
    "returning_attackers": batch.returning_attackers_job,
    "slow_port_scans": batch.slow_port_scans_job,
    "longest_silences": batch.longest_silences_job,
    "watermark_tuning": batch.watermark_tuning_job,
    "recover_quarantined": batch.recover_quarantined_job,
    "backfill_lake": batch.backfill_lake_job,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logwarden")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="run one batch job and write its result")
    b.add_argument("job", choices=sorted(BATCH_JOBS))
    b.add_argument("--root", required=True, help="folder with <table>.parquet exports")
    b.add_argument("--out", help="where to write the result (Parquet); shown when omitted")
    s = sub.add_parser("stream", help="run the six-table streaming lake")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoints", help="where streams keep their progress; inside the lake if omitted")
    s.add_argument("--feed", help="folder of envelope Parquet files standing in for the topic")
    s.add_argument("--bootstrap-servers")
    s.add_argument("--topic", default="security-logs")
    s.add_argument("--trigger", default=DEFAULTS.trigger_interval)
    s.add_argument("--brute-force-threshold", type=int, default=DEFAULTS.brute_force_threshold)
    s.add_argument("--port-scan-threshold", type=int, default=DEFAULTS.port_scan_threshold)
    s.add_argument("--max-offsets-per-trigger", type=int, help="Kafka rate limit per trigger")
    s.add_argument("--max-files-per-trigger", type=int, help="folder-feed rate limit per trigger")
    s.add_argument("--available-now", action="store_true", help="drain what is there and stop")
    s.add_argument("--detect-after-dedup", action="store_true",
                   help="run the detections on de-duplicated events")
    f = sub.add_parser("check-freshness", help="exit with status 1 when the clean table is stale")
    r = sub.add_parser("refresh", help="gated mart refresh")
    for command in (f, r):
        command.add_argument("--root", help="exported tables to read instead of the lake's own")
        command.add_argument("--as-of", help="UTC time of the run; the current time when omitted")
    f.add_argument("--lake", help="the lake that the stream writes")
    r.add_argument("--lake", required=True, help="where the marts go, and the alerts come from without --root")
    o = sub.add_parser("overview", help="headline counts of a streamed lake")
    o.add_argument("--lake", required=True)
    e = sub.add_parser("repair", help="rebuild a lake's clean events and windowed alerts from its raw table")
    e.add_argument("--lake", required=True)
    c = sub.add_parser("compact", help="copy what a lake gained into few large files, in <lake>/compacted")
    c.add_argument("--lake", required=True)
    m = sub.add_parser("publish", help="publish a lake's clean events as they come")
    m.add_argument("--lake", required=True)
    m.add_argument("--checkpoints", help="as given to stream")
    m.add_argument("--out", help="folder for the messages, instead of a topic")
    m.add_argument("--bootstrap-servers")
    m.add_argument("--topic", default="security-events")
    m.add_argument("--trigger", default=DEFAULTS.trigger_interval)
    m.add_argument("--available-now", action="store_true", help="publish what is there and stop")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    if args.command == "check-freshness" and not (args.root or args.lake):
        parser.error("name --lake or --root")
    spark = use_utc(build_session(app=f"logwarden-{args.command}"))
    return COMMANDS[args.command](spark, args)


def _batch(spark: SparkSession, args: argparse.Namespace) -> int:
    df = BATCH_JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    found = (batch.freshness_job(spark, args.root, as_of=args.as_of) if args.root
             else streamed_lake.freshness(Lake(spark, args.lake), args.as_of))
    try:
        log.info("fresh: lag %s minutes", assert_fresh(found))
    except StaleDataError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    steps = (batch.refresh_marts_job(spark, args.root, as_of=args.as_of, lake_root=args.lake) if args.root
             else streamed_lake.refresh_marts(Lake(spark, args.lake), args.as_of))
    steps.show(truncate=False)
    return 0 if all(r["passed"] for r in steps.collect()) else 1


def _overview(spark: SparkSession, args: argparse.Namespace) -> int:
    streamed_lake.overview_counts(Lake(spark, args.lake)).show()
    return 0


def _repair(spark: SparkSession, args: argparse.Namespace) -> int:
    streamed_lake.repair(Lake(spark, args.lake)).orderBy("table_name", "day").show(1000, truncate=False)
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    compact(Lake(spark, args.lake))
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    job = SecurityLakeJob(spark, Lake(spark, args.lake, checkpoints=args.checkpoints), source=None)
    job.publish(folder=args.out, bootstrap_servers=args.bootstrap_servers, topic=args.topic,
                trigger_interval=None if args.available_now else args.trigger).awaitTermination()
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = Settings(trigger_interval=args.trigger,
                        brute_force_threshold=args.brute_force_threshold,
                        port_scan_threshold=args.port_scan_threshold,
                        max_files_per_trigger=args.max_files_per_trigger,
                        max_offsets_per_trigger=args.max_offsets_per_trigger)
    lake = Lake(spark, args.lake, checkpoints=args.checkpoints)
    job = SecurityLakeJob(spark, lake, lambda: read_topic_stream(
        spark, folder=args.feed, bootstrap_servers=args.bootstrap_servers, topic=args.topic,
        max_files_per_trigger=args.max_files_per_trigger,
        max_offsets_per_trigger=args.max_offsets_per_trigger),
        settings, detect_after_dedup=args.detect_after_dedup)
    if args.available_now:
        job.drain()
        for name, rows in job.dropped_by_watermark().items():
            log.info("%s: %d rows dropped as late", name, rows)
    else:
        job.run()
    return 0


COMMANDS = {"batch": _batch, "stream": _stream, "check-freshness": _check_freshness, "refresh": _refresh,
            "overview": _overview, "repair": _repair, "compact": _compact, "publish": _publish}


if __name__ == "__main__":
    sys.exit(main())
