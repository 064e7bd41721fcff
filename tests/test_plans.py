"""Plan shape: one JSON parse per message, no Python UDFs, pruned scans, filters before the
copy-removing shuffle, bounded top-k and broadcast only of bounded sides."""

from pyspark.sql import functions as F

from logwarden.operators import alerts, reports
from logwarden.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_json_parse_for_all_rules(spark, sf001):
    lay = batch.layers(spark, sf001)
    text = optimized(lay.quarantine())
    assert text.count("from_json") == 1
    assert "PythonUDF" not in plan(lay.clean_events())


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(batch.layers(spark, sf001).brute_force())
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "key:" not in scan  # the message key is not needed to detect anything


def test_copies_removed_after_the_slice_is_taken(spark, sf001):
    text = optimized(batch.layers(spark, sf001).sql_injection())
    # The injection filter sits below the aggregate that removes copies of a position.
    assert text.index("Aggregate") < text.index("RLIKE(")


def test_latest_alerts_is_a_bounded_top_k(spark, sf001):
    text = plan(batch.latest_alerts_job(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_stored_alert_filters_reach_the_scan(spark, sf001):
    facts = batch.stored_facts(spark, sf001)
    text = plan(reports.critical_alerts(facts, F.current_timestamp()))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 3
    assert all("EqualTo(severity,critical)" in p and "GreaterThanOrEqual(" in p for p in pushed)


def test_ranking_broadcasts_only_partition_offsets(spark, sf001):
    ranked = alerts.risk_ranking(alerts.threat_actors(batch.stored_facts(spark, sf001)))
    text = plan(ranked)
    assert "BroadcastExchange" in text
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]


def test_clean_table_reads_prune_partitions(spark, sf001):
    text = plan(batch.lake_round_trip_job(spark, sf001).filter(
        (F.col("event_date") == "2026-12-02") & (F.col("source") == "auth")))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "(source" in text.split("PartitionFilters:")[1].split("]")[0]


def test_staging_and_marts_are_queryable_views(spark, sf001):
    names = batch.register_views(spark, sf001)
    assert "fct_security_alerts" in names and "stg_alerts_sqli" in names
    n = spark.sql("SELECT count(*) AS n FROM fct_security_alerts").first().n
    assert n == batch.stored_feed(spark, sf001).count()


def test_detections_decode_only_their_fields(spark, sf001):
    text = optimized(batch.layers(spark, sf001).brute_force())
    decoded = text.split("from_json(")[1].split(", raw_json")[0]
    assert decoded.count("StructField(") == 6 and "http_path" not in decoded
