"""The gated mart refresh, on tables the test writes. All alerts here are made up."""

import datetime as dt
import tempfile

from logwarden.plans import batch
from logwarden.schemas import ALERT_FACTS, ALERTS_BRUTEFORCE, ALERTS_PORTSCAN, ALERTS_SQLI
from logwarden.sources.lake import Lake
from tests.conftest import scale
from tests.helpers import auth_failures, messages_df

NOW = dt.datetime(2026, 12, 1, 12, 0)


def _root(spark, sqli_rows):
    root = tempfile.mkdtemp(prefix="refresh-test-")
    messages_df(spark, auth_failures(3, NOW - dt.timedelta(minutes=5), "10.0.0.9", 0)) \
        .write.parquet(f"{root}/log_messages.parquet")
    w = NOW - dt.timedelta(minutes=30)
    spark.createDataFrame([(w, w + dt.timedelta(minutes=1), "198.51.100.1", 45, 2, ["a", "b"],
                            "brute_force", "critical")], ALERTS_BRUTEFORCE) \
        .write.parquet(f"{root}/alerts_bruteforce.parquet")
    spark.createDataFrame([], ALERTS_PORTSCAN).write.parquet(f"{root}/alerts_portscan.parquet")
    spark.createDataFrame(sqli_rows, ALERTS_SQLI).write.parquet(f"{root}/alerts_sqli.parquet")
    return root


def test_all_steps_run_and_marts_are_published(spark):
    req = (NOW - dt.timedelta(hours=3), "198.51.100.1", "h", "GET", "/a--", 200, None,
           "sql_injection", "high")
    root = _root(spark, [req])
    lake_root = tempfile.mkdtemp(prefix="refresh-lake-")
    steps = {r.step: (r.passed, r.detail)
             for r in batch.refresh_marts_job(spark, root, as_of=NOW, lake_root=lake_root).collect()}
    assert steps == {"freshness": (True, 5), "build": (True, 0), "checks": (True, 0),
                     "write": (True, 2 + 2 + 1), "report": (True, 1)}
    facts = Lake(spark, lake_root).read("marts", "fct_security_alerts", ALERT_FACTS)
    assert facts.count() == 2


def test_failing_checks_leave_marts_unchanged(spark):
    req = (NOW, "198.51.100.1", "h", "GET", "/a--", 200, None, "sql_injection", "high")
    root = _root(spark, [req, req])  # identical alerts share an ID: the unique check fails
    lake_root = tempfile.mkdtemp(prefix="refresh-lake-")
    steps = [(r.step, r.passed, r.detail)
             for r in batch.refresh_marts_job(spark, root, as_of=NOW, lake_root=lake_root).collect()]
    assert steps == [("freshness", True, 5), ("build", True, 0), ("checks", False, 1)]
    assert Lake(spark, lake_root).read("marts", "fct_security_alerts", ALERT_FACTS).count() == 0


def test_stale_clean_table_stops_the_run(spark):
    steps = batch.refresh_marts_job(spark, scale("sf0.001"), as_of=dt.datetime(2027, 6, 1)).collect()
    assert [(r.step, r.passed) for r in steps] == [("freshness", False)]


def test_overview_counts_missing_tables_as_empty(spark):
    root = tempfile.mkdtemp(prefix="overview-test-")
    assert tuple(batch.overview_counts_job(spark, root).first()) == (0, 0, 0, 0)
    spark.createDataFrame([], ALERTS_PORTSCAN).write.parquet(f"{root}/alerts_portscan.parquet")
    messages_df(spark, auth_failures(3, NOW, "10.0.0.9", 0)).write.parquet(
        f"{root}/log_messages.parquet")
    assert tuple(batch.overview_counts_job(spark, root).first()) == (3, 1, 0, 0)
