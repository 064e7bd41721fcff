"""Building, checking and publishing the alert marts, from whichever tables hold the alerts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.config import DEFAULTS
from logwarden.operators import alerts, checks, reports
from logwarden.schemas import ALERT_FACTS, ALERTS_DAILY, THREAT_ACTORS
from logwarden.sources.lake import Lake

log = logging.getLogger("logwarden")

MART_TABLES = {"fct_security_alerts": ALERT_FACTS, "agg_alerts_daily": ALERTS_DAILY,
               "dim_threat_actors": THREAT_ACTORS}

#: The marts, which are replaced together.
MARTS = [("marts", name) for name in MART_TABLES]
#: Brute-force, port-scan and injection alerts.
AlertTables = tuple[DataFrame, DataFrame, DataFrame]


def fixed_time(spark: SparkSession, as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a timestamp column; when not given, one run time for all plans that use it."""
    if as_of is None:
        return F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc))


def alert_facts(stored: AlertTables) -> DataFrame:
    bf, ps, sqli = stored
    return alerts.alert_facts(alerts.stage_brute_force(bf), alerts.stage_port_scan(ps),
                              alerts.stage_sql_injection(sqli))


def models(stored: AlertTables, facts: DataFrame, actors: DataFrame) -> dict[str, DataFrame]:
    bf, ps, sqli = stored
    return {"stg_alerts_bruteforce": alerts.stage_brute_force(bf),
            "stg_alerts_portscan": alerts.stage_port_scan(ps),
            "stg_alerts_sqli": alerts.stage_sql_injection(sqli),
            "fct_security_alerts": facts, "dim_threat_actors": actors}


def stage(lake: Lake, stored: AlertTables) -> tuple[str, dict[str, DataFrame]]:
    """Write the three marts as a version that readers do not see yet; the version and its tables.
    The alerts are read once: the other two marts are built from the written facts."""
    version = lake.stage({("marts", "fct_security_alerts"): alert_facts(stored)})
    facts = lake.read_staged("marts", "fct_security_alerts", version, ALERT_FACTS)
    lake.stage({("marts", "agg_alerts_daily"): alerts.alerts_daily(facts),
                ("marts", "dim_threat_actors"): alerts.threat_actors(facts)}, version=version)
    return version, {n: lake.read_staged("marts", n, version, MART_TABLES[n]) for n in MART_TABLES}


def check(stored: AlertTables, marts: dict[str, DataFrame]) -> DataFrame:
    return checks.quality_checks(models(stored, marts["fct_security_alerts"], marts["dim_threat_actors"]))


def log_critical_alerts(found: DataFrame) -> int:
    """One log line per critical alert, streamed to the driver a partition at a time."""
    n = 0
    for row in found.toLocalIterator():
        log.warning("CRITICAL %s from %s: %s at %s", row["alert_type"], row["src_ip"],
                    row["evidence"], row["detected_at"])
        n += 1
    return n


def refresh(lake: Lake, clean: DataFrame, stored: AlertTables, as_of=None,
            limit_minutes: int = DEFAULTS.freshness_limit_minutes) -> DataFrame:
    """Freshness, build, checks, write, report; each step runs only if all before it passed.

    The marts are written once, as a staged version; the checks run on that version, and the three are
    published together only when all fourteen pass. Stored marts never change on a
    failed run and readers never see a partial refresh. Of ``clean`` only the event time is read.
    """
    spark = lake.spark
    now = fixed_time(spark, as_of)
    steps: list[tuple[str, bool, int | None]] = []

    def result() -> DataFrame:
        return spark.createDataFrame(steps, "step string, passed boolean, detail long")

    fresh = checks.freshness(clean, now, limit_minutes).first()
    steps.append(("freshness", not fresh["stale"], fresh["lag_minutes"]))
    if fresh["stale"]:
        return result()

    version, staged = stage(lake, stored)
    steps.append(("build", True, 0))
    failing = check(stored, staged).filter(~F.col("passed")).count()
    steps.append(("checks", failing == 0, failing))
    if failing:
        return result()

    lake.publish(version, MARTS)
    steps.append(("write", True, sum(mart.count() for mart in staged.values())))
    found = reports.critical_alerts(staged["fct_security_alerts"], now, DEFAULTS.report_lookback)
    steps.append(("report", True, log_critical_alerts(found)))
    return result()
