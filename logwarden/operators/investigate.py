"""Questions an analyst asks of the alerts and events: which accounts fell and what was done with them,
which alerts are one case, who was attacked, who is back, what the detections are too coarse to see, and
where their thresholds should lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.times import hour_floor, minute_floor, utc_date


def _hour_later(ts: Column) -> Column:
    return ts + F.expr("INTERVAL 1 HOUR")


def successful_logins(clean: DataFrame) -> DataFrame:
    return clean.filter((F.col("source") == "auth") & (F.col("outcome") == "success"))


def compromised_logins(clean: DataFrame, failures: DataFrame, threshold: int = 10) -> DataFrame:
    """Successful logins (of ``clean`` events) by a user that a brute-force alert targeted, from the
    alert's address, after that user's first failure in it and within an hour of its window's start.
    Each login comes once, with the latest alert that it matches. ``failures`` are the failed logins
    that the detection counts; a null user matches nothing.

    Alerts are joined by address, user and hour, so a login meets at most the windows of two hours
    however long an address has been at it.
    """
    window = ["src_ip", "window_start"]
    per_user = (failures.groupBy("src_ip", minute_floor(F.col("event_ts")).alias("window_start"), "user")
                .agg(F.count(F.lit(1)).alias("failed"), F.min("event_ts").alias("first_failure")))
    totals = per_user.groupBy(*window).agg(F.sum("failed").alias("failed_attempts"))
    hour = hour_floor(F.col("window_start"))
    attacked = (per_user.filter(F.col("user").isNotNull())
                .join(totals.filter(F.col("failed_attempts") >= threshold), window)
                .select("src_ip", "user", "window_start", "first_failure", "failed_attempts",
                        F.explode(F.array(hour, _hour_later(hour))).alias("hour")))
    logins = (successful_logins(clean)
              .select("event_id", "event_ts", "host", "src_ip", "user",
                      hour_floor(F.col("event_ts")).alias("hour")))
    matches = logins.join(attacked, ["src_ip", "user", "hour"]).filter(
        (F.col("event_ts") > F.col("first_failure"))
        & (F.col("event_ts") < _hour_later(F.col("window_start"))))
    found = matches.groupBy("event_id").agg(F.max(F.struct(
        "window_start", "failed_attempts", "event_ts", "host", "src_ip", "user")).alias("m"))
    return found.select("event_id", *[f"m.{c}" for c in (
        "event_ts", "host", "src_ip", "user", "window_start", "failed_attempts")])


def alert_incidents(facts: DataFrame) -> DataFrame:
    """Alerts of one address as incidents: each alert comes at most an hour after the one before.

    Alerts within one clock hour always belong together, so they are first reduced to one row per
    address and hour; only those rows are put in order, and a busy address is as light as its hours.
    """
    hours = facts.groupBy("src_ip", hour_floor(F.col("detected_at")).alias("_hour")).agg(
        F.min("detected_at").alias("first"), F.max("detected_at").alias("last"),
        F.count(F.lit(1)).alias("n"), F.collect_set("alert_type").alias("types"),
        F.max("severity_rank").alias("rank"))
    in_order = Window.partitionBy("src_ip").orderBy("_hour")
    apart = F.col("first") > _hour_later(F.lag("last").over(in_order))
    numbered = (hours.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("_incident", F.sum("_new").over(in_order)))
    return numbered.groupBy("src_ip", "_incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("n").alias("total_alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("alert_types"),
        F.max("rank").alias("severity_rank")).drop("_incident")


def attack_targets(brute_force: DataFrame, port_scan: DataFrame, sql_injection: DataFrame) -> DataFrame:
    """Attacked users, addresses and web hosts: alerts that name them, distinct attackers, and when.
    A value listed twice in one alert counts once; nulls name nothing."""
    def named(alerts: DataFrame, kind: str, values, at: str) -> DataFrame:
        return alerts.select(F.lit(kind).alias("target_type"), F.explode(values).alias("target"),
                             "src_ip", F.col(at).alias("at")).filter(F.col("target").isNotNull())

    every = (named(brute_force, "user", F.array_distinct("targeted_users"), "window_start")
             .unionByName(named(port_scan, "address", F.array_distinct("target_hosts"), "window_start"))
             .unionByName(named(sql_injection, "host", F.array("host"), "event_ts")))
    return every.groupBy("target_type", "target").agg(
        F.count(F.lit(1)).alias("total_alerts"), F.count_distinct("src_ip").alias("distinct_attackers"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))


def threshold_tuning(events: DataFrame) -> DataFrame:
    """Alerts and attackers that each threshold would raise, for every count that occurs.

    ``events`` are failed logins and firewall flows. The last step runs along the distinct counts of
    one alert type: fewer than the square root of twice the events, as n counts need n(n+1)/2 of them.
    """
    login = F.col("source") == "auth"
    minutes = events.groupBy("source", "src_ip", minute_floor(F.col("event_ts")).alias("_minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set(F.when(~login, F.col("dst_port")))).cast("long").alias("ports"))
    counted = minutes.select(F.when(login, "brute_force").otherwise("port_scan").alias("alert_type"), "src_ip",
                             F.when(login, F.col("events")).otherwise(F.col("ports")).alias("threshold"))
    # An address's highest count tells up to which threshold it is an attacker.
    per_address = (counted.filter(F.col("threshold") > 0).groupBy("alert_type", "src_ip", "threshold")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("top", F.max("threshold").over(Window.partitionBy("alert_type", "src_ip"))))
    steps = per_address.groupBy("alert_type", "threshold").agg(
        F.sum("n").alias("n"), F.count_if(F.col("top") == F.col("threshold")).alias("tops"))
    from_here_up = Window.partitionBy("alert_type").orderBy(F.col("threshold").desc())
    return steps.select("alert_type", "threshold", F.sum("n").over(from_here_up).alias("alerts"),
                        F.sum("tops").over(from_here_up).alias("attackers"))


def compromised_account_access(clean: DataFrame, compromised: DataFrame) -> DataFrame:
    """Where each account was logged in to, and from which address, since an attacker first got into it.

    ``compromised`` are :func:`compromised_logins` of the same events. A null host is a group of its own.
    """
    accounts = compromised.groupBy("user").agg(F.min("event_ts").alias("compromised_at"))
    since = successful_logins(clean).join(accounts, "user").filter(F.col("event_ts") >= F.col("compromised_at"))
    access = since.groupBy("user", "host", "src_ip", "compromised_at").agg(
        F.count(F.lit(1)).alias("logins"), F.min("event_ts").alias("first_login"),
        F.max("event_ts").alias("last_login"))
    attackers = compromised.select("user", "src_ip", F.lit(True).alias("attacker")).distinct()
    return access.join(attackers, ["user", "src_ip"], "left").select(
        "user", "host", "src_ip", "compromised_at", "logins", "first_login", "last_login",
        F.coalesce("attacker", F.lit(False)).alias("attacker_address"))


def new_host_logins(clean: DataFrame, clean_before: DataFrame) -> DataFrame:
    """Users on hosts that they did not log in to in the period before, if they logged in at all then.
    Logins without a user or host tell nothing and are left out."""
    def logins(events: DataFrame) -> DataFrame:
        return successful_logins(events).filter(F.col("user").isNotNull() & F.col("host").isNotNull())

    usual = logins(clean_before).groupBy("user").agg(F.array_sort(F.collect_set("host")).alias("usual_hosts"))
    now = logins(clean).groupBy("user", "host").agg(
        F.min("event_ts").alias("first_login"), F.count(F.lit(1)).alias("logins"),
        F.array_sort(F.collect_set("src_ip")).alias("src_ips"))
    return (now.join(usual, "user").filter(~F.array_contains("usual_hosts", F.col("host")))
            .select("user", "host", "first_login", "logins", "src_ips", "usual_hosts"))


def returning_attackers(clean: DataFrame, actors: DataFrame) -> DataFrame:
    """What known threat actors did after their last alert: events by address, log source and host."""
    known = actors.select("src_ip", "risk_score", "last_seen")
    later = clean.join(known, "src_ip").filter(F.col("event_ts") > F.col("last_seen"))
    return (later.groupBy("src_ip", "source", "host", "risk_score", "last_seen")
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"))
            .select("src_ip", "source", "host", "risk_score", "last_seen", "events", "first_event_ts",
                    "last_event_ts"))


def slow_port_scans(clean: DataFrame, threshold: int = 20) -> DataFrame:
    """Addresses that probe ``threshold`` ports in a UTC day but never as many in one minute.

    Events are reduced to minutes first. Minutes that reach the threshold rule their day out, so their
    ports are not kept, and a day holds fewer than ``threshold`` ports for each of its minutes.
    """
    minutes = (clean.filter(F.col("source") == "firewall")
               .groupBy("src_ip", minute_floor(F.col("event_ts")).alias("minute"))
               .agg(F.collect_set("dst_port").alias("ports"), F.collect_set("dst_ip").alias("hosts"),
                    F.count(F.lit(1)).alias("n")))
    few = F.size("ports") < threshold

    def all_of(values: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(few, F.col(values))))))

    days = minutes.groupBy(utc_date(F.col("minute")).alias("day"), "src_ip").agg(
        F.size(all_of("ports")).cast("long").alias("distinct_ports"),
        F.max(F.size("ports")).cast("long").alias("busiest_minute_ports"),
        F.sum("n").alias("connection_attempts"), all_of("hosts").alias("target_hosts"))
    return days.filter((F.col("busiest_minute_ports") < threshold) & (F.col("distinct_ports") >= threshold))
