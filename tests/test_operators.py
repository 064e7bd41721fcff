"""Operators on small frames built here: quality rules, parsing, de-duplication, detections,
marts, reports and checks. All events are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logwarden.operators import alerts, checks, detect, reports
from logwarden.operators.ordering import with_position
from logwarden.plans.layers import MessageLayers
from logwarden.schemas import ALERTS_BRUTEFORCE, ALERTS_SQLI
from tests.helpers import T0, auth_failures, event, flows, message, messages_df


def layers(spark, rows):
    return MessageLayers.from_messages(messages_df(spark, rows))


def test_quality_rules_first_failure_wins(spark):
    rows = [
        message(None, 1),                                   # tombstone
        message(None, 2, raw="{\"event_id\": \"x\", \"ts\""),  # cut short
        message(None, 3, raw="[1, 2]"),
        message(None, 4, raw="{}"),
        message(event(5, ts="not-a-timestamp", src_ip=None), 5),
        message(event(6, src_ip=None), 6),
        message(event(7, source="AUTH"), 7),
        message(event(8, source=None), 8),
        message(event(9, source=" firewall"), 9),
        message(event(10, src_ip=""), 10),
        message(event(11, dst_port="22"), 11),
        message(event(12, Event_ID="z", event_id=None), 12),
    ]
    q = {r.raw_json: r.rejection_reason for r in layers(spark, rows).quarantine().collect()}
    reasons = sorted(q.values())
    assert reasons == sorted(["missing_event_id"] * 5 + ["unparseable_timestamp", "missing_src_ip",
                                                         "unknown_source", "unknown_source",
                                                         "unknown_source"])
    valid = {r.event_id: r for r in layers(spark, rows).valid_events().collect()}
    assert set(valid) == {"e10", "e11"}
    assert valid["e10"].src_ip == ""
    assert valid["e11"].dst_port is None


def test_quarantine_plus_valid_equals_landed(spark):
    rows = [message(event(i, source=["auth", "web", "printer"][i % 3]), i) for i in range(30)]
    rows += rows[:5]  # a re-exported stretch: identical copies of five positions
    lay = layers(spark, rows)
    counts = lay.counts().first()
    assert counts.input_rows == 35 and counts.landed == 30
    assert counts.quarantined + counts.valid == counts.landed
    assert lay.quarantine().count() == counts.quarantined
    assert lay.valid_events().count() == counts.valid


def test_text_that_is_not_one_json_object_is_quarantined(spark):
    good = json.dumps(event(1))
    # Made-up broken messages.
    bad = [good.replace('"', "'"), good + " more", good + good, f"{good},{good}", good + "}",
           good[:-1] + ', "bytes": NaN}', f"[{good}]", "", "[]"]
    lay = layers(spark, [message(None, k, raw=text) for k, text in enumerate([good, *bad])])
    assert lay.valid_events().count() == 1
    assert [r.rejection_reason for r in lay.quarantine().collect()] == ["missing_event_id"] * len(bad)


def test_parse_keeps_text_and_reads_integers_strictly(spark):
    payload = event(1, user="Zoë \"q\"", bytes=2**40, http_status=2**31)
    raw = json.dumps(payload, ensure_ascii=True)
    r = layers(spark, [message(None, 1, raw=raw)]).parsed().first()
    assert r.user == "Zoë \"q\"" and r.bytes == 2**40 and r.http_status is None
    assert r.event_ts == dt.datetime(2026, 12, 1, 10, 0, 1)


def test_clean_keeps_first_delivered_copy(spark):
    p = event(1)
    later = T0 + dt.timedelta(hours=2)
    rows = [message(p, 10, partition=1, broker=later), message(p, 20, partition=0, broker=T0),
            message(p, 5, partition=2, broker=T0)]
    clean = layers(spark, rows).clean_events().collect()
    assert len(clean) == 1 and clean[0].kafka_ts == T0
    assert clean[0].event_date == dt.date(2026, 12, 1)


@pytest.mark.parametrize("n,expected", [(9, None), (10, "high"), (29, "high"), (30, "critical")])
def test_brute_force_threshold(spark, n, expected):
    found = layers(spark, auth_failures(n, T0, "198.51.100.7", 0, users=("b", "a", "b"))).brute_force()
    got = found.collect()
    if expected is None:
        assert got == []
    else:
        assert len(got) == 1 and got[0].severity == expected and got[0].failed_attempts == n
        assert got[0].targeted_users == ["a", "b"] and got[0].distinct_users == 2
        assert got[0].window_start == T0 and got[0].window_end == T0 + dt.timedelta(minutes=1)


def test_brute_force_windows_do_not_overlap(spark):
    rows = (auth_failures(9, T0 + dt.timedelta(seconds=55), "198.51.100.7", 0)
            + auth_failures(9, T0 + dt.timedelta(seconds=60), "198.51.100.7", 100))
    assert layers(spark, rows).brute_force().count() == 0


def test_redelivered_failures_count_before_dedup_but_not_after(spark):
    rows = auth_failures(5, T0, "198.51.100.9", 0)
    redelivered = [(k, v, t, p, o + 1000, ts) for (k, v, t, p, o, ts) in rows]
    lay = layers(spark, rows + redelivered)
    assert lay.clean_events().count() == 5
    assert lay.valid_events().count() == 10
    assert lay.brute_force().count() == 1
    assert lay.brute_force(events=lay.clean_events()).count() == 0


@pytest.mark.parametrize("n,expected", [(19, None), (20, "medium"), (39, "medium"), (40, "high")])
def test_port_scan_threshold(spark, n, expected):
    ports = list(range(1000, 1000 + n)) + [1000, None]  # a repeated port and a null port
    got = layers(spark, flows(ports, T0, "203.0.113.5", 0)).port_scan().collect()
    if expected is None:
        assert got == []
    else:
        assert got[0].distinct_ports == n and got[0].connection_attempts == n + 2
        assert got[0].severity == expected and got[0].target_hosts == ["10.1.0.1", "10.1.0.2"]


def test_approximate_port_scan_is_within_error_bound(spark):
    for n in (24, 60, 110):  # 0.5 s apart, so all within one minute
        got = layers(spark, flows(range(n), T0, "203.0.113.6", 0)).port_scan(exact=False).collect()
        assert len(got) == 1 and abs(got[0].distinct_ports - n) <= 0.15 * n
    assert layers(spark, flows(range(16), T0, "203.0.113.6", 0)).port_scan(exact=False).count() == 0


def test_sql_injection_alerts_each_request(spark):
    rows = [message(event(1, http_path="/login?user=admin'--", http_status=None), 1),
            message(event(2, http_path="/a--b", http_status=200), 2),
            message(event(3, http_path="/q?x=union%20select"), 3),
            message(event(4, http_path=None), 4)]
    rows.append(rows[0][:4] + (99,) + rows[0][5:])  # redelivered copy at a new offset
    got = layers(spark, rows).sql_injection().collect()
    assert sorted(r.severity for r in got) == ["high", "medium", "medium"]


def test_signature_matches_lists_each_path_once(spark):
    rows = [message(event(i, http_path=p), i) for i, p in
            enumerate(["/a--b", "/a--b", "/", None, None])]
    got = {r.http_path: r.is_injection
           for r in detect.signature_matches(layers(spark, rows).valid_events()).collect()}
    assert got == {"/a--b": True, "/": False, None: False}


def _sqli_alert(spark, rows):
    return spark.createDataFrame(rows, ALERTS_SQLI)


def test_risk_score_example(spark):
    ts = dt.datetime(2026, 10, 1, 12, 0)
    bf = spark.createDataFrame([(ts, ts + dt.timedelta(minutes=1), "1.2.3.4", 30, 1, ["u"],
                                 "brute_force", "critical")], ALERTS_BRUTEFORCE)
    ps = spark.createDataFrame([], "window_start timestamp, window_end timestamp, src_ip string, "
                                   "distinct_ports long, connection_attempts long, "
                                   "target_hosts array<string>, alert_type string, severity string")
    sqli = _sqli_alert(spark, [(ts, "1.2.3.4", "h", "GET", "/a--", 403, None, "sql_injection",
                                "medium"),
                               (ts, "1.2.3.4", "h", None, "/a--", 403, None, "sql_injection",
                                "medium")])
    facts = alerts.alert_facts(alerts.stage_brute_force(bf), alerts.stage_port_scan(ps),
                               alerts.stage_sql_injection(sqli))
    actor = alerts.threat_actors(facts).first()
    assert actor.risk_score == 16 and actor.attack_techniques == 2
    assert actor.alert_types == ["brute_force", "sql_injection"]
    ids = [r.alert_id for r in facts.collect()]
    assert sum(i is None for i in ids) == 1  # null method: null evidence and null ID


def test_quality_checks_report_null_and_repeated_ids(spark):
    ts = dt.datetime(2026, 10, 1, 12, 0)
    req = (ts, "1.2.3.4", "h", "GET", "/a--", 200, None, "sql_injection", "high")
    sqli = _sqli_alert(spark, [req, req, (ts, "", "h", "GET", "/x--", None, None,
                                          "sql_injection", "severe")])
    empty_bf = spark.createDataFrame([], ALERTS_BRUTEFORCE)
    empty_ps = spark.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                         "src_ip string, distinct_ports long, "
                                         "connection_attempts long, target_hosts array<string>, "
                                         "alert_type string, severity string")
    facts = alerts.alert_facts(alerts.stage_brute_force(empty_bf), alerts.stage_port_scan(empty_ps),
                               alerts.stage_sql_injection(sqli))
    models = {"stg_alerts_bruteforce": alerts.stage_brute_force(empty_bf),
              "stg_alerts_portscan": alerts.stage_port_scan(empty_ps),
              "stg_alerts_sqli": alerts.stage_sql_injection(sqli),
              "fct_security_alerts": facts, "dim_threat_actors": alerts.threat_actors(facts)}
    got = {(r.model, r.column_name, r.test): r.failures
           for r in checks.quality_checks(models).collect()}
    assert len(got) == 14
    assert got[("fct_security_alerts", "alert_id", "not_null")] == 1
    assert got[("fct_security_alerts", "alert_id", "unique")] == 1
    assert got[("stg_alerts_sqli", "severity", "accepted_values")] == 1
    assert got[("stg_alerts_bruteforce", "src_ip", "not_null")] == 0


@pytest.mark.parametrize("as_of,lag,stale", [("2026-12-01 00:15:59", 15, False),
                                             ("2026-12-01 00:16:00", 16, True)])
def test_freshness_counts_minute_boundaries(spark, as_of, lag, stale):
    clean = spark.createDataFrame([(dt.datetime(2026, 12, 1, 0, 0, 59),)], "event_ts timestamp")
    r = checks.freshness(clean, F.lit(as_of).cast("timestamp")).first()
    assert (r.lag_minutes, r.stale) == (lag, stale)


def test_freshness_of_empty_table_is_stale(spark):
    clean = spark.createDataFrame([], "event_ts timestamp")
    r = checks.freshness(clean, F.current_timestamp()).first()
    assert r.newest_event_ts is None and r.lag_minutes is None and r.stale
    with pytest.raises(checks.StaleDataError):
        checks.assert_fresh(checks.freshness(clean, F.current_timestamp()))


def test_with_position_matches_a_full_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.col("id").cast("string").alias("key"))
    got = with_position(df, [F.col("score").desc(), F.col("key").asc()]).collect()
    expected = sorted(((r.score, r.key) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.score, r.key) for r in got] == expected


def test_latest_alerts_and_empty_feed(spark):
    feed = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, i % 7), f"ip{i}", "t", "s")
                                  for i in range(80)],
                                 "detected_at timestamp, src_ip string, alert_type string, "
                                 "severity string")
    got = reports.latest_alerts(feed, 50).collect()
    assert [r.position for r in got] == list(range(1, 51))
    assert got[0].detected_at == dt.datetime(2026, 1, 1, 0, 6)
    assert reports.latest_alerts(feed.limit(0), 50).count() == 0
    counts = reports.overview_counts(feed.limit(0), feed.limit(0), feed.limit(0)).first()
    assert tuple(counts) == (0, 0, 0, 0)


def test_volume_pivot_has_three_columns_and_nulls(spark):
    volume = spark.createDataFrame([(T0, "auth", 3), (T0, "web", 1)],
                                   "minute timestamp, source string, events long")
    r = reports.volume_pivot(volume).collect()
    assert [tuple(x) for x in r] == [(T0, 3, None, 1)]


def test_with_position_on_sampled_ranges(spark):
    """Enough rows per partition that Spark samples the sort bounds rather than reading all."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = (spark.range(0, 300_000, numPartitions=40)
              .select((F.hash("id") % 1000).alias("score"), F.col("id").alias("key"))
              .groupBy("key").agg(F.max("score").alias("score")))
        got = with_position(df, [F.col("score").desc(), F.col("key").asc()])
        rows = got.select("position", "score", "key").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.position for r in rows] == list(range(1, 300_001))
    assert [(r.score, r.key) for r in rows] == sorted(((r.score, r.key) for r in rows),
                                                      key=lambda t: (-t[0], t[1]))
