"""The estimated port scan against the exact one on the given tables."""

import pytest

from logwarden.plans import batch
from tests.conftest import scale


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_estimates_stay_within_bound(spark, data):
    root = scale(data)
    lay = batch.layers(spark, root)
    exact = {(r.window_start, r.src_ip): r for r in lay.port_scan(threshold=1).collect()}
    approx = {(r.window_start, r.src_ip): r for r in batch.detect_port_scan_approx_job(spark, root)
              .collect()}
    for key, r in approx.items():
        e = exact[key]
        assert abs(r.distinct_ports - e.distinct_ports) <= 0.15 * e.distinct_ports
        assert r.distinct_ports >= 20
        assert (r.connection_attempts, r.target_hosts, r.window_end) == \
            (e.connection_attempts, e.target_hosts, e.window_end)
        assert r.severity == ("high" if r.distinct_ports >= 40 else "medium")
    assert all(key in approx for key, e in exact.items() if e.distinct_ports >= 24)
    assert all(exact[key].distinct_ports >= 17 for key in approx)
    assert approx
    again = {(r.window_start, r.src_ip): r.distinct_ports
             for r in batch.detect_port_scan_approx_job(spark, root).collect()}
    assert again == {k: r.distinct_ports for k, r in approx.items()}


def test_unique_ips_over_time_are_close_to_exact(spark, sf001):
    exact = {}
    for r in batch.layers(spark, sf001).clean_events().select("event_ts", "source", "src_ip").collect():
        hour = r.event_ts.replace(minute=0, second=0, microsecond=0)
        for start in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            for source in (r.source, "any"):
                exact.setdefault((*start, source), []).append(r.src_ip)
    got = {(r.span, r.span_start, r.source): (r.events, r.unique_source_ips)
           for r in batch.unique_ips_over_time_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, ips in exact.items():
        events, unique = got[key]
        assert events == len(ips) and abs(unique - len(set(ips))) <= max(1, 0.1 * len(set(ips)))
