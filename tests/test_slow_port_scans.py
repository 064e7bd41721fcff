"""Port scans spread over a day. The given tables hold none, so all events are made up for the tests."""

import datetime as dt

from logwarden.operators.investigate import slow_port_scans
from logwarden.plans.layers import MessageLayers
from tests.helpers import T0, flows, messages_df


def test_only_scans_below_the_threshold_in_every_minute_are_slow(spark):
    def later(minutes: int) -> dt.datetime:
        return T0 + dt.timedelta(minutes=minutes)

    rows = [*flows(range(15), T0, "slow", 0), *flows([*range(15, 30), 15, None], later(1), "slow", 100),
            *flows(range(20), T0, "fast", 200), *flows(range(20, 30), later(1), "fast", 300),
            *flows(range(10), T0, "few", 400), *flows(range(9, 19), later(1), "few", 500),
            *flows(range(10), T0, "two days", 600), *flows(range(10, 20), later(24 * 60), "two days", 700),
            *flows(range(10), T0, "edge", 800), *flows(range(10, 20), later(60), "edge", 900)]
    rows += rows[:5]
    clean = MessageLayers.from_messages(messages_df(spark, rows)).clean_events()
    found = {r.src_ip: tuple(r)[2:] for r in slow_port_scans(clean).collect()}
    hosts = ["10.1.0.1", "10.1.0.2"]
    assert found == {"slow": (30, 15, 32, hosts), "edge": (20, 10, 20, hosts)}
