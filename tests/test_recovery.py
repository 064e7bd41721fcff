"""Winning back misspelled messages. All events are made up for the tests."""

import json

import pytest

from logwarden.operators.quality import quarantine_rows
from logwarden.operators.recovery import recovered_events
from logwarden.plans import batch
from logwarden.plans.layers import MessageLayers
from logwarden.schemas import POSITION
from logwarden.sources.lake import Lake
from tests.conftest import scale
from tests.helpers import event, message, messages_df


def renamed(i: int, names: dict[str, str], **fields) -> dict:
    return {names.get(k, k): v for k, v in event(i, **fields).items()}


def recover(spark, rows):
    lay = MessageLayers.from_messages(messages_df(spark, rows))
    found = recovered_events(quarantine_rows(lay.classified_fields(), keep=POSITION), lay.clean_events())
    return {r.event_id: r for r in found.collect()}


def test_field_names_and_sources_are_respelled(spark):
    found = recover(spark, [
        message(renamed(1, {"event_id": "Event_ID"}), 1),
        message(event(2, source=" firewall\n"), 2),
        message(event(3, source="AUTH"), 3),
        message(event(4, source="badge_reader"), 4),
        message(event(5, source=" web"), 5),              # another kind of space
        message(renamed(6, {"src_ip": "SRC_IP", "dst_port": "Dst_Port"}, bytes=None) | {"BYTES": 7}, 6),
        message(event(7, event_id=None) | {"Event_id": "a7", "EVENT_ID": "b7"}, 7),   # two candidates
        message(event(8, event_id=None) | {"Event_id": None, "EVENT_ID": "b8"}, 8),   # one has a value
        message(event(9, ts="yesterday"), 9),
        message(event(10, src_ip=None), 10),
        message(event(11, source="Web", dst_port="22") | {"DST_PORT": 23}, 11),       # the exact name has a value
        message(event(12, source="Kweb"), 12),
    ])
    assert set(found) == {"e1", "e2", "e3", "e6", "b8", "e11"}
    assert found["e1"].rejection_reason == "missing_event_id"
    assert (found["e2"].source, found["e3"].source) == ("firewall", "auth")
    assert (found["e6"].src_ip, found["e6"].dst_port, found["e6"].bytes) == ("10.0.0.1", 443, 7)
    assert found["e11"].dst_port is None


@pytest.mark.parametrize("value, port", [("22", 22), ('"22"', None), ("22.5", None), ("3000000000", None),
                                         ("true", None), ("null", None), ("[22]", None)])
def test_respelled_numbers_have_the_types_of_other_events(spark, value, port):
    text = json.dumps(event(1, source="WEB"))
    found = recover(spark, [message(None, 1, raw=text.replace('"dst_port": 443', f'"DST_PORT": {value}'))])
    assert found["e1"].dst_port == port


def test_text_behind_the_object_and_known_events_stay_out(spark):
    text = json.dumps(event(1, source="WEB"))
    rows = [message(None, 1, raw=text + "] junk ["), message(None, 2, raw=f"[{text}]"), message(None, 3),
            message(event(4), 4), message(event(4, source="WEB"), 5),           # clean already
            message(event(6, source="Web", host="late"), 7), message(event(6, source="WEB", host="first"), 6)]
    found = recover(spark, rows)
    assert {k: r.host for k, r in found.items()} == {"e6": "first"}


def test_recovered_events_join_the_clean_table_once(spark, tmp_path):
    root, lake = scale("odd"), Lake(spark, str(tmp_path / "lake"))
    before = batch.clean_events_job(spark, root).count()
    found = batch.recover_quarantined_job(spark, root, lake.root)
    clean = lake.read("silver", "events", found.drop("rejection_reason").schema)
    assert found.count() > 0
    assert clean.count() == clean.select("event_id").distinct().count() == before + found.count()
    assert batch.recover_quarantined_job(spark, root, lake.root).isEmpty()
