"""Small envelope rows built by the tests. All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from logwarden.schemas import ENVELOPE, PAYLOAD_FIELDS

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def event(i: int, **fields) -> dict:
    base = {n: None for n in PAYLOAD_FIELDS}
    base.update(event_id=f"e{i}", ts=(T0 + dt.timedelta(seconds=i)).isoformat() + "+00:00",
                source="web", host="h1", src_ip="10.0.0.1", http_method="GET",
                http_path="/", http_status=200, dst_port=443)
    base.update(fields)
    return base


def message(payload, offset: int, partition: int = 0, broker: dt.datetime | None = None,
            raw: str | bytes | None = None):
    if raw is None and payload is not None:
        raw = json.dumps(payload)
    value = raw.encode() if isinstance(raw, str) else raw
    key = None
    if isinstance(payload, dict):
        key = (payload.get("src_ip") or "unknown").encode()
    ts = broker or T0 + dt.timedelta(seconds=offset)
    return (bytearray(key) if key else None, bytearray(value) if value is not None else None,
            "logs", partition, offset, ts.replace(tzinfo=dt.timezone.utc))


def messages_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def auth_failures(n: int, start: dt.datetime, src_ip: str, first_offset: int, users=("u1",)):
    out = []
    for j in range(n):
        ts = start + dt.timedelta(milliseconds=500 * j)
        p = event(first_offset + j, source="auth", src_ip=src_ip, outcome="failure",
                  user=users[j % len(users)], ts=ts.isoformat() + "+00:00", dst_port=22,
                  http_method=None, http_path=None, http_status=None)
        out.append(message(p, first_offset + j, broker=ts))
    return out


def flows(ports, start: dt.datetime, src_ip: str, first_offset: int, outcome="deny"):
    out = []
    for j, port in enumerate(ports):
        ts = start + dt.timedelta(milliseconds=500 * j)
        p = event(first_offset + j, source="firewall", src_ip=src_ip, outcome=outcome,
                  dst_ip=f"10.1.0.{j % 2 + 1}", dst_port=port, ts=ts.isoformat() + "+00:00",
                  http_method=None, http_path=None, http_status=None, bytes=64)
        out.append(message(p, first_offset + j, broker=ts))
    return out
