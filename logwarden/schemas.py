"""Schemas of the message envelope, the event payload and every lake table."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, D, B = (T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(),
                     T.DateType(), T.BinaryType())
STRINGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A message as a topic consumer receives it.
ENVELOPE = _struct(("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
                   ("timestamp", TS))

# A message as a producer sends it.
MESSAGES = _struct(("key", B), ("value", B))

# The fixed 14-field JSON payload, in wire order.
PAYLOAD = _struct(("event_id", S), ("ts", S), ("source", S), ("host", S), ("src_ip", S),
                  ("dst_ip", S), ("dst_port", I), ("user", S), ("outcome", S), ("http_method", S),
                  ("http_path", S), ("http_status", I), ("user_agent", S), ("bytes", L))
PAYLOAD_FIELDS = [f.name for f in PAYLOAD.fields]
EVENT_FIELDS = [n for n in PAYLOAD_FIELDS if n != "ts"]

POSITION = ["topic", "partition", "offset"]

# Payload fields each consumer reads. The quality rules need the first four everywhere.
RULE_FIELDS = ("event_id", "ts", "src_ip", "source")
BRUTE_FORCE_FIELDS = (*RULE_FIELDS, "outcome", "user")
PORT_SCAN_FIELDS = (*RULE_FIELDS, "dst_ip", "dst_port")
INJECTION_FIELDS = (*RULE_FIELDS, "host", "http_method", "http_path", "http_status", "user_agent")


def payload_subset(fields=None) -> T.StructType:
    """The payload schema restricted to ``fields`` (all fields when None), in wire order. The
    JSON parser then skips the values of other keys instead of converting them."""
    if fields is None:
        return PAYLOAD
    wanted = set(fields) | set(RULE_FIELDS)
    return T.StructType([f for f in PAYLOAD.fields if f.name in wanted])

# bronze/raw_events
RAW_EVENTS = _struct(("kafka_key", S), ("raw_json", S), ("topic", S), ("partition", I),
                     ("offset", L), ("kafka_ts", TS), ("ingested_at", TS))

PARSED_COLUMNS = ["raw_json", "kafka_ts", "ingested_at", *PAYLOAD_FIELDS, "event_ts"]
VALID_COLUMNS = ["kafka_ts", "ingested_at", *EVENT_FIELDS, "event_ts"]
CLEAN_COLUMNS = [*VALID_COLUMNS, "event_date"]
QUARANTINE_COLUMNS = ["raw_json", "kafka_ts", "ingested_at", "rejection_reason"]

PARSED_EVENTS = T.StructType([*[RAW_EVENTS[c] for c in POSITION], *[RAW_EVENTS[c] for c in PARSED_COLUMNS[:3]],
                              *PAYLOAD.fields, *_struct(("event_ts", TS), ("rejection_reason", S)).fields])
CLEAN_EVENTS = _struct(("kafka_ts", TS), ("ingested_at", TS),
                       *[(f.name, f.dataType) for f in PAYLOAD.fields if f.name != "ts"],
                       ("event_ts", TS), ("event_date", D))
QUARANTINE = _struct(("raw_json", S), ("kafka_ts", TS), ("ingested_at", TS),
                     ("rejection_reason", S))

ALERTS_BRUTEFORCE = _struct(("window_start", TS), ("window_end", TS), ("src_ip", S),
                            ("failed_attempts", L), ("distinct_users", L),
                            ("targeted_users", STRINGS), ("alert_type", S), ("severity", S))
ALERTS_PORTSCAN = _struct(("window_start", TS), ("window_end", TS), ("src_ip", S),
                          ("distinct_ports", L), ("connection_attempts", L),
                          ("target_hosts", STRINGS), ("alert_type", S), ("severity", S))
ALERTS_SQLI = _struct(("event_ts", TS), ("src_ip", S), ("host", S), ("http_method", S),
                      ("http_path", S), ("http_status", I), ("user_agent", S),
                      ("alert_type", S), ("severity", S))

STAGED_ALERTS = _struct(("detected_at", TS), ("src_ip", S), ("alert_type", S), ("severity", S),
                        ("event_count", L), ("evidence", S))
ALERT_FACTS = _struct(("alert_id", S), ("detected_at", TS), ("src_ip", S), ("alert_type", S),
                      ("severity", S), ("event_count", L), ("evidence", S),
                      ("severity_rank", I))
ALERTS_DAILY = _struct(("alert_date", D), ("alert_type", S), ("severity", S),
                       ("alert_count", L), ("distinct_attackers", L))
THREAT_ACTORS = _struct(("src_ip", S), ("total_alerts", L), ("attack_techniques", L),
                        ("alert_types", STRINGS), ("first_seen", TS), ("last_seen", TS),
                        ("risk_score", L))
ALERT_FEED = _struct(("detected_at", TS), ("src_ip", S), ("alert_type", S), ("severity", S))

# Lake layout: (layer, name) of each table the stream and the batch jobs keep.
LAKE_TABLES = {
    "raw_events": ("bronze", RAW_EVENTS),
    "parsed_events": ("silver", PARSED_EVENTS),
    "quarantine": ("silver", QUARANTINE),
    "events": ("silver", CLEAN_EVENTS),
    "alerts_bruteforce": ("gold", ALERTS_BRUTEFORCE),
    "alerts_portscan": ("gold", ALERTS_PORTSCAN),
    "alerts_sqli": ("gold", ALERTS_SQLI),
}
