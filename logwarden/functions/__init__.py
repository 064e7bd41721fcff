"""Column expressions shared by the operators. All are built-in Spark functions, so they stay in
whole-stage code generation."""

from logwarden.functions.severity import (brute_force_severity, port_scan_severity,
                                          severity_rank, sqli_severity)
from logwarden.functions.signatures import INJECTION_SIGNATURES, injection_regex, is_injection
from logwarden.functions.text import decode_utf8, key_or_unknown
from logwarden.functions.times import (event_time_text, minute_floor, parse_event_time,
                                       timestamp_text, utc_date)

__all__ = [
    "INJECTION_SIGNATURES", "brute_force_severity", "decode_utf8", "event_time_text",
    "injection_regex", "is_injection", "key_or_unknown", "minute_floor", "parse_event_time",
    "port_scan_severity", "severity_rank", "sqli_severity", "timestamp_text", "utc_date",
]
