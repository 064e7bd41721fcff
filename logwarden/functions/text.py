"""Text helpers for message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text; byte sequences that are not UTF-8 become U+FFFD. Null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def key_or_unknown(src_ip: Column) -> Column:
    """Message key of an event: its source IP, or ``unknown`` when the IP is null or empty."""
    return F.coalesce(F.nullif(src_ip, F.lit("")), F.lit("unknown"))
