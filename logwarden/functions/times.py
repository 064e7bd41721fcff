"""Event-time parsing and time-zone-free time arithmetic.

Every expression here gives the same answer whatever the session time zone is, except
:func:`timestamp_text`, which needs the session in UTC (see ``logwarden.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time: date, 'T' or one space, time with an optional fraction, then an optional
# 'Z' or +hh:mm / -hh:mm offset. Text without a zone is UTC.
ISO_8601 = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_DAY = 86_400 * 1_000_000


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text as a timestamp; any other text, empty or null gives null and never fails.

    Spark's own lenient parse accepts a bare year or a bare time of day, so the text is
    first checked against the strict pattern. A missing zone is made explicit as UTC.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_8601), zoned.try_cast("timestamp"))


def minute_floor(ts: Column) -> Column:
    """The whole UTC minute containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def hour_floor(ts: Column) -> Column:
    """The whole UTC hour containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60 * _MICROS_PER_MINUTE)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` then, when the microseconds are not zero, a dot and the fraction
    without trailing zeros. This is Spark's timestamp-to-text cast; the session must be in UTC."""
    return ts.cast("string")


def event_time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, the producer's wire format for event times.
    The session must be in UTC."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
