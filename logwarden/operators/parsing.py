"""JSON decoding of landed messages against the fixed 14-field event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.times import parse_event_time
from logwarden.schemas import PARSED_COLUMNS, POSITION, payload_subset


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_object(text: Column, sql_type: str) -> Column:
    """``text`` decoded as ``sql_type`` (a map with text values), or null if it is not one JSON object; see
    :func:`parse_landed` for how what stands behind the object is noticed."""
    end = F.xxhash64(text).cast("string")
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit(',{"event_id":"'), end, F.lit('"}]')),
                          f"array<{sql_type}>", STRICT_JSON)
    return F.when((F.size(decoded) == 2) & (F.get(decoded, F.lit(1))["event_id"] == end), decoded[0])


def parse_landed(landed: DataFrame, keep: tuple[str, ...] = tuple(POSITION),
                 fields: tuple[str, ...] | None = None) -> DataFrame:
    """Decode ``raw_json`` and read the event time.

    Field names match exactly; absent names and JSON null give null; an integer field holding
    anything but an in-range JSON integer is null on its own; text that is not one JSON object
    gives all-null fields. ``event_ts`` is the ISO-8601 ``ts``, or null.

    The text is decoded as the first element of an array whose second and last one holds a hash of the
    text. Whatever stands behind the object, a closing bracket included, makes that array invalid, longer,
    or end before the hash. Single quotes and NaN, which Spark's reader would take, are switched off.

    The decoded array is expanded through ``inline(array(...))``: filters on its fields cannot
    be pushed below that generator, so each message is parsed once however many rules look at
    the fields afterwards. ``fields`` limits the decoded fields to what a consumer reads (the
    quality-rule fields are always included).
    """
    payload = payload_subset(fields)
    end = F.xxhash64("raw_json").cast("string")
    decoded = F.from_json(F.concat(F.lit("["), F.col("raw_json"), F.lit(',{"event_id":"'), end, F.lit('"}]')),
                          T.ArrayType(payload), STRICT_JSON)
    parsed = landed.select(*keep, "raw_json", "kafka_ts", "ingested_at",
                           F.inline(F.array(F.struct(decoded.alias("_decoded"), end.alias("_end")))))
    whole = (F.size("_decoded") == 2) & (F.get("_decoded", F.lit(1))["event_id"] == F.col("_end"))
    parsed = parsed.select(*keep, "raw_json", "kafka_ts", "ingested_at",
                           F.inline(F.array(F.when(whole, F.col("_decoded")[0]))))
    return parsed.withColumn("event_ts", parse_event_time(F.col("ts")))


def parse_events(landed: DataFrame) -> DataFrame:
    """Parsed rows in the published column order (without the message position)."""
    return parse_landed(landed, keep=()).select(*PARSED_COLUMNS)
