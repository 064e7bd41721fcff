"""Quarantined messages whose only fault is the spelling of a field name or of the log source."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import parse_event_time, utc_date
from logwarden.operators.dedup import CLEAN_ORDER, keep_first
from logwarden.operators.parsing import whole_object
from logwarden.operators.quality import rejection_reason
from logwarden.schemas import CLEAN_COLUMNS, PAYLOAD, POSITION


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def respelled(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages (with their position) decoded again, typed as :func:`parse_landed` does.

    A field that is absent or null takes its value from the one other name that equals it but for ASCII case,
    if exactly one such name has a value. ``source`` loses white space around it and becomes lower case. Text
    that is not one JSON object gives no row.
    """
    typed = F.from_json("raw_json", "map<string,variant>")
    decoded = quarantined.select("*", F.inline(F.array(F.struct(
        whole_object(F.col("raw_json"), "map<string,string>").alias("_texts"), typed.alias("_typed")))))
    decoded = decoded.filter(F.col("_texts").isNotNull())

    def value(name: str, sql_type: str) -> Column:
        alike = F.filter(F.map_keys("_texts"), lambda k: (_lower_ascii(k) == name) & F.col("_texts")[k].isNotNull())
        key = F.when(F.col("_texts")[name].isNotNull(), F.lit(name)).when(F.size(alike) == 1, alike[0])
        if sql_type == "string":
            return F.col("_texts")[key]
        number = F.col("_typed")[key]
        return F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get(number, "$", sql_type))

    fields = decoded.select(*POSITION, "kafka_ts", "ingested_at", "rejection_reason", *[
        value(f.name, f.dataType.simpleString()).alias(f.name) for f in PAYLOAD.fields])
    return (fields.withColumn("source", _lower_ascii(F.btrim("source", F.lit(" \t\r\n"))))
            .withColumn("event_ts", parse_event_time(F.col("ts"))))


def recovered_events(quarantined: DataFrame, clean: DataFrame) -> DataFrame:
    """Respelled messages that now pass every rule, as clean events with the reason first given: one row for
    each event that ``clean`` lacks, the copy delivered first."""
    passed = respelled(quarantined).filter(rejection_reason().isNull())
    missing = passed.join(clean.select("event_id"), "event_id", "left_anti")
    return (keep_first(missing, ["event_id"], CLEAN_ORDER)
            .withColumn("event_date", utc_date(F.col("event_ts"))).select(*CLEAN_COLUMNS, "rejection_reason"))
