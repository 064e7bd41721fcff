"""Raw landing: every message kept as text with its position, broker time and landing time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.text import decode_utf8
from logwarden.operators.matching import told_apart
from logwarden.schemas import POSITION


def land_messages(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Envelope rows as raw-event rows: key and value decoded as UTF-8 (bad bytes become U+FFFD),
    position and broker time copied, and the landing time. Nothing is parsed or filtered.

    ``ingested_at`` defaults to the time the query runs, which Spark fixes once per query or
    micro-batch, so all rows written together share it.
    """
    return messages.select(
        decode_utf8(F.col("key")).alias("kafka_key"),
        decode_utf8(F.col("value")).alias("raw_json"),
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("timestamp").alias("kafka_ts"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def landed_positions(batch: DataFrame, landed: DataFrame) -> DataFrame:
    """The positions in ``landed`` that rows of ``batch`` could have.

    Only the offset ranges that the batch covers are read: one range per topic partition, which the
    Parquet scan skips by.
    """
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("low"),
                                                     F.max("offset").alias("high")).collect()
    covered = F.lit(False)
    for r in ranges:  # as many as the topic has partitions
        covered |= ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                    & F.col("offset").between(r["low"], r["high"]))
    return landed.filter(covered).select(*POSITION)


def not_yet_landed(batch: DataFrame, positions: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per position of ``batch`` that is not in ``positions``, in whatever order they arrive.
    Copies of a position are identical. ``repeated`` has the hashes of positions that stand in both or
    more than once; all other rows stay where they are."""
    new, unclear = told_apart(batch, POSITION, repeated)
    return new.unionByName(unclear.dropDuplicates(POSITION).join(positions, POSITION, "left_anti"))
