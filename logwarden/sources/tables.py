"""Source tables kept as ``<root>/<name>.parquet``, as exported from the topic and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one exported table."""
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str, missing_ok: bool = False) -> DataFrame:
    """The exported message topic (``log_messages``), envelope columns only. With
    ``missing_ok`` an export that does not exist yet reads as no messages."""
    if missing_ok:
        from logwarden.schemas import ENVELOPE
        from logwarden.sources.lake import read_or_empty

        return read_or_empty(spark, table_path(root, "log_messages"), ENVELOPE)
    return read_table(spark, root, "log_messages").select(
        "key", "value", "topic", "partition", "offset", "timestamp")
