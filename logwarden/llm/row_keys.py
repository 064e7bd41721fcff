"""A key for every row of a table, also where its ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import materialize

#: Keys made here start at this number; ids must be smaller.
MADE = 1 << 62


def with_row_keys(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame | None]:
    """key and text of each row, and key and id of those rows whose key is not their id, or None.

    An id that one row has alone is its key. Only the other rows are written as a table, so that their keys
    stay the same if a task runs again.
    """
    docs = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    ids = docs.filter("id is not null")
    repeated = materialize(ids.groupBy("id").count().filter("count > 1").select("id"), "repeated-ids")
    unclear = docs.filter("id is null").union(ids.join(repeated, "id", "left_semi"))
    if docs.filter("id is null").isEmpty() and repeated.isEmpty():
        return docs.withColumnRenamed("id", "key"), None
    made = materialize(unclear.withColumn("key", F.monotonically_increasing_id() + MADE), "rows-with-made-keys")
    clear = ids.join(repeated, "id", "left_anti").withColumnRenamed("id", "key")
    return clear.union(made.select("key", "text")), made.select("key", "id")


def with_ids(result: DataFrame, made: DataFrame | None) -> DataFrame:
    """``result`` with the ``id`` of the row that each ``key`` stands for."""
    if made is None:
        return result.withColumn("id", F.col("key"))
    return (result.join(made.withColumnRenamed("id", "own"), "key", "left")
            .withColumn("id", F.when(F.col("key") < MADE, F.col("key")).otherwise(F.col("own"))).drop("own"))
