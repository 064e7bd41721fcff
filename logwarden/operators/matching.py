"""Tell the few rows that have a match from all others, so that only those are shuffled whole.

Keys are compared by a hash first. Rows whose hash stands alone match nothing; the rest, among them a few
whose hashes only happen to be equal, go to an exact comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH = "_key_hash"


def repeated_hashes(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Hashes of the keys that stand more than once in these tables together."""
    hashes = reduce(DataFrame.union, [t.select(F.xxhash64(*keys).alias(HASH)) for t in tables])
    return hashes.groupBy(HASH).count().filter("count > 1").select(HASH)


def told_apart(rows: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys match nothing, and those to compare exactly. ``hashes`` should be stored or cached,
    so that Spark knows its size and sends a small one to all tasks."""
    rows = rows.withColumn(HASH, F.xxhash64(*keys))
    return rows.join(hashes, HASH, "left_anti").drop(HASH), rows.join(hashes, HASH, "left_semi").drop(HASH)
