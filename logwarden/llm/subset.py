"""Rows of a large table whose keys are in another one, with most others dropped at the scan; and
names for columns that join a table for a while."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, one megabyte. With very many keys it lets everything pass, and the join
#: behind it decides alone.
FILTER_BITS = 1 << 23


def unused(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` begins with it."""
    while any(c.lower().startswith(name) for c in table.columns):
        name += "_"
    return name


def rows_of(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``keys``, which has that column only."""
    return table.filter(_maybe_in(keys, key)).join(keys, key, "left_semi")


def rows_without(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is not in ``keys``, null keys included."""
    maybe = F.coalesce(_maybe_in(keys, key), F.lit(False))
    return table.filter(~maybe).union(table.filter(maybe).join(keys, key, "left_anti").select(table.columns))


def _maybe_in(keys: DataFrame, key: str) -> Column:
    """False only for keys that are not in ``keys``."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    maps = (keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    size = 8 * len(maps[0]["bits"]) if maps else 1
    seen = np.zeros(FILTER_BITS + size + 1, bool)
    for row in maps:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        seen[(row["bucket"] - 1) * size + 1 : row["bucket"] * size + 1] |= bits.astype(bool)
    sent = keys.sparkSession.sparkContext.broadcast(np.packbits(seen))

    def known(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((sent.value[at >> 3] >> (7 - (at & 7))) & 1 == 1)

    return F.arrow_udf(known, "boolean")(place)
