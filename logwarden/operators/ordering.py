"""Consecutive positions in a sort order, computed without gathering rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index within its partition here


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` globally sorted by ``order`` with ``name`` = 1, 2, ... in that order.

    The sort is Spark's range-partitioned one. Each row's index within its sorted partition comes
    from ``monotonically_increasing_id``; the rows of each partition are counted, and those
    counts (one row per partition, so their size is bounded by the partition count, not the
    data) are summed into offsets and broadcast back.

    The sorted, numbered rows are checkpointed to the session's reliable checkpoint folder
    first. Range bounds come from sampling, so two evaluations of the sort could split rows
    differently; with one checkpoint, the counts and the numbering read the same partitions,
    even after an executor is lost. ``order`` should be a total order so positions are
    reproducible across runs.
    """
    work_dir(df.sparkSession)
    ranked = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranked = (ranked.withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0))
                           .alias("_before"))
    joined = ranked.join(F.broadcast(offsets), "_part")
    # The checkpointed partitions are in range order and the broadcast join keeps the
    # streamed side's partitions, so sorting within each partition orders the whole result
    # without another shuffle.
    return (joined.withColumn(name, (F.col("_before") + F.col("_local") + 1).cast("long"))
            .select(name, *df.columns).sortWithinPartitions(name))
