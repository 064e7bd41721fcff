"""How filters act on each other: what each order of them removes at each step, and each one's share.

The sets of filters that have run form a lattice; adding one filter is an edge. Which documents an edge
removes depends on the set alone, not on the order in which it was reached, so they are counted once an
edge. Counting paths forward from the empty set and backward from the full one says how many orders use an
edge: its removals, so often, add up to the filter's Shapley value. The steps of an order are the edges on
its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The number of orders is the factorial of that of filters, and all are reported.
MOST_FILTERS = 7


def edges(count: int) -> list[tuple[int, int, int]]:
    """(filters that have run, as bits; the next one; orders that take this step) for all edges."""
    full = (1 << count) - 1
    forward, backward = {0: 1}, {full: 1}
    for state in range(1, full + 1):  # a state's subsets come before it
        forward[state] = sum(forward[state ^ 1 << f] for f in range(count) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        backward[state] = sum(backward[state | 1 << f] for f in range(count) if not state >> f & 1)
    return [(state, f, forward[state] * backward[state | 1 << f])
            for state in range(full) for f in range(count) if not state >> f & 1]


def orders(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, filters that ran before it, filter) for all orders of the filters."""
    return [("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
            for order in permutations(range(len(names))) for step in range(len(names))]


def audit(docs: DataFrame, part: str, fails: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """part, filter_order and step, with the documents kept, removed, redundant and unique_fails, one column
    for each of ``lost`` and shapley.

    ``fails`` says by filter whether it rejects a document, ``lost`` which documents to count among those
    removed. A null counts as false, a null part is a part of its own. Every part gets all orders and steps,
    zeros included; an empty table gives no rows. Documents shrink to counts by part and set of failed
    filters before they are shuffled, so a large part is no hot key.
    """
    if not 0 < len(fails) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")
    spark, names = docs.sparkSession, list(fails)
    failed = sum((F.when(reject, 1 << f).otherwise(0) for f, reject in enumerate(fails.values())), F.lit(0))
    counts = (docs.select(F.col(part).alias("part"), failed.alias("failed"),
                          *[F.coalesce(c, F.lit(False)).alias(n) for n, c in lost.items()])
              .groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.count_if(n).alias(n) for n in lost]))

    steps = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"),
                               F.lit(uses).cast("long").alias("uses")) for state, f, uses in edges(len(names))])
    bit = F.col("bit")
    here = F.col("failed").bitwiseAND(bit) != 0
    before = F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    removed = (counts.select("*", F.inline(steps))  # at most 448 edges for each of 128 counts of a part
               .groupBy("part", "state", "filter", "uses")
               .agg(total(~before & ~here).alias("kept"), total(~before & here).alias("removed"),
                    total(before & here).alias("redundant"),
                    total(F.col("failed") == bit).alias("unique_fails"),
                    *[total(~before & here, n).alias(n) for n in lost]))
    shapley = F.sum(F.col("uses") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    listed = spark.createDataFrame(orders(names), "filter_order string, step int, state int, filter int")
    return (removed.withColumn("shapley", shapley).join(F.broadcast(listed), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"))
