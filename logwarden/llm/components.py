"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of links (a, b).

    Each step hangs the larger neighbours of every node on its smallest one, then its smaller ones,
    which halves the depth of what is left; it ends when every node hangs on a smallest one. Links
    stay rows throughout, and each step's result is a table, so a lost executor costs one step.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.a", "l.b").filter("a != b").distinct())
        step = materialize(small, "links")
        # Done when no node hangs on two, and none that others hang on hangs itself.
        done = (step.groupBy("a").count().filter("count > 1").isEmpty()
                and step.join(step.select(F.col("a").alias("b")), "b", "left_semi").isEmpty())
        links = step
        if done:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
