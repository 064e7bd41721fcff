"""Mix the sources of a corpus to target weights, repeating small ones and thinning large ones.

Every document gets the whole copies that its source needs. The rest of a source's target is drawn
in Pareto order: documents rank by their random odds divided by their odds of inclusion, and the
first ones are taken until their words fill the rest. Each source is cut at one place in that order,
found from sums over bins of the order, so no source is ever sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import materialize

#: Weights of the sources in the order of their names, null last, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own words.
MOST_COPIES = 3
#: Bins of the order within a source; only the documents of the bin with the cut are sorted.
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """source, source_size, mean_weight and target of each source of (source, size, pull).

    The targets share the words of all sources by weight. What a source can't give goes to the
    others by weight: with the sources ordered by how soon they reach their limit, each place in
    that order gives the share a unit of weight would get if all before it were at their limit, and
    the largest of these is the share at which everything is given. One small row per source is
    handled in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.sum(F.col("size") * F.col("pull")).alias("pulled"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    limit = most_copies * F.col("source_size").cast("double")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    given = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (totals.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("share", (F.sum("source_size").over(every) - given)
                        / (F.sum("weight").over(every) - weighed))
            .withColumn("target", F.least("limit", F.max("share").over(every) * F.col("weight")))
            .withColumn("mean_pull", F.greatest("pulled", F.lit(1)) / F.greatest("source_size", F.lit(1)))
            .select("source", "source_size", "target", "mean_pull"))


def _place(key: Column, size: Column, part: Column, mean_pull: Column, seed: int) -> Column:
    """Random odds by inclusion odds, scaled alike for all documents of a source."""
    random = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(seed)), 12) + 0.5) / float(1 << 52)
    mean = F.least(part, F.lit(0.999))
    own = F.least(mean * _pull(size) / mean_pull, F.lit(0.999))
    return random / (1 - random) * (1 - own) / own * mean / (1 - mean)


def _pull(size: Column) -> Column:
    """How much likelier a document is drawn: the binary digits of its size, which sum exactly."""
    return F.length(F.bin(size)).cast("long")


def _cuts(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """of (source), cut: the first (place, key) not taken, last_key: one document taken behind it."""
    ranked = (sizes.join(targets, sizes["source"].eqNullSafe(targets["of"]))
              .filter("size > 0 and rest > 0")
              .withColumn("place", _place(F.col("key"), F.col("size"), F.col("part"), F.col("mean_pull"), seed))
              .select("of", "key", "size", "rest", "place",
                      F.floor(F.col("place") / (1 + F.col("place")) * BINS).alias("bin")))
    # The bin in which the words taken pass the rest of the target, then the place in that bin.
    bins = (ranked.groupBy("of", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("words").over(Window.partitionBy("of").orderBy("bin")) - F.col("words"))
            .filter("before <= rest and before + words > rest")
            .select(F.col("of").alias("cut_of"), F.col("bin").alias("cut_bin"), "before"))
    at_cut = F.col("of").eqNullSafe(F.col("cut_of"))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("place", "key"))
    cuts = (ranked.join(bins, at_cut & (F.col("bin") == F.col("cut_bin")))
            .withColumn("fits", F.col("before") + running <= F.col("rest"))
            .groupBy("cut_of")
            .agg(F.min(F.when(~F.col("fits"), F.struct("place", "key"))).alias("cut"),
                 (F.first("rest") - F.first("before")
                  - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("left")))
    # Of the documents behind the cut, the one whose size comes closest to the words still missing.
    miss = F.abs(F.col("size") - F.col("left"))
    last = (ranked.join(cuts, at_cut)
            .filter((F.struct("place", "key") >= F.col("cut")) & (miss < F.col("left")))
            .groupBy("of").agg(F.min_by("key", F.struct(miss, "key")).alias("last_key")))
    return (cuts.join(last, at_cut, "left")
            .select(F.col("cut_of").alias("of"), "cut", "last_key"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0,
        key: str = "doc_id", source: str = "source", text: str = "text", into: str = "mix") -> DataFrame:
    """The rows with a column ``into``: size (words), source_size and target (the source's), copies.

    Longer documents are likelier to get the extra copy, in proportion to the digits of their size.
    copies is 0 for a document that is left out. Null and empty texts have no words and cost nothing,
    so they get their source's whole copies only. A null source is a source of its own. The same
    rows give the same copies on every run; rows that repeat a key share its chance.
    """
    size = F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(docs[key].alias("key"), docs[source].alias("source"), size.alias("size")),
                        "source-sizes")
    some = F.greatest("source_size", F.lit(1))
    whole = F.floor(F.col("target") / some + 1e-9)
    rest = F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0))
    targets = materialize(
        source_targets(sizes.withColumn("pull", _pull(F.col("size"))), weights, most_copies)
        .select(F.col("source").alias("of"), "source_size", "target", "mean_pull", whole.alias("whole"),
                rest.alias("rest"), F.greatest(rest / some, F.lit(1e-9)).alias("part")), "source-targets")
    cuts = _cuts(sizes, targets, seed)
    planned = f"{into}_plan"
    plan = materialize(
        targets.join(cuts, targets["of"].eqNullSafe(cuts["of"]), "left")
        .select(F.struct(targets["*"], cuts["cut"], cuts["last_key"]).alias(planned)), "source-plan")

    def of(name: str) -> Column:
        return F.col(planned)[name]

    sized = docs.withColumn(into, size)
    drawn = F.struct(_place(docs[key], F.col(into), of("part"), of("mean_pull"), seed).alias("place"),
                     docs[key].alias("key")) < of("cut")
    # Without a cut, all documents fit into the rest, or there is no rest.
    last = F.coalesce(docs[key] == of("last_key"), F.lit(False))
    extra = (F.col(into) > 0) & (of("rest") > 0) & (F.coalesce(drawn, F.lit(True)) | last)
    return (sized.join(plan, docs[source].eqNullSafe(of("of")))
            .withColumn(into, F.struct(F.col(into).alias("size"), of("source_size").alias("source_size"),
                                        of("target").alias("target"),
                                        (of("whole") + extra.cast("long")).alias("copies")))
            .drop(planned))


def repeated(mixed: DataFrame, column: str = "mix") -> DataFrame:
    """Each row as often as the copies in ``column`` say, without that column."""
    copies = F.array_repeat(F.lit(0), F.col(column)["copies"].cast("int"))
    return mixed.withColumn(column, F.explode(copies)).drop(column)
