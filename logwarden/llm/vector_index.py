"""Nearest neighbours by an inverted multi-index.

The two halves of the vectors are quantised apart, so K centroids each make K * K cells. A query
visits cells in the order of their summed half distances, kept in a heap, until they hold enough
vectors, and those are ranked by their exact distance. Equal vectors are indexed as one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import materialize

#: Vectors that the centroids are fitted on at most, drawn by a hash; every vector is indexed.
FIT_VECTORS = 20_000
CENTROIDS = 24
#: A query visits cells until they hold this share of all vectors, and this many at least. Vectors
#: in clear clusters need a few percent; this is for vectors that are mostly noise.
VISIT_SHARE, VISIT_LEAST = 0.5, 2000
#: Vectors ranked in one group: neighbouring cells together, or a part of a larger cell.
BLOCK = 2048


@dataclass(frozen=True)
class Centroids:
    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their centroids."""
        cut = self.first.shape[1]
        return _squared(vectors[:, :cut], self.first), _squared(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.second) + second.argmin(1)


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def _k_means(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    centroids = x[np.random.default_rng(1).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        nearest = _squared(x, centroids).argmin(1)
        for j in range(len(centroids)):
            if (own := nearest == j).any():
                centroids[j] = x[own].mean(0)
    return centroids


def fit(vectors: np.ndarray, k: int = CENTROIDS) -> Centroids:
    cut = vectors.shape[1] // 2
    return Centroids(_k_means(vectors[:, :cut], k), _k_means(vectors[:, cut:], k))


def visited(first: np.ndarray, second: np.ndarray, sizes: Mapping[int, int], enough: int) -> list[int]:
    """Filled cells by rising sum of the two distances, until they hold enough vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i] * len(b) + b[j])
        if size := sizes.get(cell):
            found.append(cell)
            held += size
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):  # each pair is reached once: along its row, from the row's start
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return found


def blocks(sizes: Mapping[int, int], cells: int) -> tuple[list[int], list[int]]:
    """(block of each cell, parts of each block), so that each part holds about BLOCK vectors."""
    of, held = [], [0]
    for cell in range(cells):
        if held[-1] and held[-1] + sizes.get(cell, 0) > BLOCK:
            held.append(0)
        of.append(len(held) - 1)
        held[-1] += sizes.get(cell, 0)
    return of, [max(1, -(-n // BLOCK)) for n in held]


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            centroids: int = CENTROIDS, visit_share: float = VISIT_SHARE, visit_least: int = VISIT_LEAST) -> DataFrame:
    """query_id, rank, key and score of the k nearest others found for each query row.

    The score is the Euclidean distance in double precision; ties go to the smaller key. Null and
    zero vectors, those with a null or non-finite component and those of another length than the
    most common one take no part. Rows that repeat a key and vector count once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[key].alias("id"), vectors[vector].cast("array<double>").alias("v"),
                          is_query.alias("asks")).filter("id is not null and v is not null")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head()
    empty = spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    if lengths is None:
        return empty
    rows = rows.filter(_usable(F.col("v"), lengths["n"])).distinct()

    # Equal vectors: the smallest keys are all that a result can show of them. The limit on the rank
    # is applied before the shuffle too, so a vector with very many copies stays small.
    rank = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    groups = materialize(rows.withColumn("n", rank).filter(F.col("n") <= k + 1).groupBy("v")
                         .agg(F.min("id").alias("group"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    sample = groups.orderBy(F.xxhash64("group")).limit(FIT_VECTORS).select("v").toArrow()
    if sample.num_rows == 0:
        return empty
    index = spark.sparkContext.broadcast(fit(_matrix(sample["v"]), centroids))

    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(index.value.cells(_matrix(column)), pa.int32())

    placed = materialize(groups.withColumn("cell", F.arrow_udf(cell_of, "int")(F.col("v"))), "cells")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # at most K * K
    enough = max(visit_least, int(visit_share * sum(sizes.values())))
    asked = rows.filter("asks").select("id", "v").join(groups.select("v", "group"), "v").select("id", "group")
    asking = placed.join(asked.select("group").distinct(), "group").select("group", "v")

    block_of, parts_of = blocks(sizes, centroids * centroids)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_, places, cells = [], [], []
            for row, distances in enumerate(zip(*index.value.distances(_matrix(batch.column(1))), strict=True)):
                own: dict[int, list[int]] = {}
                for cell in visited(*distances, sizes, enough):
                    own.setdefault(block_of[cell], []).append(cell)
                for block, some in own.items():
                    for part in range(parts_of[block]):
                        rows_.append(row)
                        places.append((block, part))
                        cells.append(some)
            block, part = np.array(places, np.int32).reshape(-1, 2).T
            yield pa.record_batch({"block": block, "part": part, "asker": batch.column(0).take(pa.array(rows_)),
                                   "v": batch.column(1).take(pa.array(rows_)), "cells": pa.array(cells, pa.list_(pa.int32()))})

    def ranked(held: pa.Table, askers: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if held.num_rows and askers.num_rows:
            all_, groups_, cells = _matrix(held["v"]), held["group"].to_numpy(), held["cell"].to_numpy()
            for asker, v, own in zip(askers["asker"].to_pylist(), _matrix(askers["v"]), askers["cells"].to_pylist(), strict=True):
                at = np.flatnonzero(np.isin(cells, own))
                score = np.sqrt(((all_[at] - v) ** 2).sum(1))
                best = np.lexsort((groups_[at], score))[: k + 1]
                out.append((np.full(len(best), asker), groups_[at[best]], score[best]))
        return pa.table(dict(zip(("asker", "group", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    def at(values: list[int], place: Column) -> Column:
        return F.array(*map(F.lit, values))[place]

    block = at(block_of, F.col("cell"))
    part = F.pmod(F.xxhash64("group"), at(parts_of, block)).cast("int")
    asked_cells = "block int, part int, asker long, v array<double>, cells array<int>"
    found = (placed.select(block.alias("block"), part.alias("part"), "cell", "group", "v").groupBy("block", "part")
             .cogroup(asking.mapInArrow(visits, asked_cells).groupBy("block", "part"))
             .applyInArrow(ranked, "asker long, group long, score double"))
    best = F.row_number().over(Window.partitionBy("asker").orderBy("score", "group"))
    groups_found = found.withColumn("place", best).filter(F.col("place") <= k + 1)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return (groups_found.join(groups.select("group", "ids"), "group")
            .join(asked.withColumnRenamed("group", "asker"), "asker")
            .select(F.col("id").alias("query_id"), F.explode("ids").alias(key), "score")
            .filter(F.col("query_id") != F.col(key))
            .withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", key, "score"))
