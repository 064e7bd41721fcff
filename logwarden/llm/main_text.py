"""The main text of web pages: gradient-boosted trees judge every block, and a decoding over the whole tree
of blocks makes their verdicts fit together.

A block is outside the main text, part of it, or a foreign body in it. Below an outside block the main text
may begin; below a foreign body it may not go on. Among all choices that keep to this the likeliest is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.page_layouts import page
from logwarden.llm.page_tree import PageTree, features
from logwarden.session import materialize

#: Invented pages that the trees are fitted on, and their number and depth.
PAGES, TREES, DEPTH = 2000, 16, 6
#: What it costs, in logarithms of odds, that a block is not what the block around it is.
CHANGE = 1.0
#: Characters of HTML judged at once; a longer page is judged alone.
BATCH_CHARS = 4 << 20


@dataclass
class Trees:
    """Fitted trees as arrays. A leaf is its own child on both sides."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Trees:
        roots, rows = [], []

        def add(node, weight: float) -> int:
            rows.append([0, 0.0, len(rows), len(rows), weight * node.prediction()])
            at = len(rows) - 1
            if node.subtreeDepth():
                split = node.split()
                rows[at][:4] = split.featureIndex(), split.threshold(), add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            roots.append(add(tree._call_java("rootNode"), weight))
        feature, threshold, left, right, value = map(np.array, zip(*rows, strict=True))
        return cls(np.array(roots), feature, threshold, np.stack([left, right]), value)

    def odds(self, table: np.ndarray) -> np.ndarray:
        """Logarithm of the odds that each row is main text."""
        total = np.zeros(len(table))
        rows = np.arange(len(table))
        for root in self.roots:
            at = np.full(len(table), root)
            for _ in range(DEPTH):
                at = self.children[(table[rows, self.feature[at]] > self.threshold[at]).astype(int), at]
            total += self.value[at]
        return 2 * total


def labels(tree: PageTree) -> list[int]:
    """Whether each block of an invented page is main text."""
    found: list[int] = []
    for mark, parent in zip(tree.marked, tree.parents, strict=True):
        found.append(int(mark) if mark is not None else found[parent] if parent >= 0 else 0)
    return found


def fit(spark: SparkSession, pages: int = PAGES) -> Trees:
    """Trees fitted on invented pages; the same ones every time."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [PageTree(page(number)) for number in batch.column(0).to_pylist()]
            if trees:
                yield pa.record_batch({"row": list(features(trees)), "label": np.concatenate([labels(t) for t in trees]).astype(float)})

    rows = materialize(spark.range(0, pages, 1, 4).mapInArrow(blocks, "row array<double>, label double"), "page-blocks")
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=1, maxMemoryInMB=512)
    return Trees.of(learner.fit(rows.select(array_to_vector("row").alias("features"), "label")))


def decode(tree: PageTree, odds: np.ndarray) -> list[bool]:
    """Whether each block is main text, in the likeliest choice that fits together."""
    # What the blocks from each one down add, by what it is, over all of them being outside.
    count = len(odds)
    main, outside = odds.tolist(), [0.0] * count
    for node in range(count - 1, 0, -1):
        parent = tree.parents[node]
        main[parent] += max(main[node], -CHANGE)  # a foreign body adds nothing else
        outside[parent] += max(main[node] - CHANGE, outside[node])
    # 0 outside, 1 main text, 2 foreign body
    state = [int(main[0] > outside[0])]
    for node in range(1, count):
        above = state[tree.parents[node]]
        if above == 0:
            state.append(int(main[node] - CHANGE > outside[node]))
        else:
            state.append(1 if above == 1 and main[node] > -CHANGE else 2)
    return [s == 1 for s in state]


def main_text(tree: PageTree, odds: np.ndarray) -> str:
    chosen = decode(tree, odds)
    return "\n".join(text for node, text in tree.texts if chosen[node])


def extract(pages: DataFrame, trees: Trees, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each page: its blocks of text in page order, a line each.

    Character references are decoded and white space in a block is one space. A null page, or one without
    main text, gives an empty text. ``into`` may not be a column yet.
    """
    sent = pages.sparkSession.sparkContext.broadcast(trees)  # at most TREES * 2 ** (DEPTH + 1) rows

    def texts(column: pa.Array) -> pa.Array:
        found: list[str] = []
        held: list[PageTree] = []
        size = 0

        def judge() -> None:
            odds = sent.value.odds(features(held))
            ends = np.cumsum([len(t.kinds) for t in held])
            found.extend(main_text(t, odds[end - len(t.kinds) : end]) for t, end in zip(held, ends, strict=True))
            held.clear()

        for value in column:
            page_ = value.as_py() or ""
            held.append(PageTree(page_))
            size += len(page_)
            if size > BATCH_CHARS:
                judge()
                size = 0
        if held:
            judge()
        return pa.array(found, pa.string())

    return pages.withColumn(into, F.arrow_udf(texts, "string")(pages[html]))
