"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the corpus
tables. All but the last return documents again, with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import compression_quality, mixing, near_copies, packing, surrogates
from logwarden.llm.queries import SURROGATE_KEY, learnable, prepare, read
from logwarden.llm.subset import rows_without, unused
from logwarden.session import materialize

#: Documents are near copies if they share so many hundredths of their word shingles.
LEAST_COPIED = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    prepare(spark)
    model = compression_quality.fit(docs, read(spark, root, "labels"), learnable())
    scored = compression_quality.score(docs, model, into=(column := unused(docs, "quality_score")))
    return scored.filter(F.col(column) >= compression_quality.LEAST_SCORE).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies.

    Of rows with the same id and text one stays. Where ids are missing or repeated, rows are numbered
    in the order of their ids, so each is a document of its own.
    """
    prepare(spark)
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy(key).count().filter("count > 1 or doc_id is null").isEmpty():
        once = docs.filter("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(docs.filter("doc_id is null"))
        key = unused(docs, "row")
        docs = materialize(once.orderBy(F.col("doc_id").asc_nulls_last())
                           .withColumn(key, F.monotonically_increasing_id()), "numbered")
    extra = near_copies.components(docs, key, least=LEAST_COPIED).filter(~F.col("kept")).select(key)
    return rows_without(docs, materialize(extra, "near-copies"), key).select(columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    prepare(spark)
    column = unused(docs, "replaced")
    replaced = surrogates.pseudonymise(docs, os.environ.get(SURROGATE_KEY, "surrogates"), into=column)
    new = {"text": F.col(column)["text"], "n_chars": F.length(F.col(column)["text"]).cast("long")}
    return replaced.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    prepare(spark)
    column = unused(docs, "mix")
    return mixing.repeated(mixing.mix(docs, into=column), column).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    prepare(spark)
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each kept as a table for the next."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
