"""Jobs over a folder of corpus tables: each reads <root>/<table>.parquet and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (compression_quality, fertility, filter_audit, licenses, main_text, mixing, near_copies,
                           packing, repeated_text, surrogates, url_rules, vector_index)
from logwarden.llm.subset import unused

#: The rules that judge_urls applies.
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: The environment variable with the secret that surrogates depend on; unset, they can be guessed.
SURROGATE_KEY = "SURROGATE_KEY"


#: Rows and bytes sent to a Python worker at once; texts can be long.
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20


#: Python workers live on from task to task. With these settings they return the memory of large arrays at once.
WORKER_MEMORY = {"MALLOC_MMAP_THRESHOLD_": "262144", "MALLOC_TRIM_THRESHOLD_": "262144", "MALLOC_ARENA_MAX": "2",
                 "ARROW_DEFAULT_MEMORY_POOL": "system"}


def prepare(spark: SparkSession) -> None:
    """Let Python workers find this package, whatever started them, take small batches and give memory back."""
    spark.sparkContext.environment.update(WORKER_MEMORY)
    here = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [here, *paths]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def learnable(key: str = "doc_id"):
    """Labels that a model may learn from; the others are held out for its evaluation."""
    return F.crc32(F.col(key).cast("string")) % 5 != 0


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    return licenses.scan(read(spark, root, "documents"), licenses.known_licenses(spark))


def tokenizer_fertility(spark: SparkSession, root: str) -> DataFrame:
    return fertility.judge(fertility.measure(read(spark, root, "documents")))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    return packing.pack(read(spark, root, "documents"))


def compression_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    model = compression_quality.fit(docs, read(spark, root, "labels"), learnable())
    return (compression_quality.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (~learnable()).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= compression_quality.LEAST_SCORE).cast("int")))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    mixed = mixing.mix(read(spark, root, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    rules = spark.createDataFrame(list(URL_RULES), "verdict string, host string, path string")
    return url_rules.judge(read(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vector_index.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    return repeated_text.removed(read(spark, root, "documents"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    return near_copies.components(read(spark, root, "documents"))


def replace_personal_data(spark: SparkSession, root: str) -> DataFrame:
    docs = surrogates.pseudonymise(read(spark, root, "documents"), os.environ.get(SURROGATE_KEY, "surrogates"))
    return docs.select("doc_id", "replaced.text", "replaced.n_entities")


def copies_of_earlier(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with ``copied``: whether a row with a smaller key has the same text. A null text is empty; a
    row without a key is no copy. Only one row of each text is looked up, by its key, however many there are."""
    first, same = unused(docs, "first_key"), unused(docs, "same_text")
    hashed = docs.withColumn(same, F.sha2(F.coalesce(text, F.lit("")), 256))
    firsts = hashed.groupBy(same).agg(F.min(key).alias(first))
    found = hashed.join(firsts.withColumnRenamed(same, f"{same}_"),
                        (F.col(key) == F.col(first)) & (F.col(same) == F.col(f"{same}_")), "left")
    return found.select(*docs.columns, (F.col(first).isNull() & F.col(key).isNotNull()).alias("copied"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """Five common filters by language: A too short, B repetitive, C many capitals, D symbols, E copies."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")
    measured = read(spark, root, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text", words.alias("words")).select(
        "doc_id", "part", "text", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), F.length(text).alias("n_chars"),
        text.rlike("[#$%&*|]").alias("symbols"))
    docs = copies_of_earlier(measured)
    labels = read(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = {"A": F.col("n") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n"),
             "C": 100 * F.col("capitals") > 10 * F.col("n_chars"), "D": F.col("symbols"), "E": F.col("copied")}
    return filter_audit.audit(docs.drop("text").join(labels, "doc_id", "left"), "part", fails,
                              {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    found = main_text.extract(read(spark, root, "pages").select("page_id", "url", "html"), main_text.fit(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
