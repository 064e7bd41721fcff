"""Find known licences by the digest of their normalised text.

Case, punctuation, white space, copyright lines, list numbers and the spellings that licences are commonly written
in make no difference. Whole texts are compared, and each line of a text too, so that one-line
notices in longer documents are found.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.license_texts import NOTICES, TEXTS, long_texts

#: British and other spellings, and what they are taken for.
SPELLINGS = (("licence", "license"), ("organis", "organiz"), ("authoris", "authoriz"), ("recognis", "recogniz"),
             ("favour", "favor"), ("acknowledgement", "acknowledgment"), ("judgement", "judgment"),
             ("fulfilment", "fulfillment"), ("wilful", "willful"), ("https", "http"))
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright (?:\(c\)|©|[\[<(]?(?:\d{4}|y{4}|year))|©|\(c\) *\d)[^\n]*$"

_RIGHTS_LINE = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
_LIST_NUMBER = r"(?m)^[^\p{L}\p{N}\n]*\d{1,2}[.)](?=\s)"


def canonical(text: Column) -> Column:
    """Letters and digits in lower case, without copyright lines and list numbers; line breaks stay."""
    text = F.lower(text)
    for left_out in (_COPYRIGHT_LINE, _RIGHTS_LINE, _LIST_NUMBER):
        text = F.regexp_replace(text, left_out, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    for written, meant in SPELLINGS:
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def _digest(text: Column) -> Column:
    return F.sha2(F.replace(text, F.lit("\n"), F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id and text of common licences and of the notices that name a licence."""
    rows = [*TEXTS, *long_texts(), *NOTICES]
    return spark.createDataFrame(pa.table({"license_id": [i for i, _ in rows], "text": [t for _, t in rows]}))


def scan(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, text_digest, license_id and notice_ids of each document.

    license_id is set where the whole text is a known licence, notice_ids lists the licences that a
    line of it names. A null text has a null digest; a text without letters or digits matches
    nothing. Each row is one document, also if its key is null or repeated. ``known`` has license_id and text;
    of licences with the same digest the first by name is reported. Spark sends ``known`` to every
    task if it is small and shuffles both sides if not.
    """
    digests = (known.select("license_id", canonical(F.col("text")).alias("text")).filter("text rlike '[^\\n]'")
               .groupBy(_digest(F.col("text")).alias("known")).agg(F.min("license_id").alias("license_id")))
    lines = F.filter(F.split("text", "\n"), lambda line: line != "")
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), _digest(F.col("text")).alias("digest"))),
                     F.coalesce(F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))),
                                F.array()))
    # Rows with the same key and text have the same result, so they are counted and then repeated.
    found = (docs.select(docs[key].alias("key"), canonical(docs[text]).alias("text"))
             .select("key", F.xxhash64("text").alias("same"), F.inline(units))
             .join(digests, F.col("digest") == F.col("known"), "left")
             .filter("whole or license_id is not null"))
    return (found.groupBy("key", "same")
            .agg(F.count_if("whole").alias("rows"), F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
                 F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
                 F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notice_ids"))
            .select(F.col("key").alias(key), "text_digest", "license_id", "notice_ids",
                    F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")).drop("row"))
