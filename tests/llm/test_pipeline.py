"""The corpus pipeline and every operator, on odd and on empty tables. All texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logwarden.llm import queries

GOOD = "the river keeps its slow course between old stone houses and wide quiet fields".split()
BAD = "click buy free now win cash bonus offer $$$ !!! http subscribe".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, mix string, key long"


def prose(seed: int, words: list[str], n: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(30)) * draw.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good and bad texts, copies, nulls in every column, and columns named as the operators' own."""
    texts = [prose(k, GOOD if k % 3 else BAD) for k in range(90)]
    texts += [texts[1], texts[1] + " end", None, "", " \n", "write to jo.example@mail.example or 192.0.2.7 " + texts[2]]
    rows = [(k, t, "en" if k % 2 else None, ("a", "b", None)[k % 3], len(t or ""), None, "m", k)
            for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 3 > 0), 0) for k in range(90)] + [(95, None, None), (999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_the_columns_and_does_its_part(spark, root):
    docs = queries.read(spark, root, "documents")
    good = corpus_pipeline.keep_good_text(spark, docs, root)
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert good.schema == docs.schema
    assert not kept & set(range(0, 90, 3)) and kept >= {k for k in range(90) if k % 3}
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, root)
    assert single.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").exceptAll(single.select("doc_id")).collect()} == {90, 91, 95}
    private = corpus_pipeline.replace_personal_data(spark, docs, root)
    text = private.filter("doc_id = 95").first().text
    assert private.columns == docs.columns and private.count() == docs.count()
    assert "jo.example" not in text and "192.0.2.7" not in text and "@" in text
    assert corpus_pipeline.mix_sources(spark, docs, root).columns == docs.columns


def test_near_copies_at_80_percent_are_dropped(spark, root):
    words = [f"w{k}" for k in range(200)]
    like = [*words[:90], *(f"v{k}" for k in range(15)), *words[105:]]  # shares 82.3% of the shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(like))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, root).collect()] == [1]


def test_copies_without_an_id_of_their_own_are_dropped(spark, root):
    one, two, three = (prose(k, GOOD) for k in (1, 2, 3))
    rows = [(7, one), (7, one), (7, two), (None, three), (None, three), (None, one), (8, None), (8, None), (9, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, root).collect()
    assert Counter(map(tuple, found)) == Counter([(7, one), (7, two), (None, three), (8, None)])


def test_all_stages_end_in_gapless_sequences(spark, root):
    ends = {}
    for r in corpus_pipeline.run(spark, root).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert ends and max(ends.values()) <= 1024


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "labels"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame([], "page_id long, url string, host string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, score int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("job", [
    queries.license_scan, queries.tokenizer_fertility, queries.pack_sequences, queries.compression_scores,
    queries.mix_sources, queries.judge_urls, queries.nearest_vectors, queries.remove_repeated_text,
    queries.near_copy_components, queries.replace_personal_data, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_documents_without_text(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("text", F.lit(None).cast("string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.near_copy_components(spark, str(tmp_path)).filter("kept and n_shingles = 0").count() == 96
    assert queries.mix_sources(spark, str(tmp_path)).filter("size = 0 and taken = 0").count() == 96
    assert queries.remove_repeated_text(spark, str(tmp_path)).filter("n_words = 0").count() == 96
