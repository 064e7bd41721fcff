"""Documents without an id of their own. All texts are made up for the tests."""

import hashlib
from collections import Counter

from logwarden.llm import licenses, near_copies, queries, repeated_text

PASSAGE = " ".join(f"shared{i}" for i in range(40))
OTHER = " ".join(f"other{i}" for i in range(50))
ROWS = [(1, PASSAGE + " one"), (2, OTHER), (2, PASSAGE + " two"), (2, OTHER), (None, "alone " + PASSAGE),
        (None, "left to itself"), (None, "left to itself"), (None, None), (3, None), (3, None)]


def documents(spark, rows=ROWS):
    queries.prepare(spark)
    return spark.createDataFrame(rows, "doc_id long, text string")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_row_loses_its_repeated_text(spark):
    found = Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256)
                    for r in repeated_text.removed(documents(spark)).collect())
    assert found == Counter([
        (1, 41, 40, sha("one")), (2, 50, 50, sha("")), (2, 41, 40, sha("two")), (2, 50, 50, sha("")),
        (None, 41, 40, sha("alone")), (None, 3, 0, sha("left to itself")), (None, 3, 0, sha("left to itself")),
        (None, 0, 0, sha("")), (3, 0, 0, sha("")), (3, 0, 0, sha(""))])


def test_every_row_has_a_component_and_a_verdict(spark):
    found = Counter(tuple(r) for r in near_copies.components(documents(spark)).collect())
    assert found == Counter([
        (1, 37, 1, True), (2, 46, 2, True), (2, 37, 1, False), (2, 46, 2, True), (None, 37, 1, False),
        (None, 1, None, True), (None, 1, None, False), (None, 0, None, True), (3, 0, 3, True), (3, 0, 3, True)])


def test_every_row_is_scanned_for_licenses(spark):
    known = spark.createDataFrame([("own", "Take it and be glad")], "license_id string, text string")
    docs = documents(spark, [(None, "take it, and be glad!"), (None, "take it, and be glad!"), (None, "no"),
                             (1, "take it and be glad"), (1, "no"), (1, None)])
    assert Counter((r.doc_id, r.license_id) for r in licenses.scan(docs, known).collect()) == Counter(
        [(None, "own"), (None, "own"), (None, None), (1, "own"), (1, None), (1, None)])
