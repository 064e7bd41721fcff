"""Source mixing, URL rules and vector search on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from logwarden.llm import mixing, url_rules, vector_index


def test_targets_and_copies(spark):
    rng = np.random.default_rng(0)
    rows = [(k, " ".join(["w"] * int(n)), s) for k, (n, s) in enumerate(zip(
        rng.integers(0, 60, 900), rng.choice(["a", "b", "c", None], 900, p=[0.02, 0.5, 0.38, 0.1]), strict=True))]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "only empty")], "doc_id long, text string, source string")
    found = [r.asDict(recursive=True) for r in mixing.mix(docs).select("doc_id", "source", "mix").collect()]
    sizes, taken, target = {}, {}, {}
    for r in found:
        s, m = r["source"], r["mix"]
        sizes[s] = sizes.get(s, 0) + m["size"]
        taken[s] = taken.get(s, 0) + m["size"] * m["copies"]
        target[s] = m["target"]
        assert 0 <= m["copies"] <= 3
    # The same targets, by giving the excess away again and again.
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, open_, expected = float(sum(sizes.values())), set(names), dict.fromkeys(names, 0.0)
    while left > 1e-6:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            expected[s] += share * weight[s]
            if expected[s] >= 3 * sizes[s]:
                left += expected[s] - 3 * sizes[s]
                expected[s] = 3.0 * sizes[s]
                open_.discard(s)
    assert all(abs(target[s] - expected[s]) < 1e-3 for s in names)
    assert all(abs(taken[s] - target[s]) <= 60 for s in names)
    again = [r.asDict(recursive=True) for r in mixing.mix(docs.repartition(5)).select("doc_id", "source", "mix").collect()]
    assert {r["doc_id"]: r for r in found} == {r["doc_id"]: r for r in again}
    assert mixing.repeated(mixing.mix(docs)).count() == sum(r["mix"]["copies"] for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "org", "/ad"), ("allow", "org", "/ads/fine"), ("block", "Same.org", "/"),
         ("allow", "same.org", "/")]
URLS = ["http://A.Example.com/en/1", "https://x.www.example.com/en/?q", "http://example.com/en", "http://example.com",
        "http://a.net/es/", "http://net/esp/", "http://b.org/adverts", "http://b.org/ads/fine", "http://same.org/x",
        "http://anexample.com/en/", "no url", "", None, "://?x", "http://a.net/es/", "http://com/#a"]


def test_longest_rule_decides(spark, monkeypatch):
    def expected(url):
        host, path = url_rules.host_and_path(url)
        fits = [(r[1].count("."), len(r[2]), r[0] == "block", r) for r in RULES
                if f".{host}".endswith(f".{r[1].lower()}") and path.startswith(r[2])]
        return max(fits)[3][0] if fits else "allow"

    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    by_trie = {r.page_id: r.judged for r in url_rules.judge(pages, rules).collect()}
    assert [by_trie[k].verdict for k in range(len(URLS))] == [expected(u) for u in URLS]
    monkeypatch.setattr(url_rules, "TRIE_RULES", 2)
    by_join = {r.page_id: r.judged for r in url_rules.judge(pages, rules).collect()}
    assert {k: (v.host, v.path, v.verdict) for k, v in by_join.items()} == \
        {k: (v.host, v.path, v.verdict) for k, v in by_trie.items()}


def test_neighbours_and_equal_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 4
    vectors = [(k, (centres[k % 12] + rng.normal(size=16)).astype(np.float32).tolist()) for k in range(600)]
    vectors += [(k, vectors[5][1]) for k in range(600, 640)]  # copies of one
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0]), (704, [None] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = vector_index.nearest(table, F.col("vec_id") % 20 == 0, visit_share=0.2, visit_least=100, centroids=8).collect()
    ids, matrix = np.array([k for k, _ in vectors]), np.array([v for _, v in vectors], np.float64)
    hits = 0
    for query in ids[ids % 20 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        score = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        score[query] = np.inf
        best = ids[np.lexsort((ids, score))[:10]]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == score[r.vec_id] for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * len(ids[ids % 20 == 0]) * 10
    assert vector_index.nearest(table.limit(0), F.lit(True)).count() == 0
