"""Main text of pages, cheapest edits of conversations and the audit of filters. Pages, turns and documents
are made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import conversation_repair, filter_audit, main_text, queries
from logwarden.llm.page_layouts import page
from logwarden.llm.page_tree import PageTree, features
from logwarden.llm.turn_edits import BLOCK, cheapest

ARTICLE = "<h1>Tea &amp;\n cake</h1><p>One  cup,<br>two cups.<p>A <a href=x>third</a> cup.<ul><li>milk<li>sugar</ul>"
TEXT = "Tea & cake\nOne cup, two cups.\nA third cup.\nmilk\nsugar"


@pytest.fixture(scope="module")
def trees(spark):
    queries.prepare(spark)
    return main_text.fit(spark)


def test_main_text_of_small_pages(spark, trees):
    pages = {
        1: f"<body><nav><ul><li><a href=a>Home</a></ul></nav><article>{ARTICLE}</article><footer>Imprint</footer>",
        2: f"<div class=cookie-notice>We use cookies.</div><main><article>{ARTICLE}<section class=comments><p>First!</p></section></article></main>",
        3: f"<header>Shop</header><script>var a='<p>';</script><article>{ARTICLE}</article><aside><a href=b>More</a></aside>",
        4: None, 5: "", 6: "<p", 7: "<nav><a href=a>Home</a></nav>", 8: "</p></div></html>",
    }
    rows = [(k, html, "own") for k, html in pages.items()] + [(1, pages[1], "own")]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, html string, title string"), trees, into="found")
    found = [(r.page_id, r.found) for r in got.orderBy("page_id").collect()]
    assert found == [(1, TEXT), (1, TEXT), (2, TEXT), (3, TEXT), *[(k, "") for k in range(4, 9)]]
    assert got.columns == ["page_id", "html", "title", "found"] and got.filter("page_id > 9").count() == 0


def test_main_text_of_pages_not_learned_from(trees):
    right = 0
    for number in range(10**6, 10**6 + 200):
        tree = PageTree(page(number))
        wanted = "\n".join(text for (node, text) in tree.texts if main_text.labels(tree)[node])
        right += main_text.main_text(tree, trees.odds(features([tree]))) == wanted
    assert right >= 185


def test_very_long_and_deep_pages(trees):
    for html in (f"<article>{'<p>word word.</p>' * 100_000}</article>", "<div>" * 20_000 + "deep", "<b>" * 50_000 + "bold</i>" * 50_000):
        tree = PageTree(html)
        assert len(trees.odds(features([tree]))) == len(tree.kinds)


def test_choices_fit_together():
    random.seed(5)
    for _ in range(300):
        tree = PageTree("<div>" * 6)
        tree.parents = [-1] + [random.randrange(k) for k in range(1, 7)]
        odds = [random.uniform(-2, 2) for _ in tree.parents]

        def fits(state):
            return all((p, s) in {(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)} for s, p in
                       ((state[k], state[tree.parents[k]]) for k in range(1, 7))) and state[0] < 2

        def worth(main):
            changes = sum(main[k] != main[tree.parents[k]] for k in range(1, 7))
            return sum(o for o, m in zip(odds, main) if m) - main_text.CHANGE * changes

        best = max(worth([s == 1 for s in state]) for state in itertools.product(range(3), repeat=7) if fits(state))
        assert worth(main_text.decode(tree, np.array(odds))) == pytest.approx(best)


def plain_search(turns):
    """(cost, edits) by trying every edit, with up to three insertions in a row."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    known = {}

    def best(at, state, added):
        if (at, state, added) not in known:
            found = [(0, "")] if at == len(turns) and state in ("", "a") else []
            moves = [("I", 2, at, r, added + 1) for r in "ua" if added < 3]
            if at < len(turns):
                turn, short = turns[at], turns[at].isupper()
                found.append((3 + (rest := best(at + 1, state, 0))[0], "D" + rest[1]))
                if turn != "x":
                    moves += [("K", short, at + 1, turn.lower(), 0), *[("R", 2 + short, at + 1, r, 0) for r in "ua"]]
            for edit, cost, to, role, count in moves:
                if (state, role) in steps:
                    rest = best(to, role, count)
                    found.append((cost + rest[0], edit + rest[1]))
            known[at, state, added] = min(found, default=(10**6, ""))
        return known[at, state, added]

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_least():
    random.seed(9)
    for size in [0, 1, 2, 3, 5, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 2] * 25:
        turns = "".join(random.choice("uauauauasxoUAS") for _ in range(size))
        assert cheapest(turns) == plain_search(turns), turns


def test_conversation_repair_of_odd_rows(spark):
    queries.prepare(spark)
    rows = [(1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "Well"), (2, None, None, None),
            (3, 1, "assistant", "Yes."), (3, 1, "assistant", "Yes."), (None, 1, "user", "Who?"), (None, 2, "assistant", "I.")]
    # A long conversation, all of whose turns are legal.
    rows += [(4, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, place int")
    report = conversation_repair.report(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (1, 0, 1, 1, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 1, 0, 1, 5, "IKD"),
                   4: (0, 0, 0, 0, 0, 0, "K" * 3000), None: (0, 0, 0, 0, 0, 0, "KK")}
    fixed = conversation_repair.repaired(turns, report)
    assert [tuple(r)[1:] for r in fixed.filter("conv_id = 3").orderBy("place").collect()] == [(0, "user", ""), (1, "assistant", "Yes.")]
    assert fixed.filter("conv_id = 4").count() == 3000 and fixed.filter("conv_id = 2").count() == 0
    assert conversation_repair.report(turns.limit(0)).count() == 0


def test_audit_equals_running_every_order(spark):
    random.seed(2)
    docs = [(random.choice(["a", "b", None]), *[random.choice([True, False, False, None]) for _ in range(4)]) for _ in range(200)]
    table = spark.createDataFrame(docs * 2, "part string, x boolean, y boolean, z boolean, bad boolean")
    got = filter_audit.audit(table, "part", {f.upper(): F.col(f) for f in "xyz"}, {"bad_lost": F.col("bad")})
    expected, removed_by = [], Counter()
    for part in "a", "b", None:
        mine = [dict(zip("XYZ!", map(bool, d[1:]))) for d in docs * 2 if d[0] == part]
        for order in itertools.permutations("XYZ"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[f]]
                left = [d for d in left if not d[f]]
                removed_by[part, f] += len(gone)
                only = sum(d[f] and sum(map(d.get, "XYZ")) == 1 for d in mine)
                expected.append((part, "".join(order), step, len(left), len(gone), sum(d[f] for d in mine) - len(gone),
                                 only, sum(d["!"] for d in gone), f))
    wanted = {(*row[:-1], removed_by[row[0], row[-1]]) for row in expected}
    assert {tuple(r) for r in got.collect()} == wanted and got.count() == len(expected)
    assert filter_audit.audit(table.limit(0), "part", {"X": F.col("x")}, {}).count() == 0
    assert sum(uses for _, _, uses in filter_audit.edges(5)) == 5 * 120
