"""Allow and block rules for URLs: the longest rule that fits a URL's host and path decides.

The rules form one trie, over the labels of a host from the right and then the segments of a path,
which every task gets whole. Rules too many for that are joined instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Fits the host and all its subdomains, where the URL's path starts with the rule's."""

    verdict: str  # allow or block
    host: str
    path: str = "/"


#: More rules than this are not sent to every task.
TRIE_RULES = 200_000
ALLOW, BLOCK = "allow", "block"
RESULT = "host string, path string, rule string, verdict string"

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Both empty for a null, and for text without ://."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class _Node:
    __slots__ = ("labels", "paths")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.paths: _Paths | None = None


class _Paths:
    """Segments that end in a slash lead on; what follows the last slash of a rule lies in tails."""

    __slots__ = ("segments", "tails")

    def __init__(self) -> None:
        self.segments: dict[str, _Paths] = {}
        self.tails: list[tuple[str, Rule]] = []


class RuleTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        # Of two rules for the same host and path, the one that blocks holds.
        for rule in sorted(rules, key=lambda r: r.verdict == BLOCK):
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")):
                node = node.labels.setdefault(label, _Node())
            node.paths = at = node.paths or _Paths()
            *segments, tail = rule.path.split("/")
            for segment in segments:
                at = at.segments.setdefault(segment, _Paths())
            at.tails = [t for t in at.tails if t[0] != tail] + [(tail, rule)]
            at.tails.sort(key=lambda t: -len(t[0]))

    def match(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the most host labels, and of these the longest path."""
        node, found = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = self._match_path(node.paths, segments) or found
        return found

    @staticmethod
    def _match_path(at: _Paths | None, segments: list[str]) -> Rule | None:
        found, k = None, 0
        while at is not None:
            rest = segments[k]
            found = next((rule for tail, rule in at.tails if rest.startswith(tail)), found)
            at = at.segments.get(rest) if k + 1 < len(segments) else None
            k += 1
        return found


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url",
          into: str = "judged") -> DataFrame:
    """Adds a struct of host, path, rule (host and path of the one that decides) and verdict.

    ``rules`` has the columns verdict, host and path. A URL that no rule fits gets the default, as do
    null and broken ones.
    """
    known = rules.select("verdict", "host", "path").dropna().distinct()
    few = known.limit(TRIE_RULES + 1).collect()
    if len(few) > TRIE_RULES:
        return _judge_by_join(pages, known, default, url, into)
    sent = pages.sparkSession.sparkContext.broadcast(RuleTrie(Rule(*row) for row in few))

    def judged(urls: pa.Array) -> pa.Array:
        parts = [host_and_path(u) for u in urls.to_pylist()]
        found = [sent.value.match(*p) for p in parts]
        return pa.StructArray.from_arrays(
            [pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
             pa.array([r and r.host + r.path for r in found], pa.string()),
             pa.array([r.verdict if r else default for r in found], pa.string())],
            names=["host", "path", "rule", "verdict"])

    return pages.withColumn(into, F.arrow_udf(judged, RESULT)(pages[url]))


def _judge_by_join(pages: DataFrame, rules: DataFrame, default: str, url: str, into: str) -> DataFrame:
    """The same by a join of each distinct URL's host endings and path beginnings with the rules."""
    address = F.regexp_extract(F.col("url"), "(?s)://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.col("url"), "(?s)://([^/?#]*)([^?#]*)", 2)
    host = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = pages.select(pages[url].alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    ending: Column = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.struct(
        k.alias("labels"), F.array_join(F.slice(labels, -k, k), ".").alias("host")))
    beginning = F.transform(F.sequence(F.lit(0), F.length("path")), lambda k: F.substring(F.col("path"), F.lit(1), k))
    rules = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    best = Window.partitionBy("url").orderBy(F.desc("ending.labels"), F.desc(F.length("rule_path")), F.desc("verdict"))
    found = (urls.select("url", F.explode(ending).alias("ending"), "path")
             .select("url", "ending", F.explode(beginning).alias("rule_path"))
             .withColumn("rule_host", F.col("ending.host"))
             .join(rules, ["rule_host", "rule_path"])
             .withColumn("place", F.row_number().over(best)).filter("place = 1")
             .select("url", F.concat("rule_host", "rule_path").alias("rule"), "verdict"))
    judged = (urls.join(found, "url", "left")
              .select(F.col("url").alias("judged_url"), F.struct(
                  F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                  "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")).alias(into)))
    return pages.join(judged, pages[url].eqNullSafe(judged["judged_url"])).drop("judged_url")
