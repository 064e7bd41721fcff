"""Remove passages that stand elsewhere too, word for word, in the same or another document.

Every window of words belongs to the smallest hash of a short run of words in it, its anchor, so equal
windows share an anchor wherever they stand. Neighbouring windows of one anchor form a passage. Only
passages whose anchor occurs more than once can repeat; they go to the shard of their anchor, which
builds a full-text index of its distinct passages and searches each of them in it. The work grows
with the text, not with the number of shards times the text. Where an anchor has very many passages, such
as one in a notice on every page, their windows are counted one by one instead, spread by the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.fm_index import FMIndex
from logwarden.llm.row_keys import with_ids, with_row_keys
from logwarden.llm.subset import rows_of
from logwarden.llm.words import U64, Words, joined, mixed, slices, window_hashes, words_of
from logwarden.session import materialize

WINDOW = 35
#: Words of the runs that anchors are chosen from.
ANCHOR = 8
#: Words indexed at once, few enough for a processor's cache; an anchor's passages stay together.
SHARD_WORDS = 200_000
#: An anchor whose distinct passages have more words is not indexed; its windows are counted.
GROUP_WORDS = 100_000


def passages(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first word, number of words, whether the anchor occurs twice in it) of each passage.

    All windows of a passage have its anchor, and no window lies in two passages.
    """
    size = min(ANCHOR, window)
    width = window - size + 1  # places of a run in a window
    at, _ = window_hashes(words, hashes, window)
    if not len(at):
        return np.zeros(0, U64), at, at, np.zeros(0, bool)
    runs = np.zeros(len(hashes) + 2 * width, U64)
    starts, found = window_hashes(words, hashes, size)
    runs[starts] = found
    # Smallest run in each window: smallest over spans twice as long in each step.
    span, least = 1, runs
    while 2 * span <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    anchor = np.minimum(least[at], least[at + width - span])
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    heads = np.flatnonzero(new)
    windows = np.diff(np.append(heads, len(at)))
    anchor, at = anchor[heads], at[heads]
    places = np.arange(2 * width)
    same = (runs[at[:, None] + places] == anchor[:, None]) & (places < (windows + width - 1)[:, None])
    return anchor, at, windows + window - 1, (same.sum(1) > 1) | (windows > width)


def covered(texts: list[list[bytes]], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each distinct passage, the first words of its windows that occur more than once."""
    lengths = np.array([len(t) for t in texts])
    known: dict[bytes, int] = {}
    # Symbol 0 stands between passages, so no match runs from one into the next.
    ends = np.cumsum(lengths + 1)
    text = np.zeros(ends[-1], np.int64)
    filled = np.ones(len(text), bool)
    filled[ends - 1] = False
    text[filled] = [known.setdefault(w, len(known) + 1) for t in texts for w in t]
    starts = ends - lengths - 1
    repeats = np.zeros(len(text), bool)
    for k in np.flatnonzero(copies > 1):
        repeats[starts[k] : starts[k] + lengths[k] - window + 1] = True
    index = FMIndex(text, window)

    def repeated(last: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Which runs of up to a window's size, by their last word, occur twice or more."""
        low, high = index.everywhere(len(last))
        alive = np.arange(len(last))
        for step in range(int(size.max(initial=0))):
            going = alive[size[alive] > step]
            low[going], high[going] = index.extend(text[last[going] - step], low[going], high[going])
            alive = alive[(size[alive] <= step) | (high[alive] - low[alive] > 1)]
        out = np.zeros(len(last), bool)
        out[alive] = True
        return out

    # A passage that occurs twice as a whole has no window to search; most repeats are such.
    single = np.flatnonzero(copies == 1)
    whole = repeated(starts[single] + lengths[single] - 1, lengths[single])
    for k in single[whole]:
        repeats[starts[k] : starts[k] + lengths[k] - window + 1] = True
    single = single[~whole]
    count = lengths[single] - window + 1
    first = np.repeat(starts[single] - np.cumsum(count) + count, count) + np.arange(count.sum())
    repeats[first] = repeated(first + window - 1, np.full(len(first), window))
    return [np.flatnonzero(repeats[a : a + n]) for a, n in zip(starts, lengths, strict=True)]


def _intervals(firsts: np.ndarray, window: int) -> np.ndarray:
    """Joined runs of covered words: start, end, start, end, ..."""
    if not len(firsts):
        return np.zeros(0, np.int32)
    new = np.flatnonzero(np.diff(firsts) > window)
    return np.stack([firsts[np.append(0, new + 1)], firsts[np.append(new, len(firsts) - 1)] + window], 1).reshape(-1)


def _documents(docs: DataFrame, window: int) -> DataFrame:
    """key, n_words, sha (of all words), and the anchors of its passages."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                words = words_of(data, bounds)
                anchor, at, _, twice = passages(words, words.hashes(), window)
                times = np.where(twice, 2, 1)  # text of few words can repeat within one passage
                anchor, at = np.repeat(anchor, times), np.repeat(at, times)
                ends = np.searchsorted(at, words.first).astype(np.int32)
                texts = joined(words, np.ones(len(words.starts), bool))
                yield pa.record_batch({
                    "key": batch.column(0)[first:end], "n_words": pa.array(words.counts, pa.int64()),
                    "sha": [hashlib.sha256(t).hexdigest() for t in texts],
                    "anchors": pa.ListArray.from_arrays(ends, anchor.view(np.int64))})

    return docs.mapInArrow(described, "key long, n_words long, sha string, anchors array<long>")


def _passage_texts(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """key, start, anchor, id and text of the passages of each document's repeated anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                words = words_of(data, bounds)
                hashes = words.hashes()
                anchor, at, size, _ = passages(words, hashes, window)
                document = words.document[at]
                wanted = batch.column(2)[first:end]
                owner = np.repeat(np.arange(end - first), np.diff(wanted.offsets.to_numpy()))
                pairs = mixed(wanted.flatten().to_numpy().view(U64) ^ mixed(owner.astype(U64)))
                use = np.isin(mixed(anchor ^ mixed(document.astype(U64))), pairs)
                anchor, at, size, document = anchor[use], at[use], size[use], document[use]
                raw, starts, ends = data.tobytes(), words.starts, words.ends
                texts = [b" ".join(raw[starts[a] : ends[a + n - 1]].split()) for a, n in zip(at.tolist(), size.tolist(), strict=True)]
                ids = [int.from_bytes(hashlib.blake2b(t, digest_size=8).digest(), "big", signed=True) for t in texts]
                yield pa.record_batch({
                    "key": batch.column(0)[first:end].take(pa.array(document)),
                    "start": pa.array(at - words.first[document], pa.int64()), "anchor": anchor.view(np.int64),
                    "id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.binary())})

    return docs.join(anchors, "key").mapInArrow(cut, "key long, start long, anchor long, id long, text binary")


def _searched(distinct: DataFrame, window: int) -> DataFrame:
    """anchor, id and the word intervals of each distinct passage that repeat."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            kept.append(batch)
            held += batch.column(2).nbytes // 6
            if held >= SHARD_WORDS:
                table = pa.Table.from_batches(kept)
                anchor = table["anchor"].to_numpy()
                if cut := int(np.searchsorted(anchor, anchor[-1])):  # the last anchor may go on
                    yield from of(table.slice(0, cut)).to_batches()
                    kept, held = table.slice(cut).to_batches(), 0
        if kept:
            yield from of(pa.Table.from_batches(kept)).to_batches()

    def of(table: pa.Table) -> pa.Table:
        found = covered([t.split() for t in table["text"].to_pylist()], table["copies"].to_numpy(), window)
        out = pa.table({"anchor": table["anchor"], "id": table["id"],
                        "covered": pa.array([_intervals(f, window) for f in found], pa.list_(pa.int64()))})
        return out.filter(pa.array([len(f) > 0 for f in found], pa.bool_())).combine_chunks()

    return (distinct.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(searched, "anchor long, id long, covered array<long>"))


def _counted(distinct: DataFrame, window: int) -> DataFrame:
    """What _searched gives, from the counts of all windows; no task holds the passages of an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(3)):
                words = words_of(data, bounds)
                hashes = words.hashes()
                at, one = window_hashes(words, hashes, window)
                _, two = window_hashes(words, mixed(hashes, 13), window)
                passage = words.document[at]
                own = [batch.column(k)[first:end].take(pa.array(passage)) for k in range(3)]
                yield pa.record_batch({
                    "anchor": own[0], "id": own[1], "copies": own[2], "at": pa.array(at - words.first[passage], pa.int64()),
                    "one": one.view(np.int64), "two": two.view(np.int64)})

    windows = materialize(distinct.select("anchor", "id", "copies", F.col("text").cast("string"))
                          .mapInArrow(cut, "anchor long, id long, copies long, at long, one long, two long"), "windows")
    often = windows.groupBy("one", "two").agg(F.sum("copies").alias("times")).filter("times > 1").select("one", "two")
    return (windows.join(often, ["one", "two"], "left_semi").groupBy("anchor", "id")
            .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + window))).alias("covered")))


def removed(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, n_removed and kept_sha256 of each document.

    A word is removed if a window of words over it also starts anywhere else. kept_sha256 is that of
    the other words with one space between them. A null text has no words. Each row is one document, also
    if its key is null or other rows have the same.
    """
    docs, made = with_row_keys(docs, key, text)
    documents = materialize(_documents(docs, window), "document-words")
    spread = documents.select("key", F.explode("anchors").alias("anchor"))
    often = spread.groupBy("anchor").count().filter("count > 1").select("anchor")
    wanted = materialize(spread.join(often, "anchor", "left_semi").groupBy("key")
                         .agg(F.collect_set("anchor").alias("wanted")), "repeated-anchors")
    found = materialize(_passage_texts(rows_of(docs, wanted.select("key"), "key"), wanted, window), "passages")
    distinct = materialize(found.groupBy("anchor", "id").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
                           .select("anchor", "id", "text", "copies"), "distinct-passages")
    words = F.size(F.split(F.col("text").cast("string"), " "))
    large = materialize(distinct.groupBy("anchor").agg(F.sum(words).alias("words"))
                        .filter(F.col("words") > GROUP_WORDS).select("anchor"), "large-anchors")
    repeats = (_searched(distinct.join(large, "anchor", "left_anti"), window)
               .union(_counted(distinct.join(large, "anchor", "left_semi"), window)))
    spans = materialize(found.select("key", "start", "anchor", "id").join(repeats, ["anchor", "id"])
                        .select("key", F.transform("covered", lambda x: x + F.col("start")).alias("span"))
                        .groupBy("key").agg(F.flatten(F.collect_list("span")).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                words = words_of(data, bounds)
                spans = batch.column(2)[first:end]
                ends = spans.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(spans.offsets.to_numpy()))
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, ends[::2], 1)
                np.add.at(change, ends[1::2], -1)
                keep = np.cumsum(change)[:-1] == 0
                gone = np.concatenate([[0], np.cumsum(~keep)])[words.first]
                yield pa.record_batch({
                    "key": batch.column(0)[first:end], "n_removed": pa.array(np.diff(gone), pa.int64()),
                    "kept_sha": [hashlib.sha256(t).hexdigest() for t in joined(words, keep)]})

    shorter = (rows_of(docs, spans.select("key"), "key").join(spans, "key")
               .mapInArrow(cut, "key long, n_removed long, kept_sha string"))
    return (with_ids(documents.select("key", "n_words", "sha").join(shorter, "key", "left"), made)
            .select(F.col("id").alias(key), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept_sha", "sha").alias("kept_sha256")))
