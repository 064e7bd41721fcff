"""Near copies by word shingles: fast similarity sketches, banding, then the exact similarity.

A sketch has a fixed number of places. In each round every shingle is thrown into one place, and a
place keeps its smallest shingle of the first round that reaches it; in the last rounds all shingles
go to one place each, so none stays empty. The share of equal places of two sketches estimates the
similarity of their sets as closely as that many independent hash functions would, for the price
of a few.

Documents that share a band are candidates. The likest ones are linked first; then all candidates
that these links leave in different components are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.components import connected
from logwarden.llm.row_keys import with_ids, with_row_keys
from logwarden.llm.subset import rows_of
from logwarden.llm.words import U64, Words, mixed, slices, window_hashes, words_of
from logwarden.session import materialize

SHINGLE = 5
#: Links need this many hundredths of the union in the intersection, if no other number is given.
LEAST_PERCENT = 85
PLACES = 120
#: Two documents at the least similarity may share none of the bands with this chance.
MISSED = 1e-4
#: Each document of a bucket is compared with so many others that follow it there, in an order that
#: puts the likest together and differs from band to band, and with the bucket's first document.
FOLLOWERS = 200
#: The likest partners of a document in one bucket that are confirmed on full sets first, if a document
#: is not linked with them by way of others.
PARTNERS = 3
#: Rows of sorted buckets that are paired at once.
PAIRED_ROWS = 50_000
#: Shingles of the documents that are compared at once, all with all.
BLOCK_SHINGLES = 500_000
_EMPTY = U64(2**64 - 1)


def band_rows(least: int) -> int:
    """Places of a band: as many as keep the chance to miss a pair at the least similarity below ``MISSED``."""
    fit = [r for r in (6, 5, 4, 3, 2, 1) if (1 - (least / 100) ** r) ** (PLACES // r) < MISSED]
    if not fit:
        raise ValueError(f"near copies need a larger least similarity than {least}%")
    return fit[0]


def least_estimate(least: int) -> float:
    """Four standard errors below the least similarity; a pair whose sketches agree less is not tried first."""
    same = 0.25 + 0.75 * least / 100
    return least / 100 - 4 * (same * (1 - same) / PLACES) ** 0.5 / 0.75


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct shingles; fewer words than a shingle's are one, whole."""
    hashes = words.hashes()
    at, found = window_hashes(words, hashes, size)
    document = words.document
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [mixed(np.array([len(own := hashes[words.first[k] : words.first[k + 1]])], U64)
                   + (own * mixed(np.arange(len(own), dtype=U64), 7)).sum(dtype=U64), 8)[0] for k in short]
    document = np.concatenate([document[at], short])
    found = np.concatenate([found, np.array(whole, U64)])
    order = np.lexsort((found, document))
    document, found = document[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
    return document[new], found[new]


def sketches(document: np.ndarray, hashes: np.ndarray, count: int, places: int = PLACES) -> np.ndarray:
    """One row for each of the count documents; those without shingles keep empty places."""
    table = np.full((count, places), _EMPTY)
    flat, open_ = table.reshape(-1), np.bincount(document, minlength=count) > 0
    for turn in range(2 * places):
        own = open_[document]
        if not own.all():
            document, hashes = document[own], hashes[own]
        if not len(document):
            break
        value = mixed(hashes, turn + 1)
        place = (value % U64(places)).astype(np.int64) if turn < places else turn - places
        np.minimum.at(flat, document * places + place, (U64(turn) << U64(56)) | (value >> U64(8)))
        open_ &= (table == _EMPTY).any(1)
    return table


def _described(docs: DataFrame, key: str, text: str, rows: int) -> DataFrame:
    """key, n (shingles), whole (hash of the set), bands of so many rows and signs (two bits of each place)."""
    n_bands = PLACES // rows

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                count = end - first
                document, hashes = shingles(words_of(data, bounds, lower=True))
                table = sketches(document, hashes, count)
                size = np.bincount(document, minlength=count)
                whole = np.zeros(count, U64)
                np.add.at(whole, document, mixed(hashes, 9))
                groups = table.reshape(count, n_bands, rows)
                bands = np.zeros((count, n_bands), U64)
                for k in range(rows):
                    bands = mixed(bands + groups[:, :, k], 10)
                bands = mixed(bands + np.arange(n_bands, dtype=U64), 11)
                bits = np.zeros((count, 256), np.uint8)
                coarse = mixed(table, 12)
                bits[:, : 2 * PLACES : 2], bits[:, 1 : 2 * PLACES : 2] = coarse & U64(1), (coarse >> U64(1)) & U64(1)
                signs = np.packbits(bits, axis=1).view(np.int64)
                yield pa.record_batch({
                    "key": batch.column(0)[first:end], "n": pa.array(size, pa.int64()), "whole": whole.view(np.int64),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).reshape(-1)), n_bands).cast(pa.list_(pa.int64())),
                    **{f"s{k}": np.ascontiguousarray(signs[:, k]) for k in range(4)}})

    signs = ", ".join(f"s{k} long" for k in range(4))
    return (docs.select(docs[key].cast("long"), docs[text])
            .mapInArrow(described, f"key long, n long, whole long, bands array<long>, {signs}"))


def _estimates(signs: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of rows a and b: places differ in neither of their two bits, but for a quarter by chance."""
    apart = signs[a] ^ signs[b]
    apart = (apart | (apart >> U64(1))) & U64(0x5555555555555555)
    same = 1 - np.bitwise_count(apart).sum(1) / PLACES
    return (same - 0.25) / 0.75


def _pairs(band: np.ndarray, key: np.ndarray, n: np.ndarray, signs: np.ndarray, least: int) -> pa.RecordBatch:
    """Likely pairs among rows that are sorted by band."""
    heads = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    sizes = np.diff(np.append(heads, len(band)))
    bucket = np.repeat(np.arange(len(heads)), sizes)
    end = (heads + sizes)[bucket]
    order = np.lexsort((key, bucket))
    hub = order[heads][bucket]  # the row of each bucket's smallest key

    def likely(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fit = (100 * np.minimum(n[a], n[b]) >= least * np.maximum(n[a], n[b])) & (key[a] != key[b])
        a, b = a[fit], b[fit]
        estimate = _estimates(signs, a, b)
        fit = estimate >= least_estimate(least)
        return a[fit], b[fit], estimate[fit]

    # Only the likest partners of each row are held while all are looked at.
    score, partner = np.full((len(band), PARTNERS), -np.inf), np.zeros((len(band), PARTNERS), np.int64)

    def offer(a: np.ndarray, b: np.ndarray, estimate: np.ndarray) -> None:
        for place in range(PARTNERS):
            held, other = score[a, place], partner[a, place]
            better = estimate > held
            score[a, place], partner[a, place] = np.where(better, estimate, held), np.where(better, b, other)
            estimate, b = np.where(better, held, estimate), np.where(better, other, b)

    rows = np.flatnonzero(sizes[bucket] > 1)
    first = likely(hub[rows], rows)
    for step in range(1, FOLLOWERS + 1):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        a, b, estimate = likely(rows, rows + step)
        offer(a, b, estimate)
        offer(b, a, estimate)
    a, place = np.nonzero(score > -np.inf)
    x, y = np.concatenate([first[0], a]), np.concatenate([first[1], partner[a, place]])
    to_hub = np.arange(len(x)) < len(first[0])
    return pa.record_batch({"a": np.minimum(key[x], key[y]), "b": np.maximum(key[x], key[y]), "to_hub": to_hub})


def _candidates(described: DataFrame, rows: int, least: int) -> DataFrame:
    """Pairs a < b of likely near copies; to_hub marks those with a bucket's first document.

    Buckets lie in ranges of the sorted bands, so one that holds very many documents is spread over
    tasks. Where a range ends inside a bucket, pairs across the end are found in the other bands.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(b.num_rows for b in kept) >= PAIRED_ROWS:
                table = pa.Table.from_batches(kept).combine_chunks()
                band = table["band"].to_numpy()
                # The last bucket may go on; of a very large one, the end is compared again.
                cut = max(int(np.searchsorted(band, band[-1])), len(band) - 2 * FOLLOWERS)
                yield of(table)
                kept = table.slice(cut).to_batches()
        if kept:
            yield of(pa.Table.from_batches(kept))

    def of(table: pa.Table) -> pa.RecordBatch:
        signs = np.stack([table[f"s{k}"].to_numpy() for k in range(4)], 1).view(U64)
        return _pairs(table["band"].to_numpy(), table["key"].to_numpy(), table["n"].to_numpy(), signs, least)

    n_bands = PLACES // rows
    parts = F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda k: F.struct(
        F.col("bands")[k].alias("band"), F.col("bands")[(k + 1) % n_bands].alias("next")))
    return (described.select("key", "n", "s0", "s1", "s2", "s3", F.inline(parts))
            .repartitionByRange("band", "next").sortWithinPartitions("band", "next", "key")
            .mapInArrow(paired, "a long, b long, to_hub boolean")
            .groupBy("a", "b").agg(F.max("to_hub").alias("to_hub")))


def _sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key and set: all its shingles, each as 32 bits, which keeps two sets apart well enough to count."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                document, hashes = shingles(words_of(data, bounds, lower=True))
                ends = np.searchsorted(document, np.arange(end - first + 1)).astype(np.int32)
                values = (hashes >> U64(32)).astype(np.uint32).view(np.int32)
                yield pa.record_batch({"key": batch.column(0)[first:end], "set": pa.ListArray.from_arrays(ends, values)})

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(listed, "key long, set array<int>")


def _confirmed(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    a = sets.select(F.col("key").alias("a"), F.col("set").alias("set_a"))
    b = sets.select(F.col("key").alias("b"), F.col("set").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b").join(a, "a").join(b, "b")
            .filter(100 * both >= least * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def _across(described: DataFrame, found: DataFrame) -> DataFrame:
    """key, component, band, part, i and j: the blocks in which documents of different components meet.

    A bucket with more than ``BLOCK_SHINGLES`` is cut into parts, and each two parts meet in one block.
    Those of its largest component meet the others only, so a bucket with one very large component
    and a few other documents takes a few blocks more, not the square of them.
    """
    named = found.select(F.col("node").alias("key"), "component")
    placed = materialize(described.join(named, "key", "left")
                         .select("key", "n", F.coalesce("component", "key").alias("component"), F.explode("bands").alias("band")),
                         "buckets")
    most = F.max(F.struct("own", "component"))
    buckets = (placed.groupBy("band", "component").agg(F.sum("n").alias("own"))
               .groupBy("band").agg(F.count("*").alias("several"), F.sum("own").alias("all"), most.alias("most"))
               .filter("several > 1").drop("several"))
    large = F.col("all") > BLOCK_SHINGLES
    main = large & (F.col("component") == F.col("most.component"))
    others = F.when(large, F.ceil((F.col("all") - F.col("most.own")) / BLOCK_SHINGLES)).otherwise(1)
    mains = F.when(large, F.ceil(F.col("most.own") / BLOCK_SHINGLES)).otherwise(0)
    part = F.when(main, others + F.pmod(F.xxhash64("key"), mains)).otherwise(F.pmod(F.xxhash64("key"), others))
    last = F.when(main, others).otherwise(others + mains) - 1
    return (placed.join(buckets, "band").select("key", "component", "band", part.alias("part"), last.alias("last"))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
            .select("key", "component", "band", "part", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j")))


def _links_across(blocks: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Links a, b that join all components which documents of one block link."""

    def linked(block: pa.Table) -> pa.Table:
        block = block.sort_by([("part", "ascending"), ("key", "ascending")]).combine_chunks()
        key, part = block["key"].to_numpy(), block["part"].to_numpy()
        listed = block["set"].combine_chunks()
        size = np.diff(listed.offsets.to_numpy()).astype(np.int64)
        starts = np.cumsum(size) - size
        shingle = np.unique(listed.flatten().to_numpy(), return_inverse=True)[1]
        component = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        within = block["i"][0] == block["j"][0]
        own, found = np.zeros(len(shingle), np.int32), []
        for a in range(len(key) - 1):
            rest = slice(a + 1, None)
            fit = ((component[rest] != component[a]) & (within | (part[rest] != part[a]))
                   & (100 * np.minimum(size[rest], size[a]) >= least * np.maximum(size[rest], size[a])))
            if not fit.any():
                continue
            mine = shingle[starts[a] : starts[a] + size[a]]
            own[mine] = 1
            both = np.add.reduceat(own[shingle[starts[a + 1] :]], starts[rest] - starts[a + 1])
            own[mine] = 0
            b = a + 1 + np.flatnonzero(fit & (100 * both >= least * (size[rest] + size[a] - both)))
            joined, first = np.unique(component[b], return_index=True)
            found += [(key[a], key[k]) for k in b[first]]
            component[np.isin(component, joined)] = component[a]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return blocks.join(sets, "key").groupBy("band", "i", "j").applyInArrow(linked, "a long, b long")


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_PERCENT) -> DataFrame:
    """key, n_shingles, component_id and kept for each row.

    Linked documents share at least ``least`` hundredths of their distinct shingles of five
    words, in lower case; component_id is the smallest key reachable by links, and kept marks that
    document. A null text or one without words has no shingles and is a component of its own.

    Each row is one document. Rows that share a key share what becomes of it. A row without a key is not kept
    beside one that has a key; of a component without any key one row is kept, and component_id is null.
    """
    rows, made = with_row_keys(docs, key, text)
    found = with_ids(_components(rows, "key", "text", least), made)
    if made is not None:
        # One row for each component: its smallest id, and the row that stands for it if it has none.
        named = found.groupBy("component_id").agg(F.min("id").alias("least_id"))
        found = (found.join(named, "component_id")
                 .withColumn("kept", F.when(F.col("least_id").isNull(), F.col("kept"))
                             .otherwise(F.coalesce(F.col("id") == F.col("least_id"), F.lit(False))))
                 .withColumn("component_id", F.col("least_id")))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", "kept")


def _components(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """What :func:`components` gives where each row has a key of its own."""
    described = materialize(_described(docs, key, text, rows := band_rows(least)), "sketches")
    # Documents with equal sets are one from here on, however many there are.
    sets_ = described.filter("n > 0").groupBy("whole", "n").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    equal = materialize(sets_, "equal-sets")
    one_each = described.join(equal.select(F.col("first").alias("key")), "key", "left_semi")
    pairs = materialize(_candidates(one_each, rows, least), "pairs")
    texts = docs.select(docs[key].cast("long").alias(key), docs[text].alias(text))

    def sets_of(named: DataFrame) -> DataFrame:
        return materialize(_sets(rows_of(texts, named.distinct(), key), key, text), "shingle-sets")

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias(key)))

    links = materialize(_confirmed(pairs.filter("to_hub"), sets, least), "links")
    found = materialize(connected(links), "components")
    a, b = (found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
    apart = (pairs.filter("not to_hub").join(a, "a", "left").join(b, "b", "left")
             .filter(~F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False))))
    found = materialize(connected(links.union(_confirmed(apart, sets, least))), "components")
    # All other candidates in different components.
    blocks = materialize(_across(one_each, found), "blocks")
    across = _links_across(blocks, sets_of(blocks.select(F.col("key").alias(key))), least)
    found = materialize(connected(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across)), "components")

    first = equal.filter("copies > 1").select("whole", "n", "first")
    ids = (described.select("key", "n", "whole").join(first, ["whole", "n"], "left")
           .select("key", "n", F.coalesce("first", "key").alias("node")).join(found, "node", "left")
           .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                   F.coalesce("component", "node").alias("component_id")))
    return ids.withColumn("kept", F.col(key) == F.col("component_id"))
