"""Quality rules: how well a public tokenizer fits a text, beside plain counts of its words and lines.

Prose in a language that a vocabulary knows takes few tokens a word and spreads over many of them.
Symbol noise, encoding damage and word lists of one kind take more tokens, fall back to single bytes
or use the same few tokens again and again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.tokens import PIECE_BPE, TokenMemory, piece_bpe, remembered, tokenizer_path
from logwarden.llm.words import Words, slices, window_hashes, words_of


class Band(NamedTuple):
    """A text outside any of these limits is rejected."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    least_entropy_share: float  # of the entropy that as many different tokens would have


#: By language code; the null key holds for every other language.
BANDS: Mapping[str | None, Band] = {
    "en": Band(1.90, 8.0, 0.02, 0.50),
    "de": Band(1.90, 8.0, 0.02, 0.50),
    "es": Band(1.70, 8.0, 0.02, 0.50),
    "fr": Band(1.75, 8.0, 0.02, 0.50),
    None: Band(0.30, 9.0, 0.60, 0.45),
}
#: A text of fewer tokens says too little about its tokenizer fit to be rejected for it.
LEAST_TOKENS = 100
REPEAT_WINDOW = 5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, token_entropy double")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[bounds])


def _repeats(document: np.ndarray, hashes: np.ndarray, later_only: bool) -> np.ndarray:
    """Where a document has a value that it also has elsewhere, or (later_only) further up."""
    order = np.lexsort((hashes, document))
    same = (hashes[order][1:] == hashes[order][:-1]) & (document[order][1:] == document[order][:-1])
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    if not later_only:
        found[order[:-1]] |= same
    return found


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """For each document, the words inside runs of ``size`` words that it holds more than once."""
    at, hashes = window_hashes(words, words.hashes(), size)
    at = at[_repeats(words.document[at], hashes, False)]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return _per_document(np.cumsum(change)[:-1] > 0, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """For each document, the lines with a word that are equal to an earlier one."""
    cut = np.zeros(len(words.data) + 1, bool)
    breaks = words.data == 10
    cut[:-1] = breaks
    cut[1:] |= breaks
    cut[words.bounds] = True
    cuts = np.flatnonzero(cut)
    starts, ends = cuts[:-1], cuts[1:]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    document = np.searchsorted(words.bounds, starts, "right") - 1
    again = _repeats(document, words.span_hashes(starts, ends), True)
    return np.bincount(document[again], minlength=len(words.bounds) - 1)


def entropies(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of entropy of each document's tokens."""
    count = np.diff(bounds)
    document = np.repeat(np.arange(len(count)), count)
    pairs = np.sort(document << 32 | ids)
    heads = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    times = np.diff(np.append(heads, len(pairs)))
    total = np.bincount(pairs[heads] >> 32, times * np.log2(times), len(count))
    return np.where(count > 0, np.log2(np.maximum(count, 1)) - total / np.maximum(count, 1), 0.0)


@cache
def _byte_pieces(path: str) -> np.ndarray:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def measure(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text",
            lang: str = "lang") -> DataFrame:
    """Key, language and the ``MEASURES`` of each row's whole text; a null text has no words."""
    path = model or tokenizer_path(PIECE_BPE)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered("piece", path, lambda p: TokenMemory(piece_bpe(p)))
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(2)):
                words = words_of(data, bounds)
                ids, ends = memory.encoded(words, white_space=False)
                tokens = np.diff(ends)
                inside = np.zeros(len(data) + 1, np.int64)
                np.add.at(inside, words.starts, 1)
                np.add.at(inside, words.ends, -1)
                chars = (np.cumsum(inside)[:-1] > 0) & (data & 0xC0 != 0x80)
                word_chars = _per_document(chars, bounds)
                some = np.maximum(tokens, 1)
                found = {
                    "n_words": words.counts, "word_chars": word_chars,
                    "n_symbols": _per_document(_SYMBOL[data], bounds),
                    "n_dup_lines": repeated_lines(words), "n_repeat_words": repeated_words(words),
                    "n_tokens": tokens, "chars_per_token": word_chars / some,
                    "byte_share": _per_document(_byte_pieces(path)[ids], ends) / some,
                    "token_entropy": entropies(ids, ends)}
                yield pa.record_batch({
                    "key": batch.column(0)[first:end], "lang": batch.column(1)[first:end],
                    **{name: pa.array(np.asarray(v)) for name, v in found.items()}})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key], docs[lang], docs[text])
            .mapInArrow(measured, f"key {kind}, lang string, {MEASURES}")
            .withColumnRenamed("key", key))


def judge(measures: DataFrame, bands: Mapping[str | None, Band] = BANDS, least_words: int = 10,
          most_repeated_percent: int = 20) -> DataFrame:
    """Adds base_failed (too few words, or too many in repeated runs), fertility_failed and kept."""
    band = F.struct(*[F.lit(v).alias(f) for f, v in zip(Band._fields, bands[None], strict=True)])
    known = F.lit(None)
    for code, limits in bands.items():
        if code is not None:
            own = F.struct(*[F.lit(v).alias(f) for f, v in zip(Band._fields, limits, strict=True)])
            known = F.coalesce(known, F.when(F.col("lang") == code, own))
    limit = F.coalesce(known, band)
    failed = (F.col("n_tokens") >= LEAST_TOKENS) & (
        (F.col("chars_per_token") < limit["least_chars_per_token"])
        | (F.col("chars_per_token") > limit["most_chars_per_token"])
        | (F.col("byte_share") > limit["most_byte_share"])
        | (F.col("token_entropy") < limit["least_entropy_share"] * F.log2(F.least("n_tokens", F.lit(4096)))))
    base = ((F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
    return (measures.withColumn("base_failed", base).withColumn("fertility_failed", failed)
            .withColumn("kept", ~(F.col("base_failed") | F.col("fertility_failed"))))
