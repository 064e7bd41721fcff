"""Pack documents into training sequences of equal attention cost with hardly any padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from logwarden.llm.tokens import BYTE_BPE, TokenMemory, byte_bpe, forget, remembered, tokenizer_path
from logwarden.llm.words import slices, words_of

#: Bytes of text whose documents are packed together, some hundred sequences.
GROUP_BYTES = 2 << 20
#: Cost of one token, and of one pair of tokens of a document that attend to each other, for a
#: model whose attention costs as much as its other layers at 4,096 tokens.
TOKEN_COST, PAIR_COST = 1.0, 1.0 / 4096
#: The id that ends a document.
END_ID = 0

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, sequence_cost double")


def balanced(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of documents in sequences: rows (document, start, length, sequence, offset), and costs.

    Whole sequences are cut from long documents first. What is left of each document goes, longest
    first, to the sequence of the lowest cost that has room for it, and is cut only where none has.
    There are as many sequences as the tokens need, so less than one sequence's room stays empty.
    """
    pieces = []
    full = lengths // capacity
    document = np.repeat(np.arange(len(lengths)), full)
    part = np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)
    count = len(document)
    pieces.append(np.stack([document, part * capacity, np.full(count, capacity),
                            np.arange(count), np.zeros(count, np.int64)], 1))
    rest = lengths - full * capacity
    open_count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(open_count, capacity), np.zeros(open_count)
    for k in np.argsort(-rest, kind="stable"):
        start, left = int(full[k] * capacity), int(rest[k])
        while left:
            fits = room >= min(left, room.max())
            at = int(np.where(fits, cost, np.inf).argmin())
            size = min(left, int(room[at]))
            pieces.append([[k, start, size, count + at, capacity - room[at]]])
            room[at] -= size
            cost[at] += TOKEN_COST * size + PAIR_COST * size * size
            start, left = start + size, left - size
    whole = TOKEN_COST * capacity + PAIR_COST * capacity * capacity
    return np.concatenate(pieces), np.concatenate([np.full(count, whole), cost])


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    A document is its ids and one ``END_ID``; a null or empty text is that id alone. Rows that
    repeat a document are packed once each. Other columns are left out. Documents are packed with
    others of their input partition, so nothing is shuffled and a task holds one group at a time.
    """
    path = tokenizer or tokenizer_path(BYTE_BPE)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered("byte", path, lambda p: TokenMemory(byte_bpe(p)))
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in slices(batch.column(1), GROUP_BYTES):
                ids, ends = memory.encoded(words_of(data, bounds))
                ids = np.insert(ids, ends[1:], END_ID).astype("<u4")
                ends = ends + np.arange(len(ends))
                lengths = np.diff(ends)
                pieces, costs = balanced(lengths, capacity)
                document, start, length, at, offset = pieces.T
                begin = ends[document] + start
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length, strict=True)]
                yield pa.record_batch({
                    "doc_id": keys[first:end][document], "start": start, "length": length,
                    "ids_crc32": np.array(crc, np.int64), "doc_tokens": lengths[document],
                    "sequence_id": sequence + at, "offset": offset, "sequence_cost": costs[at]})
                sequence += len(costs)
        forget()

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(packed, PIECE_SCHEMA)
