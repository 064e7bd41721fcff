"""Token ids of whole texts, with every distinct word encoded once.

The public tokenizers used here never merge across the end of a word, so a text's ids are the
joined ids of its pieces, each a word with the white space before it. Natural text repeats its
words, so most pieces come from a bounded memory of earlier ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

from logwarden.llm.words import Words

#: The vocabulary files below lie in this folder unless an argument names another.
TOKENIZER_DIR = "TOKENIZER_DIR"
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct pieces remembered by one Python worker; beyond it the memory starts anew.
REMEMBERED = 400_000
#: The split pattern that belongs to the byte-level vocabulary.
BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Gives the ids of all texts joined, and how many belong to each.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def byte_bpe(path: str) -> Encode:
    """Encoder for a byte-level vocabulary in a tokenizers JSON file; gives that library's ids."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes each byte as a printable character: itself, or the next one from U+0100.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=BYTE_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    sizes = np.zeros(max(encoding.n_vocab, 1), np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    for token, rank in special.items():
        sizes[rank] = len(token.encode())

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call for all texts that start with white space and end in a word: they never merge."""
        apart = np.array([not t[:1].isspace() or t[-1:].isspace() for t in texts])
        joined = [t for t, alone in zip(texts, apart, strict=True) if not alone]
        ids = encoding.encode("".join(joined), allowed_special="all")
        ends = np.cumsum(np.fromiter((len(t.encode()) for t in joined), np.int64, len(joined)))
        ids = np.array(ids, np.int32)
        cuts = np.searchsorted(np.cumsum(sizes[ids]), ends) + 1
        counts = np.zeros(len(texts), np.int64)
        counts[~apart] = np.diff(cuts, prepend=0)
        if apart.any():
            own = {k: encoding.encode(texts[k], allowed_special="all") for k in np.flatnonzero(apart)}
            at = np.cumsum(counts)
            ids = np.insert(ids, np.repeat(at[list(own)], [len(x) for x in own.values()]),
                            [i for x in own.values() for i in x])
            counts[list(own)] = [len(x) for x in own.values()]
        return ids, counts

    return encode


def piece_bpe(path: str) -> Encode:
    """Encoder for a sentencepiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(texts, num_threads=1)
        return (np.array([i for ids in found for i in ids], np.int32),
                np.array([len(ids) for ids in found], np.int64))

    return encode


class TokenMemory:
    """Ids of pieces of text by their hash."""

    def __init__(self, encode: Encode):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)
        self.open_ended: set[int] = set()

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found, lengths = self.encode(pieces)
        first, used = len(self.rows), self.used + int(lengths.sum())
        while used > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        while first + len(pieces) > len(self.starts):
            self.starts = np.resize(self.starts, 2 * len(self.starts))
            self.lengths = np.resize(self.lengths, 2 * len(self.lengths))
        self.ids[self.used : used] = found
        self.starts[first : first + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(pieces)] = lengths
        self.used = used
        self.rows.update(zip(hashes, range(first, first + len(pieces)), strict=True))
        self.open_ended.update(first + k for k, p in enumerate(pieces)
                               if p[-1:].isspace() and p[-1] not in " \t\n\v\f\r")

    def encoded(self, words: Words, white_space: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all documents, where each document's ids start and the last end).

        Without white space, each word is encoded as if it stood alone.
        """
        starts, ends = words.starts, words.ends
        if white_space:
            cut = np.zeros(len(words.data) + 1, bool)
            cut[words.bounds] = cut[words.ends] = True
            cuts = np.flatnonzero(cut)
            starts, ends = cuts[:-1], cuts[1:]
        distinct, at, piece = np.unique(words.span_hashes(starts, ends), return_index=True,
                                        return_inverse=True)
        if len(self.rows) > REMEMBERED:
            self._clear()
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.rows]
        if new:
            raw = words.data.tobytes()
            self._learn([keys[k] for k in new],
                        [raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
        rows = np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))
        begin = self.starts[rows][piece]
        count = self.lengths[rows][piece].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, words.bounds)]
        if white_space and self.open_ended and (odd := np.isin(rows, list(self.open_ended))[piece]).any():
            return self._whole(words, ids, bounds, starts[odd])
        return ids, bounds

    def _whole(self, words: Words, ids: np.ndarray, bounds: np.ndarray, at: np.ndarray):
        """Encode the documents with a piece at these bytes as whole texts instead."""
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for k in np.unique(np.searchsorted(words.bounds, at, "right") - 1):
            text = bytes(words.data[words.bounds[k] : words.bounds[k + 1]]).decode()
            parts[k] = self.encode([text])[0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_memories: dict[tuple[str, str], TokenMemory] = {}


def remembered(kind: str, path: str, make: Callable[[str], TokenMemory]) -> TokenMemory:
    """One memory for each vocabulary in a Python worker, kept from task to task."""
    if (kind, path) not in _memories:
        _memories[kind, path] = make(path)
    return _memories[kind, path]


def forget() -> None:
    """Give back what this Python worker remembers; stages that come later may need the memory."""
    _memories.clear()
