"""Byte-level BPE by ranked merges: encoding texts to ids, and decoding ids to bytes by joining pieces."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tokens import RARE_SPACE, SPACED_WORD, id_bytes

# Splits a text into words, numbers, punctuation and white space; merges never cross these.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64
# Up to this many bytes it is faster to look through all pairs of a word than to keep them in a heap.
LONGEST_SCANNED = 100
NO_PAIR = 1 << 32
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file, one base64 piece and its rank in each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the pair of lowest rank, of equal ones the first, is merged until none is left."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONGEST_SCANNED:
        return _merged_long(word, ranks)
    rank = ranks.get
    pieces = [word[k : k + 1] for k in range(len(word))]
    pairs = [rank(word[k : k + 2], NO_PAIR) for k in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != NO_PAIR:
        k = pairs.index(lowest)
        merged = pieces[k] = pieces[k] + pieces[k + 1]
        del pieces[k + 1], pairs[k]
        if k:
            pairs[k - 1] = rank(pieces[k - 1] + merged, NO_PAIR)
        if k < len(pairs):
            pairs[k] = rank(merged + pieces[k + 1], NO_PAIR)
    return [ranks[piece] for piece in pieces]


def _merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with the pairs in a heap, so that the time grows little faster than the word."""
    rank, size = ranks.get, len(word)
    # The piece that starts at k ends at after[k] and follows the one at before[k]; 0 marks a piece merged away.
    after, before = list(range(1, size + 1)), list(range(-1, size))
    found = (rank(word[k : k + 2]) for k in range(size - 1))
    pairs = [r << 32 | k for k, r in enumerate(found) if r is not None]
    heapify(pairs)
    while pairs:
        lowest = heappop(pairs)
        k = lowest & 0xFFFFFFFF
        middle = after[k]
        # A pair is out of date when one of its pieces has changed since.
        if not middle or middle == size or rank(word[k : after[middle]]) != lowest >> 32:
            continue
        end = after[k] = after[middle]
        after[middle] = 0
        before[end] = k
        if end < size and (r := rank(word[k : after[end]])) is not None:
            heappush(pairs, r << 32 | k)
        if k and (r := rank(word[before[k] : end])) is not None:
            heappush(pairs, r << 32 | before[k])
    return [ranks[word[k:end]] for k, end in enumerate(after) if end]


class PairEncoder:
    """Encodes texts by their ranks and remembers the ids of a bounded number of words.

    When there are too many, the half met last is forgotten, since common words are met first.
    """

    def __init__(self, ranks: dict[bytes, int], max_words: int = REMEMBERED_WORDS) -> None:
        self.ranks, self.max_words = ranks, max_words
        self.known: dict[bytes, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _ids(self, text: str) -> bytes:
        return b"".join([id_bytes(merged_ids(word.encode(), self.ranks)) for word in self.split(text)])

    def _learn(self, word: bytes) -> bytes:
        """The ids of a word not met before, with the white space in front of it."""
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            # Looked up on its own, so that a word is merged once however it is followed.
            start, end = word[:-1], word[-1:]
            return (self.known.get(start) or self._learn(start)) + (self.known.get(end) or self._learn(end))
        if word.removeprefix(b" ").isalpha():
            ids = id_bytes(merged_ids(word, self.ranks))
        else:
            ids = self._ids(word.decode())
        if len(word) <= LONGEST_REMEMBERED:
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null texts have none.

        A text is cut before white space that follows a word, where the split pattern always cuts; one with
        unusual white space stays whole.
        """
        text = text or ""
        if RARE_SPACE.search(text):
            return self._ids(text)
        known, words = self.known, SPACED_WORD.findall(text.encode())
        ids = list(map(known.get, words))
        if None in ids:
            ids = [found or known.get(word) or self._learn(word) for word, found in zip(words, ids, strict=True)]
        if len(known) > self.max_words:
            for word in list(islice(reversed(known), self.max_words // 2)):
                del known[word]
        return b"".join(ids)


_held: dict[str, PairEncoder] = {}


def _encoder(ranks: dict[bytes, int], name: str) -> PairEncoder:
    """The process's encoder; workers that Spark reuses keep the one they used last."""
    if name not in _held:
        _held.clear()
        _held[name] = PairEncoder(ranks)
    return _held[name]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids), one row for each row of ``docs``; null texts are empty and have no ids.

    Texts are encoded where they are read, without a shuffle, and a task holds the ids of a few hundred at a
    time, whatever words they have.
    """
    name = uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks, name).encode
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [encode(text.as_py()) for text in batch["text"]]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))}
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ids stand for: their pieces, joined as hexadecimal digits."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    # Spark evaluates this constant expression when it plans the query; the array around it keeps it a single value.
    literal = F.array(F.from_json(F.lit(json.dumps(pieces)), "array<string>"))
    joined = F.transform(literal, lambda held: F.array_join(F.transform(ids, lambda k: F.get(held, k)), ""))
    return F.unhex(F.element_at(joined, 1))
