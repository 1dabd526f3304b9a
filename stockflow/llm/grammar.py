"""Token-id files compressed by a grammar of frequent pairs, with random access.

Documents are laid out in ascending doc_id order and cut into shards of about a million ids.  In
each shard the frequent pairs of neighbouring symbols are repeatedly replaced by new symbols.  A
shard stores these rules, how many ids each new symbol stands for, and the remaining symbols, so that
any stretch of a document is decoded without the rest.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tokens import tokenizer_for

MAGIC = b"PAIR0003"
HEADER = struct.Struct("<8sQIIIB")
SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<long>, n_tokens array<long>, shard_start long, shard_tokens long, payload binary"
)
DOC_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _overlapping(at: np.ndarray) -> np.ndarray:
    """Of consecutive positions the second, fourth and so on: matches there overlap the one before."""
    run = np.concatenate(([True], np.diff(at) != 1))[: len(at)]
    first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
    return (np.arange(len(at)) - first) % 2 == 1


def compress(ids: np.ndarray, bounds: np.ndarray, min_count: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Replace frequent pairs until none is left: (symbols, their bounds per document, rules, first new symbol).

    ``bounds`` has the position where each document starts, and the end.  No pair spans two
    documents.  New symbols are numbered from one above the largest id; rule k gives the two
    symbols that symbol ``first + k`` replaces.

    Each round replaces every pair that is more frequent than the pairs it overlaps.  This depends
    on the neighbouring symbols alone, so all copies of a passage shrink in the same way.
    """
    first = known = int(ids.max()) + 1 if len(ids) else 0
    symbols, bounds = ids.astype(np.uint64), bounds.astype(np.int64)
    rules = [np.empty((0, 2), np.uint64)]
    # Whether the pair that starts here may be frequent; a pair that is not never becomes so later.
    live = np.ones(len(symbols), bool)
    live[bounds[1:][bounds[1:] > 0] - 1] = False
    while len(at := np.flatnonzero(live)):
        left, right = symbols[at], symbols[at + 1]
        # In a run of one symbol, only every other pair counts.
        same = np.flatnonzero(left == right)
        same = same[_overlapping(at[same])]
        over, counted = at[same], np.ones(len(at), bool)
        counted[same] = False
        at, pairs = at[counted], (left << np.uint64(32) | right)[counted]
        values, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(1, len(values) + 1)
        rank[counts < min_count] = 0
        # One place more at either end, so that every pair has two neighbours.
        ranks = np.zeros(len(symbols) + 2, np.int64)
        ranks[at + 1] = rank[which]
        ranks[over + 1] = ranks[over]
        live = ranks[1:-1] > 0
        here = ranks[at + 1]
        peak = (here > 0) & (here >= ranks[at]) & (here >= ranks[at + 2])
        at, which = at[peak], which[peak]
        used = np.bincount(which, minlength=len(values)) >= min_count
        at, which = at[used[which]], which[used[which]]
        if not len(at):
            break
        symbols[at] = (np.cumsum(used) - 1)[which].astype(np.uint64) + np.uint64(known)
        best = values[used]
        rules.append(np.stack((best >> np.uint64(32), best & np.uint64(0xFFFFFFFF)), axis=1))
        known += len(best)
        # Pairs with a new symbol are new; none starts at the end of a document.
        live[at] = True
        live[at[at > 0] - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        bounds = bounds - np.searchsorted(at + 1, bounds)
        symbols, live = symbols[keep], live[keep]
        live[bounds[1:][bounds[1:] > 0] - 1] = False
    return symbols, bounds, np.concatenate(rules), first


def expansions(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    # A rule only uses symbols of earlier rounds, so this settles within as many steps as rounds.
    while True:
        sides = np.where(rules >= first, lengths[np.maximum(rules.astype(np.int64) - first, 0)], 1)
        new = sides.sum(axis=1)
        if np.array_equal(new, lengths):
            return lengths
        lengths = new


def widths(symbols: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """How many ids each of the symbols stands for; ``lengths`` has it for the new symbols."""
    width = np.ones(len(symbols), np.int64)
    new = symbols >= first
    width[new] = lengths[symbols[new] - first]
    return width


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    width = widths(symbols, lengths, first)
    at, out = np.cumsum(width) - width, np.empty(int(width.sum()), "<u4")
    while len(symbols):
        new = symbols >= first
        out[at[~new]] = symbols[~new]
        left, right = rules[symbols[new] - first].T
        at = np.concatenate((at[new], at[new] + widths(left, lengths, first)))
        symbols = np.concatenate((left, right))
    return out


def _packed(numbers: np.ndarray, bits: int) -> bytes:
    """The low 16 bits of all numbers, then each higher bit of all numbers."""
    high = (np.packbits((numbers >> np.uint64(k) & np.uint64(1)).astype(bool)) for k in range(16, bits))
    return b"".join((numbers.astype("<u2").tobytes(), *(plane.tobytes() for plane in high)))


def _unpacked(payload: bytes, at: int, count: int, bits: int) -> tuple[np.ndarray, int]:
    """The numbers that ``_packed`` wrote at ``at``, and where they end."""
    numbers = np.frombuffer(payload, "<u2", count, at).astype(np.int64)
    at, size = at + 2 * count, (count + 7) // 8
    for k in range(16, bits):
        numbers |= np.unpackbits(np.frombuffer(payload, np.uint8, size, at), count=count).astype(np.int64) << k
        at += size
    return numbers, at


def pack_shard(ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """The bytes of one shard: header, document bounds, expansion lengths, rules, symbols."""
    symbols, bounds, rules, first = compress(ids, bounds)
    bits = (first + len(rules)).bit_length()
    head = HEADER.pack(MAGIC, len(symbols), first, len(rules), len(bounds), bits)
    lengths = expansions(rules, first).astype("<u4").tobytes()
    return b"".join((head, bounds.astype("<u8").tobytes(), lengths, _packed(rules.ravel(), bits), _packed(symbols, bits)))


class Shard:
    """Reads documents, or stretches of them, from the bytes of a shard."""

    def __init__(self, payload: bytes) -> None:
        magic, n_symbols, self.first, n_rules, n_bounds, bits = HEADER.unpack_from(payload)
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        self.bounds = np.frombuffer(payload, "<u8", n_bounds, HEADER.size).astype(np.int64)
        at = HEADER.size + 8 * n_bounds
        self.lengths = np.frombuffer(payload, "<u4", n_rules, at).astype(np.int64)
        rules, at = _unpacked(payload, at + 4 * n_rules, 2 * n_rules, bits)
        self.rules = rules.reshape(-1, 2)
        self.symbols, _ = _unpacked(payload, at, n_symbols, bits)

    def all_ids(self) -> np.ndarray:
        return expand(self.symbols, self.rules, self.lengths, self.first)

    def ids(self, k: int, start: int = 0, length: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``start + length`` of document ``k``; only the symbols that cover them are expanded."""
        symbols = self.symbols[self.bounds[k] : self.bounds[k + 1]]
        width = widths(symbols, self.lengths, self.first)
        ends = np.cumsum(width)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if length is None else min(total, start + length)
        if start >= stop:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(ends, [start, stop - 1], side="right")
        skipped = int(ends[low] - width[low])
        return expand(symbols[low : high + 1], self.rules, self.lengths, self.first)[start - skipped : stop - skipped]


def _shards(tokenizer_path: str, end_id: int, shard_tokens: int):
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("shard", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())),
            ("shard_start", pa.int64()),
            ("shard_tokens", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_for(tokenizer_path).encode
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        shard = start = 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def written() -> pa.RecordBatch:
            nonlocal shard, start, size
            ids = np.frombuffer(b"".join(texts), "<u4")
            counts = np.array([len(x) // 4 for x in texts], np.int64)
            payload = pack_shard(ids, np.concatenate(([0], np.cumsum(counts))))
            row = {
                "part": part, "shard": shard, "doc_ids": list(doc_ids), "n_tokens": counts.tolist(),
                "shard_start": start, "shard_tokens": len(ids), "payload": payload,
            }
            shard, start, size = shard + 1, start + len(ids), 0
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield written()
        if texts:
            yield written()

    return run


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = 1 << 20
) -> None:
    """Encode all documents, each followed by ``end_id``, into the new folder ``path``.

    Documents lie in ascending doc_id order, those without an id first; null texts are empty.
    Rows that share a doc_id are all written, one after the other.
    """
    spark = docs.sparkSession
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shards(tokenizer_path, end_id, shard_tokens), SHARD_SCHEMA)
        .write.parquet(f"{path}/shards")
    )
    # One small row for each task that wrote: where its ids begin in the whole sequence.
    sizes = spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("shard_tokens").alias("size")).collect()
    starts, total = [], 0
    for row in sorted(sizes):
        starts.append((row["part"], total))
        total += row["size"]
    spark.createDataFrame(starts, "part int, part_start long").coalesce(1).write.parquet(f"{path}/parts")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            counts = np.array(batch["n_tokens"][row].as_py(), np.int64)
            ends = np.cumsum(counts)
            raw = Shard(batch["payload"][row].as_py()).all_ids().tobytes()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(batch["doc_ids"][row].as_py(), pa.int64()),
                    "start": pa.array(ends - counts + batch["start"][row].as_py(), pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids": pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends, counts, strict=True)], pa.binary()),
                }
            )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    starts = spark.read.parquet(f"{path}/parts")
    return (
        spark.read.parquet(f"{path}/shards")
        .join(starts, "part")
        .select("doc_ids", "n_tokens", (F.col("part_start") + F.col("shard_start")).alias("start"), "payload")
        .mapInArrow(_documents, DOC_SCHEMA)
    )
