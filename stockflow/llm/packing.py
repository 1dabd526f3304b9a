"""Training sequences that hold related documents, packed without padding.

The table is first sorted by the documents' most telling words, so that related documents from all
over it come together.  They are then handled in shards of a bounded size.  Each shard has a BM25
index; the index gives the unused neighbours of a seed document, and these fill the rest of the
seed's window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockflow.llm.frequencies import Frequencies, document_frequencies
from stockflow.llm.text import word_hashes
from stockflow.llm.tokens import tokenizer_for
from stockflow.session import materialize

TERM_BITS = 18
K1, B = 1.2, 0.75
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def word_terms(text: str | None) -> np.ndarray:
    """The words of a text as index terms."""
    return (word_hashes(text) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def rarity(corpus: Frequencies) -> np.ndarray:
    """The inverse document frequency of every term."""
    return np.log1p((corpus.n_docs - corpus.documents + 0.5) / (corpus.documents + 0.5))


def shared_by(n_docs: int, shard_docs: int) -> list[int]:
    """Least document frequencies of the words to sort by, from widespread to rare."""
    least = shard_docs
    while least * 8 < n_docs:
        least *= 8
    levels = []
    while least >= 2:
        levels.append(least)
        least //= 8
    return levels


def subject(terms: np.ndarray, corpus: Frequencies, idf: np.ndarray, levels: list[int]) -> bytes:
    """A sort key: for each level, the most telling term that at least so many documents have.

    Related documents agree in the first terms.  Where more documents agree in these than fit a
    shard, the rarer terms that follow decide which of them stay together.
    """
    found, often = np.unique(terms, return_counts=True)
    weights, documents = idf[found] * often * (K1 + 1) / (often + K1), corpus.documents[found]
    key = b""
    for least in levels:
        common = np.flatnonzero(documents >= least)
        # Zero stands for no such term.
        best = int(found[common[np.argmax(weights[common])]]) + 1 if len(common) else 0
        key += best.to_bytes(3, "big")
    return key


class LexicalIndex:
    """BM25 over the documents of one shard, with frequencies of the whole table."""

    def __init__(self, terms: list[np.ndarray], corpus: Frequencies) -> None:
        self.size = len(terms)
        idf = rarity(corpus)
        mean = max(1.0, corpus.n_features / max(1, corpus.n_docs))
        found = [np.unique(t, return_counts=True) for t in terms]
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t, _ in found]))).astype(np.int64)
        self.terms = np.concatenate([t for t, _ in found])
        owner = np.repeat(np.arange(self.size), np.diff(self.bounds))
        often = np.concatenate([n for _, n in found]).astype(float)
        length = np.array([len(t) for t in terms], float)[owner]
        self.weights = idf[self.terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean))
        order = np.argsort(self.terms, kind="stable")
        self.posted_docs, self.posted_weights = owner[order], self.weights[order]
        self.first = np.searchsorted(self.terms[order], np.arange((1 << TERM_BITS) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Relevance of every document of the shard to the seed's words."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]]
        first, count = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.bincount(self.posted_docs[at], self.posted_weights[at], self.size)


def pack(sizes: list[int], index: LexicalIndex, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every id of every document exactly once.

    Long documents first fill whole windows of their own.  What is left of each document is a seed
    or fills a seed's window, the most relevant first; the last one is cut where the window
    ends.  Ids that cannot fill a last window form sequences whose lengths are powers of two.
    """
    sequences, at = [], np.zeros(len(sizes), np.int64)
    size = np.array(sizes, np.int64)
    for doc in np.flatnonzero(size >= window):
        while size[doc] - at[doc] >= window:
            sequences.append([(int(doc), int(at[doc]), window)])
            at[doc] += window
    free, following = size - at, 0
    for seed in range(len(sizes)):
        if not free[seed]:
            continue
        pieces, space = [], window

        def take(doc: int) -> None:
            nonlocal space
            length = int(min(free[doc], space))
            pieces.append((int(doc), int(at[doc]), length))
            at[doc] += length
            free[doc] -= length
            space -= length

        take(seed)
        if space:
            scores = np.where(free > 0, index.scores(seed), 0)
            while space and scores.max() > 0:
                best = np.argsort(-scores, kind="stable")[:32] if len(scores) <= 32 else np.argpartition(-scores, 32)[:32]
                for doc in best[np.argsort(-scores[best], kind="stable")]:
                    if space and scores[doc] > 0:
                        take(doc)
                scores[best] = 0
        while space and following < len(sizes):
            if free[following]:
                take(following)
            else:
                following += 1
        sequences.append(pieces)
        if space:
            sequences[-1:] = _powers_of_two(pieces, window - space)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """Cut pieces of ``total`` ids into sequences whose lengths are the powers of two that sum to it."""
    out: list[list[tuple[int, int, int]]] = []
    rest = list(reversed(pieces))
    for bit in reversed(range(total.bit_length())):
        space = total & 1 << bit
        if not space:
            continue
        out.append([])
        while space:
            doc, start, length = rest.pop()
            if length > space:
                rest.append((doc, start + space, length - space))
                length = space
            out[-1].append((doc, start, length))
            space -= length
    return out


def _with_subjects(docs: DataFrame, corpus: Frequencies, shard_docs: int) -> DataFrame:
    """(doc_id, text, subject) of every document."""
    levels = shared_by(corpus.n_docs, shard_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = rarity(corpus)
        for batch in batches:
            keys = [subject(word_terms(text.as_py()), corpus, idf, levels) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": batch["text"], "subject": pa.array(keys, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, subject binary")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_docs: int = 2048,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` ids; one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens, sequence_id,
    offset (in the sequence, without gaps) and ids (little-endian unsigned 32-bit).  Every document
    ends with ``end_id``; null and empty texts are that id alone.  Rows with the same doc_id are
    separate documents.  The texts are shuffled once, to bring related ones into the same shard.
    """
    corpus = document_frequencies(docs, word_terms, 1 << TERM_BITS)
    schema = pa.schema(
        [
            *((n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")),
            ("ids", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer_for(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        terms: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence, size
            rows = []
            for pieces in pack([len(x) // 4 for x in ids], LexicalIndex(terms, corpus), window):
                offset = 0
                for doc, start, length in pieces:
                    part = ids[doc][4 * start : 4 * (start + length)]
                    rows.append((doc_ids[doc], start, length, len(ids[doc]) // 4, next_sequence, offset, part))
                    offset += length
                next_sequence += 1
            size = 0
            for held in (doc_ids, ids, terms):
                held.clear()
            columns = zip(*rows, strict=True)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"], batch["text"], strict=True):
                text = value.as_py()
                doc_ids.append(doc_id.as_py())
                ids.append(encode(text) + end)
                terms.append(word_terms(text))
                size += len(ids[-1]) // 4
                if len(ids) >= shard_docs or size >= shard_tokens:
                    yield packed()
        if ids:
            yield packed()

    # Stored, as the range partitioning reads its input twice.  The id splits groups of equal subjects.
    keyed = materialize(_with_subjects(docs, corpus, shard_docs), "packing-subjects")
    sorted_docs = keyed.repartitionByRange("subject", "doc_id").sortWithinPartitions("subject", "doc_id")
    return sorted_docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)
