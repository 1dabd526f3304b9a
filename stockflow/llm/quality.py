"""A quality classifier for texts: a factorisation machine over words, structure and metadata.

A text's features are its hashed words, statistics of its structure (how much of it are capitals,
digits, signs, repeated lines and so on, each in a few steps) and metadata columns.  Besides a weight, every
feature has a short vector, and each two features of a text add the product of their vectors to its score.
The sum over all pairs is half the square of the sum less the sum of squares, so scoring takes time in
proportion to the number of features, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.sampling import class_sample, text_digest
from stockflow.llm.text import mix, word_hashes

FEATURE_BITS = 16
FACTORS = 8
STEPS = 16
ROWS_AT_ONCE = 500

CAPITAL, SMALL, DIGIT, SPACE = (
    np.isin(np.arange(256), list(group))
    for group in (range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), (0x20, *range(0x09, 0x0E)))
)
PROSE_SIGN = np.isin(np.arange(256), list(b".,;:?'\"()-"))
OTHER_SIGN = (np.arange(256) < 0x80) & (np.arange(256) > 0x20) & ~(CAPITAL | SMALL | DIGIT | PROSE_SIGN)


def structure(text: str, words: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1 that describe how a text is built; all 0 for an empty one."""
    raw = text.encode("utf-8", "replace")
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = text.split("\n")
    n_bytes, n_words = max(len(raw), 1), max(len(words), 1)
    shares = [bytes_of[kind].sum() / n_bytes for kind in (CAPITAL, DIGIT, SPACE, PROSE_SIGN, OTHER_SIGN)]
    shares += [
        bytes_of[CAPITAL].sum() / max(bytes_of[CAPITAL | SMALL].sum(), 1),
        len(np.unique(words)) / n_words,
        1 - len(set(lines)) / len(lines),
        min(len(lines) / n_words, 1),
        min(n_bytes / n_words / 64, 1),
        min(np.log2(n_bytes) / 32, 1),
    ]
    return np.array(shares)


def text_features(text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, each once, and their values.

    Words together weigh as much as structure and metadata; numbers are compared by their magnitude, and a missing
    one is a feature too.
    """
    text = text or ""
    words = word_hashes(text)
    shares = np.sqrt(structure(text, words))
    steps = [int(x * STEPS) for x in shares]
    steps += [STEPS + 1 if x is None else int(np.log2(abs(x) + 1)) for x in metadata]
    fields = np.array([(field << 16) + step for field, step in enumerate(steps, 1)], np.uint64)
    used, counts = np.unique(words >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    values = np.log1p(counts)
    values /= max(np.sqrt(values @ values), 1e-12)
    fixed = mix(fields) >> np.uint64(64 - FEATURE_BITS)
    both = np.concatenate((used, fixed)).astype(np.int64)
    weights = np.concatenate((values, np.full(len(fixed), len(fixed) ** -0.5)))
    used, place = np.unique(both, return_inverse=True)
    return used, np.bincount(place, weights)


class QualityModel(NamedTuple):
    """``factors`` has a short vector for each feature; ``prior`` is the score of a text no feature speaks for."""

    prior: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, used: np.ndarray, values: np.ndarray) -> float:
        """How likely a text of the better class is, 0 to 1."""
        return float(chance(self.prior + margin(values, self.weights[used], self.factors[used])))


def chance(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def margin(values: np.ndarray, weights: np.ndarray, factors: np.ndarray) -> float:
    """The weighted features and all their pairs, by the identity of the squared sum."""
    parts = values[:, None] * factors
    total = parts.sum(axis=0)
    return values @ weights + (total @ total - (parts * parts).sum()) / 2


def fit_machine(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, step: float = 0.1, shrink: float = 1e-4
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by stochastic gradient descent with a step size for each number."""
    random = np.random.default_rng(0)
    size = 1 << FEATURE_BITS
    weights, factors, bias = np.zeros(size), random.normal(0, 0.05, (size, FACTORS)), 0.0
    seen_weights, seen_factors, seen_bias = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            used, values = rows[k]
            w, v = weights[used], factors[used]
            error = chance(bias + margin(values, w, v)) - labels[k]
            parts = values[:, None] * v
            slope_w = error * values + shrink * w
            slope_v = error * values[:, None] * (parts.sum(axis=0) - parts) + shrink * v
            seen_weights[used] += slope_w * slope_w
            seen_factors[used] += slope_v * slope_v
            seen_bias += error * error
            weights[used] = w - step * slope_w / np.sqrt(seen_weights[used])
            factors[used] = v - step * slope_v / np.sqrt(seen_factors[used])
            bias -= step * error / np.sqrt(seen_bias)
    return bias, weights, factors


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = (), per_class: int = 4000
) -> QualityModel:
    """Learn from ``docs`` (doc_id, text, metadata columns) whose doc_id ``labels`` rates 0 or 1.

    The machine is fitted on at most ``per_class`` distinct texts of each class, drawn from all
    labelled documents; the classes' whole sizes set how likely each is beforehand.  Null labels and null
    texts teach nothing.  Texts labelled both ways count for both.  With one class only, or none, the
    score is the same for every text.
    """
    rated = labels.select("doc_id", F.col(label).cast("int").alias("rating")).where(F.col("rating").isin(0, 1))
    texts = docs.where(F.col("text").isNotNull())
    digests = texts.select("doc_id", text_digest("text").alias("digest")).join(rated, "doc_id")
    sizes = dict(tuple(r) for r in digests.groupBy("rating").agg(F.count("*")).collect())
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((good + 1) / (bad + 1)))
    size = 1 << FEATURE_BITS
    if not good or not bad:
        return QualityModel(prior, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in metadata]
            rows = [
                text_features(text.as_py(), [c[k].as_py() for c in columns]) for k, text in enumerate(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "rating": batch["rating"],
                    "used": pa.array([u.astype("<u4").tobytes() for u, _ in rows], pa.binary()),
                    "value": pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary()),
                }
            )

    # At most 2 * per_class rows of two numbers, so they are safe to broadcast and texts are not shuffled.
    drawn = F.broadcast(class_sample(digests, "rating", per_class))
    sample = (
        texts.select("text", *metadata, text_digest("text").alias("digest"))
        .join(drawn, "digest")
        .dropDuplicates(["rating", "digest"])
        .select("rating", "text", *metadata)
        .mapInArrow(features, "rating int, used binary, value binary")
        .toArrow()
        .sort_by([("used", "ascending"), ("value", "ascending"), ("rating", "ascending")])
    )
    rows = [
        (np.frombuffer(u.as_py(), "<u4"), np.frombuffer(v.as_py(), "<f4").astype(float))
        for u, v in zip(sample["used"], sample["value"], strict=True)
    ]
    ratings = sample["rating"].to_numpy()
    bias, weights, factors = fit_machine(rows, ratings)
    # The sample holds the classes in other shares than the table.
    drawn_good = int(ratings.sum())
    shift = prior - float(np.log((drawn_good + 1) / (len(ratings) - drawn_good + 1)))
    return QualityModel(bias + shift, weights.astype(np.float32), factors.astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ()) -> DataFrame:
    """(doc_id, score), one row for each row of ``docs``; null texts count as empty and are scored too.

    Equal texts with equal metadata have equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                columns = [batch[name] for name in metadata]
                scores = [
                    model.score(*text_features(text.as_py(), [c[k].as_py() for c in columns]))
                    for k, text in enumerate(batch["text"])
                ]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text", *metadata).mapInArrow(score, "doc_id long, score double")
