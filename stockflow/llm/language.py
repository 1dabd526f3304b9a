"""Language identification learned from labelled documents.

Sparse multinomial logistic regression on TF-IDF weighted character n-grams, trained online with the
follow-the-regularised-leader rule and an elastic-net penalty; a temperature fitted on documents
kept out of training makes the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.frequencies import document_frequencies
from stockflow.llm.sampling import class_sample, text_digest
from stockflow.llm.text import mix

FEATURE_BITS = 15
LONGEST_GRAM = 3
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_grams(text: str | None) -> np.ndarray:
    """Hash buckets of all runs of one to three characters; anything but letters counts as a blank.

    Texts without letters have none.
    """
    clean = NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(c.isalpha() for c in clean):
        return np.empty(0, np.int64)
    found = []
    for at in range(0, len(clean), BLOCK_CHARS):
        block = f" {clean[at : at + BLOCK_CHARS + LONGEST_GRAM - 1]} "
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        run = np.zeros(len(codes), np.uint64)
        for n in range(1, LONGEST_GRAM + 1):
            run = (run[: len(codes) - n + 1] << np.uint64(21)) | codes[n - 1 :]
            found.append(mix(run + np.uint64(n << 61)) >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(found).astype(np.int64)


class LanguageModel(NamedTuple):
    """``weights`` has a row for each feature and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without letters or languages."""
        used, values = weighted(letter_grams(text), self.idf)
        if not len(used) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(values @ self.weights[used] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def weighted(grams: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Used features and their TF-IDF weights, scaled to length one."""
    counts = np.bincount(grams, minlength=0)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_languages: int,
    epochs: int = 2,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> np.ndarray:
    """Follow-the-regularised-leader with per-weight step sizes; small weights stay exactly zero."""
    z = np.zeros((1 << FEATURE_BITS, n_languages))
    n = np.zeros_like(z)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))

    for _ in range(epochs):
        for (used, values), label in zip(rows, labels, strict=True):
            zs, ns = z[used], n[used]
            w = weights(zs, ns)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[used] = zs + gradient - (np.sqrt(ns + squares) - np.sqrt(ns)) / alpha * w
            n[used] = ns + squares
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels most likely."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        return -float(np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean())

    return float(min(np.geomspace(0.05, 10, 60), key=loss))


def train_language_model(docs: DataFrame, sample_per_language: int = 1000) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without text or lang are left out.

    N-gram frequencies are counted over all rows.  The weights are fitted on at most
    ``sample_per_language`` distinct texts of each language, drawn from all of them, so a repeated text counts
    once there; a fifth of them only sets the temperature.  A text labelled with two languages can be
    drawn for both, and of equally likely languages the first by name is predicted.  Without labelled rows
    the model knows no language.
    """
    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    corpus = document_frequencies(labelled, letter_grams, 1 << FEATURE_BITS)
    idf = np.log((1 + corpus.n_docs) / (1 + corpus.documents)) + 1
    digests = labelled.withColumn("digest", text_digest("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [weighted(letter_grams(text.as_py()), idf) for text in batch["text"]]
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "used": pa.array([u.astype("<u4").tobytes() for u, _ in rows], pa.binary()),
                    "weight": pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary()),
                }
            )

    # At most sample_per_language rows of two numbers for each language, so they are safe to broadcast.
    drawn = F.broadcast(class_sample(digests, "lang", sample_per_language))
    sample = (
        digests.join(drawn, ["lang", "digest"])
        .dropDuplicates(["lang", "digest"])
        .select("lang", "text")
        .mapInArrow(features, "lang string, used binary, weight binary")
        .toArrow()
        .sort_by([("used", "ascending"), ("weight", "ascending"), ("lang", "ascending")])
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = np.array([languages.index(x) for x in sample["lang"].to_pylist()], np.int64)
    rows = [
        (np.frombuffer(u.as_py(), "<u4"), np.frombuffer(v.as_py(), "<f4").astype(float))
        for u, v in zip(sample["used"], sample["weight"], strict=True)
    ]
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    weights = fit_weights([rows[k] for k in used], labels[used], len(languages))
    logits = np.array([rows[k][1] @ weights[rows[k][0]] for k in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, weights, idf, fit_temperature(logits, labels[held]))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text, from the text alone.

    Spark copies a deterministic function into every filter and column that uses its result; this one is
    marked otherwise, so each text is judged once.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)
