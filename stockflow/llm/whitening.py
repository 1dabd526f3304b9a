"""Whitening of embeddings by an exact covariance.

Entries become integers, and the bits of these are packed across rows: a word holds one bit of one
dimension for 64 vectors.  The words of two dimensions, combined by AND and counted, give how many vectors
have both bits; weighted by the bits' values these counts add up to the exact sum of products.  The
covariance is centred in integers too, so no rounding enters before its eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize

STEPS = 256
LARGEST = 1 << 40
ROWS_AT_ONCE = 4096
WORDS_AT_ONCE = 1 << 20


def to_integers(embedding: Column) -> Column:
    """Each entry, as double, in steps of 1/256, rounded down; null when the vector is null or has a null or non-finite entry.

    Entries beyond ``LARGEST`` steps count as that many, which keeps every later sum exact.
    """

    def steps(entry: Column) -> Column:
        scaled = entry.cast("double") * STEPS
        return F.floor(F.greatest(F.least(scaled, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long")

    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, steps))


def _matrix(values: pa.Array) -> np.ndarray:
    """Equally long lists as rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _row_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield _matrix(batch.slice(at, ROWS_AT_ONCE)[column])


def bit_planes(shifted: np.ndarray, n_bits: int) -> np.ndarray:
    """(bit, dimension, word): one bit of one dimension, for 64 rows in each word."""
    rows = -len(shifted) % 64
    columns = np.pad(shifted, ((0, rows), (0, 0))).T.astype(np.uint64)
    planes = [np.packbits((columns >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1) for bit in range(n_bits)]
    return np.ascontiguousarray(np.stack(planes)).view(np.uint64)


def common_bits(planes: np.ndarray) -> np.ndarray:
    """``total[s]``: for each two dimensions, the rows that have both of two bits, over all bits whose places add up to s."""
    n_bits, size, words = planes.shape
    total = np.zeros((2 * n_bits - 1, size, size), np.int64)
    at_once = max(1, WORDS_AT_ONCE // (size * words))
    for a in range(n_bits):
        for b in range(a, n_bits):
            for first in range(0, size, at_once):
                some = planes[a, first : first + at_once, None, :] & planes[b][None]
                counts = np.bitwise_count(some).sum(axis=2, dtype=np.int64)
                total[a + b, first : first + at_once] += counts
                if a != b:
                    total[a + b, :, first : first + at_once] += counts.T
    return total


def weighted_sum(total: np.ndarray) -> np.ndarray:
    """The counts times their bits' values, in integers of any size."""
    return sum(counts.astype(object) << place for place, counts in enumerate(total))


class Whitening(NamedTuple):
    """``n`` distinct vectors with these ``sums``; a row of ``directions`` maps a centred vector to one whitened component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def _ranges(fit_list: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, and each dimension's least and largest value."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _row_blocks(batches, "x"):
            at = np.arange(block.shape[1])
            yield pa.record_batch({"at": at, "n": np.full(len(at), len(block)), "least": block.min(0), "largest": block.max(0)})

    found = (
        fit_list.mapInArrow(extremes, "at long, n long, least long, largest long")
        .groupBy("at")
        .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("largest").alias("largest"))
        .toArrow()
        .sort_by("at")
    )
    return (found["n"][0].as_py() if found.num_rows else 0), found["least"].to_numpy(), found["largest"].to_numpy()


def scatter(fit_list: DataFrame, least: np.ndarray, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums, and sums of products of each two dimensions, of the vectors less ``least``.

    A task sends one row for each two dimensions, so what reaches the driver depends on the width of the
    vectors, not on their number.
    """
    size, n_bits = len(least), max(1, int((largest - least).max()).bit_length())
    wide = "decimal(38,0)"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((2 * n_bits - 1, size, size), np.int64)
        single = np.zeros((n_bits, size), np.int64)
        for block in _row_blocks(batches, "x"):
            planes = bit_planes(block - least, n_bits)
            products += common_bits(planes)
            single += np.bitwise_count(planes).sum(axis=2, dtype=np.int64)
        sums = np.concatenate([weighted_sum(products).ravel(), weighted_sum(single)])
        yield pa.record_batch(
            {"at": np.arange(len(sums)), "total": pa.array(map(Decimal, sums.tolist()), pa.decimal128(38, 0))}
        )

    rows = fit_list.mapInArrow(count, f"at long, total {wide}").groupBy("at").agg(F.sum("total").cast(wide).alias("total"))
    found = rows.toArrow().sort_by("at")
    totals = np.array([int(x) for x in found["total"].to_pylist()], object)
    return totals[size * size :], totals[: size * size].reshape(size, size)


def _identity_error(fit_list: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, measured on the vectors."""
    size = len(directions)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for block in _row_blocks(batches, "x"):
            white = centred(block, n, sums) @ directions.T
            total += white.T @ white
        yield pa.record_batch({"at": np.arange(size * size), "total": total.ravel()})

    found = fit_list.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    covariance = found.toArrow().sort_by("at")["total"].to_numpy().reshape(size, size) / n
    return float(np.abs(covariance - np.eye(size)).max())


def centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows less the mean, rounded only at the end."""
    whole, rest = np.array([divmod(int(s), n) for s in sums], object).T
    return (block - whole.astype(np.int64)) - (rest / n).astype(float)


def fit_whitening(fit_list: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from ``fit_list``, whose column ``x`` holds equally long vectors of integers; None when it is empty.

    Directions are ordered by falling variance; those without any variance are left out, so
    there may be fewer than ``components``.
    """
    n, least, largest = _ranges(fit_list)
    if not n:
        return None
    shifted, products = scatter(fit_list, least, largest)
    # n * sum(x y) - sum(x) * sum(y) is the covariance times n squared, and a shift does not change it.
    exact = n * products - np.outer(shifted, shifted)
    covariance = np.array([[a / (n * n) for a in row] for row in exact.tolist()], float).reshape(exact.shape)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    directions = vectors[:, order].T / np.sqrt(values[order])[:, None]
    sums = shifted + n * least.astype(object)
    error = _identity_error(fit_list, n, sums, directions) if len(order) else 0.0
    return Whitening(n, sums, directions, values[order] / max(np.trace(covariance), 1e-300), error)


def deviations(block: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row x, the exact sum of (n * x - sums) squared; null when a 64-bit integer can't hold it."""
    rough = ((block - (sums / n).astype(float)) ** 2).sum(axis=1) * float(n) ** 2
    if len(block) and rough.max() < 2.0**61 and np.abs(block).max() < (1 << 61) // n:
        return ((n * block - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * block.astype(object) - sums) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in exact]


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding): one row for each usable vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors that were fitted),
    deviation (the vector's exact squared distance from the mean, times n squared), whitened, explained
    (the component's share of the whole variance) and identity_error.

    Vectors that are null, empty or hold null or non-finite numbers are dropped.  Each distinct vector
    counts once in the fit, however often it is repeated.  Should lengths differ, only vectors of the
    most frequent length (of several, the greatest) stay.  Without variance there is no component, so
    an empty table, a single vector or copies of one vector give no rows.
    """
    usable = vectors.select("vec_id", to_integers(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    lengths = usable.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length"))
    length = lengths.first()
    usable = usable.where(F.size("x") == (length["length"] if length else 0))
    fit_list = materialize(usable.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(fit_list, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows if fitted else 0, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                block = _matrix(batch["x"])
                white = centred(block, fitted.n, fitted.sums) @ fitted.directions.T
                count, size = white.shape
                row, component = np.divmod(np.arange(count * size), max(size, 1))
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(pa.array(row)),
                        "component": pa.array(component + 1, pa.int32()),
                        "n": np.full(len(row), fitted.n, np.int64),
                        "deviation": pa.array(deviations(block, fitted.n, fitted.sums), pa.int64()).take(pa.array(row)),
                        "whitened": white.ravel(),
                        "explained": fitted.explained[component],
                        "identity_error": np.full(len(row), fitted.identity_error),
                    }
                )

    return usable.mapInArrow(
        whiten,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
