"""Whitening against plain arithmetic on the same vectors."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np

from stockflow.llm.whitening import bit_planes, common_bits, weighted_sum, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(3)
    for rows, size, n_bits in ((1, 1, 1), (63, 3, 5), (64, 2, 41), (200, 7, 12)):
        x = rng.integers(0, 1 << n_bits, (rows, size))
        wanted = x.T.astype(object) @ x.astype(object)
        assert (weighted_sum(common_bits(bit_planes(x, n_bits))) == wanted).all()


def test_whitening_matches_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    spread = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 3
    vectors = [(k, [float(np.float32(c)) for c in row], 1) for k, row in enumerate(spread)]
    copies = [(1000 + k, vectors[0][1], None) for k in range(50)]
    odd = [(2000, None, 1), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2002, [nan] * 6, 1), (2003, [inf] * 6, 1), (2004, [], 1)]
    odd += [(2005, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(vectors + copies + odd, SCHEMA).repartition(5)
    found = {(r.vec_id, r.component): r for r in whiten_vectors(frame).collect()}
    assert set(found) == {(v[0], c) for v in vectors + copies for c in (1, 2, 3, 4)}

    x = {i: [floor(256 * c) for c in v] for i, v, _ in vectors + copies}
    distinct = sorted(set(map(tuple, x.values())))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    covariance = [
        [Fraction(n * sum(v[a] * v[b] for v in distinct) - sums[a] * sums[b], n * n) for b in range(6)] for a in range(6)
    ]
    values, axes = np.linalg.eigh(np.array(covariance, float))
    for c in (1, 2, 3, 4):
        value, axis = values[-c], axes[:, -c]
        white = {i: float((np.array(v) - np.array(sums) / n) @ axis / np.sqrt(value)) for i, v in x.items()}
        sign = np.sign(white[0] * found[0, c].whitened)
        for i, v in x.items():
            row = found[i, c]
            assert abs(row.whitened - sign * white[i]) < 1e-9
            assert row.deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True)) and row.n == n
            assert abs(row.explained - value / values.sum()) < 1e-12 and row.identity_error < 1e-9


def test_without_variance_there_are_no_components(spark):
    copies = spark.createDataFrame([(k, [1.0, 2.0], 1) for k in range(5)], SCHEMA)
    assert whiten_vectors(copies).count() == 0
    assert whiten_vectors(copies.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k], 1) for k in range(5)], SCHEMA)
    assert {r.component for r in whiten_vectors(line).collect()} == {1}


def test_very_large_entries(spark):
    """Distances that no 64-bit integer holds are null; nothing else is lost."""
    rows = whiten_vectors(spark.createDataFrame([(1, [1e30, 0.0], 1), (2, [-1e30, 1.0], 1), (3, [0.5, 0.0], 1)], SCHEMA))
    assert {r.vec_id for r in rows.collect()} == {1, 2, 3}
    assert all(r.deviation is None and abs(r.whitened) < 2 for r in rows.where("vec_id < 3").collect())
