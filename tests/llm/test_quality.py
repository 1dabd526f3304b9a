"""The quality classifier: its pair sum, held-out accuracy and odd rows; and the samples it is fitted on."""

import random

import numpy as np
import pytest

from stockflow.llm.quality import margin, score_quality, train_quality_model
from stockflow.llm.sampling import class_sample


def test_pair_sum_matches_all_pairs():
    rng = np.random.default_rng(5)
    values, weights, factors = rng.random(9), rng.standard_normal(9), rng.standard_normal((9, 4))
    pairs = sum(values[a] * values[b] * (factors[a] @ factors[b]) for a in range(9) for b in range(a))
    assert margin(values, weights, factors) == pytest.approx(values @ weights + pairs)


def made_up_texts(rng, n):
    """Invented prose, and the same kind of words shouted and strewn with signs."""
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "de", "pu", "n")]
    for k in range(n):
        prose = [rng.choice(words) for _ in range(rng.randrange(8, 90))]
        good = k % 4 != 0
        yield " ".join(prose) + "." if good else " ".join(w.upper() + "#$" for w in prose), int(good)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(k, text, len(text), good) for k, (text, good) in enumerate(made_up_texts(random.Random(6), 600))]
    odd = [(2000, None, None, 1), (2001, "", 0, None), (2002, "é " * 50_000, 1, 0), (None, "Mira sura.", 10, 1)]
    docs = spark.createDataFrame(rows + odd + rows[:20], "doc_id long, text string, n_chars long, score int").repartition(4)
    labels = spark.createDataFrame([(r[0], r[3], 0) for r in rows + odd], "doc_id long, quality int, toxic int")
    model = train_quality_model(docs.where("doc_id < 400 or doc_id >= 2000"), labels, metadata=["n_chars"])
    got = score_quality(docs, model, ["n_chars"]).collect()
    assert len(got) == len(rows + odd) + 20
    scores = {r.doc_id: r.score for r in got}
    assert all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.7) == bool(good) for i, _, _, good in rows[400:]]
    assert sum(held) / len(held) > 0.97
    assert score_quality(docs.limit(0), model, ["n_chars"]).count() == 0


def test_without_two_classes_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "D!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 1), (2, None)], "doc_id long, quality int")
    for given, prior in ((labels, 0.75), (labels.limit(0), 0.5)):
        scores = [r.score for r in score_quality(docs, train_quality_model(docs, given)).collect()]
        assert scores == pytest.approx([prior] * 3)


def test_samples_are_bounded_and_draw_each_text_once(spark):
    """One text fills most of its class and may still be drawn only once."""
    rows = spark.range(40_000).selectExpr("if(id % 2 = 0, 'a', 'b') kind", "xxhash64(if(id % 4 = 0, -1, id)) digest")
    drawn = class_sample(rows, "kind", 300).collect()
    assert len(drawn) == len(set(drawn)) == 600
    few = class_sample(rows.limit(50), "kind", 300)
    assert few.count() == rows.limit(50).distinct().count()
