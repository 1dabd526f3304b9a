"""The corpus pipeline keeps clean documents, drops the others and packs what is left."""

import random
import tempfile

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from stockflow.llm.language import train_language_model
from stockflow.session import materialize

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, clean string, kept string"


def test_stages_on_small_documents(spark, folders):
    docs = spark.read.parquet(f"{folders['small']}/documents.parquet")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = f"{tempfile.mkdtemp(prefix='stage-')}/{name}"
        out = stage(spark, docs, folders["small"])
        assert out.dtypes == docs.dtypes
        out.write.parquet(path)
        docs, before = spark.read.parquet(path), kept
        kept = docs.count()
        assert 0.85 * before <= kept <= before
    packed = corpus_pipeline.STAGES[3][1](spark, docs, folders["small"])
    assert packed.select("doc_id").distinct().count() == kept


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented texts of two languages, null and empty ones, repeated rows, and columns named like the stages' own."""
    rng = random.Random(9)
    words = {"aa": ["kala", "milo", "sano", "tuke"], "bb": ["grzt", "prnk", "schtl", "brmf"]}
    rows = []
    for k in range(60):
        lang = "aa" if k % 2 else "bb"
        text = " ".join(rng.choices(words[lang], k=30)) + ("\nShared line" if k < 12 else "")
        rows.append((k, text, lang if k % 5 else None, "s", len(text)))
    rows += [(100, None, "aa", None, None), (101, "", None, "s", 0), (102, "123 456", "aa", "s", 7), rows[1], rows[1]]
    return materialize(spark.createDataFrame([(*r, "f", "c", "k") for r in rows], SCHEMA), "odd-docs")


def test_language_stage_drops_only_what_has_no_language(spark, odd_docs):
    kept = STAGES["language"](spark, odd_docs, "")
    assert kept.columns == odd_docs.columns and kept.count() == 62
    assert kept.where("lang is null or found <> 'f' or doc_id >= 100").count() == 0
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert STAGES["language"](spark, unlabelled, "").count() == odd_docs.count()


def test_line_and_duplicate_stages_on_odd_rows(spark, odd_docs):
    clean = STAGES["line_dedup"](spark, odd_docs, "")
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert clean.where("text like '%Shared%' or clean <> 'c'").count() == 0
    assert {r.n_chars for r in clean.where("doc_id in (100, 101)").collect()} == {0}
    single = STAGES["near_duplicates"](spark, clean, "")
    assert single.columns == odd_docs.columns
    assert single.count() == single.select("doc_id").distinct().count() == 63


def test_packing_and_empty_tables(spark, odd_docs):
    packed = STAGES["packing"](spark, odd_docs, "")
    assert packed.select("doc_id").distinct().count() == 63
    for stage in STAGES.values():
        assert stage(spark, odd_docs.limit(0), "").count() == 0


def test_a_text_repeated_very_often_is_learned_once(spark):
    """The sample stays bounded and the rarer texts still count."""
    rows = spark.range(100_000).selectExpr("'grzt prnk' text", "if(id % 1000 = 0, 'aa', 'bb') lang")
    rows = rows.union(spark.range(50).selectExpr("concat('kala milo ', id) text", "'aa' lang"))
    model = train_language_model(rows)
    assert model.languages == ["aa", "bb"] and model.predict("kala milo")[0] == "aa"
