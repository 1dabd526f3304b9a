"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the stage before has kept, written and read again, so a lost
executor never repeats more than one stage.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.language import UNKNOWN, predicted_language, train_language_model
from stockflow.llm.line_dedup import dedup_lines
from stockflow.llm.packing import pack_documents
from stockflow.llm.shingle_join import similar_documents
from stockflow.llm.tokens import tokenizer_file
from stockflow.session import materialize

LEAST_LANGUAGE_SCORE = 0.5
WORD_TOKENIZER, END_ID, WINDOW = "word_bpe_49k.json", 2, 4096


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model cannot tell; fill in missing languages.

    Without any labelled document nothing can be judged, and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    name = unused_name(docs, "found")
    found = docs.withColumn(name, predicted_language(F.col("text"), model))
    known = (F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= LEAST_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share; every document stays, with the rest of its text."""
    name = unused_name(docs, "clean")
    clean = dedup_lines(docs, min_docs=10, min_chars=1, into=name)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; rows that repeat a document go too."""
    groups = similar_documents(docs, percent=75, width=5)
    name = unused_name(docs, "kept")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name)).distinct()
    return (
        docs.join(first, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, related ones together."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID, WINDOW)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
