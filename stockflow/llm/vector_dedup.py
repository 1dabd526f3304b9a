"""Near-duplicate embeddings: random projections find candidates, exact cosines decide.

Vectors scaled to length one are projected on random directions and the projections are cut into
steps of equal width.  Near vectors fall into the same cells in at least one of several tables, and
only vectors that share all cells of a table are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.runs import key_runs
from stockflow.llm.text import mix
from stockflow.session import materialize

# A pair at cosine 0.98 is missed by all tables with a chance of about 1 in 10,000, nearer pairs less often.
TABLES, PROJECTIONS, STEP = 16, 8, 1.6
BLOCK = 1024


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's cell in every table, hashed to 32 bits."""
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        cells = []
        for value in batch["embedding"]:
            vector = value.values.to_numpy(zero_copy_only=False).astype(float)
            if len(vector) not in planes:
                random = np.random.default_rng(len(vector))
                shape = (len(vector), TABLES * PROJECTIONS)
                planes[len(vector)] = random.standard_normal(shape), random.random(shape[1]) * STEP
            directions, shift = planes[len(vector)]
            vector = vector / np.abs(vector).max()
            steps = np.floor((vector @ directions / np.sqrt(vector @ vector) + shift) / STEP).astype(np.int64)
            hashed = np.zeros(TABLES, np.uint64)
            for k in range(PROJECTIONS):
                hashed = mix(hashed + steps[k::PROJECTIONS].astype(np.uint64) + np.uint64(1))
            cells.append((hashed >> np.uint64(32)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"]
        )


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that links a-b reach from it."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(threshold: float):
    """Count the links within each group of candidates, and tie linked vectors together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in key_runs(batches, "bucket"):
            ids, copies, table, label, block, split = (
                rows[c].to_numpy() for c in ("rep", "copies", "slot", "label", "block", "split")
            )
            found = []
            for first, last in zip(starts[:-1], starts[1:], strict=True):
                if last - first < 2:
                    continue
                group = rows.slice(first, last - first)
                vectors = np.array(group["embedding"].to_pylist(), float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                a, b = np.nonzero(np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1))
                own = slice(first, last)
                keep = (label[own][a] == label[own][b]) & (~split[own][a] | (block[own][a] != block[own][b]))
                # A pair that an earlier table brought together has been counted there.
                cells = np.array(group["cells"].to_pylist())
                for t in range(table[first]):
                    keep &= cells[a, t] != cells[b, t]
                a, b = a[keep], b[keep]
                if not len(a):
                    continue
                size = last - first
                links = np.bincount(a, copies[own][b], size) + np.bincount(b, copies[own][a], size)
                linked = np.flatnonzero(links)
                root = _forest(a, b, size)[linked]
                found.append((ids[own][linked], links[linked].astype(np.int64), ids[own][root]))
            if found:
                rep, links, root = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.record_batch({"rep": rep, "links": links, "root": root})

    return run


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors link when their labels are equal and their cosine, in double precision, reaches
    ``threshold``, which should not be below 0.98: the hash tables are made for near pairs.  ``n_links`` counts
    the rows linked directly, ``component_id`` is the smallest vec_id in reach and ``kept`` marks
    the row that has it.  Vectors that are null, zero or hold null or non-finite numbers, and those
    without label, link with nothing; so do vectors of different lengths.  A row without vec_id
    links with nothing and has no component.  Rows that repeat a vec_id with another vector share
    one set of links.
    """
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "usable", _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    # Equal vectors are compared once; two seeds make the digest 128 bits wide.
    digests = [F.when(F.col("usable"), F.xxhash64(F.lit(k), "label", "embedding")).alias(f"digest{k}") for k in (1, 2)]
    rows = rows.select("vec_id", "label", "embedding", *digests)
    groups = materialize(
        rows.where(F.col("digest1").isNotNull())
        .groupBy("digest1", "digest2")
        .agg(
            F.min("vec_id").alias("rep"),
            F.count("*").alias("copies"),
            F.first("label").cast("long").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    hashed = materialize(
        groups.select("rep", "copies", "label", "embedding").mapInArrow(
            _cells, "rep long, copies long, label long, embedding array<float>, cells array<long>"
        ),
        "vector-cells",
    )
    # Most vectors are alone in most of their cells, so cells are counted before any vector is moved.
    slots = hashed.select("rep", "label", F.size("embedding").alias("length"), F.posexplode("cells").alias("slot", "cell"))
    slots = slots.select("rep", "slot", F.xxhash64("label", "length", "slot", "cell").alias("bucket"))
    # A bucket with more than a block of vectors is compared block by block, each pair of blocks in a group of its own.
    shared = slots.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    spread = (
        slots.join(shared.select("bucket", F.ceil(F.col("size") / BLOCK).cast("long").alias("blocks")), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("split", F.col("with") != F.col("block"))
        .withColumn(
            "bucket",
            F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(
                F.xxhash64("bucket", F.least("with", "block"), F.greatest("with", "block"))
            ),
        )
        .join(hashed, "rep")
    )
    links = materialize(
        spread.select("bucket", "rep", "copies", "slot", "label", "block", "split", "embedding", "cells")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "rep")
        .mapInArrow(_compare(threshold), "rep long, links long, root long"),
        "vector-links",
    )
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("rep", "root")).withColumnRenamed("node", "rep")
    found = (
        groups.select("digest1", "digest2", "rep", "copies")
        .join(counts, "rep", "left")
        .join(components, "rep", "left")
        .select(
            "digest1",
            "digest2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "digest1", "digest2")
        .join(found, ["digest1", "digest2"], "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
