"""Similarity join of documents on their word shingles, exact at every size.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.  Sets that
similar must share their rarest elements, so only those are indexed:

- a **large** set enters the inverted lists of its rarest shingles, and documents that meet in a
  list are candidates;
- a **small** set is filed under every pair of its rarest shingles instead.  There are more pairs
  than shingles, but far fewer documents meet under a pair.  The boundary between small and large
  is the one that costs least on the given table.

Equal sets are joined first and then stand for one document.  Candidates are first compared with
one head of their lists only, the document that shows the fewest shingles of its own: edited copies
are closer to their original than to each other.  Documents with the same head form a family.

Within a family only documents that are not similar to the head are open.  What such a document and
another one do not share with the head must overlap by more than half if the two are similar, so the
family is joined on a few **differences from the head**.  Independent edits differ, and their documents
never meet, however many there are.  Documents of different families meet in the inverted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.text import mix, shingle_set
from stockflow.session import materialize

# Order of the shingles: the COMMON_SHINGLES most frequent ones come last, by frequency. Any order gives
# the same links, so this bound only limits what is sent to the executors (16 bytes each).
COMMON_SHINGLES = 1 << 18
COUNTED_AT_ONCE = 1 << 20
# Shingle sets are large: so many documents are handled at a time.
ROWS_AT_ONCE = 1000
LARGEST_SMALL_SET = 64
BROADCAST_IDS = 1_000_000
# A document far from the head of so many others is compared with it all the same: meeting all of them costs more.
LARGE_FAMILY = 32


def indexed(size: np.ndarray | int, percent: int, shared: int = 1) -> np.ndarray | int:
    """How many of its rarest elements a set must show to share ``shared`` of them with any similar set."""
    return size - -(-size * percent // 100) + shared


def _equal_only(size: int, percent: int) -> bool:
    """Whether a set is so small that one element more or less makes another one too different."""
    return 100 * size < percent * (size + 1)


def _listed(size: int, percent: int, boundary: int) -> bool:
    """Whether a set can be similar to one above the boundary, or to one with which it shares a single element."""
    return 100 * size >= percent * (boundary + 1) or percent * size <= 100


def _set_facts(width: int):
    """Size and 128-bit digest of every document's shingle set; the digest of an empty set is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                digests.append(_digest(found) if len(found) else None)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary())}
            )

    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _repeated(width: int, least: int = 2):
    """Shingles that several documents read one after the other share, with their number.

    Two are enough: the larger the table, the fewer of the documents that share a shingle are read together, and
    a frequent shingle that is not known as one makes candidates of all its documents.
    """

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= least
        return pa.record_batch({"shingle": values[often].view(np.int64), "n_docs": counts[often].astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch["text"]:
                sets.append(shingle_set(text.as_py(), width))
                size += len(sets[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted(sets)
                    sets, size = [], 0
        if sets:
            yield counted(sets)

    return run


def _digest(found: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return found.sum().tobytes() + mix(found + np.uint64(1)).sum().tobytes()


def _index_entries(width: int, percent: int, boundary: int, common: np.ndarray, copies: dict[bytes, int]):
    """(key, doc_id, n_shingles, strong, often) for the rarest shingles, or pairs of them, of every document.

    ``strong`` marks pairs, ``often`` marks keys made of common shingles only.
    """
    order = np.argsort(common)
    by_value = common[order]

    def ranked(found: np.ndarray) -> tuple[np.ndarray, int]:
        """Rare shingles first, then the common ones by frequency; and the number of rare ones."""
        if not len(by_value):
            return found, len(found)
        at = np.minimum(np.searchsorted(by_value, found), len(by_value) - 1)
        frequent = by_value[at] == found
        return np.concatenate((found[~frequent], common[np.sort(order[at[frequent]])])), int((~frequent).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = []
            for value, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_id, found = value.as_py(), shingle_set(text.as_py(), width)
                n = len(found)
                if _equal_only(n, percent) or copies.get(_digest(found), doc_id) != doc_id:
                    continue
                found, rare = ranked(found)
                if n <= boundary:
                    a, b = np.triu_indices(min(n, indexed(n, percent, 2)), 1)
                    parts.append((mix(found[a] + mix(found[b])), doc_id, n, True, a >= rare))
                if _listed(n, percent, boundary):
                    length = indexed(n, percent)
                    parts.append((found[:length], doc_id, n, False, np.arange(length) >= rare))
            if parts:
                lengths = [len(p[0]) for p in parts]
                yield pa.record_batch(
                    {
                        "key": np.concatenate([p[0] for p in parts]).view(np.int64),
                        "doc_id": np.repeat(np.array([p[1] for p in parts], np.int64), lengths),
                        "n_shingles": np.repeat(np.array([p[2] for p in parts], np.int64), lengths),
                        "strong": np.repeat(np.array([p[3] for p in parts], bool), lengths),
                        "often": np.concatenate([p[4] for p in parts]),
                    }
                )

    return run


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop entries whose key no other entry has; rows come sorted by key, and one row is carried over."""
    held: pa.RecordBatch | None = None
    previous: int | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = rows["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.concatenate(([keys[0] == previous], same)) | np.concatenate((same, [False]))
        keep |= rows["often"].to_numpy(zero_copy_only=False)
        held, previous = rows.slice(len(keys) - 1), int(keys[-2]) if len(keys) > 1 else previous
        yield rows.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
    if held is not None:
        if held["often"][0].as_py() or held["key"][0].as_py() == previous:
            yield held


def _boundary(facts: DataFrame, repeated: DataFrame, percent: int) -> int:
    """The largest set that is cheaper to file under pairs of shingles than to look up in lists.

    A set in the lists costs its indexed shingles times the documents it meets there; a set under
    pairs costs one entry for each pair.  Sets just below the boundary need both.
    """
    small = F.least("n_shingles", F.lit(LARGEST_SMALL_SET + 1)).alias("size")
    sizes = {r["size"]: r["n"] for r in facts.groupBy(small).agg(F.count("*").alias("n")).collect()}
    sizes = {size: n for size, n in sizes.items() if not _equal_only(size, percent)}
    total = facts.agg(F.sum("n_shingles")).first()[0] or 1
    met = repeated.agg(F.sum(F.col("n_docs").cast("double") * F.col("n_docs"))).first()[0] or 0
    per_entry = 1 + met / total

    def cost(boundary: int) -> float:
        pairs = sum(n * indexed(s, percent, 2) * (indexed(s, percent, 2) - 1) / 2 for s, n in sizes.items() if s <= boundary)
        lists = sum(n * indexed(s, percent) for s, n in sizes.items() if _listed(s, percent, boundary))
        return pairs + lists * per_entry

    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def _may_link(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share so many indexed shingles can still be similar.

    One of the two has shown all its shingles up to the other's last indexed one; beyond these it can
    only share what it has not shown.
    """
    needed = F.ceil(percent * (a + b) / (100 + percent))
    unseen = F.ceil(percent * F.greatest(a, b) / 100) - 1
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (shared + unseen >= needed)


def differences(head: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Compare a set with its head: (similar, how many differences must be shown, the differences).

    Sets x and y are similar when their symmetric difference has at most ``r * (|x| + |y|)`` elements,
    with ``r = (100 - percent) / (100 + percent)``.  If x is not similar to the head, x and y have more
    than ``(|y's differences| + r * (|head| - |y|)) / 2`` differences from the head in common.  One of
    them is then among the first few of y's, in an order that all the family shares: elements that the
    head lacks come first.
    """
    added = np.setdiff1d(own, head, assume_unique=True)
    missing = np.setdiff1d(head, own, assume_unique=True)
    apart, whole, rest = len(added) + len(missing), 100 + percent, 100 - percent
    similar = whole * apart <= rest * (len(head) + len(own))
    common = (whole * apart + rest * (len(head) - len(own))) // (2 * whole) + 1
    return similar, max(0, apart - common + 1), np.concatenate((added, missing))


def _compare_with_heads(percent: int):
    """The differences of documents (b) from their heads (a); documents similar to the head only show the first few.

    Documents that have less than half in common with the head are no family of it and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, near = [], []
            for left, right in zip(batch["left_set"], batch["right_set"], strict=True):
                head, own = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                similar, shown, found = differences(head, own, percent)
                rows.append((similar, len(own), len(found), shown, (found[:shown] if similar else found).view(np.int64)))
                near.append(similar or 3 * len(found) <= len(head) + len(own))
            rows = [row for row, kept in zip(rows, near, strict=True) if kept]
            similar, size, apart, shown, found = zip(*rows, strict=True) if rows else ((),) * 5
            ids = batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
            yield pa.record_batch(
                {
                    "a": ids["a"],
                    "b": ids["b"],
                    "similar": pa.array(similar, pa.bool_()),
                    "size": pa.array(size, pa.int64()),
                    "apart": pa.array(apart, pa.int64()),
                    "shown": pa.array(shown, pa.int32()),
                    "differences": pa.array(found, pa.list_(pa.int64())),
                }
            )

    return run


def _verify(percent: int):
    """Keep the pairs whose sets are similar enough, by exact counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_sets(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of document ids with both shingle sets.  Only documents in a pair are read in full."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [shingle_set(text.as_py(), width).tobytes() for text in batch["text"]]
            yield pa.record_batch({"id": batch["doc_id"], "set": pa.array(found, pa.binary())})

    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    small = ids.count() <= BROADCAST_IDS
    members = materialize(
        docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi").mapInArrow(sets, "id long, set binary"),
        "candidate-sets",
    )
    left, right = (members.select(F.col("id").alias(k), F.col("set").alias(f"{s}_set")) for k, s in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set")


def _within_families(compared: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of documents with the same head, at least one of which is not similar to it."""
    facts = ["b", "similar", "size", "apart", "shown"]
    open_ones = compared.where("not similar").select("a", *facts, F.explode("differences").alias("difference"))
    others = compared.select(
        "a",
        F.explode(F.slice("differences", F.lit(1), F.col("shown"))).alias("difference"),
        *(F.col(c).alias(f"other_{c}") for c in facts),
    )
    whole, rest = 100 + percent, 100 - percent
    needed = whole * (F.col("apart") + F.col("other_apart")) - rest * (F.col("size") + F.col("other_size"))
    return (
        open_ones.join(others, ["a", "difference"])
        .where("b != other_b and (other_similar or b < other_b)")
        .groupBy(F.col("b").alias("a"), F.col("other_b").alias("b"))
        .agg(F.count("*").alias("met"), F.first(needed).alias("needed"), F.first(F.expr("other_apart - other_shown")).alias("unseen"))
        .where(2 * whole * (F.col("met") + F.col("unseen")) >= F.col("needed"))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs`` (doc_id, text).

    Documents link when ``100 * intersection >= percent * union`` of their sets of ``width``-word
    shingles; ``component_id`` is the smallest doc_id in reach over links.  A text with fewer words
    has its whole word sequence as its only shingle.  Texts that are null or have no words link with
    nothing, and so do rows without doc_id.  Rows that repeat a doc_id with another text share their
    links.
    """
    docs = docs.select("doc_id", "text")
    facts = materialize(docs.mapInArrow(_set_facts(width), "doc_id long, n_shingles long, digest binary"), "shingle-sets")
    usable = facts.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    equal = usable.groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")
    )
    most_copied = equal.where("copies > 1").orderBy(F.desc("copies"), "digest").limit(COMMON_SHINGLES).toArrow()
    copies = dict(zip(most_copied["digest"].to_pylist(), most_copied["rep"].to_pylist(), strict=True))
    repeated = docs.mapInArrow(_repeated(width), "shingle long, n_docs long").groupBy("shingle").agg(F.sum("n_docs").alias("n_docs"))
    repeated = materialize(repeated, "repeated-shingles")
    common = repeated.orderBy(F.desc("n_docs"), "shingle").limit(COMMON_SHINGLES).toArrow()["shingle"].to_numpy()
    boundary = _boundary(equal, repeated, percent)

    entries = docs.where(F.col("doc_id").isNotNull()).mapInArrow(
        _index_entries(width, percent, boundary, common[::-1].copy().view(np.uint64), copies),
        "key long, doc_id long, n_shingles long, strong boolean, often boolean",
    )
    # Common keys are known to be shared and are spread over tasks; the others meet their like.
    spread = F.when(F.col("often"), F.pmod("doc_id", F.lit(64))).otherwise(0)
    index = materialize(
        entries.repartition("key", spread).sortWithinPartitions("key").mapInArrow(
            _shared_only, "key long, doc_id long, n_shingles long, strong boolean, often boolean"
        ).select("key", "doc_id", "n_shingles", F.when(F.col("strong"), 1 << 40).otherwise(1).alias("weight")),
        "inverted-lists",
    )

    # First round: each document against the head of its lists with which it shares most.
    shared = index.groupBy("doc_id").agg((F.count("*") / F.first("n_shingles")).alias("shared_part"))
    heads = (
        index.join(shared, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("shared_part", -F.col("doc_id"), "doc_id", "n_shingles")).alias("head"))
    )
    to_heads = (
        index.join(heads, "key")
        .where(F.col("head.doc_id") != F.col("doc_id"))
        .groupBy(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .agg(F.sum("weight").alias("shared"), F.first("head.n_shingles").alias("n_a"), F.first("n_shingles").alias("n_b"))
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        # Lists that another document heads are not counted here, so twice the number is allowed for.
        .withColumn("likely", _may_link(2 * F.col("shared"), F.col("n_a"), F.col("n_b"), percent))
        .groupBy("b")
        .agg(F.max(F.struct("likely", "shared", -F.col("a"), "a")).alias("best"))
        .select("b", "best.a", "best.likely")
    )
    to_heads = materialize(to_heads, "nearest-heads")
    large = to_heads.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") >= LARGE_FAMILY).select("a", F.lit(True).alias("large"))
    to_heads = to_heads.join(large, "a", "left").where("likely or large")
    compared = materialize(
        _with_sets(materialize(to_heads.select("a", "b"), "head-pairs"), docs, width).mapInArrow(
            _compare_with_heads(percent),
            "a long, b long, similar boolean, size long, apart long, shown int, differences array<long>",
        ),
        "differences-from-heads",
    )
    near_heads = compared.where("similar").select("a", "b")

    # Second round: candidates within families by their differences, all others by the lists.
    groups = connected_components(near_heads).withColumnRenamed("node", "doc_id")
    families = compared.select(F.col("b").alias("doc_id"), F.col("a").alias("family"))
    grouped = materialize(
        index.join(groups, "doc_id", "left")
        .join(families, "doc_id", "left")
        .withColumns({"component": F.coalesce("component", "doc_id"), "family": F.coalesce("family", "doc_id")}),
        "grouped-lists",
    )
    largest = (
        grouped.groupBy("key", "family")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("family", F.struct("n", "family")).alias("largest"), F.count("*").alias("families"))
        .where("families > 1")
    )
    mixed = grouped.join(largest, "key")
    others = mixed.where("family != largest").select(
        "key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n_shingles", "component", "family"))
    )
    across = (
        mixed.join(others, "key")
        .where("component != other_component and family != other_family and (family = largest or doc_id < other_doc_id)")
        .where(100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles"))
        .groupBy(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
        .agg(F.sum("weight").alias("shared"), F.first("n_shingles").alias("n_a"), F.first("other_n_shingles").alias("n_b"))
        .where(_may_link(F.col("shared"), F.col("n_a"), F.col("n_b"), percent))
    )
    candidates = materialize(across.select("a", "b").union(_within_families(compared, percent)), "open-pairs")
    across_groups = materialize(
        _with_sets(candidates, docs, width).mapInArrow(_verify(percent), "a long, b long"), "similar-pairs"
    )

    components = connected_components(near_heads.union(across_groups)).withColumnRenamed("node", "rep")
    classes = equal.join(components, "rep", "left").select("digest", F.coalesce("component", "rep").alias("component_id"))
    return facts.join(classes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
