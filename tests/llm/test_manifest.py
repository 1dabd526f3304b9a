"""Merkle manifests against a tree built level by level."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from stockflow.llm.manifest import append_nodes, build_manifest, check_rows, log_position, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1 : (at ^ 1) + 1]
        at >>= 1
    return found


def test_positions_find_every_node_of_any_tree():
    for size in range(1, 70):
        levels = levels_over([h(str(k)) for k in range(size)])
        log = append_nodes(levels[0], len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        for level, nodes in enumerate(levels):
            assert [log[log_position(level, at, size)] for at in range(len(nodes))] == nodes


def expected(rows):
    """rows: (id, group, leaf, shown) -> the wanted output rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = {g: levels_over([r[2] for r in members]) for g, members in groups.items()}
    top = levels_over([levels[-1][0] for levels in trees.values()])
    root, out = top[-1][0], []
    for k, (g, members) in enumerate(groups.items()):
        for at, (i, _, leaf, shown) in enumerate(members):
            path = siblings(trees[g], at) + siblings(top, k)
            out.append((i, leaf, trees[g][-1][0], root, h(*path), leaf == shown))
    return out


def test_manifest_matches_a_plain_tree(spark):
    """A group of several blocks, small groups, a group of one, no group; repeated rows and a row without id."""
    rng = random.Random(1)
    rows = [(k, "large") for k in range(9001)] + [(k, f"g{k % 7}") for k in range(9001, 9100)]
    rows += [(10_000, "é"), (10_001, None), (10_002, None), (5, "large"), (5, "large"), (None, "g1")]
    rows = [(i, g, h(str(i), str(g)), h("changed") if rng.random() < 0.1 else h(str(i), str(g))) for i, g in rows]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, shown string").repartition(6)
    got = check_rows(build_manifest(frame, "lang", "doc_id"), "doc_id", "shown").collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got]
    once = {x for x in expected(rows) if x[0] != 5}
    assert {x for x in found if x[0] != 5} == once and len(found) == len(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "en", h("x"), h("x"))], "doc_id long, lang string, leaf string, shown string")
    row = check_rows(build_manifest(one, "lang", "doc_id"), "doc_id", "shown").first()
    assert (row.leaf, row.subroot, row.root, row.folded_root) == (h("x"),) * 4
    assert row.proof_sha256 == h() and row.verified
    assert check_rows(build_manifest(one.limit(0), "lang", "doc_id"), "doc_id", "shown").count() == 0


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (11, "", "é"), (1, "1", "é")], "a long, b string, c string")
    digests = [r[0] for r in rows.select(row_digest("a", "b", F.col("c"))).collect()]
    assert digests == [h("1:1-2:é"), h("1:10:2:é"), h("2:110:2:é"), h("1:11:12:é")]
