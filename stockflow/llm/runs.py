"""Rows that share a key, read one group after the other from sorted batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the rows where each group starts, and the end.

    ``batches`` must be sorted by the integer column ``key``.  Only the last, unfinished group is
    carried from batch to batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1][key][0].as_py() != keys[-1]:
            yield _group_starts(pa.Table.from_batches([*held, batch.slice(0, last)]), key)
            held = []
        elif not held and last:
            yield _group_starts(pa.table(batch.slice(0, last)), key)
        held.append(batch.slice(last))
    if held:
        yield _group_starts(pa.Table.from_batches(held), key)


def _group_starts(rows: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = rows[key].to_numpy()
    return rows, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
