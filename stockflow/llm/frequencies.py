"""Document frequencies of hashed features, counted over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Frequencies(NamedTuple):
    """``documents[k]``: how many documents have feature k; ``n_docs`` rows with ``n_features`` occurrences in all."""

    documents: np.ndarray
    n_docs: int
    n_features: int


def document_frequencies(docs: DataFrame, features: Callable[[str | None], np.ndarray], size: int) -> Frequencies:
    """Count, for each of ``size`` hash buckets, the rows of ``docs`` whose text has a feature in it.

    ``features`` gives the bucket of every occurrence in a text.  Each task sums its own rows, so a
    task sends at most ``size`` + 2 rows and the driver receives at most as many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = features(text.as_py())
                total[np.unique(found)] += 1
                total[size:] += (1, len(found))
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    summed = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = summed.toArrow()
    total = np.zeros(size + 2, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return Frequencies(total[:size], int(total[size]), int(total[size + 1]))
