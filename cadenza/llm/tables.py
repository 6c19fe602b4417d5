"""Fixed-size count tables over a whole corpus, summed in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_PART = 1 << 10


def sum_tables(df: DataFrame, add: Callable[[pd.DataFrame, np.ndarray], None], size: int) -> np.ndarray:
    """The sum over all tasks of a table of ``size`` counts to which ``add`` adds a batch of rows.

    Every task sends one table, cut in parts that are summed side by side; the driver gets one table,
    however large the corpus. ``size`` must be a multiple of 1,024.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            add(batch, table)
        parts = table.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(1))
        if len(used):
            narrow = parts[used].astype(np.min_scalar_type(int(table.max())))
            yield pd.DataFrame({"part": used, "width": narrow.itemsize, "counts": [p.tobytes() for p in narrow]})

    def total(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = np.zeros(_PART, np.int64)
        for row in rows:
            for width, counts in zip(row["width"], row["counts"], strict=True):
                out += np.frombuffer(counts, f"<u{width}").astype(np.int64)
        yield pd.DataFrame({"part": [key[0]], "width": 8, "counts": [out.tobytes()]})

    schema = "part long, width int, counts binary"
    table = np.zeros((size // _PART, _PART), np.int64)
    for row in df.mapInPandas(count, schema).groupBy("part").applyInPandas(total, schema).toLocalIterator():
        table[row.part] = np.frombuffer(row.counts, "<i8")
    return table.reshape(-1)
