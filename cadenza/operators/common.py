"""Small shared helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate (corpus size, means, ranges) to every row.

    The aggregate is computed once, combined map-side, and its single row
    comes back as typed literals, so the plan of ``df`` gains neither a join
    nor a shuffle.
    """
    row = totals.first()
    values = row.asDict() if row is not None else {f.name: None for f in totals.schema.fields}
    return df.select("*", *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in totals.schema.fields])


def keep_best_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, bool]], keep: list[str]) -> DataFrame:
    """The most preferred row per key, as an aggregation rather than a window.

    ``order`` lists (column, descending) pairs; nulls sort last in either
    direction, and later pairs break ties. ``keep`` names the columns of the
    chosen row to return. The choice is a ``min`` over an ordered struct,
    which Spark combines map-side, so a key holding a large share of the rows
    is reduced in every task before the shuffle instead of sorted in one.
    Numeric columns may be descending; string columns must be ascending.
    """
    fields = []
    for i, (col, descending) in enumerate(order):
        c = F.col(col)
        fields += [c.isNull().alias(f"_n{i}"), (-c if descending else c).alias(f"_v{i}")]
    fields += [F.col(c).alias(f"_k_{c}") for c in keep]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._k_{c}").alias(c) for c in keep])
