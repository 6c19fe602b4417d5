"""Joins that stay balanced when one key owns a large share of the rows.

Adaptive execution splits a skewed join input by its bytes, but it cannot
see a join that multiplies rows: when every track of a hot album is joined
to that album's review text, one task would emit the whole product. The
salted join below counts rows per key on the large side, gives each key
ceil(count / rows_per_task) salt buckets, spreads the large side's rows over
them by a hash of a row id, and copies the small side once per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = 100_000,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``keys`` with hot keys split over several tasks.

    ``spread_by`` is a column of ``large`` whose hash places a row in one of
    its key's buckets. ``how`` is "inner" or "left" (keeping ``large``).
    ``counts`` (keys, ``_rows``) saves the counting where the rows per key of
    ``large`` are known; it must hold every key of ``small``.
    """
    if counts is None:
        counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = counts.select(
        *keys, F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_task))).cast("int").alias("_buckets")
    )
    large_s = large.join(buckets, keys, how).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.coalesce(F.col("_buckets"), F.lit(1))).cast("int")
    ).drop("_buckets")
    small_s = small.join(buckets, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    ).drop("_buckets")
    return large_s.join(small_s, keys + ["_salt"], how).drop("_salt")
