"""Column scaling over a whole table: min-max, z-score and log.

Statistics come from one global aggregation (combined map-side, one row)
and are attached as literals, so scaling adds no join and no shuffle of the
table. Nulls stay null; a column whose non-null values are all equal scales
to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.common import with_totals


def minmax_scale(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Replace or add columns scaled to [0, 1]; ``cols`` maps source column to output name."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_min_{c}"), F.max(c).cast("double").alias(f"_max_{c}")]
    out = with_totals(df, df.agg(*aggs))
    for c, name in cols.items():
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(
            name,
            F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)),
        )
    return out.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def zscore_scale(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Replace or add columns as (x - mean) / population standard deviation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    out = with_totals(df, df.agg(*aggs))
    for c, name in cols.items():
        mean, sd = F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        out = out.withColumn(
            name,
            F.when(F.col(c).isNull(), F.lit(None).cast("double")).when((sd == 0) | sd.isNull(), F.lit(0.0)).otherwise((F.col(c) - mean) / sd),
        )
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def log_scale(df: DataFrame, cols: dict[str, str], positive_only: bool = False) -> DataFrame:
    """Replace or add columns as ln(1 + x); with ``positive_only`` values <= 0 become null."""
    out = df
    for c, name in cols.items():
        x = F.col(c).cast("double")
        out = out.withColumn(name, F.when(x > 0, F.log1p(x)) if positive_only else F.log1p(x))
    return out
