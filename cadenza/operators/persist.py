"""Cutting lineage by writing an intermediate table to the shared checkpoint folder.

An index or warehouse table that several later steps read is computed once,
written as Parquet below ``spark.checkpoint.dir`` and read back. Later steps
then prune columns and push filters into that scan instead of re-planning
the whole derivation, and a lost executor only costs a re-read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cadenza.session import scratch_path


def materialize(df: DataFrame, name: str, sort_by: list[str] | None = None,
                compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and return a scan of it.

    ``sort_by`` orders rows within each file, so Parquet min/max statistics
    let later filters on those columns skip row groups. ``compression`` names a
    codec other than the session's.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """``materialize``, with aggregates of the rows (such as ``rows=F.count("*")``) taken while they are written."""
    seen = Observation()
    stored = materialize(df.observe(seen, *[c.alias(n) for n, c in counts.items()]), name)
    return stored, seen.get


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder; a damaged one raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
