"""Groups of rows that lie close together, each described by the mean of its rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.persist import materialize

MARGIN = 1e-6


def _distance(features: list[str], centre) -> Column:
    return F.sqrt(sum(((F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(features, centre)), F.lit(0.0)))


def _nearest(features: list[str], centres: np.ndarray) -> Column:
    """The distance to and the number of the nearest centre."""
    return F.array_min(F.array(*[
        F.struct(_distance(features, c).alias("distance"), F.lit(i).alias("group_id")) for i, c in enumerate(centres)]))


def group_rows(df: DataFrame, id_col: str, features: list[str], k: int, tolerance: float = 0.001) -> DataFrame:
    """(id, group_id, distance): ``k`` groups of rows with similar ``features``, and each row's distance to its group's mean.

    Equal rows share a group, and no group is empty; with up to ``k`` different rows each is a group. K-means
    gives the first centres. They then move to the means of their groups until at most a ``tolerance`` of the
    rows lies closer to another group's mean. Only the centres reach the driver.
    """
    rows = materialize(df.select(id_col, *features), "profiles")
    spots = materialize(rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("weight")), "distinct-profiles")
    few = spots.limit(k + 1).collect()
    if not few:
        return rows.select(id_col, F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    if len(few) <= k:
        centres = np.array([[r[c] for c in features] for r in few])
        return rows.select(id_col, _nearest(features, centres).alias("g")).select(id_col, "g.group_id", "g.distance")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(spots)
    start = KMeans(k=k, seed=1, maxIter=50, weightCol="weight").fit(vectors).clusterCenters()
    centres = _without_gaps(spots, features, np.array(start), k)
    while True:
        grouped = spots.withColumn("group_id", _nearest(features, centres)["group_id"])
        means = grouped.groupBy("group_id").agg(*[(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in features]).collect()
        moved = np.array([[r[c] for c in features] for r in sorted(means, key=lambda r: r.group_id)])
        own = F.element_at(F.array(*[_distance(features, c) for c in moved]), F.col("group_id") + 1)
        if len(moved) == k:
            astray = own > _nearest(features, moved)["distance"] + MARGIN
            share = grouped.agg(F.sum(F.when(astray, F.col("weight")).otherwise(0.0)) / F.sum("weight")).first()[0]
            if share <= tolerance:
                break
        centres = _without_gaps(spots, features, moved, k)
    placed = rows.withColumn("group_id", _nearest(features, centres)["group_id"])
    return placed.select(id_col, "group_id", own.alias("distance"))


def _without_gaps(spots: DataFrame, features: list[str], centres: np.ndarray, k: int) -> np.ndarray:
    """``centres``, filled up to ``k`` with the rows farthest from all of them."""
    while len(centres) < k:
        far = spots.agg(F.max_by(F.struct(*features), _nearest(features, centres)["distance"]).alias("row")).first().row
        centres = np.vstack([centres, [far[c] for c in features]])
    return centres
