"""The nearest rows of every row, by exact distance, without comparing all pairs.

Points are divided into boxes of neighbours by a k-d tree over a sample. Within its own box a point finds k others,
the farthest of which bounds how far its true neighbours can be; it then visits only the boxes that lie within
that reach. Rows at the same place are reduced to the few that can be neighbours at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.persist import materialize
from cadenza.operators.skew import salted_join

DIGITS = 6
# Distances that round alike differ by less than this.
MARGIN = 10.0 ** -DIGITS
BOX_ROWS = 1_000
MAX_DEPTH = 14
SAMPLE_PER_BOX = 64
VISITS_PER_TASK = 50_000
STRIPE = 256


@dataclass
class Boxes:
    """A k-d tree as flat arrays: node i splits at ``cut[i]`` of ``axis[i]``; its children are 2i+1 and 2i+2."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @staticmethod
    def divide(sample: np.ndarray, depth: int) -> Boxes:
        """Split the sample ``depth`` times at the median of its widest axis."""
        axis, cut = np.zeros((1 << depth) - 1, int), np.zeros((1 << depth) - 1)
        held = {0: sample}
        for node in range(len(cut)):
            rows = held.pop(node)
            if len(rows):
                axis[node] = np.argmax(np.ptp(rows, axis=0))
                values = np.sort(rows[:, axis[node]])
                # Equal values stay together, so the median must leave something above it.
                below = values[values < values[-1]]
                cut[node] = min(values[(len(values) - 1) // 2], below[-1]) if len(below) else values[-1]
            right = rows[:, axis[node]] > cut[node]
            held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
        return Boxes(depth, axis, cut)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's box."""
        node, at = np.zeros(len(points), int), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[at, self.axis[node]] > self.cut[node])
        return node - len(self.cut)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    total = np.zeros((len(a), len(b)))
    for axis in range(a.shape[1]):
        total += np.square(a[:, axis, None] - b[None, :, axis])
    return np.sqrt(total, out=total)


def _points(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def nearest_rows(points: DataFrame, id_col: str, features: list[str], k: int = 10) -> DataFrame:
    """(id, rank 1..k, neighbour, distance): the ``k`` rows of ``points`` nearest to each of them.

    Order is by distance rounded to 6 decimals, then by the neighbour's id. Ids must be unique; with ``k`` or fewer
    other rows all of them are neighbours.
    """
    here = materialize(points.select(F.col(id_col).alias("id"), F.array(*[F.col(c).cast("double") + 0.0 for c in features]).alias("x")), "points")
    # Of rows at one place only the k + 1 with the smallest ids can be anybody's neighbours.
    place = Window.partitionBy("x").orderBy("id")
    leading = materialize(here.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1), "leading-points")
    found = _search(leading.select("id", "x"), k)
    # The rest have the same neighbours as the last of these.
    last = leading.where(F.col("place") == k + 1).select("x", F.col("id").alias("last"))
    alike = salted_join(here, last, ["x"], spread_by="id").where("id > last").select("id", "last")
    copied = salted_join(alike, found.withColumnRenamed("id", "last"), ["last"], spread_by="id").select(found.columns)
    out = found.unionByName(copied)
    return out.select(F.col("id").alias(id_col), "rank", "neighbour", "distance")


def _search(points: DataFrame, k: int) -> DataFrame:
    n = points.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(n, 1) / BOX_ROWS)))))
    share = min(1.0, SAMPLE_PER_BOX * 2**depth / max(n, 1))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = points.where(chosen).select("x").toPandas()["x"] if depth else pd.Series([], dtype=object)
    boxes = Boxes.divide(_points(sample).reshape(len(sample), -1), depth) if len(sample) else Boxes(0, np.zeros(0, int), np.zeros(0))

    @F.pandas_udf("int")
    def box_of(x: pd.Series) -> pd.Series:
        return pd.Series(boxes.of(_points(x)) if len(x) else [], dtype="int32")

    placed = materialize(points.withColumn("box", box_of("x")), "placed-points")
    size = placed.select(F.size("x")).first()
    if size is None:
        return points.sparkSession.createDataFrame([], "id long, rank int, neighbour long, distance double")
    edges = placed.groupBy("box").agg(*[f(F.col("x")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(size[0])]).toPandas()
    number, edges = edges["box"].to_numpy(), edges.drop(columns="box").to_numpy()
    low, high = edges[:, :size[0]], edges[:, size[0]:]

    def reach(rows: pd.DataFrame) -> pd.DataFrame:
        """Every box that can hold one of the k nearest of each row of a box."""
        x, out = _points(rows["x"]), []
        for at in range(0, len(x), STRIPE):
            part = x[at:at + STRIPE]
            # The row itself is among the k + 1 nearest.
            near = np.partition(_distances(part, x), k, axis=1)[:, k] + MARGIN if len(x) > k else np.full(len(part), np.inf)
            gap = np.zeros((len(part), len(number)))
            for axis in range(part.shape[1]):
                value = part[:, axis, None]
                gap += np.square(np.maximum(0, np.maximum(low[None, :, axis] - value, value - high[None, :, axis])))
            row, box = np.nonzero(np.sqrt(gap) <= near[:, None])
            out.append(pd.DataFrame({"id": rows["id"].to_numpy()[at + row], "x": rows["x"].to_numpy()[at + row],
                                     "near": near[row], "box": number[box]}))
        return pd.concat(out)

    visits = materialize(placed.groupBy("box").applyInPandas(reach, "id long, x array<double>, near double, box int"), "visits")
    # One row per box, at most 2 ** MAX_DEPTH.
    parts = F.broadcast(visits.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / VISITS_PER_TASK).cast("int").alias("parts")))
    visitors = visits.join(parts, "box").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    residents = placed.join(parts, "box").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def meet(guests: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        """The hosts within reach of each guest that can be among its k nearest."""
        out, x, ids = [], _points(hosts["x"]).reshape(len(hosts), -1), hosts["id"].to_numpy()
        for at in range(0, len(guests), STRIPE):
            part = guests.iloc[at:at + STRIPE]
            distance = _distances(_points(part["x"]), x)
            near = part["near"].to_numpy()
            if len(x) > k:
                near = np.minimum(near, np.partition(distance, k, axis=1)[:, k] + MARGIN)
            row, host = np.nonzero(distance <= near[:, None])
            out.append(pd.DataFrame({"id": part["id"].to_numpy()[row], "neighbour": ids[host], "distance": distance[row, host]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "neighbour": [], "distance": []})

    pairs = visitors.groupBy("box", "part").cogroup(residents.groupBy("box", "part")).applyInPandas(
        meet, "id long, neighbour long, distance double").where("id <> neighbour")
    order = Window.partitionBy("id").orderBy(F.round("distance", DIGITS), "neighbour")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(ranked.select("id", "rank", "neighbour", "distance"), "nearest-rows")
