"""Nearest rows against brute force, on made-up points and on the catalogue."""

import numpy as np
import pytest

from cadenza.operators import neighbours
from cadenza.plans import search


def brute(ids, x, k):
    out = {}
    for i, p in zip(ids, x, strict=True):
        d = np.sqrt(((x - p) ** 2).sum(1))
        order = sorted((j for j in range(len(ids)) if ids[j] != i), key=lambda j: (round(d[j], 6), ids[j]))[:k]
        out[int(i)] = [(int(ids[j]), float(d[j])) for j in order]
    return out


def found(df, id_col, other):
    out = {}
    for r in df.orderBy(id_col, "rank").collect():
        out.setdefault(r[id_col], []).append((r[other], r.distance))
        assert r["rank"] == len(out[r[id_col]])
    return out


def assert_same(got, want):
    assert got.keys() == {i for i, near in want.items() if near}
    for i, near in got.items():
        assert [j for j, _ in near] == [j for j, _ in want[i]], i
        assert np.allclose([d for _, d in near], [d for _, d in want[i]], atol=1e-12)


def test_boxes_visits_and_ties(spark, monkeypatch):
    """Clusters, outliers, a third of all rows at one place, and a grid full of ties."""
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(0, 1, (300, 3)), rng.normal(8, 0.01, (200, 3)), rng.normal(0, 50, (20, 3)),
                        np.tile([1.0, 1.0, 1.0], (400, 1)), rng.integers(0, 4, (200, 3)).astype(float)])
    ids = rng.permutation(len(x)) * 3
    monkeypatch.setattr(neighbours, "BOX_ROWS", 40)
    monkeypatch.setattr(neighbours, "VISITS_PER_TASK", 50)
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, x, strict=True)], "id long, a double, b double, c double")
    assert_same(found(neighbours.nearest_rows(df, "id", ["a", "b", "c"], 10), "id", "neighbour"), brute(ids, x, 10))


@pytest.mark.parametrize("n", [0, 1, 4])
def test_few_rows(spark, n):
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "id long, a double")
    want = brute(np.arange(n), np.arange(n, dtype=float)[:, None], 10)
    assert_same(found(neighbours.nearest_rows(df, "id", ["a"], 10), "id", "neighbour"), want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_similar_tracks(spark, data_dir, sf):
    features = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness"]
    songs = spark.read.parquet(f"{data_dir}/{sf}/songs.parquet").select("id", *features).toPandas().drop_duplicates("id").set_index("id")
    scaled = (songs - songs.min()) / (songs.max() - songs.min())
    scaled["loudness"] = (songs["loudness"] - songs["loudness"].mean()) / songs["loudness"].std(ddof=0)
    scaled = scaled.dropna()
    got = found(search.similar_tracks(spark, f"{data_dir}/{sf}"), "music_id", "similar_id")
    want = brute(scaled.index.to_numpy(), scaled.to_numpy(), 10)
    assert got.keys() == want.keys()
    for i, near in got.items():
        assert np.allclose([d for _, d in near], [d for _, d in want[i]], atol=2e-6)
