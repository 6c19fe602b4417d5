"""Hot keys: the salted join and the per-key choice give exact results when one key dominates."""

from pyspark.sql import functions as F

from cadenza.operators.common import keep_best_per_key
from cadenza.operators.search import top_k
from cadenza.operators.skew import salted_join


def test_salted_join_equals_plain_join_with_hot_key(spark):
    # Made-up rows: key "hot" holds 900 of 1000 large-side rows.
    large = spark.createDataFrame(
        [(i, "hot" if i < 900 else f"k{i % 7}") for i in range(1000)], "music_id long, album string"
    )
    small = spark.createDataFrame(
        [("hot", "t1", 2), ("hot", "t2", 5), ("k1", "t3", 1), ("k3", "t4", 4), ("zz", "t5", 9)],
        "album string, term string, n long",
    )
    salted = salted_join(large, small, ["album"], spread_by="music_id", rows_per_task=100)
    plain = large.join(small, ["album"])
    cols = ["music_id", "album", "term", "n"]
    assert sorted(map(tuple, salted.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    known = salted_join(large, small, ["album"], "music_id", rows_per_task=100,
                        counts=large.groupBy("album").count().withColumnRenamed("count", "_rows"))
    assert sorted(map(tuple, known.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    counts = large.groupBy("album").count()
    buckets = counts.where("album = 'hot'").select(F.ceil(F.col("count") / 100).alias("b")).first().b
    assert buckets == 9


def test_keep_best_per_key_with_hot_key(spark):
    rows = [("a", None, "x"), ("a", 5, "y"), ("a", 5, "b"), ("b", 1, "z")] + [("a", 3, f"r{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, pop int, name string")
    got = {r.k: (r.pop, r.name) for r in keep_best_per_key(df, ["k"], [("pop", True), ("name", False)], ["pop", "name"]).collect()}
    assert got == {"a": (5, "b"), "b": (1, "z")}


def test_top_k_with_a_limit_per_query_equals_plain_ranking(spark):
    rows = [("q1", f"m{i:03}", float(i % 7), 5) for i in range(400)] + [("q2", "m1", 1.0, 3)]
    scores = spark.createDataFrame(rows, "query_id string, music_id string, score double, k int")
    got = sorted((r["query_id"], r["rank"], r["music_id"]) for r in top_k(scores, "k").collect())
    best = sorted((r for r in rows if r[0] == "q1"), key=lambda r: (-r[2], r[1]))[:5]
    assert got == [("q1", i, r[1]) for i, r in enumerate(best, 1)] + [("q2", 1, "m1")]
