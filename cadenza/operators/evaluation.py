"""Relevance judgments, per-query retrieval metrics at k, and the judging sample.

Runs are tables (model, query_id, music_id, rank). Metrics are computed for
every judged query of every model, also when a run returned nothing for it;
unjudged results have grade 0 and relevant means grade >= 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import fold_name
from cadenza.operators import search
from cadenza.operators.blocks import count_ahead
from cadenza.operators.index import SearchIndex
from cadenza.operators.persist import materialize


def qrels_with_reasons(qrels: DataFrame, songs: DataFrame, queries: DataFrame) -> DataFrame:
    """Each distinct judgment row with the reason it is invalid, or null."""
    ids = songs.select(F.col("id").alias("music_id")).distinct().withColumn("_song", F.lit(True))
    qids = queries.select("query_id").distinct().withColumn("_query", F.lit(True))
    rows = qrels.dropDuplicates().join(ids, "music_id", "left").join(qids, "query_id", "left")
    reason = (
        F.when(F.col("rel").isNull(), "null_grade")
        .when((F.col("rel") < 0) | (F.col("rel") > 3), "grade_out_of_range")
        .when(F.col("_song").isNull(), "unknown_song")
        .when(F.col("_query").isNull(), "unknown_query")
    )
    return rows.withColumn("reason", reason).drop("_song", "_query")


def validate_qrels(qrels: DataFrame, songs: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per valid (query_id, music_id): the highest grade and the number of distinct grades."""
    valid = qrels_with_reasons(qrels, songs, queries).where(F.col("reason").isNull())
    return valid.groupBy("query_id", "music_id").agg(
        F.max("rel").cast("int").alias("rel"), F.countDistinct("rel").cast("int").alias("conflicts")
    )


def _judged(grades: DataFrame, models: list[str]) -> DataFrame:
    """(model, query_id) for every judged query and model; no cross join."""
    judged = grades.select("query_id").distinct()
    return judged.select(F.explode(F.array(*[F.lit(m) for m in models])).alias("model"), "query_id")


def per_query_metrics(run: DataFrame, grades: DataFrame, models: list[str], k: int = 5) -> DataFrame:
    """precision, recall, f1, ap and ndcg at k per (model, judged query)."""
    top = run.where(F.col("rank") <= k).join(grades.select("query_id", "music_id", "rel"), ["query_id", "music_id"], "left")
    top = top.withColumn("g", F.coalesce("rel", F.lit(0))).withColumn("hit", (F.col("g") >= 1).cast("int"))
    w = Window.partitionBy("model", "query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = top.withColumn("hits_so_far", F.sum("hit").over(w))
    per_run = top.groupBy("model", "query_id").agg(
        F.sum("hit").alias("hits"),
        F.sum(F.when(F.col("hit") == 1, F.col("hits_so_far") / F.col("rank")).otherwise(0.0)).alias("ap_sum"),
        F.sum((F.pow(F.lit(2.0), F.col("g")) - 1) / F.log2(F.col("rank") + 1)).alias("dcg"),
    )
    relevant = grades.groupBy("query_id").agg(F.sum((F.col("rel") >= 1).cast("int")).alias("R"))
    ideal_rank = Window.partitionBy("query_id").orderBy(F.col("rel").desc(), F.col("music_id"))
    ideal = (
        grades.withColumn("_r", F.row_number().over(ideal_rank))
        .where(F.col("_r") <= k)
        .groupBy("query_id")
        .agg(F.sum((F.pow(F.lit(2.0), F.col("rel")) - 1) / F.log2(F.col("_r") + 1)).alias("idcg"))
    )
    m = (
        _judged(grades, models)
        .join(per_run, ["model", "query_id"], "left")
        .join(relevant, "query_id", "left")
        .join(ideal, "query_id", "left")
        .fillna({"hits": 0, "ap_sum": 0.0, "dcg": 0.0, "R": 0, "idcg": 0.0})
    )
    p = F.col("hits") / F.lit(float(k))
    r = F.when(F.col("R") > 0, F.col("hits") / F.col("R")).otherwise(0.0)
    m = m.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    ap = F.when(F.col("R") > 0, F.col("ap_sum") / F.least(F.col("R"), F.lit(k))).otherwise(0.0)
    ndcg = F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).otherwise(0.0)
    return m.select(
        "model", "query_id",
        F.col("precision").cast("double").alias("precision"),
        F.col("recall").cast("double").alias("recall"),
        f1.cast("double").alias("f1"), ap.cast("double").alias("ap"), ndcg.cast("double").alias("ndcg"),
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Mean of each metric per model over its judged queries."""
    return metrics.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.avg("ap").alias("map"), F.avg("ndcg").alias("ndcg"),
    )


RUN = ["model", "query_id"]


def places(index: SearchIndex, qterms: DataFrame, wanted: DataFrame) -> DataFrame:
    """(model, query_id, music_id, rank) of the ``wanted`` songs that match, in the whole ordering of their query's matches.

    A rank is one more than the number of songs ahead. Every task counts how many of its songs fall between
    two wanted ones, so the songs that match a common word are never sorted in one place.
    """
    runs = []
    for model, scores, blocks, impact in (("tfidf", search.tfidf_scores, search.tfidf_blocks, search.tfidf_impact),
                                          ("bm25", search.bm25_scores, search.bm25_blocks, search.bm25_impact(index.k1, index.b))):
        pairs = wanted.where(F.col("model") == model).select("query_id", "music_id")
        place = F.struct((-F.col("score")).alias("score"), "music_id")
        order = F.struct((-F.round("score", 6)).alias("rounded"), "music_id", place.alias("mark"))
        marks = scores(index, qterms, pairs=pairs).groupBy("query_id").agg(F.array_sort(F.collect_list(order)).alias("marks"))
        marks = materialize(marks.select("query_id", F.col("marks.mark").alias("marks")), "marked-songs")
        ahead = blocks(index, qterms, "at int, n long", count_ahead(impact), requests=marks)
        # As many rows per query as it has wanted songs, and one more.
        counted = ahead.groupBy("query_id", "at").agg(F.sum("n").alias("n"))
        mark = marks.select("query_id", F.posexplode("marks").alias("at", "mark"))
        upto = mark.join(counted, ["query_id", "at"], "left").withColumn(
            "rank", F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("query_id").orderBy("at")).cast("int"))
        runs.append(upto.select(F.lit(model).alias("model"), "query_id", "mark.music_id", "rank"))
    return runs[0].unionByName(runs[1])


def explain_runs(index: SearchIndex, qterms: DataFrame, grades: DataFrame, k: int = 5) -> DataFrame:
    """What lies behind the metrics at ``k``: every result and every relevant song of each model and judged query.

    ``rank`` is the song's place among all its query's matches, ``missing_terms`` are the query's terms that it lacks, and
    ``outcome`` is 'found', 'irrelevant', 'unjudged' or 'missed'.
    """
    judged = materialize(qterms.join(grades.select("query_id").distinct(), "query_id", "left_semi"), "judged-terms")
    runs = {"tfidf": search.tfidf_search(index, judged, k), "bm25": search.bm25_search(index, judged, k)}
    tfidf, bm25 = [run.select(F.lit(m).alias("model"), "query_id", "music_id", F.lit(True).alias("shown")) for m, run in runs.items()]
    top = tfidf.unionByName(bm25)
    relevant = grades.where("rel >= 1").select(F.explode(F.array(*map(F.lit, runs))).alias("model"), "query_id", "music_id")
    rows = materialize(top.join(relevant, [*RUN, "music_id"], "full"), "explained-songs")
    pairs = rows.select("query_id", "music_id").distinct()
    held = search.query_hits(index, judged, pairs).groupBy("query_id", "music_id").agg(
        F.collect_set("term").alias("held"))
    terms = judged.groupBy("query_id").agg(F.collect_set("term").alias("terms"))
    none = F.array().cast("array<string>")
    missing = F.array_sort(F.array_except(F.coalesce("terms", none), F.coalesce("held", none)))
    graded = grades.select("query_id", "music_id", F.col("rel").alias("grade"))
    outcome = (F.when(F.col("shown").isNull(), "missed").when(F.col("grade").isNull(), "unjudged")
               .when(F.col("grade") >= 1, "found").otherwise("irrelevant"))
    return (
        rows.join(places(index, judged, rows), [*RUN, "music_id"], "left").join(graded, ["query_id", "music_id"], "left")
        .join(held, ["query_id", "music_id"], "left").join(terms, "query_id", "left")
        .select(*RUN, "music_id", "grade", "rank", missing.alias("missing_terms"), outcome.alias("outcome"))
    )


def tune_bm25(index: SearchIndex, qterms: DataFrame, grades: DataFrame, k1s: list[float], bs: list[float],
              heldout: Column, k: int = 5) -> DataFrame:
    """One row per (k1, b): mean nDCG at ``k`` over tuning and ``heldout`` queries, and whether the pair is ``chosen``.

    All pairs are scored in one reading of the judged queries' postings. Chosen is the best on the tuning
    queries, to 6 decimals; ties go to the smallest k1, then b.
    """
    pairs = [(k1, b) for k1 in k1s for b in bs]
    judged = qterms.join(grades.select("query_id").distinct(), "query_id", "left_semi")
    scores = search.best_by_bm25(index, judged, k, pairs).withColumn("model", F.col("pair").cast("string"))
    run = search.top_k(scores, k, ["model", "query_id"])
    metrics = per_query_metrics(run, grades, [str(i) for i in range(len(pairs))], k)
    means = metrics.groupBy("model").agg(
        F.avg(F.when(~heldout, F.col("ndcg"))).alias("tuning_ndcg"), F.avg(F.when(heldout, F.col("ndcg"))).alias("heldout_ndcg"))
    grid = grades.sparkSession.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(pairs)], "model string, k1 double, b double")
    # One row per pair of the grid.
    order = Window.orderBy(F.round("tuning_ndcg", 6).desc_nulls_last(), "k1", "b")
    return grid.join(means, "model", "left").select("k1", "b", "tuning_ndcg", "heldout_ndcg", (F.row_number().over(order) == 1).alias("chosen"))


def stratified_sample(songs: DataFrame, n: int = 400, seed: int = 42) -> DataFrame:
    """A repeatable genre-stratified sample of min(n, population) songs.

    Quotas are floor(n x share) with the leftover units going to the largest
    remainders (ties by stratum). Within a stratum the songs with the smallest
    MD5 of "seed:music_id" are taken. Every stratum takes at most n songs, so a
    per-task limit of n precedes the shuffle that ranks them.
    """
    pop = (
        songs.select(F.col("id").alias("music_id"), "genre").dropDuplicates(["music_id"])
        .select("music_id", F.coalesce(fold_name("genre"), F.lit("")).alias("stratum"))
    )
    sizes = pop.groupBy("stratum").agg(F.count(F.lit(1)).alias("size"))
    # Strata are the distinct genres: an aggregated table, ranked in one window.
    q = sizes.withColumn("total", F.sum("size").over(Window.partitionBy()))
    # Whole numbers keep equal remainders equal.
    q = q.withColumn("base", F.expr(f"size * {n}L div total")).withColumn("rest", F.col("size") * F.lit(n) % F.col("total"))
    left = F.lit(n) - F.sum("base").over(Window.partitionBy())
    order = Window.orderBy(F.col("rest").desc(), F.col("stratum").asc())
    q = q.withColumn("extra", (F.row_number().over(order) <= left).cast("long"))
    quotas = q.select("stratum", (F.col("base") + F.col("extra")).alias("quota"), "total")
    w = Window.partitionBy("stratum").orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("music_id").cast("string"))))
    ranked = pop.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    chosen = ranked.join(quotas, "stratum").where(
        (F.col("total") <= n) | (F.col("_r") <= F.col("quota"))
    )
    return chosen.select("music_id", "stratum")
