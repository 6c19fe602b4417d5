"""Retrieval over the index: Boolean AND/OR, TF-IDF cosine and BM25.

Every search answers a whole table of queries at once. Query terms are
analyzed with the corpus analyzer, and only the posting lists of query terms
are read. Ranked searches score blocks of documents and queries in arrays, so
only each block's best documents are shuffled; Boolean searches and scores of
given pairs join the terms to the postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER, Analyzer
from cadenza.operators.blocks import best_documents, match_blocks
from cadenza.operators.documents import MEASURE_COLUMNS
from cadenza.operators.index import BUCKET, SearchIndex, term_bucket
from cadenza.operators.persist import materialize
from cadenza.operators.skew import salted_join

CANDIDATE_PARTS = 64
BEST = "music_id long, pair int, score double"


def query_terms(queries: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER, id_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """(id, term, qtf): distinct analyzed terms of each query with their count in the query."""
    return (
        queries.select(id_col, F.explode(analyzer.terms(text_col)).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )


def wanted_postings(index: SearchIndex, qterms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The query terms that the index holds, with their statistics, and its postings.

    Of a stored index only the term buckets that hold a query term are read.
    """
    wanted = materialize(qterms.join(index.term_stats.drop("cf"), "term"), "query-terms")
    postings = index.postings
    if BUCKET in postings.columns:
        # At most TERM_BUCKETS numbers, however many terms there are.
        buckets = wanted.select(term_bucket("term").alias(BUCKET)).distinct().collect()
        postings = postings.where(F.col(BUCKET).isin([r[BUCKET] for r in buckets]))
    return wanted, postings.select("term", "music_id", "tf")


def query_hits(index: SearchIndex, qterms: DataFrame, pairs: DataFrame | None = None, id_col: str = "query_id") -> DataFrame:
    """(the columns of ``qterms``, df, both idf, music_id, tf): each posting of a query term, once per query with that term.

    The terms stay distributed, so any number of queries can be asked. A common term's postings are joined in several
    tasks, by its document frequency. With ``pairs`` (id, music_id) only those are looked up, and nothing else is joined.
    """
    wanted, postings = wanted_postings(index, qterms)
    if pairs is not None:
        return wanted.join(pairs.select(id_col, "music_id").distinct(), id_col).join(postings, ["term", "music_id"])
    counts = wanted.select("term", "df").distinct()
    return salted_join(postings, wanted, ["term"], "music_id", counts=counts.withColumnRenamed("df", "_rows"))


def boolean_or(index: SearchIndex, qterms: DataFrame, id_col: str = "query_id") -> DataFrame:
    """Documents holding at least one query term, with the number of distinct terms matched."""
    return query_hits(index, qterms).groupBy(id_col, "music_id").agg(F.count(F.lit(1)).cast("int").alias("matched"))


def boolean_and(index: SearchIndex, qterms: DataFrame, id_col: str = "query_id") -> DataFrame:
    """Documents holding every distinct query term; a term absent from the index empties the query.

    Each query reads the postings of its rarest term; its other terms are looked up in those documents only.
    """
    terms = qterms.join(index.term_stats.select("term", F.col("df").alias("n")), "term", "left")
    place = Window.partitionBy(id_col).orderBy(F.col("n").asc_nulls_first(), "term")
    terms = materialize(terms.withColumn("place", F.row_number().over(place)).withColumn(
        "others", F.count(F.lit(1)).over(Window.partitionBy(id_col)) - 1), "terms-by-rarity").drop("n")
    found = materialize(query_hits(index, terms.where("place = 1"), id_col=id_col).select(id_col, "music_id", "others"), "rarest-hits")
    rest = found.where("others > 0")
    held = query_hits(index, terms.where("place > 1"), rest, id_col).groupBy(id_col, "music_id", "others").agg(F.count(F.lit(1)).alias("held"))
    return found.where("others = 0").select(id_col, "music_id").unionByName(held.where("held = others").select(id_col, "music_id"))


def _bm25_sum(k1: float, b: float) -> Column:
    """The BM25 score as an aggregate over a document's hits."""
    tf = F.col("tf").cast("double")
    norm = tf + k1 * (1 - b + b * F.col("dl") / F.col("avgdl"))
    return F.sum(F.col("idf_bm25") * tf * (k1 + 1) / norm)


def bm25_scores(index: SearchIndex, qterms: DataFrame, id_col: str = "query_id", k1: float | None = None, b: float | None = None,
                pairs: DataFrame | None = None) -> DataFrame:
    """BM25 score of every document holding at least one query term, or of those in ``pairs``, over distinct query terms.

    Without ``k1`` and ``b`` the index's own parameters apply.
    """
    hits = query_hits(index, qterms, pairs, id_col).join(index.doc_lengths.select("music_id", "dl", "avgdl"), "music_id")
    score = _bm25_sum(index.k1 if k1 is None else k1, index.b if b is None else b)
    return hits.groupBy(id_col, "music_id").agg(score.alias("score"))


def bm25_impact(k1: float, b: float):
    """A posting's share of the BM25 score, before its term's idf; ``size`` is the document's length by the mean length."""
    return lambda tf, size: tf * (k1 + 1) / (tf + k1 * (1 - b + b * size))


def bm25_blocks(index: SearchIndex, qterms: DataFrame, schema: str, answer, id_col: str = "query_id", passing: DataFrame | None = None,
                requests: DataFrame | None = None) -> DataFrame:
    """``match_blocks`` with BM25's weights. Only documents of ``passing`` count, if given; its other columns are facts, too."""
    wanted, postings = wanted_postings(index, qterms)
    facts = index.doc_lengths.select("music_id", F.try_divide("dl", "avgdl").alias("size"))
    if passing is not None:
        facts = facts.join(passing, "music_id")
    return match_blocks(postings, facts, wanted.withColumn("weight", F.col("idf_bm25")), id_col, schema, answer, requests)


def best_by_bm25(index: SearchIndex, qterms: DataFrame, k: int | None, parameters: list[tuple[float, float]] | None = None,
                 id_col: str = "query_id", passing: DataFrame | None = None, requests: DataFrame | None = None) -> DataFrame:
    """(id, music_id, pair, score): documents that hold all of each query's ``k`` best, under every (k1, b) of ``parameters``.

    ``pair`` numbers the parameters, which are the index's own by default. ``requests`` (id, k, conditions) gives each
    query its own number of results and conditions on the columns of ``passing``.
    """
    impacts = [bm25_impact(k1, b) for k1, b in parameters or [(index.k1, index.b)]]
    return bm25_blocks(index, qterms, BEST, best_documents(impacts, k), id_col, passing, requests)


def _query_norms(wanted: DataFrame, id_col: str) -> DataFrame:
    raw = F.col("qtf") * F.col("idf_tfidf")
    return wanted.groupBy(id_col).agg(F.sqrt(F.sum(raw * raw)).alias("query_norm"))


def tfidf_scores(index: SearchIndex, qterms: DataFrame, id_col: str = "query_id", pairs: DataFrame | None = None) -> DataFrame:
    """Cosine of the unit query vector (qtf x idf_tfidf over indexed terms) with each document vector.

    Document weights are tf x idf / norm, with the norm stored per document
    at index build, so only the query terms' postings are read.
    """
    raw = F.col("qtf") * F.col("idf_tfidf")
    norms = _query_norms(qterms.join(index.term_stats.select("term", "idf_tfidf"), "term"), id_col)
    hits = query_hits(index, qterms, pairs, id_col).join(index.doc_norms(), "music_id")
    weight = F.col("tf") * F.col("idf_tfidf") / F.col("tfidf_norm")
    dots = hits.groupBy(id_col, "music_id").agg(F.sum(raw * weight).alias("dot"))
    return dots.join(norms, id_col).select(id_col, "music_id", (F.col("dot") / F.col("query_norm")).alias("score"))


def top_k(scores: DataFrame, k, id_col: str | list[str] = "query_id", positive_only: bool = False, digits: int | None = 6) -> DataFrame:
    """Rank 1..k per query by score (rounded to ``digits`` places unless None), descending, then music_id.

    ``k`` is an int, or the name of a per-query column holding it.
    """
    if positive_only:
        scores = scores.where(F.col("score") > 0)
    order = (F.col("score") if digits is None else F.round("score", digits)).desc(), F.col("music_id").asc()
    limit = F.lit(k) if isinstance(k, int) else F.col(k)
    if not isinstance(k, int):
        # Spark cuts each task's rows to a constant k by itself; with a column, parts of a query's candidates are cut first.
        part = Window.partitionBy(id_col, F.pmod(F.xxhash64("music_id"), F.lit(CANDIDATE_PARTS))).orderBy(*order)
        scores = scores.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= limit)
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy(id_col).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= limit)


def _parameters(index: SearchIndex, k1: float | None = None, b: float | None = None) -> list[tuple[float, float]]:
    return [(index.k1 if k1 is None else k1, index.b if b is None else b)]


def bm25_search(index: SearchIndex, qterms: DataFrame, k: int = 5, id_col: str = "query_id", **kw) -> DataFrame:
    return top_k(best_by_bm25(index, qterms, k, _parameters(index, **kw), id_col), k, id_col).select(id_col, "music_id", "score", "rank")


def tfidf_impact(tf, size):
    """A posting's share of the cosine, before its term's weight; ``size`` is the length of the document's vector."""
    return tf / size


def tfidf_blocks(index: SearchIndex, qterms: DataFrame, schema: str, answer, id_col: str = "query_id", requests: DataFrame | None = None) -> DataFrame:
    """``match_blocks`` with the weights of the TF-IDF cosine."""
    wanted, postings = wanted_postings(index, qterms)
    weight = F.col("qtf") * F.col("idf_tfidf") * F.col("idf_tfidf") / F.col("query_norm")
    weighted = wanted.join(_query_norms(wanted, id_col), id_col).withColumn("weight", weight)
    facts = index.doc_norms().select("music_id", F.col("tfidf_norm").alias("size"))
    return match_blocks(postings, facts, weighted, id_col, schema, answer, requests)


def tfidf_search(index: SearchIndex, qterms: DataFrame, k: int = 5, id_col: str = "query_id") -> DataFrame:
    best = tfidf_blocks(index, qterms, BEST, best_documents([tfidf_impact], k), id_col)
    return top_k(best, k, id_col, positive_only=True).select(id_col, "music_id", "score", "rank")


def filtered_search(index: SearchIndex, qterms: DataFrame, passing: DataFrame, k: int = 5, id_col: str = "query_id", **kw) -> DataFrame:
    """BM25 restricted to documents in ``passing`` (music_id); corpus statistics stay global."""
    best = best_by_bm25(index, qterms, k, _parameters(index, **kw), id_col, passing.select("music_id").distinct())
    return top_k(best, k, id_col).select(id_col, "music_id", "score", "rank")


def search_by_measure(index: SearchIndex, qterms: DataFrame, passing: DataFrame, measure: str, ascending: bool = False,
                      k: int = 5, id_col: str = "query_id") -> DataFrame:
    """Per query the ``k`` matching documents of ``passing`` (measure documents) that rank highest on ``measure``.

    Null measures come last in either direction; ties go to the better BM25 score, then to the smaller id.
    """
    if measure not in MEASURE_COLUMNS:
        raise ValueError(f"unknown measure: {measure}")
    scores = bm25_scores(index, qterms, id_col).join(passing.select("music_id", F.col(measure).cast("double").alias("value")), "music_id")
    value = F.round("value", 6)
    order = Window.partitionBy(id_col).orderBy(
        value.asc_nulls_last() if ascending else value.desc_nulls_last(), F.round("score", 6).desc(), "music_id")
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(id_col, "music_id", "value", "score", "rank")


def pack_context(results: DataFrame, text_docs: DataFrame, measure_docs: DataFrame, id_col: str = "query_id") -> DataFrame:
    """One row per query: result ids in rank order and one context line per result.

    A line reads ``<rank>. <title> | artist: ... | released: ... | popularity: ... | review score: ...``.
    """
    enriched = results.join(text_docs.select("music_id", "title", "artist", "release_date"), "music_id", "left").join(
        measure_docs.select("music_id", "music_popularity", "review_score"), "music_id", "left"
    )

    def fmt(c):
        return F.coalesce(F.format_number(F.col(c), 3), F.lit("n/a"))

    line = F.concat(
        F.col("rank").cast("string"), F.lit(". "), F.coalesce("title", F.lit("")),
        F.lit(" | artist: "), F.coalesce("artist", F.lit("")),
        F.lit(" | released: "), F.coalesce("release_date", F.lit("unknown")),
        F.lit(" | popularity: "), fmt("music_popularity"),
        F.lit(" | review score: "), fmt("review_score"),
    )
    packed = enriched.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("rank", "music_id", line.alias("line")))).alias("r")
    )
    return packed.select(
        id_col,
        F.size("r").cast("int").alias("n_results"),
        F.transform("r", lambda x: x["music_id"]).alias("music_ids"),
        F.array_join(F.transform("r", lambda x: x["line"]), "\n").alias("context"),
    )


def query_term_coverage(index: SearchIndex, qterms: DataFrame, queries: DataFrame, id_col: str = "query_id") -> DataFrame:
    """Per query: its distinct analyzed terms, how many the index holds, and the
    document frequency of its rarest indexed term, to explain empty results."""
    stats = index.term_stats.select("term", "df")
    per_query = qterms.select(id_col, "term").join(stats, "term", "left").groupBy(id_col).agg(
        F.array_sort(F.collect_list("term")).alias("terms"),
        F.count(F.lit(1)).cast("int").alias("n_terms"),
        F.count("df").cast("int").alias("n_indexed"),
        F.min("df").alias("min_df"),
    )
    return queries.select(id_col).join(per_query, id_col, "left").select(
        id_col,
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.coalesce("n_indexed", F.lit(0)).alias("n_indexed"),
        "min_df",
    )
