"""Worked examples: retrieval scores and metrics computed by hand from the formulas."""

import pytest

from cadenza.functions.analysis import Analyzer
from cadenza.operators import evaluation, index, search

# Made-up four-document corpus and query for the formulas.
DOCS = [(1, "love song love"), (2, "love night"), (3, "night dance night dance"), (4, "rain")]


@pytest.fixture(scope="module")
def tiny(spark):
    plain = Analyzer(contractions={}, stop_words=[], stem=False)
    docs = spark.createDataFrame(DOCS, "music_id long, title string")
    postings = index.postings_from_documents(docs, plain, weights={"title": 1})
    songs = docs.selectExpr("music_id as id")
    stats = index.corpus_term_stats(postings, songs.selectExpr("count(1) as n_docs"))
    lengths = index.document_lengths(songs, postings).join(index.tfidf_norms(postings, stats), "music_id", "left")
    idx = index.SearchIndex(postings, lengths, stats)
    queries = spark.createDataFrame([(1, "love night")], "query_id int, text string")
    return idx, search.query_terms(queries, plain)


def test_bm25_worked_example(tiny):
    idx, q = tiny
    got = {r.music_id: round(r.score, 6) for r in search.bm25_search(idx, q, 5).collect()}
    assert got == {1: 0.902322, 2: 1.509826, 3: 0.815467}


def test_tfidf_worked_example(tiny):
    idx, q = tiny
    got = {r.music_id: round(r.score, 6) for r in search.tfidf_search(idx, q, 5).collect()}
    assert got == {1: 0.597147, 2: 1.0, 3: 0.437791}


def test_vectors_have_unit_length(tiny):
    idx, _ = tiny
    norms = idx.tfidf_vectors().groupBy("music_id").agg({"weight": "sum"}).collect()
    squares = idx.tfidf_vectors().selectExpr("music_id", "weight * weight as w2").groupBy("music_id").sum("w2").collect()
    assert norms and all(abs(r[1] - 1.0) < 1e-9 for r in squares)


def test_boolean_and_within_or(tiny):
    idx, q = tiny
    both = {(r.query_id, r.music_id) for r in search.boolean_and(idx, q).collect()}
    either = {(r.query_id, r.music_id): r.matched for r in search.boolean_or(idx, q).collect()}
    assert both == {(1, 2)}
    assert set(either) == {(1, 1), (1, 2), (1, 3)} and either[(1, 2)] == 2


def test_metrics_worked_example(spark):
    grades = spark.createDataFrame(
        [(1, 1, 3, 1), (1, 2, 2, 1), (1, 3, 2, 1), (1, 4, 1, 1), (2, 9, 0, 1)],
        "query_id int, music_id long, rel int, conflicts int",
    )
    # Ranking a, x, b, y, d for query 1 (x and y unjudged); query 2 returns nothing.
    run = spark.createDataFrame(
        [("bm25", 1, 1, 1), ("bm25", 1, 50, 2), ("bm25", 1, 2, 3), ("bm25", 1, 51, 4), ("bm25", 1, 4, 5)],
        "model string, query_id int, music_id long, rank int",
    )
    m = {r.query_id: r for r in evaluation.per_query_metrics(run, grades, ["bm25"], 5).collect()}
    q1 = m[1]
    assert round(q1.precision, 6) == 0.6
    assert round(q1.recall, 6) == 0.75
    assert round(q1.f1, 6) == 0.666667
    assert round(q1.ap, 6) == 0.566667
    assert round(q1.ndcg, 6) == 0.821073
    q2 = m[2]
    assert (q2.precision, q2.recall, q2.f1, q2.ap, q2.ndcg) == (0.0, 0.0, 0.0, 0.0, 0.0)
    summary = evaluation.compare_models(evaluation.per_query_metrics(run, grades, ["bm25"], 5)).collect()[0]
    assert summary.n_queries == 2 and round(summary.precision, 6) == 0.3


def test_query_term_coverage(spark, tiny):
    idx, q = tiny
    queries = spark.createDataFrame([(1, "love night"), (2, "")], "query_id int, text string")
    got = {r.query_id: r for r in search.query_term_coverage(idx, q, queries).collect()}
    assert list(got[1].terms) == ["love", "night"] and got[1].n_indexed == 2 and got[1].min_df == 2
    assert got[2].n_terms == 0 and got[2].min_df is None
