"""Searches in blocks of documents and queries, on a small made-up index, against brute force."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import reference_impl as ref
from cadenza.operators import blocks, evaluation, index, search
from cadenza.operators.common import with_totals
from cadenza.operators.documents import MEASURE_COLUMNS
from cadenza.functions.analysis import Analyzer

WORDS = [f"w{i}" for i in range(12)]
PLAIN = Analyzer(contractions={}, stop_words=[], stem=False)


@pytest.fixture(scope="module")
def made_up(spark):
    """Postings of 60 documents, the index over them, and 9 queries."""
    rng = random.Random(3)
    postings = {d: {w: rng.randint(1, 4) for w in rng.sample(WORDS, rng.randint(1, 5))} for d in range(60)}
    table = spark.createDataFrame([(d, w, n) for d, tf in postings.items() for w, n in tf.items()], "music_id long, term string, tf long")
    lengths = table.groupBy("music_id").agg(F.sum("tf").alias("dl"))
    totals = lengths.agg(F.avg("dl").alias("avgdl"), F.count("*").alias("n_docs"))
    built = index.SearchIndex(table, with_totals(lengths, totals), index.corpus_term_stats(table, totals.select("n_docs")))
    texts = {q: rng.sample(WORDS, 1 + q % 3) for q in range(9)}
    return postings, built, texts


@pytest.fixture
def small_blocks(monkeypatch):
    """Several blocks of documents and of queries, and no join of queries to all their matches."""
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(blocks, "QUERIES_PER_BLOCK", 4)
    join = search.query_hits

    def looked_up(index, qterms, pairs=None, id_col="query_id"):
        assert pairs is not None, "joins every match of every query"
        return join(index, qterms, pairs, id_col)

    monkeypatch.setattr(search, "query_hits", looked_up)


def _scores(postings, terms, k1=1.2, b=0.75):
    dl = {d: sum(tf.values()) for d, tf in postings.items()}
    by_term = {w: {d: tf[w] for d, tf in postings.items() if w in tf} for w in WORDS}
    return ref.bm25(terms, by_term, dl, len(dl), sum(dl.values()) / len(dl), k1, b)


def _ranked(scores):
    return sorted(scores, key=lambda d: (-round(scores[d], 6), d))


def _terms(spark, texts):
    return spark.createDataFrame([(q, w, 1) for q, ws in texts.items() for w in ws], "query_id int, term string, qtf long")


def test_ranked_searches(spark, made_up, small_blocks):
    postings, built, texts = made_up
    got = {(r.query_id, r.rank): r.music_id for r in search.bm25_search(built, _terms(spark, texts)).collect()}
    assert got == {(q, i + 1): d for q, t in texts.items() for i, d in enumerate(_ranked(_scores(postings, t))[:5])}
    every = search.top_k(search.tfidf_scores(built, _terms(spark, texts), pairs=_all_pairs(spark, texts, postings)), 5)
    want = {(r.query_id, r.rank, r.music_id) for r in every.collect()}
    assert {(r.query_id, r.rank, r.music_id) for r in search.tfidf_search(built, _terms(spark, texts)).collect()} == want


def _all_pairs(spark, texts, postings):
    return spark.createDataFrame([(q, d) for q in texts for d in postings], "query_id int, music_id long")


def _requests(spark, texts):
    """Made-up assistant requests with a condition that half of the documents meet and one that few do."""
    filters = ['{"energy": {"gte": 0.5}}', '{"energy": {"gte": 0.5}, "liveness": {"lt": 0.1}}', None]
    rows = [(q, " ".join(t), filters[q % 3], 2 + q % 4) for q, t in texts.items()]
    return spark.createDataFrame(rows, "request_id long, question string, filters string, k int")


def _measures(spark, postings):
    values = {d: {"energy": None if d % 7 == 0 else d % 10 / 10, "liveness": d % 13 / 13} for d in postings}
    columns = ", ".join(f"{c} double" for c in MEASURE_COLUMNS)
    return values, spark.createDataFrame([(d, *[v.get(c) for c in MEASURE_COLUMNS]) for d, v in values.items()], f"music_id long, {columns}")


def test_tuned_and_explained(spark, made_up, small_blocks):
    postings, built, texts = made_up
    pairs = [(0.6, 0.0), (2.4, 1.0)]
    best = search.top_k(search.best_by_bm25(built, _terms(spark, texts), 3, pairs), 3, ["pair", "query_id"]).collect()
    assert {(r.pair, r.query_id, r.rank, r.music_id) for r in best} == {
        (p, q, i + 1, d) for p, kb in enumerate(pairs) for q, t in texts.items() for i, d in enumerate(_ranked(_scores(postings, t, *kb))[:3])}
    grades = spark.createDataFrame([(q, d, 1 + d % 3) for q in texts for d in range(q, 60, 11)], "query_id int, music_id long, rel int")
    got = {(r.query_id, r.music_id): r["rank"] for r in evaluation.explain_runs(built, _terms(spark, texts), grades).where("model = 'bm25'").collect()}
    for q, t in texts.items():
        order = _ranked(_scores(postings, t))
        for d in {*order[:5], *range(q, 60, 11)}:
            assert got[q, d] == (order.index(d) + 1 if d in order else None)


def test_every_term(spark, made_up):
    postings, built, texts = made_up
    asked = texts | {20: ["w1", "absent"]}
    got = {(r.query_id, r.music_id) for r in search.boolean_and(built, _terms(spark, asked)).collect()}
    assert got == {(q, d) for q, t in asked.items() for d, tf in postings.items() if set(t) <= tf.keys()}


def test_postings_in_many_tasks(spark, monkeypatch):
    songs = spark.createDataFrame([(i % 30, f"Song {i % 30}", "['A', 'B']", "Red", "rock", "love love night") for i in range(60)],
                                  "id long, name string, artists string, album_name string, genre string, lyrics string")
    reviews = spark.createDataFrame([(1, "Red", "A", "a night", "of love")], "review_id long, album string, artist string, summary string, text string")
    want = sorted(map(tuple, index.build_postings(songs, reviews).collect()))
    monkeypatch.setattr(index, "SONGS_PER_TASK", 3)
    many = index.build_postings(songs, reviews)
    assert sorted(map(tuple, many.collect())) == want and many.rdd.getNumPartitions() == 20


def test_postings_from_review_terms_at_hand(spark):
    songs = spark.createDataFrame([(1, "Blue", "['Ann']", "Sea", "pop", "waves roll"), (2, "Red", "['Bo']", "Sun", None, None)],
                                  "id long, name string, artists string, album_name string, genre string, lyrics string")
    reviews = spark.createDataFrame([(7, "Sea", "Ann", "calm", "calm waves")], "review_id long, album string, artist string, summary string, text string")
    terms = index.pair_review_terms(reviews)
    got = index.build_postings(songs, reviews, review_terms=terms).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in index.build_postings(songs, reviews).collect()}
    assert {r.term: r.tf for r in got if r.music_id == 1}["calm"] == 4


def test_terms_stay_with_their_album_until_they_are_added_up(spark):
    reviews = spark.createDataFrame([(7, "Sea", "Ann", "calm", "calm waves"), (7, "Sea", "Ann", "calm", "calm waves"), (8, "SEA", "ann", None, "wave")],
                                    "review_id long, album string, artist string, summary string, text string")
    rows = index.pair_review_terms(reviews).collect()
    assert [(r.album_key, r.artist_key, {t.term: t.w for t in r.terms}) for r in rows] == [("sea", "ann", {"calm": 2, "wave": 2})]


def test_obstacles_are_counted_without_scoring(monkeypatch):
    facts = {1: 0.9, 2: 0.1, 3: None, 4: 0.9}
    rows = [(d, -1, v) for d, v in facts.items()] + [(1, 0, 1.0), (2, 0, 1.0), (3, 1, 2.0)]
    block = blocks.Block(pd.DataFrame(rows, columns=["music_id", "number", "value"]), ["energy"])
    monkeypatch.delattr(blocks.Block, "matches")
    query = SimpleNamespace(query=5, terms=np.array([0, 1, 9]), weights=np.ones(3), measures=["energy"], ops=["gt"], limits=[0.5])
    absent = SimpleNamespace(query=6, terms=np.array([9]), weights=np.ones(1), measures=[], ops=[], limits=[])
    got = [(q, dict(zip(at.tolist(), n.tolist()))) for q, at, n in blocks.count_obstacles(block, [query, absent])]
    assert got == [(5, {-1: 1, 0: 2})]


def test_many_searches_share_the_statistics(spark, made_up):
    _, built, texts = made_up
    stored = built.for_many_searches()
    for mine, before in ((stored.term_stats, built.term_stats), (stored.doc_lengths, built.doc_lengths)):
        assert mine.inputFiles() and "Aggregate" not in mine._jdf.queryExecution().toString()
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, before.collect()))
    want = search.bm25_search(built, _terms(spark, texts)).collect()
    assert sorted(map(tuple, search.bm25_search(stored, _terms(spark, texts)).collect())) == sorted(map(tuple, want))


def test_a_song_text_is_counted_once_and_postings_stay_in_their_task(spark):
    songs = spark.createDataFrame([(1, "Blue", "['Ann', 'Bo']", "Sea", "pop", "waves roll"), (2, "Red", "['Bo']", "Sun", None, None)],
                                  "id long, name string, artists string, album_name string, genre string, lyrics string")
    reviews = spark.createDataFrame([(7, "Sea", "Ann", "calm", "calm waves"), (8, "Sea", "Bo", "calm", None)],
                                    "review_id long, album string, artist string, summary string, text string")
    terms = spark.createDataFrame(index.pair_review_terms(reviews).collect(), "album_key string, artist_key string, terms array<struct<term:string,w:long>>")
    postings = index.build_postings(songs, reviews, review_terms=terms)
    assert {(r.term, r.tf) for r in postings.collect() if r.music_id == 1} == {
        ("blue", 5), ("ann", 4), ("bo", 4), ("pop", 2), ("wave", 5), ("roll", 3), ("calm", 6)}
    plan = postings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("term_counts(") == 1
    assert not plan.split("term_counts(")[0].count("Repartition")
