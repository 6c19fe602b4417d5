"""The stored index: refreshes against rebuilds, searches against fresh ones, and half-written indexes."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators import index_store
from cadenza.operators.index import SearchIndex
from cadenza.plans import jobs, search
from cadenza.sources.tables import Catalogue


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_equals_rebuild(spark, root, songs, reviews):
    stored, fresh = index_store.open_index(spark, root), SearchIndex.build(songs, reviews)
    columns = ["music_id", "term", "tf"]
    assert same_rows(stored.postings.select(columns), fresh.postings.select(columns))
    assert same_rows(stored.doc_lengths.select("music_id", "dl", "n_docs", F.round("avgdl", 9)),
                     fresh.doc_lengths.select("music_id", "dl", "n_docs", F.round("avgdl", 9)))
    stats = ["term", "df", "cf", F.round("idf_bm25", 9), F.round("idf_tfidf", 9)]
    assert same_rows(stored.term_stats.select(stats), fresh.term_stats.select(stats))
    norms = ["music_id", F.round("tfidf_norm", 6)]
    assert same_rows(stored.doc_norms().where("tfidf_norm is not null").select(norms), fresh.doc_norms().select(norms))


def test_refreshes_equal_rebuilds(spark, data_dir, tmp_path, monkeypatch):
    cat, root = Catalogue(spark, f"{data_dir}/odd"), str(tmp_path / "index")
    songs, reviews = cat.songs.where("id % 3 = 0"), cat.reviews
    last = F.col("id") % 10
    versions = [
        (songs.where(last != 5), reviews),
        (songs.where(last != 3).withColumn("lyrics", F.when(last == 7, F.col("name")).otherwise(F.col("lyrics"))), reviews),
        # The songs stay, but reviews come and go and one changes.
        (songs.where(last != 3), reviews.where("review_id % 4 <> 1").withColumn(
            "summary", F.when(F.col("review_id") % 5 == 0, F.lit("brand new words")).otherwise(F.col("summary")))),
    ]
    monkeypatch.setattr(index_store, "MAX_SEGMENTS", 2)
    for step, (s, r) in enumerate(versions):
        assert index_store.refresh_index(s, r, root)
        assert len(index_store.last_published(spark, root).segments) == [1, 2, 1][step]
        assert_equals_rebuild(spark, root, s, r)
        if step == 1:
            assert not index_store.refresh_index(s, r, root)


def test_only_changed_songs_are_analysed(spark, data_dir, tmp_path, monkeypatch):
    cat, analysed = Catalogue(spark, f"{data_dir}/sf0.001"), []
    build = index_store.build_postings

    def watch(songs, *rest):
        analysed.append({r.id for r in songs.select("id").collect()})
        return build(songs, *rest)

    monkeypatch.setattr(index_store, "build_postings", watch)
    ids = sorted(r.id for r in cat.songs.select("id").distinct().collect())
    index_store.refresh_index(cat.songs.where(F.col("id") != ids[0]), cat.reviews, str(tmp_path))
    newer = cat.songs.where(F.col("id") != ids[1]).withColumn(
        "genre", F.when(F.col("id") == ids[2], F.lit("polka")).otherwise(F.col("genre")))
    index_store.refresh_index(newer, cat.reviews, str(tmp_path))
    assert analysed == [set(ids[1:]), {ids[0], ids[2]}]


def test_a_value_that_moves_to_another_field_is_a_change(spark):
    schema = "id long, name string, artists string, genre string, lyrics string, album_name string"
    reviews = spark.createDataFrame([], "review_id long, album string, artist string, summary string, text string")
    a, b = [spark.createDataFrame([row], schema) for row in [(1, "x", None, None, None, None), (1, None, None, "x", None, None)]]
    assert index_store.song_contents(a, reviews).first() != index_store.song_contents(b, reviews).first()


def test_stored_searches_equal_fresh_ones_and_follow_the_chosen_parameters(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path / "index")
    jobs.main(["build_search_index", base, root])
    jobs.main(["search", base, str(tmp_path), "--store", root])
    columns = ["query_id", "music_id", F.round("score", 6), "rank"]
    results = spark.read.parquet(f"{tmp_path}/search_results")
    assert same_rows(results.where("model = 'bm25'").select(columns), search.bm25_search(spark, base).select(columns))
    assert same_rows(results.where("model = 'tfidf'").select(columns), search.tfidf_search(spark, base).select(columns))

    queries = Catalogue(spark, base).queries
    halves = [search.search_stored_index(spark, root, queries.where(F.col("query_id") % 2 == i)) for i in (0, 1)]
    assert same_rows(results.select("model", *columns), halves[0].unionByName(halves[1]).select("model", *columns))
    index_store.choose_bm25(spark, root, 0.6, 0.0)
    assert (index_store.open_index(spark, root).k1, index_store.open_index(spark, root).b) == (0.6, 0.0)
