"""Jobs that keep their output: what they store, and what a fault leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import enrichment, evaluation
from cadenza.plans import jobs
from cadenza.sources.delimited import csv_scan, csv_sink


def test_sample_gives_leftover_units_to_the_largest_remainders(spark):
    sizes = {"a": 6, "b": 1, "c": 993}
    songs = spark.createDataFrame([(i, g) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))], "id long, genre string")
    got = evaluation.stratified_sample(songs, 400).groupBy("stratum").count().collect()
    assert {r.stratum: r["count"] for r in got} == {"a": 3, "c": 397}


def test_bodies_with_trailing_text_are_malformed(spark):
    body = '{"recordings": [{"id": "r", "title": "T", "releases": [{"date": "2001", "status": "x"}]}]}'
    at = dt.datetime(2025, 11, 1)
    log = spark.createDataFrame([("q", 200, body, at), ("p", 200, body + " oops", at)],
                                "query string, status int, body string, fetched_at timestamp_ntz")
    assert [r["query"] for r in enrichment.decode_responses(log).collect()] == ["q"]
    assert {r.problem: r["count"] for r in enrichment.undecodable_audit(log).collect()} == {"malformed_json": 1}


def test_text_like_the_null_marker_survives_delimited_files(spark, tmp_path):
    rows = [(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "N")]
    df = spark.createDataFrame(rows, "id int, name string")
    csv_sink(df, f"{tmp_path}/out")
    assert sorted(map(tuple, csv_scan(spark, f"{tmp_path}/out", df.schema).collect())) == rows


def test_csv_ingestion_sets_malformed_numbers_aside_and_writes_artists(spark, data_dir, tmp_path):
    songs = spark.read.parquet(f"{data_dir}/sf0.001/songs.parquet").limit(5)
    reviews = spark.read.parquet(f"{data_dir}/sf0.001/reviews.parquet").limit(5)
    artists = spark.read.parquet(f"{data_dir}/sf0.001/artists.parquet")
    spoiled = songs.withColumns({"popularity": F.lit("unknown"), "name": F.lit("x")})  # made up for the test
    csv_sink(spoiled, f"{tmp_path}/songs.csv")
    csv_sink(reviews, f"{tmp_path}/reviews.csv", sep=";")
    csv_sink(artists, f"{tmp_path}/artists.csv")
    jobs.run_ingest(spark, str(tmp_path), f"{tmp_path}/out", "csv")
    quarantine = spark.read.parquet(f"{tmp_path}/out/songs_quarantine")
    assert {r.reason for r in quarantine.collect()} == {"malformed_popularity"} and quarantine.count() == 5
    assert spark.read.parquet(f"{tmp_path}/out/artists").count() == artists.select("artist_id").distinct().count()


def latest(current, rows):
    return current.join(rows, "k", "left_anti").unionByName(rows)
