"""Explicit schemas of the catalogue tables and a reader that applies them.

Reading with a declared schema avoids inference passes over the data and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("lyrics", T.StringType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("album", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("best_new_music", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("pub_date", T.TimestampNTZType()),
    T.StructField("genre", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

QUERIES = T.StructType([
    T.StructField("query_id", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

QRELS = T.StructType([
    T.StructField("query_id", T.IntegerType()),
    T.StructField("music_id", T.LongType()),
    T.StructField("rel", T.IntegerType()),
    T.StructField("assessor", T.StringType()),
    T.StructField("judged_at", T.TimestampNTZType()),
])

ASSISTANT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("question", T.StringType()),
    T.StructField("filters", T.StringType()),
    T.StructField("k", T.IntegerType()),
])

SCHEMAS = {
    "songs": SONGS,
    "artists": ARTISTS,
    "reviews": REVIEWS,
    "responses": RESPONSES,
    "queries": QUERIES,
    "qrels": QRELS,
    "assistant_requests": ASSISTANT_REQUESTS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Catalogue:
    """Lazily opened catalogue tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
