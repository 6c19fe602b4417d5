"""Linking and release-date jobs over a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.artists import first_artist_or_raw as first_artist_or_raw_col
from cadenza.functions.artists import main_artist as main_artist_col
from cadenza.functions.text import fold_name as fold_name_col
from cadenza.functions.text import light_key, lower_trim as lower_trim_col, match_key
from cadenza.operators import enrichment, linking
from cadenza.operators.persist import materialize_counted
from cadenza.sources.tables import Catalogue


def reviewed_songs(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return linking.reviewed_songs(cat.songs, cat.reviews)


def reviewed_songs_one_per_song(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return linking.reviewed_songs_one_per_song(cat.songs, cat.reviews)


def normalize_match_key(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    values = (
        cat.songs.select(F.col("album_name").alias("value"))
        .unionByName(cat.reviews.select(F.col("album").alias("value")))
        .unionByName(cat.reviews.select(F.col("artist").alias("value")))
        .distinct()
    )
    return values.select("value", match_key("value").alias("key"))


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    names = Catalogue(spark, base).songs.select("name").distinct()
    return names.select("name", light_key("name").alias("norm"))


def lower_trim(spark: SparkSession, base: str) -> DataFrame:
    names = Catalogue(spark, base).songs.select("name").distinct()
    return names.select("name", lower_trim_col("name").alias("key"))


def fold_name(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    values = (
        cat.songs.select(F.col("name").alias("value"))
        .unionByName(cat.songs.select(F.col("album_name").alias("value")))
        .unionByName(cat.reviews.select(F.col("album").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", fold_name_col("value").alias("folded"))


def song_artist_pairs(spark: SparkSession, base: str) -> DataFrame:
    return linking.song_artist_pairs(Catalogue(spark, base).songs)


def main_artist(spark: SparkSession, base: str) -> DataFrame:
    songs = linking.distinct_songs(Catalogue(spark, base).songs.select("id", "artists"))
    return songs.select(F.col("id").alias("music_id"), main_artist_col("artists").alias("main_artist"))


def first_artist_or_raw(spark: SparkSession, base: str) -> DataFrame:
    songs = linking.distinct_songs(Catalogue(spark, base).songs.select("id", "artists"))
    return songs.select(F.col("id").alias("music_id"), first_artist_or_raw_col("artists").alias("artist"))


def distinct_review_pairs(spark: SparkSession, base: str) -> DataFrame:
    return linking.distinct_review_pairs(Catalogue(spark, base).reviews)


def drop_incomplete_songs(spark: SparkSession, base: str) -> DataFrame:
    return linking.drop_incomplete_songs(Catalogue(spark, base).songs)


def preview_top_songs(spark: SparkSession, base: str) -> DataFrame:
    return linking.preview_top(reviewed_songs_one_per_song(spark, base), 5)


def top_popular_pairs(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    return enrichment.top_popular_pairs(Catalogue(spark, base).songs, n).select(
        "rank", "name", "main_artist", "popularity"
    )


def lookup_requests(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    return enrichment.lookup_requests(enrichment.top_popular_pairs(Catalogue(spark, base).songs, n))


def decode_lookup_responses(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.decode_responses(Catalogue(spark, base).responses)


def release_candidates_scored(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return enrichment.release_candidates_scored(cat.songs, cat.responses)


def enrich_release_dates(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    cat = Catalogue(spark, base)
    return enrichment.enrich_release_dates(cat.songs, cat.responses, n)


def enrich_release_dates_all_pairs(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return enrichment.enrich_release_dates(cat.songs, cat.responses, None)


def pending_lookups(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return enrichment.pending_lookups(cat.songs, cat.responses)


def combine_songs(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    dates = enrichment.enrich_release_dates(cat.songs, cat.responses, 10000)
    return enrichment.combine_songs(dates, linking.reviewed_songs(cat.songs, cat.reviews), "inner")


def combine_songs_keep_all(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    dates = enrichment.enrich_release_dates(cat.songs, cat.responses, None)
    return enrichment.combine_songs(dates, linking.reviewed_songs(cat.songs, cat.reviews), "right")


def combine_songs_null_keys(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed songs with their release dates, where missing names and artists match each other."""
    cat = Catalogue(spark, base)
    dates = enrichment.enrich_release_dates(cat.songs, cat.responses, None)
    return enrichment.combine_songs(dates, linking.reviewed_songs(cat.songs, cat.reviews), null_safe=True)


def unmatched_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Why each review without a song has none, and the artist's closest album."""
    cat = Catalogue(spark, base)
    return linking.unmatched_reviews(cat.songs, cat.reviews)


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """The row count of every stage of the linking jobs, taken while one run of them writes its results."""
    cat, rows = Catalogue(spark, base), F.count(F.lit(1))
    raw = Observation()
    ids = cat.songs.select("id").observe(raw, rows.alias("rows")).distinct()
    _, songs = materialize_counted(ids, "song-ids", rows=rows)
    pairs, reviewed_pairs = materialize_counted(linking.distinct_review_pairs(cat.reviews), "review-pairs", rows=rows)
    reviewed, linked = materialize_counted(linking.reviewed_songs(cat.songs, cat.reviews, pairs), "reviewed-songs", rows=rows)
    dates, dated = materialize_counted(
        enrichment.enrich_release_dates(cat.songs, cat.responses, 10000), "release-dates", rows=rows, dated=F.count("release_date"))
    _, merged = materialize_counted(enrichment.combine_songs(dates, reviewed), "merged-songs", rows=rows)
    counts = {
        "songs_raw": raw.get["rows"], "songs_distinct": songs["rows"], "review_pairs": reviewed_pairs["rows"],
        "reviewed_songs": linked["rows"], "lookup_pairs": dated["rows"], "dated_pairs": dated["dated"], "merged_songs": merged["rows"]}
    return spark.createDataFrame(list(counts.items()), "stage string, rows long")


# Reference SQL (DuckDB, tables as views under their names) for the jobs plain SQL states exactly.
_WS_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DROP_INCOMPLETE_SONGS_SQL = """
SELECT * FROM songs WHERE name IS NOT NULL AND artists IS NOT NULL AND album_name IS NOT NULL
"""

LOWER_TRIM_SQL = f"""
SELECT name, regexp_replace(lower(name), '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS key
FROM (SELECT DISTINCT name FROM songs)
"""

NORMALIZE_WHITESPACE_SQL = f"""
SELECT name, trim(regexp_replace(lower(coalesce(name, '')), '{_WS_CLASS}+', ' ', 'g')) AS norm
FROM (SELECT DISTINCT name FROM songs)
"""
