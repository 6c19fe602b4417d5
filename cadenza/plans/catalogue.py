"""Statistics, ingestion and delimited-file jobs over a catalogue folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import documents, enrichment, index, ingest, linking, stats, warehouse
from cadenza.operators.persist import materialize
from cadenza.session import scratch_path
from cadenza.sources.delimited import csv_scan, csv_sink
from cadenza.sources.tables import ARTISTS, REVIEWS, SONGS, Catalogue


def genre_year_profile(spark: SparkSession, base: str) -> DataFrame:
    return stats.genre_year_profile(Catalogue(spark, base).songs)


def artist_catalogue_summary(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return stats.artist_catalogue_summary(cat.songs, warehouse.dim_album(cat.songs, cat.reviews))


def artist_genre_profile(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return stats.artist_genre_profile(cat.songs, ingest.ingest_artists(cat.artists))


def genre_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The twenty lyric terms most typical of each genre."""
    return stats.genre_keywords(Catalogue(spark, base).songs)


def release_period_report(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse's tracks summed up by release year, quarter, month and genre."""
    from cadenza.plans.warehouse import denormalized_tracks

    return stats.release_period_report(denormalized_tracks(spark, base))


def duplicate_songs_report(spark: SparkSession, base: str) -> DataFrame:
    return stats.duplicate_songs(Catalogue(spark, base).songs)


def release_date_coverage(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return stats.release_date_coverage(enrichment.enrich_release_dates(cat.songs, cat.responses, None))


def score_popularity_correlation(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return stats.score_popularity_correlation(documents.raw_measures(cat.songs, cat.reviews), cat.songs)


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    from cadenza.functions.analysis import DEFAULT_ANALYZER

    cat = Catalogue(spark, base)
    postings = index.build_postings(cat.songs, cat.reviews)
    tokens = linking.distinct_songs(cat.songs.select("id", "lyrics")).select(
        F.explode(DEFAULT_ANALYZER.tokens("lyrics")).alias("token")
    )
    return stats.approx_vocabulary_size(postings, tokens)


def approx_measure_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_measure_quantiles(Catalogue(spark, base).songs)


def approx_frequent_terms(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return stats.frequent_terms(index.build_postings(cat.songs, cat.reviews))


def aggregate_reviews(spark: SparkSession, base: str) -> DataFrame:
    return documents.aggregate_reviews(Catalogue(spark, base).reviews)


def measure_filter(spark: SparkSession, base: str, spec: dict | None = None) -> DataFrame:
    from cadenza.operators.filters import measure_filter as apply_filter
    from cadenza.plans.search import DEFAULT_FILTER

    cat = Catalogue(spark, base)
    docs = documents.measure_documents(cat.songs, cat.reviews)
    return apply_filter(docs, DEFAULT_FILTER if spec is None else spec).select(
        "music_id", "music_popularity", "danceability", "energy", "review_score"
    )


def ingest_songs(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_songs(Catalogue(spark, base).songs)[0]


def ingest_reviews(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_reviews(Catalogue(spark, base).reviews)[0]


def ingest_artists(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_artists(Catalogue(spark, base).artists)


EXPORT_COLUMNS = ["name", "release_date", "id", "artists", "album_name", "popularity", "genre", "duration_ms", "lyrics"]


def export_merged_songs_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the merged songs as fully quoted CSV to a new folder and read them back."""
    from cadenza.plans.linking import combine_songs

    merged = combine_songs(spark, base)
    path = scratch_path(spark, "merged-songs-csv")
    csv_sink(merged, path, quote_all=True)
    schema = merged.schema
    back = csv_scan(spark, path, schema)
    return back.select(*EXPORT_COLUMNS)


RAW_SOURCES = {
    # source: schema, separator, id, name, rules
    "songs": (SONGS, ",", "id", "name", ingest.song_problems),
    "artists": (ARTISTS, ",", "artist_id", "name", ingest.artist_problems),
    "reviews": (REVIEWS, ";", "review_id", "album", ingest.review_problems),
}


def load_raw_catalogue(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Load ``songs.csv``, ``artists.csv`` and ``reviews.csv`` of folder ``raw`` into typed tables below ``out``.

    Rows with an unreadable value or against the ingestion rules go to ``<source>_quarantine`` with their
    reason. Returns, for every record of every source, whether it was loaded.
    """
    accounts = []
    for source, (schema, sep, id_col, name_col, problems) in RAW_SOURCES.items():
        rows = csv_scan(spark, f"{raw}/{source}.csv", schema, sep=sep, malformed=ingest.MALFORMED)
        # A file with values over several lines is read by one task, so it is read once.
        checked = materialize(problems(rows), f"raw-{source}")
        good = checked.where("reason is null").drop("reason", ingest.MALFORMED).dropDuplicates([id_col])
        good.write.mode("overwrite").parquet(f"{out}/{source}")
        checked.where("reason is not null").write.mode("overwrite").parquet(f"{out}/{source}_quarantine")
        accounts.append(ingest.record_account(checked, source, id_col, name_col))
    return reduce(DataFrame.unionByName, accounts)


def reviewed_songs_from_delimited(spark: SparkSession, songs_path: str, reviews_path: str) -> DataFrame:
    """The review filter over raw delimited files: comma-separated songs and
    semicolon-separated reviews, with padded header names."""
    songs = csv_scan(spark, songs_path, SONGS, sep=",")
    reviews = csv_scan(spark, reviews_path, REVIEWS, sep=";")
    return linking.reviewed_songs(songs, reviews)


# Reference SQL (DuckDB) for the ingestion rules.
_BLANK = r"regexp_matches({c}, '^[\s\x{{a0}}]*$')"

INGEST_REVIEWS_SQL = f"""
SELECT DISTINCT ON (review_id) *
FROM reviews
WHERE album IS NOT NULL AND NOT {_BLANK.format(c='album')}
  AND artist IS NOT NULL AND NOT {_BLANK.format(c='artist')}
  AND (score IS NULL OR score BETWEEN 0 AND 10)
"""

INGEST_SONGS_SQL = f"""
SELECT DISTINCT ON (id) id, name, artists, album_name, popularity,
       CASE WHEN year = 0 THEN NULL ELSE year END AS year, genre, danceability, energy, loudness,
       speechiness, acousticness, instrumentalness, liveness, duration_ms, lyrics, false AS bad
FROM songs
WHERE name IS NOT NULL AND NOT {_BLANK.format(c='name')}
  AND coalesce(popularity BETWEEN 0 AND 100, true)
  AND coalesce(year = 0 OR year BETWEEN 1900 AND 2030, true)
  AND coalesce(danceability BETWEEN 0 AND 1, true) AND coalesce(energy BETWEEN 0 AND 1, true)
  AND coalesce(speechiness BETWEEN 0 AND 1, true) AND coalesce(acousticness BETWEEN 0 AND 1, true)
  AND coalesce(instrumentalness BETWEEN 0 AND 1, true) AND coalesce(liveness BETWEEN 0 AND 1, true)
  AND coalesce(loudness <= 0, true) AND coalesce(duration_ms >= 0, true)
"""


def review_score_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score and best-new-music share per label and year."""
    return stats.review_score_by_label(Catalogue(spark, base).reviews)


# Reference SQL (DuckDB): mean review score and best-new-music share per label and year.
REVIEW_SCORE_BY_LABEL_SQL = """
SELECT label, CAST(year(pub_date) AS INTEGER) AS year, count(*) AS n_reviews, avg(score) AS avg_score,
       avg(CAST(best_new_music AS DOUBLE)) AS best_new_music_share
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
GROUP BY label, year(pub_date)
"""
