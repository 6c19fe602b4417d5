"""Validation of raw catalogue tables into clean tables plus quarantine.

Each rule yields a reason; a row with a reason goes to quarantine, the rest
are deduplicated by their id. All checks are row-wise column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.artists import lenient_list
from cadenza.functions.text import strip_ws

_UNIT_FEATURES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness"]


# Filled by the delimited reader: fields whose text their type cannot hold, with that text.
MALFORMED = "malformed"


def _malformed(rows: DataFrame) -> Column:
    """The start of a reason: malformed fields, where the reader looked for them."""
    fields = F.col(f"{MALFORMED}.field") if MALFORMED in rows.columns else F.array().cast("array<string>")
    return F.when(F.size(fields) > 0, F.concat(F.lit("malformed_"), F.array_join(fields, "_")))


def song_problems(songs: DataFrame) -> DataFrame:
    """Songs with ``reason``: the first rule the row breaks, or null."""
    unit_bad = F.lit(False)
    for c in _UNIT_FEATURES:
        unit_bad = unit_bad | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    reason = (
        _malformed(songs).when(F.col("name").isNull() | (strip_ws("name") == ""), "missing_name")
        .when(F.coalesce((F.col("popularity") < 0) | (F.col("popularity") > 100), F.lit(False)), "popularity_out_of_range")
        .when(F.coalesce((F.col("year") != 0) & ((F.col("year") < 1900) | (F.col("year") > 2030)), F.lit(False)), "year_out_of_range")
        .when(unit_bad, "feature_out_of_range")
        .when(F.coalesce(F.col("loudness") > 0, F.lit(False)), "loudness_positive")
        .when(F.coalesce(F.col("duration_ms") < 0, F.lit(False)), "negative_duration")
    )
    return songs.withColumn("reason", reason)


def ingest_songs(songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean songs, quarantined rows with reason)."""
    checked = song_problems(songs)
    bad = checked.where(F.col("reason").isNotNull())
    good = (
        checked.where(F.col("reason").isNull()).drop("reason", MALFORMED).dropDuplicates(["id"])
        .withColumn("year", F.when(F.col("year") != 0, F.col("year")))
        .withColumn("bad", F.lit(False))
    )
    return good, bad


def review_problems(reviews: DataFrame) -> DataFrame:
    reason = (
        _malformed(reviews).when(F.col("album").isNull() | (strip_ws("album") == ""), "missing_album")
        .when(F.col("artist").isNull() | (strip_ws("artist") == ""), "missing_artist")
        .when(F.coalesce((F.col("score") < 0) | (F.col("score") > 10), F.lit(False)), "score_out_of_range")
    )
    return reviews.withColumn("reason", reason)


def ingest_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = review_problems(reviews)
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason", MALFORMED).dropDuplicates(["review_id"])
    return good, bad


def artist_problems(artists: DataFrame) -> DataFrame:
    """Artists with ``reason``: only a malformed field disqualifies one."""
    return artists.withColumn("reason", _malformed(artists))


def record_account(checked: DataFrame, source: str, id_col: str, name_col: str) -> DataFrame:
    """(source, record_id, name, reason): what became of every record of one delimited source.

    ``checked`` are scanned rows with their ``reason``. The account says 'unreadable' where a value does not fit
    its column's type, 'invalid' where the row breaks another rule, and null where it was loaded. An id
    that is itself unreadable is given as it was written. Repeated records count once.
    """
    unread = F.filter(MALFORMED, lambda m: m["field"] == id_col)
    reason = F.when(F.size(MALFORMED) > 0, "unreadable").when(F.col("reason").isNotNull(), "invalid")
    return checked.select(
        F.lit(source).alias("source"), F.coalesce(F.col(id_col).cast("string"), F.get(unread, 0)["text"]).alias("record_id"),
        F.col(name_col).alias("name"), reason.alias("reason")).dropDuplicates(["record_id"])


def ingest_artists(artists: DataFrame) -> DataFrame:
    """One row per artist id with its genre list parsed (null or [] gives an empty array)."""
    return artists.dropDuplicates(["artist_id"]).withColumn(
        "genres", F.coalesce(lenient_list("genres"), F.array().cast("array<string>"))
    )
