"""Searchable documents: one text document and one measure document per track.

Reviews reach a track through its (album, artist) match keys. They are first
gathered per key pair (a handful of rows per album), and only then attached
to tracks with a salted join, so a hot album's many tracks do not all land
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.artists import artist_list, main_artist
from cadenza.functions.text import light_key, match_key, word_count
from cadenza.operators import enrichment, linking
from cadenza.operators.neighbours import nearest_rows
from cadenza.operators.persist import materialize
from cadenza.operators.scaling import log_scale, minmax_scale, zscore_scale
from cadenza.operators.skew import salted_join
from cadenza.operators.sound_groups import group_rows

PAIR = ["album_key", "artist_key"]


def song_review_links(songs: DataFrame, reviews: DataFrame, require_keys: bool = True) -> DataFrame:
    """Distinct (music_id, album_key, artist_key) for every review key pair a song matches.

    A song matches a review when K1 of its album and of one of its artists
    equal K1 of the review's album and artist. Unless ``require_keys`` is off, both must
    be non-empty, so that names of nothing but punctuation link nothing.
    """
    pairs = linking.keyed_reviews(reviews.select("album", "artist"), require_keys).select(*PAIR).distinct()
    exploded = (
        songs.select(F.col("id").alias("music_id"), "album_name", F.explode(artist_list("artists")).alias("artist"))
        .withColumn("album_key", match_key("album_name"))
        .withColumn("artist_key", match_key("artist"))
    )
    return exploded.join(pairs, PAIR, "left_semi").select("music_id", *PAIR).distinct()


def pair_reviews(reviews: DataFrame) -> DataFrame:
    """Per review key pair, its distinct reviews as an array sorted by pub_date then review_id.

    collect_set removes repeated review rows in the same shuffle that groups them.
    """
    keyed = linking.keyed_reviews(
        reviews.select("review_id", "album", "artist", "score", "pub_date", "summary", "text")
    )
    return keyed.groupBy(*PAIR).agg(
        F.array_sort(F.collect_set(F.struct("pub_date", "review_id", "score", "summary", "text"))).alias("reviews")
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """All reviews of each key pair merged: count, mean score, summaries and texts in date order."""
    g = pair_reviews(reviews)
    scores = F.filter(F.transform("reviews", lambda r: r["score"]), lambda s: s.isNotNull())
    summaries = F.filter(F.transform("reviews", lambda r: r["summary"]), lambda s: s.isNotNull())
    texts = F.filter(F.transform("reviews", lambda r: r["text"]), lambda s: s.isNotNull())
    return g.select(
        *PAIR,
        F.size("reviews").cast("long").alias("n_reviews"),
        F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0.0), lambda a, x: a + x) / F.size(scores)).alias("mean_score"),
        F.array_join(summaries, "\n").alias("summaries"),
        F.when(F.size(texts) > 0, F.array_join(texts, "\n\n")).alias("texts"),
    )


def song_review_text(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per linked song: its reviews' summary and text, joined by blank lines, in date order."""
    links = song_review_links(songs, reviews)
    attached = salted_join(links, pair_reviews(reviews), PAIR, spread_by="music_id")
    merged = attached.groupBy("music_id").agg(F.array_sort(F.flatten(F.collect_list("reviews"))).alias("rs"))
    pieces = F.transform(
        "rs",
        lambda r: F.concat_ws("\n\n", F.coalesce(r["summary"], F.lit("")), F.coalesce(r["text"], F.lit(""))),
    )
    return merged.select("music_id", F.array_join(pieces, "\n\n").alias("reviews"))


def song_review_scores(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per linked song: the mean of non-null scores of its distinct matched reviews.

    Review sets of different key pairs are disjoint, so per-pair sums and
    counts add up to the song's mean without gathering the reviews. Unlike review
    texts, scores also reach a song through empty keys.
    """
    keyed = linking.keyed_reviews(reviews.select("review_id", "album", "artist", "score"), require_keys=False)
    per_review = keyed.groupBy(*PAIR, "review_id").agg(F.first("score", ignorenulls=True).alias("score"))
    per_pair = per_review.groupBy(*PAIR).agg(
        F.sum("score").alias("_sum"), F.count("score").alias("_n")
    )
    links = song_review_links(songs, reviews, require_keys=False)
    return links.join(per_pair, PAIR).groupBy("music_id").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("review_score")
    )


def song_release_dates(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct song: the release date of its (K2 name, K2 main artist) pair, or null."""
    pairs = enrichment.pair_release_dates(songs, responses).select("name_key", "artist_key", "release_date")
    keyed = linking.distinct_songs(songs.select("id", "name", "artists")).select(
        F.col("id").alias("music_id"),
        light_key("name").alias("name_key"),
        light_key(main_artist("artists")).alias("artist_key"),
    )
    return keyed.join(pairs, ["name_key", "artist_key"], "left").select("music_id", "release_date")


def text_fields(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """The indexed and displayed fields of every song, without the release date."""
    base = linking.distinct_songs(
        songs.select("id", "name", "artists", "album_name", "genre", "lyrics")
    ).select(
        F.col("id").alias("music_id"),
        F.col("name").alias("title"),
        F.array_join(artist_list("artists"), ", ").alias("artist"),
        F.col("album_name").alias("album"),
        "genre",
        "lyrics",
    )
    return base.join(song_review_text(songs, reviews), "music_id", "left")


def text_documents(songs: DataFrame, reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """One seven-field text document per song id."""
    docs = text_fields(songs, reviews).join(song_release_dates(songs, responses), "music_id", "left")
    return docs.select("music_id", "title", "release_date", "artist", "album", "genre", "lyrics", "reviews")


RAW_MEASURES = [
    "popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "duration_ms", "word_count", "review_score",
]

MEASURE_COLUMNS = [
    "music_popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "duration", "word_count", "review_score",
]


def raw_measures(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Unscaled measures per distinct song, with word count and review score."""
    base = linking.distinct_songs(
        songs.select("id", "popularity", "danceability", "energy", "loudness", "speechiness",
                     "acousticness", "instrumentalness", "liveness", "duration_ms", "lyrics")
    ).select(
        F.col("id").alias("music_id"), "popularity", "danceability", "energy", "loudness", "speechiness",
        "acousticness", "instrumentalness", "liveness", "duration_ms", word_count("lyrics").alias("word_count"),
    )
    return base.join(song_review_scores(songs, reviews), "music_id", "left")


AUDIO_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness"]


def audio_profiles(songs: DataFrame) -> DataFrame:
    """The seven audio features of each distinct song, scaled as in ``measure_documents``."""
    raw = linking.distinct_songs(songs.select("id", *AUDIO_FEATURES)).withColumnRenamed("id", "music_id")
    return zscore_scale(minmax_scale(raw, {c: c for c in AUDIO_FEATURES if c != "loudness"}), {"loudness": "loudness"})


def similar_tracks(songs: DataFrame, k: int = 10) -> DataFrame:
    """(music_id, rank, similar_id, distance): the ``k`` tracks whose audio profile is closest to each track's.

    Tracks that lack a feature neither get nor are suggestions.
    """
    whole = audio_profiles(songs).dropna(subset=AUDIO_FEATURES)
    return nearest_rows(whole, "music_id", AUDIO_FEATURES, k).withColumnRenamed("neighbour", "similar_id")


def group_tracks_by_sound(songs: DataFrame, groups: int = 12) -> DataFrame:
    """(music_id, group_id, distance): the tracks with a whole audio profile, divided into ``groups`` of similar sound.

    Every feature counts alike, in standard deviations.
    """
    whole = linking.distinct_songs(songs.select("id", *AUDIO_FEATURES)).dropna(subset=AUDIO_FEATURES)
    scaled = zscore_scale(whole.withColumnRenamed("id", "music_id"), {c: c for c in AUDIO_FEATURES})
    return group_rows(scaled, "music_id", AUDIO_FEATURES, groups)


def measure_documents(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Normalized measures per song: z-score loudness, ln(1 + x) duration and
    word count (a duration of 0 is unknown), min-max for the rest."""
    # Stored first, because ranges and means are taken over all rows before any is scaled.
    raw = materialize(raw_measures(songs, reviews), "raw-measures")
    minmax = {c: c for c in [*AUDIO_FEATURES, "review_score"] if c != "loudness"}
    minmax["popularity"] = "music_popularity"
    scaled = minmax_scale(raw, minmax)
    scaled = zscore_scale(scaled, {"loudness": "loudness"})
    scaled = log_scale(scaled, {"duration_ms": "duration"}, positive_only=True)
    scaled = log_scale(scaled, {"word_count": "word_count"})
    return scaled.select("music_id", *MEASURE_COLUMNS)


def linked_documents(text_docs: DataFrame, measure_docs: DataFrame) -> DataFrame:
    """Each text document paired with its measure document by music_id."""
    return text_docs.select("music_id", "title", "artist").join(
        measure_docs.select("music_id", "music_popularity", "danceability", "energy", "review_score"),
        "music_id",
    )
