"""Linking songs to album reviews.

A song is linked when its album and one of its credited artists, both under
the match key K1, equal the album and artist of some review. The review side
is reduced to distinct key pairs before the join, so the join is a semi-join
that adaptive execution broadcasts when the pair table is small and splits
when one album dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.artists import artist_list
from cadenza.functions.text import match_key
from cadenza.operators.persist import materialize
from cadenza.operators.skew import salted_join

SONG_COLUMNS = [
    "id", "name", "artists", "album_name", "popularity", "year", "genre",
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "duration_ms", "lyrics",
]


def distinct_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; rows sharing an id are copies of one export line."""
    return songs.dropDuplicates(["id"])


def song_artist_pairs(songs: DataFrame) -> DataFrame:
    """One row per (song, position in its artist list) with the raw artist and its K1 key."""
    return (
        distinct_songs(songs.select("id", "artists"))
        .select(F.col("id").alias("music_id"), F.posexplode(artist_list("artists")).alias("position", "artist"))
        .withColumn("position", F.col("position").cast("int"))
        .withColumn("artist_key", match_key("artist"))
    )


def keyed_reviews(reviews: DataFrame, require_keys: bool = True) -> DataFrame:
    """Reviews with K1 album and artist keys. With ``require_keys`` rows whose
    album or artist key is empty are dropped, as the review filter requires."""
    keyed = reviews.withColumn("album_key", match_key("album")).withColumn("artist_key", match_key("artist"))
    if require_keys:
        keyed = keyed.where((F.col("album_key") != "") & (F.col("artist_key") != ""))
    return keyed


def distinct_review_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (album_key, artist_key) with at least one review and its review count."""
    return (
        keyed_reviews(reviews.select("review_id", "album", "artist"))
        .groupBy("album_key", "artist_key")
        .agg(F.countDistinct("review_id").alias("n_reviews"))
    )


def _exploded_with_keys(songs: DataFrame) -> DataFrame:
    """Songs, one row per credited artist, with K1 album and artist keys."""
    return (
        songs.select(*songs.columns, F.posexplode(artist_list("artists")).alias("_pos", "_artist"))
        .withColumn("album_key", match_key("album_name"))
        .withColumn("artist_key", match_key("_artist"))
        .where((F.col("album_key") != "") & (F.col("artist_key") != ""))
    )


def reviewed_song_rows(songs: DataFrame, reviews: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Song rows exploded per credited artist, kept where (album, artist) is a review pair.

    ``_pos`` is the artist's 0-based list position and ``_artist`` the raw element;
    ``artists`` still holds the original text. Repeated song rows are not yet removed.
    ``pairs`` saves working out the review pairs where they are known.
    """
    pairs = distinct_review_pairs(reviews) if pairs is None else pairs
    return _exploded_with_keys(songs).join(pairs.select("album_key", "artist_key"), ["album_key", "artist_key"], "left_semi")


def reviewed_songs(songs: DataFrame, reviews: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Songs whose album and one of whose artists have a review.

    One row per distinct song and matching artist; ``artists`` holds the raw
    list element that matched. A song matched through two artists gives two
    rows; repeated song rows and repeated reviews add none.
    """
    return (
        reviewed_song_rows(songs, reviews, pairs)
        .withColumn("artists", F.col("_artist"))
        .dropDuplicates(["id", "artists"])
        .select(*SONG_COLUMNS)
    )


def reviewed_songs_one_per_song(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each linked song once, with its original artist text."""
    return reviewed_song_rows(songs, reviews).dropDuplicates(["id"]).select(*SONG_COLUMNS)


ALBUMS_PER_PART = 500
FAR = (1 << 31) - 1


def closest_names(wanted: DataFrame, known: DataFrame, group: str, name: str, per_part: int = ALBUMS_PER_PART) -> DataFrame:
    """(group, name, closest, distance): for each name of ``wanted`` the one of ``known`` in its group with the
    smallest edit distance, ties to the smallest string.

    A group's known names are held in parts of about ``per_part``, so that large groups are searched by several tasks.
    Within a part only distances up to the best so far are worked out, and lengths further apart end at once.
    """
    sizes = known.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    part = F.pmod(F.xxhash64(name), F.ceil(F.col("_rows") / per_part))
    parts = known.join(sizes, group).groupBy(group, part.alias("_part")).agg(F.collect_list(name).alias("_names"))
    pairs = salted_join(wanted.select(group, name), parts.select(group, "_names"), [group], spread_by=name)

    def nearer(best: Column, other: Column) -> Column:
        distance = F.call_function("levenshtein", F.col(name), other, best["distance"])
        # -1 stands for a distance beyond the limit; without its sign it is the largest number.
        return F.least(best, F.struct(distance.bitwiseAND(F.lit(FAR)).alias("distance"), other.alias("closest")))

    start = F.struct(F.lit(FAR).alias("distance"), F.lit(None).cast("string").alias("closest"))
    found = pairs.select(group, name, F.aggregate("_names", start, nearer).alias("_best")).where(F.col("_best.distance") < FAR)
    return found.groupBy(group, name).agg(F.min("_best").alias("_best")).select(group, name, "_best.closest", "_best.distance")


def unmatched_reviews(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each distinct review that no song matches, with the reason and the artist's closest catalogue album.

    The reason is 'blank_key', 'unknown_artist' or 'unknown_album'; only the last has an album to
    suggest, and its edit ``distance``, unless all of the artist's albums are nameless.
    """
    credits = materialize(songs.select("album_name", F.explode(artist_list("artists")).alias("artist")).distinct().select(
        match_key("artist").alias("artist_key"), match_key("album_name").alias("album_key")).where("artist_key <> ''").distinct(), "credits")
    keyed = keyed_reviews(reviews.select("review_id", "album", "artist").dropDuplicates(["review_id"]), require_keys=False)
    albums = credits.where("album_key <> ''")
    # Join keys of blank reviews never occur on the right, so they stay.
    left = keyed.join(albums, ["artist_key", "album_key"], "left_anti")
    artists = credits.select("artist_key").distinct().withColumn("_known", F.lit(True))
    reason = (F.when((F.col("album_key") == "") | (F.col("artist_key") == ""), "blank_key")
              .when(F.col("_known").isNull(), "unknown_artist").otherwise("unknown_album"))
    explained = materialize(left.join(artists, "artist_key", "left").select(
        "review_id", "album_key", "artist_key", reason.alias("reason")), "unmatched-reviews")
    wanted = explained.where("reason = 'unknown_album'").select("artist_key", "album_key").distinct()
    closest = closest_names(wanted, albums, "artist_key", "album_key").withColumnRenamed("closest", "closest_album")
    return explained.join(closest.withColumn("reason", F.lit("unknown_album")), ["artist_key", "album_key", "reason"], "left").select(
        "review_id", "album_key", "artist_key", "reason", "closest_album", "distance")


def drop_incomplete_songs(songs: DataFrame, subset=("name", "artists", "album_name")) -> DataFrame:
    """Song rows whose given columns are all non-null; repeats are kept."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return songs.where(cond)


def preview_top(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by popularity (descending, nulls last), then id."""
    from pyspark.sql import Window

    top = df.orderBy(F.col("popularity").desc_nulls_last(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("popularity").desc_nulls_last(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "name", "popularity")
