"""Star schema: a track fact with Music, Artist, Album, Genre, Date and Review dimensions.

Surrogate keys are the first 15 hex digits of the MD5 of the natural key, so
the same member gets the same key on every run and on every executor, and
the fact computes its foreign keys from natural keys without lookup joins
against the dimensions. The integrity report catches any collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.artists import artist_list
from cadenza.functions.text import fold_name, match_key, match_key_tail, word_count
from cadenza.operators import enrichment, linking
from cadenza.operators.common import keep_best_per_key

UNKNOWN_DATE_KEY = -1


def surrogate_key(*cols) -> F.Column:
    """A stable non-negative bigint from the natural key columns (joined by the unit separator)."""
    return F.conv(F.substring(F.md5(F.concat_ws("\x1f", *cols)), 1, 15), 16, 10).cast("long")


def _first_artist(artists_col) -> F.Column:
    return F.get(artist_list(artists_col), 0)


def dim_music(songs: DataFrame) -> DataFrame:
    """One row per song id with folded title, album and main artist."""
    return linking.distinct_songs(songs.select("id", "name", "album_name", "artists", "lyrics")).select(
        F.col("id").alias("music_id"),
        fold_name("name").alias("title"),
        fold_name("album_name").alias("album"),
        fold_name(_first_artist("artists")).alias("artist"),
        "lyrics",
    )


def dim_artist(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per folded artist name credited on any song, with the profile of the
    best-followed artist row of that folded name."""
    credited = (
        songs.select(F.explode(artist_list("artists")).alias("e"))
        .select(fold_name("e").alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )
    profiles = keep_best_per_key(
        artists.select(fold_name("name").alias("name"), "artist_id", "followers", "popularity"),
        ["name"],
        [("followers", True), ("artist_id", False)],
        ["followers", "popularity"],
    )
    return credited.join(profiles, "name", "left").select(
        surrogate_key("name").alias("artist_key"), "name",
        F.col("followers").cast("long"), F.col("popularity").cast("int"),
    )


def _review_pair_scores(reviews: DataFrame) -> DataFrame:
    """Per review key pair: distinct review count and mean non-null score."""
    keyed = linking.keyed_reviews(reviews.select("review_id", "album", "artist", "score"), require_keys=False)
    per_review = keyed.groupBy("album_key", "artist_key", "review_id").agg(F.first("score", ignorenulls=True).alias("score"))
    return per_review.groupBy("album_key", "artist_key").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("review_score")
    )


def dim_album(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per (folded album, folded main artist) with its review count and mean score."""
    albums = (
        songs.select(fold_name("album_name").alias("album"), fold_name(_first_artist("artists")).alias("artist"))
        .where(F.col("album").isNotNull() & F.col("artist").isNotNull())
        .distinct()
        .withColumn("album_key_k1", match_key_tail("album"))
        .withColumn("artist_key_k1", match_key_tail("artist"))
    )
    scores = _review_pair_scores(reviews).withColumnRenamed("album_key", "album_key_k1").withColumnRenamed(
        "artist_key", "artist_key_k1"
    )
    return albums.join(scores, ["album_key_k1", "artist_key_k1"], "left").select(
        surrogate_key("album", "artist").alias("album_key"), "album", "artist",
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"), "review_score",
    )


def dim_genre(songs: DataFrame) -> DataFrame:
    """One row per folded, non-blank genre with its number of distinct songs."""
    return (
        songs.select("id", fold_name("genre").alias("genre"))
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
        .groupBy("genre")
        .agg(F.countDistinct("id").alias("song_count"))
        .select(surrogate_key("genre").alias("genre_key"), "genre", "song_count")
    )


def parse_release_date(c) -> dict:
    """Precision, first day and known parts of a YYYY, YYYY-MM or YYYY-MM-DD string; nulls when invalid."""
    c = F.col(c) if isinstance(c, str) else c
    is_year = c.rlike("^[0-9]{4}$")
    is_month = c.rlike("^[0-9]{4}-[0-9]{2}$")
    is_day = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    full = F.when(is_year, F.concat(c, F.lit("-01-01"))).when(is_month, F.concat(c, F.lit("-01"))).when(is_day, c)
    date = F.try_to_date(full, "yyyy-MM-dd")
    precision = F.when(date.isNull(), F.lit(None)).when(is_day, "day").when(is_month, "month").when(is_year, "year")
    return {
        "precision": precision,
        "date": date,
        "year": F.when(date.isNotNull(), F.year(date)),
        "quarter": F.when(date.isNotNull() & (is_month | is_day), F.quarter(date)),
        "month": F.when(date.isNotNull() & (is_month | is_day), F.month(date)),
        "day": F.when(date.isNotNull() & is_day, F.dayofmonth(date)),
    }


def date_key(release_date) -> F.Column:
    """Key of a release date string: the surrogate key when valid, else the unknown member."""
    c = F.col(release_date) if isinstance(release_date, str) else release_date
    valid = parse_release_date(c)["date"].isNotNull()
    return F.when(valid, surrogate_key(c)).otherwise(F.lit(UNKNOWN_DATE_KEY).cast("long"))


def dim_date(release_dates: DataFrame) -> DataFrame:
    """One row per valid release date string plus the unknown member (key -1)."""
    dates = release_dates.select("release_date").where(F.col("release_date").isNotNull()).distinct()
    p = parse_release_date("release_date")
    known = dates.select(
        surrogate_key("release_date").alias("date_key"), "release_date",
        p["precision"].alias("precision"), p["date"].alias("date"),
        p["year"].cast("int").alias("year"), p["quarter"].cast("int").alias("quarter"),
        p["month"].cast("int").alias("month"), p["day"].cast("int").alias("day"),
    ).where(F.col("date").isNotNull())
    unknown = known.sparkSession.createDataFrame(
        [(UNKNOWN_DATE_KEY, None, None, None, None, None, None, None)], known.schema
    )
    return known.unionByName(unknown)


def dim_review(reviews: DataFrame, albums: DataFrame) -> DataFrame:
    """One row per distinct review that belongs to a known album (smallest album key on ties)."""
    album_keys = albums.select(
        "album_key", match_key("album").alias("album_key_k1"), match_key("artist").alias("artist_key_k1")
    ).groupBy("album_key_k1", "artist_key_k1").agg(F.min("album_key").alias("album_key"))
    keyed = linking.keyed_reviews(
        reviews.select("review_id", "album", "artist", "score", "summary", "text", "pub_date"), require_keys=False
    ).withColumnRenamed("album_key", "album_key_k1").withColumnRenamed("artist_key", "artist_key_k1")
    return (
        keyed.join(album_keys, ["album_key_k1", "artist_key_k1"])
        .dropDuplicates(["review_id"])
        .select("review_id", "album_key", "score", "summary", "text", "pub_date")
    )


FACT_COLUMNS = [
    "music_id", "artist_id", "album_id", "genre_id", "date_id", "danceability", "energy", "loudness",
    "speechiness", "acousticness", "instrumentalness", "liveness", "duration_ms", "music_popularity", "word_count",
]


def build_fact(songs: DataFrame, reviews: DataFrame, responses: DataFrame, pair_songs: DataFrame | None = None) -> DataFrame:
    """One fact row per reviewed song, through its first matched artist in list order.

    ``pair_songs`` is the catalogue the release-date pairs are drawn from
    (``songs`` by default); an incremental batch passes the whole catalogue.
    """
    pair_songs = songs if pair_songs is None else pair_songs
    first = linking.reviewed_song_rows(songs, reviews).groupBy("id").agg(
        F.min(F.struct("_pos", "_artist")).alias("f")
    )
    rows = (
        linking.distinct_songs(songs)
        .withColumnRenamed("artists", "_list_text")
        .join(first, "id")
        .withColumn("artists", F.col("f._artist"))
        .drop("f")
    )
    dates = enrichment.enrich_release_dates(pair_songs, responses, None)
    linked = enrichment.combine_songs(dates, rows, "right", keep=("_list_text",))
    artist_name = fold_name("artists")
    album_artist = fold_name(_first_artist("_list_text"))
    album = fold_name("album_name")
    genre = fold_name("genre")
    return linked.select(
        F.col("id").alias("music_id"),
        F.when(artist_name != "", surrogate_key(artist_name)).alias("artist_id"),
        F.when(album.isNotNull() & album_artist.isNotNull(), surrogate_key(album, album_artist)).alias("album_id"),
        F.when(genre.isNotNull() & (genre != ""), surrogate_key(genre)).alias("genre_id"),
        date_key("release_date").alias("date_id"),
        "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness",
        "duration_ms", F.col("popularity").alias("music_popularity"), word_count("lyrics").alias("word_count"),
    )


def with_range_order(fact: DataFrame, albums: DataFrame) -> DataFrame:
    """The fact with its album's ``review_score`` and a ``range_order`` that interleaves the bits of popularity and score.

    Rows sorted by it lie together in both, so that a filter on either skips most of a file.
    """
    scored = fact.join(albums.select(F.col("album_key").alias("album_id"), "review_score"), "album_id", "left")
    popularity = F.coalesce("music_popularity", F.lit(0))
    score = F.coalesce(F.round(F.col("review_score") * 10).cast("int"), F.lit(0))
    bits = F.lit(0)
    for i in range(7):  # both lie between 0 and 100
        for value, at in ((popularity, 2 * i + 1), (score, 2 * i)):
            bits = bits.bitwiseOR(F.shiftleft(F.shiftright(value, i).bitwiseAND(F.lit(1)), at))
    return scored.select(*FACT_COLUMNS, "review_score", bits.alias("range_order"))


def integrity_report(tables: dict, primary_keys: dict, foreign_keys: list) -> DataFrame:
    """Null or repeated primary keys and orphan foreign keys.

    ``primary_keys`` maps table name to key column; ``foreign_keys`` lists
    (table, column, dimension table, dimension key). Returns
    (table_name, column_name, problem, count) rows with count > 0.
    """
    parts = []
    for table, key in primary_keys.items():
        df = tables[table]
        nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("count"))
        parts.append(nulls.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("null_key").alias("problem"), "count"))
        repeated = (
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
        )
        parts.append(repeated.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("repeated_key").alias("problem"), "count"))
    for table, column, dim, dim_key in foreign_keys:
        fk = tables[table].select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        keys = tables[dim].select(F.col(dim_key).alias("_k")).distinct()
        orphans = fk.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("count"))
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("orphan_key").alias("problem"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("count") > 0).withColumn("count", F.col("count").cast("long"))


PRIMARY_KEYS = {
    "fact": "music_id", "dim_music": "music_id", "dim_artist": "artist_key", "dim_album": "album_key",
    "dim_genre": "genre_key", "dim_date": "date_key", "dim_review": "review_id",
}
# Tables stored in buckets: their key and the order within a bucket.
BUCKETED = {"fact": ("music_id", "range_order"), "dim_music": ("music_id", "music_id")}
# The exports that each table is derived from.
SOURCES = {
    "fact": ("songs", "reviews", "responses"), "dim_music": ("songs",), "dim_artist": ("songs", "artists"),
    "dim_album": ("songs", "reviews"), "dim_genre": ("songs",), "dim_date": ("songs", "responses"),
    "dim_review": ("songs", "reviews"),
}
FOREIGN_KEYS = [
    ("fact", "music_id", "dim_music", "music_id"),
    ("fact", "artist_id", "dim_artist", "artist_key"),
    ("fact", "album_id", "dim_album", "album_key"),
    ("fact", "genre_id", "dim_genre", "genre_key"),
    ("fact", "date_id", "dim_date", "date_key"),
    ("dim_review", "album_key", "dim_album", "album_key"),
]


def build_warehouse(songs: DataFrame, reviews: DataFrame, responses: DataFrame, artists: DataFrame) -> dict:
    """All seven warehouse tables as lazy DataFrames."""
    albums = dim_album(songs, reviews)
    return {
        "fact": build_fact(songs, reviews, responses),
        "dim_music": dim_music(songs),
        "dim_artist": dim_artist(songs, artists),
        "dim_album": albums,
        "dim_genre": dim_genre(songs),
        "dim_date": dim_date(enrichment.enrich_release_dates(songs, responses, None)),
        "dim_review": dim_review(reviews, albums),
    }


def denormalize(tables: dict) -> DataFrame:
    """Each fact row with the descriptive attributes of its dimensions; reviews come
    summarized per album, so no join adds rows."""
    fact = tables["fact"]
    return (
        fact.select("music_id", "artist_id", "album_id", "genre_id", "date_id", "music_popularity")
        .join(tables["dim_music"].select("music_id", "title"), "music_id", "left")
        .join(tables["dim_artist"].select(F.col("artist_key").alias("artist_id"), F.col("name").alias("artist"), "followers"), "artist_id", "left")
        .join(tables["dim_album"].select(F.col("album_key").alias("album_id"), "album", "review_score"), "album_id", "left")
        .join(tables["dim_genre"].select(F.col("genre_key").alias("genre_id"), "genre"), "genre_id", "left")
        .join(tables["dim_date"].select(F.col("date_key").alias("date_id"), "release_date", "year"), "date_id", "left")
        .select("music_id", "title", "artist", "followers", "album", "review_score", "genre", "release_date", "year", "music_popularity")
    )


def merge_fact(current: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Upsert: batch rows replace current rows with the same music_id; new ids are added; nothing is deleted."""
    kept = current.join(batch_rows.select("music_id"), "music_id", "left_anti")
    return kept.unionByName(batch_rows.select(*current.columns))
