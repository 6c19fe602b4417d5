"""Catalogue statistics: profiles, summaries, duplicates, coverage, correlation and sketches.

Exact figures come from grouped aggregations that Spark combines map-side;
the approximate ones use Spark's HyperLogLog++ distinct count and
Greenwald-Khanna percentiles, whose memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER, Analyzer
from cadenza.functions.artists import artist_list
from cadenza.functions.text import fold_name
from cadenza.operators import linking
from cadenza.operators.common import with_totals
from cadenza.operators.warehouse import dim_genre, parse_release_date


def genre_year_profile(songs: DataFrame) -> DataFrame:
    """Mean popularity and audio profile per (folded genre, year)."""
    s = linking.distinct_songs(songs.select("id", "genre", "year", "popularity", "danceability", "energy", "loudness"))
    s = s.withColumn("genre", fold_name("genre")).where(
        F.col("year").isNotNull() & (F.col("year") != 0) & F.col("genre").isNotNull() & (F.col("genre") != "")
    )
    return s.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.avg("loudness").alias("avg_loudness"),
    )


def artist_catalogue_summary(songs: DataFrame, albums: DataFrame) -> DataFrame:
    """Per folded main artist: songs, albums, mean popularity and reviewed-album scores.

    Aggregations combine map-side, so the hot artist's rows are reduced in
    every task before the one row per artist is formed.
    """
    s = linking.distinct_songs(songs.select("id", "artists", "album_name", "popularity")).select(
        fold_name(F.get(artist_list("artists"), 0)).alias("artist"), fold_name("album_name").alias("album"), "popularity"
    ).where(F.col("artist").isNotNull())
    per_artist = s.groupBy("artist").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.countDistinct("album").alias("n_albums"),
        F.avg("popularity").alias("avg_popularity"),
    )
    reviewed = albums.where(F.col("review_count") > 0).groupBy("artist").agg(
        F.count(F.lit(1)).alias("reviewed_albums"), F.avg("review_score").alias("avg_review_score")
    )
    return per_artist.join(reviewed, "artist", "left").select(
        "artist", "n_songs", "n_albums", "avg_popularity",
        F.coalesce("reviewed_albums", F.lit(0)).cast("long").alias("reviewed_albums"), "avg_review_score",
    )


def artist_genre_profile(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per folded artist, every genre of their songs or profiles: songs, share of all their songs, and whether listed.

    ``artists`` are ingested profiles with their genres as an array. Profiles that share a name count together.
    """
    sung = linking.distinct_songs(songs.select("id", "artists", "genre")).select(
        fold_name(F.get(artist_list("artists"), 0)).alias("artist"), fold_name("genre").alias("genre"),
        F.lit(1).alias("songs"), F.lit(False).alias("listed"))
    profiles = artists.select(fold_name("name").alias("artist"), F.explode("genres").alias("genre")).distinct().select(
        "artist", fold_name("genre").alias("genre"), F.lit(0).alias("songs"), F.lit(True).alias("listed"))
    genres = sung.unionByName(profiles).where("artist <> '' and genre <> ''").groupBy("artist", "genre").agg(
        F.sum("songs").alias("n_songs"), F.max("listed").alias("listed"))
    # One row per genre of an artist is left here, so the window stays small.
    total = F.sum("n_songs").over(Window.partitionBy("artist"))
    return genres.select("artist", "genre", "n_songs", F.coalesce(F.try_divide("n_songs", total), F.lit(0.0)).alias("weight"), "listed")


def duplicate_songs(songs: DataFrame) -> DataFrame:
    """Groups of two or more ids sharing folded title, album and main artist."""
    s = linking.distinct_songs(songs.select("id", "name", "album_name", "artists")).select(
        "id",
        fold_name("name").alias("title"),
        fold_name("album_name").alias("album"),
        fold_name(F.get(artist_list("artists"), 0)).alias("artist"),
    ).where(F.col("title").isNotNull() & F.col("album").isNotNull() & F.col("artist").isNotNull())
    return (
        s.groupBy("title", "album", "artist")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def release_date_coverage(pair_dates: DataFrame) -> DataFrame:
    """Pairs per precision of the date found: day, month, year, invalid or none."""
    p = parse_release_date("release_date")
    precision = F.when(F.col("release_date").isNull(), "none").otherwise(F.coalesce(p["precision"], F.lit("invalid")))
    counts = pair_dates.select(precision.alias("precision")).groupBy("precision").agg(F.count(F.lit(1)).alias("pairs"))
    totals = counts.agg(F.sum("pairs").alias("_all"))
    return with_totals(counts, totals).select("precision", "pairs", (F.col("pairs") / F.col("_all")).alias("share"))


def score_popularity_correlation(raw_measures: DataFrame, songs: DataFrame) -> DataFrame:
    """Pearson correlation of popularity and review score per folded genre (groups of 3 or more)."""
    genres = linking.distinct_songs(songs.select("id", "genre")).select(
        F.col("id").alias("music_id"), fold_name("genre").alias("genre")
    )
    s = raw_measures.select("music_id", "popularity", "review_score").join(genres, "music_id").where(
        F.col("genre").isNotNull() & (F.col("genre") != "") & F.col("popularity").isNotNull() & F.col("review_score").isNotNull()
    )
    pop = F.col("popularity").cast("double")
    g = s.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.covar_pop(pop, "review_score").alias("_cov"),
        F.var_pop(pop).alias("_vp"), F.var_pop("review_score").alias("_vs"),
    )
    # Zero variance gives null, never a division by zero (ANSI mode raises on one).
    pearson = F.when(
        (F.col("_vp") > 0) & (F.col("_vs") > 0),
        F.try_divide(F.col("_cov"), F.sqrt(F.col("_vp")) * F.sqrt(F.col("_vs"))),
    )
    return g.where(F.col("n_songs") >= 3).select("genre", "n_songs", pearson.alias("pearson"))


def approx_vocabulary_size(index_terms: DataFrame, lyric_tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct index terms and distinct lyric tokens."""
    a = index_terms.agg(F.approx_count_distinct("term", rsd).cast("double").alias("estimate")).select(
        F.lit("index_terms").alias("source"), "estimate"
    )
    b = lyric_tokens.agg(F.approx_count_distinct("token", rsd).cast("double").alias("estimate")).select(
        F.lit("lyric_tokens").alias("source"), "estimate"
    )
    return a.unionByName(b)


QUANTILE_MEASURES = [
    "popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "duration_ms",
]
QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_measure_quantiles(songs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of each raw measure over distinct songs."""
    s = linking.distinct_songs(songs.select("id", *QUANTILE_MEASURES))
    long = s.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in QUANTILE_MEASURES])).alias("x")
    ).select("x.measure", "x.value").where(F.col("value").isNotNull())
    q = long.groupBy("measure").agg(F.percentile_approx("value", QUANTILES, accuracy).alias("values"))
    return q.select(
        "measure",
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("values").alias("value"))).alias("z"),
    ).select("measure", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


def frequent_terms(postings: DataFrame, share: float = 0.00075) -> DataFrame:
    """Terms whose collection frequency is at least ``share`` of all term occurrences.

    cf per term comes from a map-side combined aggregation; the corpus total is
    one more global aggregate. No term's postings are gathered in one place.
    """
    cf = postings.groupBy("term").agg(F.sum("tf").alias("cf"))
    total = postings.agg(F.sum("tf").alias("_total"))
    return with_totals(cf, total).where(F.col("cf") >= F.lit(share) * F.col("_total")).select(
        "term", F.col("cf").cast("double").alias("cf_estimate")
    )


def review_score_by_label(reviews: DataFrame) -> DataFrame:
    """Per record label and publication year: distinct reviews, mean score and best-new-music share.

    Repeated review rows count once; the distinct review ids are grouped in
    one aggregation combined map-side.
    """
    one = reviews.select("review_id", "label", "pub_date", "score", "best_new_music").dropDuplicates(["review_id"])
    return one.groupBy("label", F.year("pub_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("score").alias("avg_score"),
        F.avg(F.col("best_new_music").cast("double")).alias("best_new_music_share"),
    )


def genre_keywords(songs: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER, k: int = 20) -> DataFrame:
    """(genre, rank, term, n_songs, score): the ``k`` lyric terms that most set each folded genre apart from all others.

    The score is the log-likelihood ratio of songs in and out of the genre, with and without the term. Only
    terms that are more frequent within the genre count. Ties go to the smallest term.
    """
    sung = linking.distinct_songs(songs.select("id", "genre", "lyrics")).select(fold_name("genre").alias("genre"), "lyrics").where("genre <> ''")
    terms = sung.select("genre", F.explode(F.array_distinct(analyzer.terms("lyrics"))).alias("term"))
    holding = terms.groupBy("genre", "term").agg(F.count(F.lit(1)).alias("n_songs"))
    # A term has at most one row per genre, and a genre one row.
    cells = holding.withColumn("n_term", F.sum("n_songs").over(Window.partitionBy("term")))
    genres = dim_genre(songs).select("genre", F.col("song_count").alias("n_genre"))
    cells = with_totals(cells.join(genres, "genre"), genres.agg(F.sum("n_genre").alias("n_all")))
    a, row, col, n = (F.col(c).cast("double") for c in ("n_songs", "n_genre", "n_term", "n_all"))

    def part(cell, e_row, e_col):
        return F.when(cell > 0, cell * F.log(cell * n / (e_row * e_col))).otherwise(0.0)

    score = 2 * (part(a, row, col) + part(row - a, row, n - col) + part(col - a, n - row, col)
                 + part(n - row - col + a, n - row, n - col))
    typical = cells.where(a * (n - row) > (col - a) * row).withColumn("score", score)
    order = Window.partitionBy("genre").orderBy(F.round("score", 6).desc(), "term")
    ranked = typical.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", "term", "n_songs", "score")


def release_period_report(tracks: DataFrame) -> DataFrame:
    """Songs, artists, mean popularity and mean review score of denormalized tracks per release period and genre.

    Periods are 'all', years ('2011'), quarters ('2011-Q2') and months ('2011-04'), as far as a track's date is
    known. Each has one row per genre, '' for none, and one over ``all_genres``.
    """
    # Tracks that agree in all that is grouped by are summed first, so only those sums are copied to every period.
    summed = tracks.groupBy("release_date", F.coalesce("genre", F.lit("")).alias("genre"), "artist").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("music_popularity").alias("popularity"), F.count("music_popularity").alias("n_popularity"),
        F.sum("review_score").alias("score"), F.count("review_score").alias("n_score"))
    date = parse_release_date("release_date")
    year = F.lpad(date["year"].cast("string"), 4, "0")
    periods = F.array_compact(F.array(
        F.lit("all"), year, F.concat(year, F.lit("-Q"), date["quarter"].cast("string")),
        F.concat(year, F.lit("-"), F.lpad(date["month"].cast("string"), 2, "0"))))
    placed = summed.withColumn("period", F.explode(periods))
    return placed.groupingSets([["period", "genre"], ["period"]], "period", "genre").agg(
        (F.grouping("genre") == 1).alias("all_genres"), F.sum("n").alias("n_songs"), F.countDistinct("artist").alias("n_artists"),
        F.try_divide(F.sum("popularity"), F.sum("n_popularity")).alias("avg_popularity"),
        F.try_divide(F.sum("score"), F.sum("n_score")).alias("avg_review_score"),
    ).select("period", "all_genres", F.coalesce("genre", F.lit("")).alias("genre"), "n_songs", "n_artists", "avg_popularity", "avg_review_score")
