"""Release-date enrichment from a log of registry lookups.

The catalogue's distinct (track, main artist) pairs are turned into lookup
query texts. Logged responses are decoded into dated release candidates,
each scored by how well its title matches and how precise its date is, and
the best candidate per pair becomes the pair's release date.

Per-key choices ("the most popular row", "the best candidate") are
aggregations of ordered structs, not windows, so Spark combines them
map-side and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.artists import first_artist_or_raw, main_artist
from cadenza.functions.text import light_key, lower_trim, strip_ws
from cadenza.operators.common import keep_best_per_key

# The decoded part of a registry response: recordings with an optional title
# and releases with an optional date string.
RESPONSE_BODY_SCHEMA = (
    "struct<recordings: array<struct<title: string, releases: array<struct<date: string>>>>>"
)


def _escape(c):
    return F.regexp_replace(c, r'([\\"])', r"\\$1")


def lookup_query(name, artist):
    """recording:"N" AND artist:"A" with backslash and quote escaped; null if either part is null."""
    return F.when(
        name.isNotNull() & artist.isNotNull(),
        F.format_string('recording:"%s" AND artist:"%s"', _escape(name), _escape(artist)),
    )


def lookup_pairs(songs: DataFrame) -> DataFrame:
    """Distinct (K2 name, K2 main artist) pairs with their most popular raw row.

    The kept row has the highest popularity (nulls last), ties broken by raw
    name, then raw main artist, ascending (nulls last).
    """
    rows = songs.select("name", main_artist("artists").alias("main_artist"), "popularity")
    rows = rows.withColumn("name_key", light_key("name")).withColumn("artist_key", light_key("main_artist"))
    kept = keep_best_per_key(
        rows,
        ["name_key", "artist_key"],
        [("popularity", True), ("name", False), ("main_artist", False)],
        ["name", "main_artist", "popularity"],
    )
    return kept.withColumn("query", lookup_query(F.col("name"), F.col("main_artist")))


def _pair_order():
    return [
        F.col("popularity").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("main_artist").asc_nulls_last(),
    ]


def top_popular_pairs(songs: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` most popular pairs with rank 1..n. The cut is the feature:
    Spark keeps only the top ``n`` per task before merging them."""
    top = lookup_pairs(songs).orderBy(*_pair_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_pair_order())).cast("int"))


def lookup_requests(top_pairs: DataFrame, limit: int = 10) -> DataFrame:
    """One registry request per selected pair whose name and main artist are known."""
    return top_pairs.where(F.col("query").isNotNull()).select(
        "rank", "query", F.lit("json").alias("fmt"), F.lit(limit).cast("int").alias("limit")
    )


def well_formed(body: str = "body") -> Column:
    """Whether a response body is one JSON object with nothing after it."""
    whole = strip_ws(body).startswith("{") & strip_ws(body).endswith("}")
    return F.coalesce(whole & F.try_parse_json(body).isNotNull(), F.lit(False))


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per dated release candidate of a successful, well-formed response.

    Positions are 0-based. Whole repeated log rows count once.
    """
    ok = responses.where((F.col("status") == 200) & well_formed()).select(
        "query", "fetched_at", F.from_json("body", RESPONSE_BODY_SCHEMA).alias("j")
    )
    recs = ok.select("query", "fetched_at", F.posexplode("j.recordings").alias("recording_pos", "rec"))
    rels = recs.select(
        "query", "fetched_at", "recording_pos",
        F.col("rec.title").alias("title"),
        F.posexplode("rec.releases").alias("release_pos", "rel"),
    )
    return (
        rels.select(
            "query", "fetched_at",
            F.col("recording_pos").cast("int").alias("recording_pos"),
            F.col("release_pos").cast("int").alias("release_pos"),
            "title",
            F.col("rel.date").alias("release_date"),
        )
        .where(F.col("release_date").isNotNull() & (F.col("release_date") != ""))
        .dropDuplicates(["query", "fetched_at", "recording_pos", "release_pos"])
    )


def undecodable_audit(responses: DataFrame) -> DataFrame:
    """Counts of successful calls whose body is not JSON or holds no recordings array."""
    ok = responses.where(F.col("status") == 200).dropDuplicates()
    parsed = F.try_parse_json("body")
    rec_type = F.schema_of_variant(F.try_variant_get(parsed, "$.recordings", "variant"))
    problem = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~well_formed(), F.lit("malformed_json"))
        .when(rec_type.isNull() | ~F.startswith(rec_type, F.lit("ARRAY")), F.lit("no_recordings"))
    )
    return ok.select(problem.alias("problem")).where(F.col("problem").isNotNull()).groupBy("problem").count()


def score_candidates(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach title and date-precision scores to candidates of known pairs.

    title_score: 2 if K2(title) equals K2(pair name), 1 if either contains
    the other (an empty title is contained in any name), else 0. date_score:
    3, 2, 1 for a date of 10, 7, 4 characters, else 0.
    """
    joined = candidates.join(pairs.select("query", "name_key"), "query")
    t = light_key("title")
    n = F.col("name_key")
    title_score = F.when(t == n, 2).when(n.contains(t) | t.contains(n), 1).otherwise(0)
    length = F.length("release_date")
    date_score = F.when(length == 10, 3).when(length == 7, 2).when(length == 4, 1).otherwise(0)
    return (
        joined.withColumn("title_score", title_score.cast("int"))
        .withColumn("date_score", date_score.cast("int"))
        .withColumn("score", (F.col("title_score") + F.col("date_score")).cast("int"))
        .drop("name_key")
    )


def best_dates(scored: DataFrame) -> DataFrame:
    """Per query the highest-scoring date, ties to the smallest date string."""
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("release_date").alias("d")))
    return scored.groupBy("query").agg(best.alias("b")).select(
        "query", F.col("b.d").alias("release_date"), (-F.col("b.neg")).cast("int").alias("score")
    )


def release_candidates_scored(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every candidate of a catalogue pair's query, scored, with the chosen ones flagged.

    The choice per query is an aggregate joined back, so a query logged very
    often is combined map-side instead of sorted whole in one task.
    """
    pairs = lookup_pairs(songs).where(F.col("query").isNotNull())
    scored = score_candidates(decode_responses(responses), pairs)
    chosen = best_dates(scored).select(
        "query", F.col("release_date").alias("_best_date"), F.col("score").alias("_best_score")
    )
    return (
        scored.join(chosen, "query")
        .withColumn(
            "best",
            (F.col("score") == F.col("_best_score")) & (F.col("release_date") == F.col("_best_date")),
        )
        .select("query", "fetched_at", "recording_pos", "release_pos", "title", "release_date",
                "title_score", "date_score", "score", "best")
    )


def pair_release_dates(songs: DataFrame, responses: DataFrame, n: int | None = None) -> DataFrame:
    """Release date of every lookup pair (or of the ``n`` most popular), with its keys and query."""
    if n is None:
        pairs = lookup_pairs(songs)
        candidate_pairs = pairs.where(F.col("query").isNotNull())
    else:
        pairs = top_popular_pairs(songs, n)
        # At most n rows: the bounded side of the join with the response log.
        candidate_pairs = F.broadcast(pairs.where(F.col("query").isNotNull()))
    dates = best_dates(score_candidates(decode_responses(responses), candidate_pairs))
    return pairs.join(dates.drop("score"), "query", "left")


def enrich_release_dates(songs: DataFrame, responses: DataFrame, n: int | None = 10000) -> DataFrame:
    """Best logged release date for the ``n`` most popular pairs, or for all pairs when ``n`` is None.

    Every selected pair keeps its row, with a null date when its lookup failed,
    was never made, or found no dated release.
    """
    return pair_release_dates(songs, responses, n).select("name", "main_artist", "release_date")


def pending_lookups(songs: DataFrame, responses: DataFrame) -> DataFrame:
    """Pairs whose query has no successful, well-formed logged response yet."""
    pairs = lookup_pairs(songs).where(F.col("query").isNotNull()).select("name", "main_artist", "query")
    good = (F.col("status") == 200) & well_formed()
    log = responses.groupBy("query").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "fetched_at").alias("last_status"),
        F.max(good).alias("_done"),
    )
    return (
        pairs.join(log, "query", "left")
        .where(F.coalesce(F.col("_done"), F.lit(False)) == F.lit(False))
        .select("name", "main_artist", "query",
                F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                F.col("last_status").cast("int").alias("last_status"))
    )


COMBINED_COLUMNS = [
    "name", "release_date", "id", "artists", "album_name", "popularity", "genre",
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "duration_ms", "lyrics",
]


def combine_songs(dates: DataFrame, reviewed: DataFrame, how: str = "inner", keep=(), null_safe: bool = False) -> DataFrame:
    """Replace each reviewed song's year by its looked-up release date.

    Joins on lower-cased, stripped track name and main artist. Nulls never match,
    unless ``null_safe`` makes a missing name or artist equal to another missing one. ``how="right"`` keeps every reviewed song, with its own name and a
    null date where no date row matches. ``keep`` names extra columns of
    ``reviewed`` to pass through.
    """
    d = dates.select(
        F.col("name").alias("_d_name"), "release_date",
        lower_trim("name").alias("_dk_name"), lower_trim("main_artist").alias("_dk_artist"),
    )
    s = (
        reviewed.drop("year")
        .withColumn("_sk_name", lower_trim("name"))
        .withColumn("_sk_artist", lower_trim(first_artist_or_raw("artists")))
        .withColumnRenamed("name", "_s_name")
    )
    equal = Column.eqNullSafe if null_safe else Column.__eq__
    cond = equal(F.col("_dk_name"), F.col("_sk_name")) & equal(F.col("_dk_artist"), F.col("_sk_artist"))
    joined = d.join(s, cond, how)
    name = F.col("_d_name") if how == "inner" else F.coalesce(F.col("_d_name"), F.col("_s_name"))
    return joined.select(name.alias("name"), *COMBINED_COLUMNS[1:], *keep)
