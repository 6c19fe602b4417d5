"""A search index on storage that follows the catalogue without being rebuilt.

The postings lie in segments that are never changed. A refresh compares a content hash of every song, its
matching reviews included, with the stored one, analyses only new and changed songs into one more segment, and
notes which documents of older segments no longer count. Document lengths and term statistics follow from
the postings that came and went. Once there are ``MAX_SEGMENTS`` segments, the next refresh merges them.

    <root>/published               one row per finished version, written last
    <root>/version-*/postings      the segment added by that version
    <root>/version-*/documents     every document: its segment, content hash, length and TF-IDF norm
    <root>/version-*/terms         every term's statistics
    <root>/version-*/retired       documents whose postings in a segment no longer count
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER, Analyzer
from cadenza.operators import documents, linking
from cadenza.operators.index import (
    BUCKET, FIELD_WEIGHTS, SearchIndex, build_postings, term_bucket, tfidf_norms, with_idf)
from cadenza.operators.persist import materialize
from cadenza.operators.published import NotPublished, file_count, last_published, publish, read_whole

MAX_SEGMENTS = 8
PART = "struct<number: long, path: string, files: long>"
ENTRY = f"number long, segments array<{PART}>, documents {PART}, terms {PART}, retired {PART}, n_docs long, avgdl double"


def _hash(*columns) -> Column:
    """A hash of columns that keeps a null and a value in different columns apart."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


def song_contents(songs: DataFrame, reviews: DataFrame, settings: str = "") -> DataFrame:
    """(music_id, content): per distinct song a hash of all that its postings depend on."""
    own = linking.distinct_songs(songs.select("id", "name", "artists", "genre", "lyrics")).select(
        F.col("id").alias("music_id"), _hash("name", "artists", "genre", "lyrics").alias("own"))
    keyed = linking.keyed_reviews(reviews.select("review_id", "album", "artist", "summary", "text")).dropDuplicates(["review_id"])
    pairs = keyed.groupBy(*documents.PAIR).agg(F.bit_xor(_hash("review_id", "summary", "text")).alias("texts"))
    reviewed = documents.song_review_links(songs, reviews).join(pairs, documents.PAIR).groupBy("music_id").agg(
        F.bit_xor(_hash(*documents.PAIR, "texts")).alias("reviewed"))
    return own.join(reviewed, "music_id", "left").select(
        "music_id", F.xxhash64(F.lit(settings), "own", F.coalesce("reviewed", F.lit(0).cast("long"))).alias("content"))


def _part(spark: SparkSession, number: int, path: str, df: DataFrame) -> tuple:
    df.write.parquet(path)
    return number, path, file_count(spark.read.parquet(path))


def _read(spark: SparkSession, part: Row | tuple) -> DataFrame:
    _, path, files = part
    return read_whole(spark, path, files)


def _live_postings(spark: SparkSession, segments: list, retired: Row | tuple | None) -> DataFrame:
    """The postings of all segments that count, with their segment."""
    parts = [_read(spark, s).withColumn("segment", F.lit(s[0]).cast("long")) for s in segments]
    postings = reduce(DataFrame.unionByName, parts)
    return postings.join(_read(spark, retired), ["music_id", "segment"], "left_anti") if retired else postings


def _reviews_of(songs: DataFrame, reviews: DataFrame) -> DataFrame:
    """The reviews that reach at least one of ``songs``."""
    pairs = documents.song_review_links(songs, reviews).select(*documents.PAIR).distinct()
    return linking.keyed_reviews(reviews).join(pairs, documents.PAIR, "left_semi").select(reviews.columns)


def refresh_index(songs: DataFrame, reviews: DataFrame, root: str, analyzer: Analyzer = DEFAULT_ANALYZER,
                  weights: dict | None = None) -> bool:
    """Bring the index below ``root`` up to date with a catalogue export, or store the first one there.

    New and changed songs are analysed, withdrawn ones lose their postings, the rest stay as they are. Returns whether
    anything changed; the same export again changes nothing. A run that stops publishes nothing, and the next one
    gives the same index. Another analyzer or other weights count as a change of every song.
    """
    spark, version = songs.sparkSession, f"{root}/version-{uuid.uuid4().hex[:12]}"
    weights = dict(FIELD_WEIGHTS if weights is None else weights)
    settings = json.dumps([sorted(weights.items()), sorted(analyzer.contractions.items()), analyzer.stop_words, analyzer.stem])
    before = last_published(spark, root)
    number = before.number + 1 if before else 1
    stored = _read(spark, before.documents) if before else spark.createDataFrame(
        [], "music_id long, segment long, content long, dl long, tfidf_norm double")

    held = stored.select("music_id", "segment", F.col("content").alias("held"))
    changes = materialize(song_contents(songs, reviews, settings).join(held, "music_id", "full")
                          .where(~F.col("content").eqNullSafe(F.col("held"))), "index-changes")
    if before and changes.isEmpty():
        return False
    arriving, leaving = changes.where("content is not null"), changes.where("held is not null").select("music_id", "segment")

    if before:
        songs = materialize(songs.join(arriving.select(F.col("music_id").alias("id")), "id", "left_semi"), "changed-songs")
        reviews = _reviews_of(songs, reviews)
    postings = build_postings(songs, reviews, analyzer, weights)
    old = _live_postings(spark, before.segments, before.retired) if before else None
    merge = before is not None and len(before.segments) >= MAX_SEGMENTS
    if merge:
        fresh = postings = materialize(postings, "changed-postings")
        postings = postings.unionByName(old.join(leaving, ["music_id", "segment"], "left_anti").select(postings.columns))
    order = [BUCKET, "term", "music_id"]
    postings = postings.withColumn(BUCKET, term_bucket("term")).repartitionByRange(*order).sortWithinPartitions(*order)
    segment = _part(spark, number, f"{version}/postings", postings)
    if not merge:
        fresh = _read(spark, segment)

    counts = fresh.select("term", F.lit(1).alias("df"), F.col("tf").alias("cf"))
    if before:
        gone = old.join(leaving, ["music_id", "segment"], "left_semi")
        counts = counts.unionByName(gone.select("term", F.lit(-1).alias("df"), (-F.col("tf")).alias("cf"))).unionByName(
            _read(spark, before.terms).select("term", "df", "cf"))
    per_term = counts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")).where("df > 0")

    lengths = fresh.groupBy("music_id").agg(F.sum("tf").alias("dl"))
    added = arriving.select("music_id", "content").join(lengths, "music_id", "left").select(
        "music_id", F.lit(number).cast("long").alias("segment"), "content", F.coalesce("dl", F.lit(0)).cast("long").alias("dl"))
    kept = stored.drop("tfidf_norm").join(changes.select("music_id"), "music_id", "left_anti")
    if merge:
        kept = kept.withColumn("segment", F.lit(number).cast("long"))
    current = materialize(kept.unionByName(added), "indexed-documents")
    totals = current.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))

    terms = _part(spark, number, f"{version}/terms", with_idf(per_term, totals.select("n_docs")))
    segments = [segment] if merge or not before else [*map(tuple, before.segments), segment]
    retired = None
    if before and not merge:
        gone = leaving.unionByName(_read(spark, before.retired)) if before.retired else leaving
        retired = _part(spark, number, f"{version}/retired", gone)
    # An inverse document frequency changes with the number of documents, and every norm with it.
    norms = tfidf_norms(_live_postings(spark, segments, retired), _read(spark, terms))
    docs = _part(spark, number, f"{version}/documents", current.join(norms, "music_id", "left"))
    size = totals.first()
    publish(spark, root, ENTRY, {"number": number, "segments": segments, "documents": docs, "terms": terms, "retired": retired,
                                 "n_docs": size.n_docs, "avgdl": size.avgdl})
    return True


def open_index(spark: SparkSession, root: str) -> SearchIndex:
    """The index last published below ``root``, with the BM25 parameters chosen for it, if any.

    Reads nothing else. Raises NotPublished if there is no index or part of it is missing.
    """
    entry = last_published(spark, root)
    if entry is None:
        raise NotPublished(f"no finished search index at {root}")
    lengths = _read(spark, entry.documents).select(
        "music_id", "dl", F.lit(entry.avgdl).cast("double").alias("avgdl"), F.lit(entry.n_docs).alias("n_docs"), "tfidf_norm")
    postings = _live_postings(spark, entry.segments, entry.retired).select("music_id", "term", "tf", BUCKET)
    chosen = last_published(spark, f"{root}/bm25")
    return SearchIndex(postings, lengths, _read(spark, entry.terms), **({"k1": chosen.k1, "b": chosen.b} if chosen else {}))


def choose_bm25(spark: SparkSession, root: str, k1: float, b: float) -> None:
    """Have searches of the index below ``root`` use these parameters from now on."""
    before = last_published(spark, f"{root}/bm25")
    publish(spark, f"{root}/bm25", "number long, k1 double, b double", {"number": before.number + 1 if before else 1, "k1": k1, "b": b})
