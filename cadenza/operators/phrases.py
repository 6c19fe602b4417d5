"""Phrases and spelling: places where a query's terms follow each other, and the closest known word of a misspelt one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER, Analyzer
from cadenza.operators.index import INDEXED_FIELDS, analyze_fields
from cadenza.operators.persist import materialize
from cadenza.operators.skew import salted_join

MAX_EDITS = 2


def phrase_search(text_docs: DataFrame, queries: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER) -> DataFrame:
    """(query_id, music_id, field, n_matches): how often all terms of a query stand next to each other, in order.

    Terms are those of the index, so stop words count on neither side. Each occurrence of a query's i-th term votes for a
    phrase that starts i places before it; a start with a vote from every term is a match.
    """
    asked = queries.select("query_id", analyzer.terms("text").alias("terms"))
    wanted = materialize(asked.select("query_id", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term")), "phrase-terms")
    fields = analyze_fields(text_docs, analyzer).select("music_id", "field", F.posexplode("terms").alias("place", "term"))
    used = materialize(fields.join(wanted.select("term").distinct(), "term", "left_semi"), "phrase-places")
    votes = salted_join(used, wanted, ["term"], spread_by="music_id").withColumn("start", F.col("place") - F.col("offset"))
    starts = votes.groupBy("query_id", "music_id", "field", "start", "length").agg(F.count(F.lit(1)).alias("n")).where("n = length")
    return starts.groupBy("query_id", "music_id", "field").agg(F.count(F.lit(1)).alias("n_matches"))


def known_words(text_docs: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER) -> DataFrame:
    """(word, n_documents) of every cleaned word in the indexed fields, neither expanded nor stemmed."""
    words = F.array_distinct(analyzer.tokens(F.concat_ws("\n", *INDEXED_FIELDS)))
    return text_docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_documents"))


def suggest_spelling(words: DataFrame, known: DataFrame) -> DataFrame:
    """For each (query_id, word) that is not ``known``, the closest known word within two edits.

    Ties go to the word in most documents, then to the smallest. Two edits leave one of a word's three parts whole and
    move it by two places at most, so only words that share such a part are compared.
    """
    known = materialize(known, "known-words")
    unknown = materialize(words.select("query_id", "word").distinct().join(known, "word", "left_anti"), "unknown-words")
    parts = range(MAX_EDITS + 1)

    def cut(i):
        return F.floor(F.col("size") * i / len(parts)).cast("int")

    def part(i, shift=0):
        start = cut(i) + shift
        length = cut(i + 1) - cut(i)
        inside = (start >= 0) & (start + length <= F.length("word"))
        return F.when(inside, F.struct(F.lit(i).alias("part"), F.substring("word", start + 1, length).alias("letters")))

    held = known.withColumn("size", F.length("word")).select(
        F.col("word").alias("suggestion"), "n_documents", "size", F.explode(F.array(*[part(i) for i in parts])).alias("at"))
    length = F.length("word")
    sizes = F.sequence(F.greatest(F.lit(1), length - MAX_EDITS), length + MAX_EDITS)
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    sought = unknown.select("word").distinct().withColumn("size", F.explode(sizes)).select(
        "word", "size", F.explode(F.array_distinct(F.array_compact(F.array(*[part(i, s) for i in parts for s in shifts])))).alias("at"))
    near = sought.join(held, ["size", "at"]).withColumn("distance", F.levenshtein("word", "suggestion", MAX_EDITS)).where("distance >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("n_documents")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "word", "left").select(
        "query_id", "word", "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("n_documents"))
