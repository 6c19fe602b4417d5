"""Document, index and retrieval jobs over a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER
from cadenza.operators import documents, index, index_store, phrases, search
from cadenza.sources.tables import Catalogue


def _index(spark: SparkSession, base: str) -> index.SearchIndex:
    cat = Catalogue(spark, base)
    return index.SearchIndex.build(cat.songs, cat.reviews)


def _query_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.query_terms(Catalogue(spark, base).queries)


def text_documents(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return documents.text_documents(cat.songs, cat.reviews, cat.responses)


def measure_documents(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return documents.measure_documents(cat.songs, cat.reviews)


def similar_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Ten tracks of similar sound for every track of a catalogue."""
    return documents.similar_tracks(Catalogue(spark, base).songs)


def group_tracks_by_sound(spark: SparkSession, base: str) -> DataFrame:
    """Twelve groups of tracks of similar sound."""
    return documents.group_tracks_by_sound(Catalogue(spark, base).songs)


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.linked_documents(text_documents(spark, base), measure_documents(spark, base))


def analyze_text(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return index.analyze_fields(documents.text_fields(cat.songs, cat.reviews))


def build_search_index(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return index.build_postings(cat.songs, cat.reviews)


def document_lengths(spark: SparkSession, base: str) -> DataFrame:
    return _index(spark, base).doc_lengths.select("music_id", "dl", "avgdl", "n_docs")


def corpus_term_stats(spark: SparkSession, base: str) -> DataFrame:
    return _index(spark, base).term_stats


def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    return _index(spark, base).tfidf_vectors()


def boolean_and_search(spark: SparkSession, base: str) -> DataFrame:
    return search.boolean_and(_index(spark, base), _query_terms(spark, base))


def boolean_or_search(spark: SparkSession, base: str) -> DataFrame:
    return search.boolean_or(_index(spark, base), _query_terms(spark, base))


def phrase_search(spark: SparkSession, base: str) -> DataFrame:
    """The songs and fields that hold each query as a phrase."""
    cat = Catalogue(spark, base)
    return phrases.phrase_search(documents.text_fields(cat.songs, cat.reviews), cat.queries)


def suggest_spelling(spark: SparkSession, base: str, words: DataFrame) -> DataFrame:
    """The closest word of the catalogue for each (query_id, word) that no document holds."""
    cat = Catalogue(spark, base)
    return phrases.suggest_spelling(words, phrases.known_words(documents.text_fields(cat.songs, cat.reviews)))


def bm25_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return search.bm25_search(_index(spark, base), _query_terms(spark, base), k)


def tfidf_search(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return search.tfidf_search(_index(spark, base), _query_terms(spark, base), k)


DEFAULT_FILTER = {"music_popularity": {"gt": 0.7}}


def search_stored_index(spark: SparkSession, root: str, queries: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` songs per query and model ('tfidf', 'bm25') from the index stored below ``root``.

    Reads no catalogue table. Raises NotPublished if the index is missing or incomplete.
    """
    stored, terms = index_store.open_index(spark, root), search.query_terms(queries)
    runs = {"tfidf": search.tfidf_search(stored, terms, k), "bm25": search.bm25_search(stored, terms, k)}
    tfidf, bm25 = [run.select(F.lit(model).alias("model"), "*") for model, run in runs.items()]
    return tfidf.unionByName(bm25)


def filtered_search(spark: SparkSession, base: str, spec: dict | None = None, k: int = 5) -> DataFrame:
    from cadenza.operators.filters import measure_filter

    cat = Catalogue(spark, base)
    passing = measure_filter(documents.measure_documents(cat.songs, cat.reviews), DEFAULT_FILTER if spec is None else spec)
    return search.filtered_search(_index(spark, base), _query_terms(spark, base), passing, k)


def search_by_measure(spark: SparkSession, base: str, spec: dict | None = None, measure: str = "review_score",
                      ascending: bool = False, k: int = 5) -> DataFrame:
    """The matching songs of each query that pass a filter, ordered by a measure instead of by relevance."""
    from cadenza.operators.filters import measure_filter

    cat = Catalogue(spark, base)
    passing = measure_filter(documents.measure_documents(cat.songs, cat.reviews), DEFAULT_FILTER if spec is None else spec)
    return search.search_by_measure(_index(spark, base), _query_terms(spark, base), passing, measure, ascending, k)


def rag_context(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    results = bm25_search(spark, base, k)
    return search.pack_context(results, text_documents(spark, base), measure_documents(spark, base))


def _lyrics(spark: SparkSession, base: str) -> DataFrame:
    from cadenza.operators.linking import distinct_songs

    return distinct_songs(Catalogue(spark, base).songs.select("id", "lyrics")).select(
        F.col("id").alias("music_id"), "lyrics"
    )


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    from cadenza.functions.text import clean_text as clean

    return _lyrics(spark, base).select("music_id", clean("lyrics").alias("clean"))


def tokenize_lyrics(spark: SparkSession, base: str) -> DataFrame:
    tokens = _lyrics(spark, base).select("music_id", DEFAULT_ANALYZER.tokens("lyrics").alias("tokens"))
    return tokens.withColumn("n_tokens", F.size("tokens").cast("int"))


def expand_contractions(spark: SparkSession, base: str) -> DataFrame:
    a = DEFAULT_ANALYZER
    return _lyrics(spark, base).select("music_id", a.expand(a.tokens("lyrics")).alias("tokens"))


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return _lyrics(spark, base).select("music_id", DEFAULT_ANALYZER.unstemmed("lyrics").alias("tokens"))


def stem_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct lyric term with its Porter stem, document count and occurrences.

    Stemming runs once per distinct term, after a map-side combined count.
    """
    from cadenza.functions.udfs import porter_stem_udf

    terms = remove_stop_words(spark, base).select("music_id", F.explode("tokens").alias("term"))
    per_doc = terms.groupBy("term", "music_id").agg(F.count(F.lit(1)).alias("n"))
    vocab = per_doc.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("n").cast("long").alias("occurrences")
    )
    return vocab.select("term", porter_stem_udf("term").alias("stem"), "doc_count", "occurrences")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    from cadenza.functions.text import word_count as count_words

    return _lyrics(spark, base).select("music_id", count_words("lyrics").alias("word_count"))


# Reference SQL (DuckDB): whitespace-separated words of the raw lyrics per distinct song.
WORD_COUNT_SQL = r"""
SELECT id AS music_id,
       CAST(coalesce(len(regexp_extract_all(any_value(lyrics),
            '[^\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')), 0) AS INTEGER) AS word_count
FROM songs GROUP BY id
"""


def query_term_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per evaluation query: analyzed terms, indexed terms and the rarest term's document frequency."""
    return search.query_term_coverage(_index(spark, base), _query_terms(spark, base), Catalogue(spark, base).queries)
