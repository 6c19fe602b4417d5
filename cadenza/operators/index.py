"""The field-weighted inverted index and its corpus statistics.

Postings are long tables, not vectors: ``postings(music_id, term, tf)``,
``doc_lengths(music_id, dl, avgdl, n_docs)`` and
``term_stats(term, df, cf, idf_bm25, idf_tfidf)``. A term's posting list is
never gathered in one place; document frequencies come from a map-side
combined aggregation.

tf = sum over fields of field weight x occurrences of the term in the
field's analyzed terms. Review text is analyzed once per review and counted
per (album, artist) key pair, then attached to every track of the pair with a
salted join, instead of being re-analyzed for each track.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.analysis import DEFAULT_ANALYZER, Analyzer
from cadenza.functions.artists import artist_list
from cadenza.operators import documents, linking
from cadenza.operators.common import with_totals
from cadenza.operators.persist import materialize
from cadenza.operators.skew import salted_join

# Field weights of the text index: title, artist, lyrics, reviews, genre.
FIELD_WEIGHTS = {"title": 5, "artist": 4, "lyrics": 3, "reviews": 2, "genre": 2}
INDEXED_FIELDS = ["title", "artist", "lyrics", "reviews", "genre"]

# Written postings are ordered by a hash bucket of the term, which lets a search skip what it does not ask for.
BUCKET, TERM_BUCKETS = "term_bucket", 1024

SONGS_PER_TASK, REVIEWS_PER_TASK = 5_000, 5_000
ROWS_WORTH_A_TASK = 500


def term_bucket(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def analyze_fields(text_docs: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER) -> DataFrame:
    """Five rows per document: (music_id, field, terms) with A(field) in text order."""
    stacked = text_docs.select(
        "music_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in INDEXED_FIELDS])).alias("f"),
    )
    return stacked.select("music_id", F.col("f.field").alias("field"), analyzer.terms(F.col("f.value")).alias("terms"))


def _own_fields(songs: DataFrame) -> DataFrame:
    """The indexed fields that a song row carries itself, for each distinct song."""
    return linking.distinct_songs(songs.select("id", "name", "artists", "genre", "lyrics")).select(
        F.col("id").alias("music_id"),
        F.col("name").alias("title"),
        F.array_join(artist_list("artists"), ", ").alias("artist"),
        "genre",
        "lyrics",
    )


def _tasks(rows: DataFrame, per_task: int) -> int:
    """Enough tasks for ``per_task`` rows each; fewer rows still spread over all cores."""
    n = rows.count()
    return max(1, ceil(n / per_task), min(rows.sparkSession.sparkContext.defaultParallelism, ceil(n / ROWS_WORTH_A_TASK)))


def pair_review_terms(reviews: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER) -> DataFrame:
    """(album_key, artist_key, terms): the counted terms of the distinct reviews of each key pair."""
    keyed = linking.keyed_reviews(reviews.select("review_id", "album", "artist", "summary", "text"))
    counted = keyed.dropDuplicates(["review_id"]).select(
        *documents.PAIR, analyzer.term_counts([("summary", 1), ("text", 1)]).alias("terms"))
    # Counted reviews are a few times smaller than one row per term and key pair, so these rows are made after the shuffle.
    rows = counted.repartition(_tasks(reviews, REVIEWS_PER_TASK), *documents.PAIR).select(*documents.PAIR, F.inline("terms"))
    summed = rows.groupBy(*documents.PAIR, "term").agg(F.sum("w").alias("w"))
    return summed.groupBy(*documents.PAIR).agg(F.collect_list(F.struct("term", "w")).alias("terms"))


def _review_terms(songs: DataFrame, reviews: DataFrame, terms: DataFrame, weight: int) -> DataFrame:
    """(music_id, terms): the counted terms of each key pair that a song matches."""
    weighted = terms.select(*documents.PAIR, F.transform("terms", lambda t: F.struct(t["term"], (t["w"] * weight).alias("w"))).alias("terms"))
    links = documents.song_review_links(songs, reviews)
    return salted_join(links, weighted, documents.PAIR, spread_by="music_id").select("music_id", "terms")


def build_postings(
    songs: DataFrame,
    reviews: DataFrame,
    analyzer: Analyzer = DEFAULT_ANALYZER,
    weights: dict | None = None,
    review_terms: DataFrame | None = None,
) -> DataFrame:
    """One row per (music_id, term) with tf > 0. Repeated song rows count once.

    ``review_terms`` are the ``pair_review_terms`` of ``reviews``, for callers that index several sets of songs.

    Text grows many times over when it is split into terms, so a task gets ``SONGS_PER_TASK`` songs, not a share of bytes.
    The counted terms of its reviews are brought to each song, whose own text is then counted on top of them. So a song's
    terms are complete where its text is read, and no postings are shuffled.
    """
    weights = dict(FIELD_WEIGHTS if weights is None else weights)
    tasks = _tasks(songs, SONGS_PER_TASK)
    texts = _own_fields(songs.repartition(tasks, "id"))
    fields = [(f, weights[f]) for f in ("title", "artist", "lyrics", "genre") if weights.get(f)]
    counted = None
    if weights.get("reviews"):
        terms = pair_review_terms(reviews, analyzer) if review_terms is None else review_terms
        attached = _review_terms(songs, reviews, terms, weights["reviews"]).repartition(tasks, "music_id")
        counted = "review_terms"
        texts = texts.join(attached.groupBy("music_id").agg(F.flatten(F.collect_list("terms")).alias(counted)), "music_id", "left")
    return texts.select("music_id", analyzer.term_counts(fields, counted).alias("terms")).select(
        "music_id", F.inline("terms").alias("term", "tf"))


def postings_from_documents(text_docs: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER, weights: dict | None = None) -> DataFrame:
    """Postings of ready-made text documents (used when documents arrive one batch at a time)."""
    weights = dict(FIELD_WEIGHTS if weights is None else weights)
    fields = [(f, weights[f]) for f in INDEXED_FIELDS if weights.get(f)]
    terms = text_docs.select("music_id", analyzer.term_counts(fields).alias("terms")).select("music_id", F.inline("terms"))
    return terms.groupBy("music_id", "term").agg(F.sum("w").alias("tf"))


def document_lengths(songs: DataFrame, postings: DataFrame) -> DataFrame:
    """dl per distinct song (0 without postings), with the corpus mean and size on every row."""
    ids = linking.distinct_songs(songs.select("id")).select(F.col("id").alias("music_id"))
    dl = postings.groupBy("music_id").agg(F.sum("tf").alias("dl"))
    lengths = ids.join(dl, "music_id", "left").select("music_id", F.coalesce("dl", F.lit(0)).cast("long").alias("dl"))
    return with_totals(lengths, lengths.agg(F.avg("dl").alias("avgdl"), F.count(F.lit(1)).alias("n_docs")))


def corpus_term_stats(postings: DataFrame, n_docs: DataFrame) -> DataFrame:
    """df, cf and both idf variants per term. ``n_docs`` is a one-row frame with column n_docs."""
    per_term = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))
    return with_idf(per_term, n_docs)


def with_idf(per_term: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Both idf variants beside each term's df and cf."""
    n = F.col("n_docs").cast("double")
    df = F.col("df").cast("double")
    return with_totals(per_term, n_docs.select("n_docs")).select(
        "term", "df", "cf",
        F.log1p((n - df + 0.5) / (df + 0.5)).alias("idf_bm25"),
        (F.log((n + 1) / (df + 1)) + 1).alias("idf_tfidf"),
    )


def tfidf_norms(postings: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Euclidean length of each document's tf x idf_tfidf vector."""
    raw = postings.join(term_stats.select("term", "idf_tfidf"), "term").select(
        "music_id", (F.col("tf") * F.col("idf_tfidf")).alias("raw")
    )
    return raw.groupBy("music_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("tfidf_norm"))


def tfidf_vectors(postings: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Unit-length tf x idf_tfidf weight of every posting."""
    raw = postings.join(term_stats.select("term", "idf_tfidf"), "term").select(
        "music_id", "term", (F.col("tf") * F.col("idf_tfidf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("music_id")))
    return raw.select("music_id", "term", (F.col("raw") / norm).alias("weight"))


@dataclass
class SearchIndex:
    """The index tables a search needs, and its BM25 parameters. Built from raw tables, or opened from storage."""

    postings: DataFrame
    doc_lengths: DataFrame
    term_stats: DataFrame
    k1: float = 1.2
    b: float = 0.75
    _norms: DataFrame | None = None

    @classmethod
    def build(cls, songs: DataFrame, reviews: DataFrame, analyzer: Analyzer = DEFAULT_ANALYZER,
              weights: dict | None = None, materialized: bool = True):
        """Build the index. With ``materialized`` the postings are written once,
        sorted by term bucket, below the checkpoint folder, and the statistics are
        derived from that table."""
        postings = build_postings(songs, reviews, analyzer, weights)
        if materialized:
            postings = materialize(postings.withColumn(BUCKET, term_bucket("term")), "postings", sort_by=[BUCKET, "term"])
        n_docs = linking.distinct_songs(songs.select("id")).agg(F.count(F.lit(1)).alias("n_docs"))
        stats = corpus_term_stats(postings, n_docs)
        return cls(postings, document_lengths(songs, postings), stats)

    def for_many_searches(self) -> SearchIndex:
        """The same index with its lengths and statistics written once, instead of derived from the postings by every search."""
        return replace(self, doc_lengths=materialize(self.doc_lengths, "document-lengths"), term_stats=materialize(self.term_stats, "term-stats"))

    def doc_norms(self) -> DataFrame:
        """(music_id, tfidf_norm), computed once from the postings on first use."""
        if "tfidf_norm" in self.doc_lengths.columns:
            return self.doc_lengths.select("music_id", "tfidf_norm")
        if self._norms is None:
            self._norms = materialize(tfidf_norms(self.postings, self.term_stats), "tfidf-norms")
        return self._norms

    def tfidf_vectors(self) -> DataFrame:
        return tfidf_vectors(self.postings, self.term_stats)
