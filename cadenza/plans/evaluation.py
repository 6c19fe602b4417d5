"""Evaluation, learning-to-rank and assistant jobs over a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import assistant, documents, evaluation, ranking, search
from cadenza.operators.index import SearchIndex
from cadenza.operators.persist import materialize
from cadenza.session import scratch_path
from cadenza.sources.tables import Catalogue

MODELS = ["tfidf", "bm25"]


class SearchSetup:
    """Index, query terms, judgments and measure documents of one catalogue, built once."""

    def __init__(self, spark: SparkSession, base: str):
        self.cat = Catalogue(spark, base)
        self.index = SearchIndex.build(self.cat.songs, self.cat.reviews).for_many_searches()
        self.qterms = search.query_terms(self.cat.queries)
        self._grades = None
        self._measures = None

    @property
    def grades(self) -> DataFrame:
        if self._grades is None:
            self._grades = materialize(
                evaluation.validate_qrels(self.cat.qrels, self.cat.songs, self.cat.queries), "grades"
            )
        return self._grades

    @property
    def measures(self) -> DataFrame:
        if self._measures is None:
            self._measures = materialize(documents.measure_documents(self.cat.songs, self.cat.reviews), "measures")
        return self._measures

    def runs(self, k: int = 5) -> DataFrame:
        tfidf = search.tfidf_search(self.index, self.qterms, k).withColumn("model", F.lit("tfidf"))
        bm25 = search.bm25_search(self.index, self.qterms, k).withColumn("model", F.lit("bm25"))
        return tfidf.unionByName(bm25)

    def metrics(self, k: int = 5) -> DataFrame:
        return evaluation.per_query_metrics(self.runs(k), self.grades, MODELS, k)


def stratified_sample(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.stratified_sample(Catalogue(spark, base).songs, 400, 42)


def validate_qrels(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return evaluation.validate_qrels(cat.qrels, cat.songs, cat.queries)


def _metric(spark: SparkSession, base: str, column: str) -> DataFrame:
    return SearchSetup(spark, base).metrics(5).select("model", "query_id", column)


def precision_at_k(spark: SparkSession, base: str) -> DataFrame:
    return _metric(spark, base, "precision")


def recall_at_k(spark: SparkSession, base: str) -> DataFrame:
    return _metric(spark, base, "recall")


def f1_at_k(spark: SparkSession, base: str) -> DataFrame:
    return _metric(spark, base, "f1")


def map_at_k(spark: SparkSession, base: str) -> DataFrame:
    return _metric(spark, base, "ap")


def ndcg_at_k(spark: SparkSession, base: str) -> DataFrame:
    return _metric(spark, base, "ndcg")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.compare_models(SearchSetup(spark, base).metrics(5))


def _features(setup: SearchSetup) -> DataFrame:
    return materialize(ranking.ltr_features(setup.index, setup.qterms, setup.grades, setup.measures), "ltr_features")


def ltr_features(spark: SparkSession, base: str) -> DataFrame:
    setup = SearchSetup(spark, base)
    return ranking.ltr_features(setup.index, setup.qterms, setup.grades, setup.measures)


def explain_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """The results and relevant songs behind each model's metrics, with their ranks and missing words."""
    setup = SearchSetup(spark, base)
    return evaluation.explain_runs(setup.index, setup.qterms, setup.grades)


def tune_bm25(spark: SparkSession, base: str) -> DataFrame:
    """BM25's parameters on a grid, judged on the queries that also train the ranker and on the others."""
    setup = SearchSetup(spark, base)
    return evaluation.tune_bm25(setup.index, setup.qterms, setup.grades, [0.6, 1.2, 1.8, 2.4], [0.0, 0.25, 0.5, 0.75, 1.0],
                                ranking.is_heldout())


def _trained(spark: SparkSession, setup: SearchSetup, root: str | None = None):
    """The fitted ranker, saved below ``root`` or a scratch folder, and its features."""
    features = _features(setup)
    model = ranking.ltr_train(features)
    ranking.save_ranker(model, features, root or scratch_path(spark, "ltr-model"))
    return model, features


def train_ranker(spark: SparkSession, base: str, root: str) -> None:
    """Train the ranker on a catalogue's judgments and save it below ``root``."""
    _trained(spark, SearchSetup(spark, base), root)


def rank_requests(spark: SparkSession, base: str, root: str, candidates: int = 50) -> DataFrame:
    """Answers to each valid assistant request, ordered by the ranker saved below ``root``; nothing is trained.

    The ranker chooses from the request's best ``candidates`` filtered results, or its k if that is more.
    """
    model, cat = ranking.load_ranker(spark, root), Catalogue(spark, base)
    return assistant.ranked_answers(model, *_index_and_measures(cat), cat.assistant_requests, candidates)


def ltr_train(spark: SparkSession, base: str) -> DataFrame:
    setup = SearchSetup(spark, base)
    model, features = _trained(spark, setup)
    heldout = features.where(ranking.is_heldout())
    return ranking.predict(model, heldout).select("query_id", "music_id", "label", "prediction")


def _reranked(spark: SparkSession, setup: SearchSetup, k: int = 5, candidates: int = 50) -> DataFrame:
    model, _ = _trained(spark, setup)
    cands = search.bm25_search(setup.index, setup.qterms, candidates).select("query_id", "music_id")
    feats = ranking.pair_features(setup.index, setup.qterms, cands, setup.measures)
    return ranking.rerank(model, feats, k)


def ltr_rerank(spark: SparkSession, base: str) -> DataFrame:
    return _reranked(spark, SearchSetup(spark, base))


def ltr_heldout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    setup = SearchSetup(spark, base)
    ltr = _reranked(spark, setup).select("query_id", "music_id", "rank").withColumn("model", F.lit("ltr"))
    runs = setup.runs(5).select("query_id", "music_id", "rank", "model").unionByName(ltr)
    heldout_grades = setup.grades.where(ranking.is_heldout())
    metrics = evaluation.per_query_metrics(runs, heldout_grades, ["tfidf", "bm25", "ltr"], 5)
    return evaluation.compare_models(metrics)


def parse_assistant_filters(spark: SparkSession, base: str) -> DataFrame:
    return assistant.parse_filters(Catalogue(spark, base).assistant_requests)


def _index_and_measures(cat: Catalogue) -> tuple[SearchIndex, DataFrame]:
    return SearchIndex.build(cat.songs, cat.reviews), materialize(documents.measure_documents(cat.songs, cat.reviews), "measures")


def _assistant_answers(spark: SparkSession, base: str):
    cat = Catalogue(spark, base)
    index, measures = _index_and_measures(cat)
    parsed = assistant.parse_filters(cat.assistant_requests)
    answers = assistant.filtered_answers(index, parsed, cat.assistant_requests, measures)
    return cat, answers, measures


def assistant_filtered_search(spark: SparkSession, base: str) -> DataFrame:
    return _assistant_answers(spark, base)[1]


def relax_assistant_filters(spark: SparkSession, base: str) -> DataFrame:
    """The condition to drop of each assistant request whose filters leave too few results."""
    cat = Catalogue(spark, base)
    index, measures = _index_and_measures(cat)
    return assistant.relax_filters(index, assistant.parse_filters(cat.assistant_requests), cat.assistant_requests, measures)


def assistant_context(spark: SparkSession, base: str) -> DataFrame:
    cat, answers, measures = _assistant_answers(spark, base)
    docs = documents.text_documents(cat.songs, cat.reviews, cat.responses)
    packed = search.pack_context(answers, docs, measures, id_col="request_id")
    requests = cat.assistant_requests.dropDuplicates(["request_id"]).select("request_id", "session_id", "question")
    return packed.join(requests, "request_id").select("request_id", "session_id", "question", "music_ids", "context")


# Reference SQL (DuckDB): valid judgments, the highest grade and the number of distinct grades per pair.
VALIDATE_QRELS_SQL = """
SELECT query_id, music_id, CAST(max(rel) AS INTEGER) AS rel, CAST(count(DISTINCT rel) AS INTEGER) AS conflicts
FROM qrels
WHERE rel BETWEEN 0 AND 3
  AND music_id IN (SELECT id FROM songs)
  AND query_id IN (SELECT query_id FROM queries)
GROUP BY query_id, music_id
"""
