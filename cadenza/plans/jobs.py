"""Batch jobs that persist their results: ``python -m cadenza.plans.jobs JOB INPUT OUTPUT``.

INPUT is a catalogue folder of Parquet tables (``songs.parquet``, ...), or
for the linking jobs with ``--format csv`` a folder holding ``songs.csv``
(comma-separated) and ``reviews.csv`` (semicolon-separated). Every job
writes below OUTPUT with overwrite, so a rerun after a stop replaces any
partial output instead of appending to it; audit tables are the exception
and are appended to on purpose.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cadenza.operators import assistant, documents, enrichment, evaluation, ingest, linking
from cadenza.plans import catalogue as catalogue_plans
from cadenza.plans import evaluation as evaluation_plans
from cadenza.plans import linking as linking_plans
from cadenza.plans import search as search_plans
from cadenza.plans import warehouse as warehouse_plans
from cadenza.operators.index_store import choose_bm25, refresh_index
from cadenza.sources.delimited import csv_scan, csv_sink
from cadenza.sources.tables import ARTISTS, REVIEWS, SONGS, Catalogue


def _songs_and_reviews(spark: SparkSession, source: str, fmt: str):
    if fmt == "csv":
        return (
            csv_scan(spark, f"{source}/songs.csv", SONGS, sep=",", malformed=ingest.MALFORMED),
            csv_scan(spark, f"{source}/reviews.csv", REVIEWS, sep=";", malformed=ingest.MALFORMED),
        )
    cat = Catalogue(spark, source)
    return cat.songs, cat.reviews


def run_reviewed_songs(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> None:
    """Songs with a reviewed album and artist, one row per matching artist."""
    songs, reviews = _songs_and_reviews(spark, source, fmt)
    linking.reviewed_songs(songs, reviews).write.mode("overwrite").parquet(f"{out}/reviewed_songs")


def run_enrich_release_dates(spark: SparkSession, source: str, out: str, n: int | None = 10000) -> None:
    """Release dates of the n most popular pairs (all pairs when n is None), plus the decode audit."""
    cat = Catalogue(spark, source)
    enrichment.enrich_release_dates(cat.songs, cat.responses, n).write.mode("overwrite").parquet(f"{out}/release_dates")
    enrichment.undecodable_audit(cat.responses).write.mode("overwrite").parquet(f"{out}/undecodable_responses")


def run_decode_lookup_responses(spark: SparkSession, source: str, out: str) -> None:
    """Dated release candidates of the response log, with counts of undecodable bodies."""
    cat = Catalogue(spark, source)
    enrichment.decode_responses(cat.responses).write.mode("overwrite").parquet(f"{out}/release_candidates")
    enrichment.undecodable_audit(cat.responses).write.mode("overwrite").parquet(f"{out}/undecodable_responses")


def run_combine_songs(spark: SparkSession, source: str, out: str) -> None:
    """Merged songs written as UTF-8 CSV with every field quoted."""
    merged = linking_plans.combine_songs(spark, source)
    csv_sink(merged, f"{out}/merged_songs", quote_all=True)


def run_stage_row_counts(spark: SparkSession, source: str, out: str) -> None:
    """Append this run's stage counts, stamped with the run time, to the audit table."""
    counts = linking_plans.stage_row_counts(spark, source)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts.withColumn("run_at", F.lit(stamp).cast("timestamp_ntz")).write.mode("append").parquet(f"{out}/stage_row_counts")


def run_documents(spark: SparkSession, source: str, out: str) -> None:
    """The text documents and the measure documents, one row per song each."""
    cat = Catalogue(spark, source)
    documents.text_documents(cat.songs, cat.reviews, cat.responses).write.mode("overwrite").parquet(f"{out}/text_documents")
    documents.measure_documents(cat.songs, cat.reviews).write.mode("overwrite").parquet(f"{out}/measure_documents")


def run_build_warehouse(spark: SparkSession, source: str, out: str) -> None:
    """Six dimensions and the fact, checked for integrity after writing."""
    warehouse_plans.store_warehouse(warehouse_plans.warehouse_tables(spark, source), out)


def run_build_search_index(spark: SparkSession, source: str, out: str) -> None:
    """Store the search index of a catalogue below ``out``, or bring the one there up to date with it."""
    cat = Catalogue(spark, source)
    refresh_index(cat.songs, cat.reviews, out)


def run_search(spark: SparkSession, source: str, out: str, store: str) -> None:
    """Results of a folder's ``queries`` from the index that ``build_search_index`` stored in ``store``."""
    results = search_plans.search_stored_index(spark, store, Catalogue(spark, source).queries)
    results.write.mode("overwrite").parquet(f"{out}/search_results")


def run_tune_bm25(spark: SparkSession, source: str, out: str, store: str) -> None:
    """The parameter grid with its scores; searches of the index in ``store`` use the chosen pair from then on."""
    evaluation_plans.tune_bm25(spark, source).write.mode("overwrite").parquet(f"{out}/bm25_grid")
    best = spark.read.parquet(f"{out}/bm25_grid").where("chosen").first()
    choose_bm25(spark, store, best.k1, best.b)


def run_train_ranker(spark: SparkSession, source: str, out: str) -> None:
    """A ranker trained on the catalogue's judgments, as the newest version in ``out``."""
    evaluation_plans.train_ranker(spark, source, out)


def run_rank_requests(spark: SparkSession, source: str, out: str, store: str) -> None:
    """Answers to the assistant requests, ordered by the ranker that ``train_ranker`` saved in ``store``."""
    evaluation_plans.rank_requests(spark, source, store).write.mode("overwrite").parquet(f"{out}/ranked_requests")


def run_load_raw_catalogue(spark: SparkSession, source: str, out: str) -> None:
    """Typed tables and quarantines of three delimited files, and an account of every record."""
    catalogue_plans.load_raw_catalogue(spark, source, out).write.mode("overwrite").parquet(f"{out}/load_report")


def run_compare_models(spark: SparkSession, source: str, out: str) -> None:
    """Per-query metrics and the per-model summary of the TF-IDF and BM25 runs."""
    setup = evaluation_plans.SearchSetup(spark, source)
    metrics = setup.metrics(5)
    metrics.write.mode("overwrite").parquet(f"{out}/per_query_metrics")
    evaluation.compare_models(spark.read.parquet(f"{out}/per_query_metrics")).write.mode("overwrite").parquet(
        f"{out}/model_summary"
    )


def run_validate_qrels(spark: SparkSession, source: str, out: str) -> None:
    """Clean judgments and a quarantine of invalid rows; fails when nothing valid remains."""
    cat = Catalogue(spark, source)
    checked = evaluation.qrels_with_reasons(cat.qrels, cat.songs, cat.queries)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/qrels_quarantine")
    valid = evaluation.validate_qrels(cat.qrels, cat.songs, cat.queries)
    valid.write.mode("overwrite").parquet(f"{out}/qrels")
    if spark.read.parquet(f"{out}/qrels").limit(1).count() == 0:
        raise RuntimeError("no valid relevance judgment remains")


def run_ingest(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> None:
    """Clean songs, reviews and artists, with quarantines of the rows that break the rules."""
    songs, reviews = _songs_and_reviews(spark, source, fmt)
    good, bad = ingest.ingest_songs(songs)
    good.write.mode("overwrite").parquet(f"{out}/songs")
    bad.write.mode("overwrite").parquet(f"{out}/songs_quarantine")
    good_r, bad_r = ingest.ingest_reviews(reviews)
    good_r.write.mode("overwrite").parquet(f"{out}/reviews")
    bad_r.write.mode("overwrite").parquet(f"{out}/reviews_quarantine")
    artists = csv_scan(spark, f"{source}/artists.csv", ARTISTS) if fmt == "csv" else Catalogue(spark, source).artists
    ingest.ingest_artists(artists).write.mode("overwrite").parquet(f"{out}/artists")


def run_parse_assistant_filters(spark: SparkSession, source: str, out: str) -> None:
    """Parsed filters of every request and a quarantine of the unusable ones."""
    parsed = assistant.parse_filters(Catalogue(spark, source).assistant_requests)
    parsed.write.mode("overwrite").parquet(f"{out}/assistant_filters")
    spark.read.parquet(f"{out}/assistant_filters").where(~F.col("valid")).write.mode("overwrite").parquet(
        f"{out}/assistant_filters_quarantine"
    )


JOBS = {
    "reviewed_songs": run_reviewed_songs,
    "enrich_release_dates": run_enrich_release_dates,
    "decode_lookup_responses": run_decode_lookup_responses,
    "combine_songs": run_combine_songs,
    "stage_row_counts": run_stage_row_counts,
    "documents": run_documents,
    "build_warehouse": run_build_warehouse,
    "build_search_index": run_build_search_index,
    "search": run_search,
    "tune_bm25": run_tune_bm25,
    "train_ranker": run_train_ranker,
    "rank_requests": run_rank_requests,
    "load_raw_catalogue": run_load_raw_catalogue,
    "compare_models": run_compare_models,
    "validate_qrels": run_validate_qrels,
    "ingest": run_ingest,
    "parse_assistant_filters": run_parse_assistant_filters,
}

STORE_JOBS = {"search", "tune_bm25", "rank_requests"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one catalogue job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--store", help="folder of the stored index or model that a job works with")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cadenza-{args.job}").getOrCreate()
    job = JOBS[args.job]
    if args.job in ("reviewed_songs", "ingest"):
        job(spark, args.input, args.output, args.format)
    elif args.job in STORE_JOBS:
        if not args.store:
            parser.error(f"{args.job} needs --store")
        job(spark, args.input, args.output, args.store)
    else:
        job(spark, args.input, args.output)


if __name__ == "__main__":
    main()
