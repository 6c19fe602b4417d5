"""Queries against their reference SQL, run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from cadenza.plans import catalogue, evaluation, linking, search

TABLES = ["songs", "artists", "reviews", "responses", "queries", "qrels", "assistant_requests"]

CASES = [
    (linking.drop_incomplete_songs, linking.DROP_INCOMPLETE_SONGS_SQL),
    (linking.lower_trim, linking.LOWER_TRIM_SQL),
    (linking.normalize_whitespace, linking.NORMALIZE_WHITESPACE_SQL),
    (search.word_count, search.WORD_COUNT_SQL),
    (evaluation.validate_qrels, evaluation.VALIDATE_QRELS_SQL),
    (catalogue.ingest_reviews, catalogue.INGEST_REVIEWS_SQL),
    (catalogue.ingest_songs, catalogue.INGEST_SONGS_SQL),
    (catalogue.review_score_by_label, catalogue.REVIEW_SCORE_BY_LABEL_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(records):
    out = {}
    for r in records:
        key = tuple(_norm(x) for x in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, sf, query, sql):
    base = f"{data_dir}/{sf}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    df = query(spark, base)
    cols = df.columns
    expected = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
