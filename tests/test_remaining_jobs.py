"""Artist pairs, artist dimension, scored candidates, artist ingestion and the sketches' bounds."""

import ast
import math

import pytest

import reference_impl as ref
from test_pipelines import brute_index, distinct_by, rows
from cadenza.operators import enrichment, ingest, linking, stats, warehouse
from cadenza.sources.tables import Catalogue
from cadenza.plans import catalogue as catalogue_plans

SFS = ["sf0.01", "odd"]


def _cat(spark, data_dir, sf):
    return Catalogue(spark, f"{data_dir}/{sf}")


@pytest.mark.parametrize("sf", SFS)
def test_song_artist_pairs(spark, data_dir, sf):
    want = set()
    for s in distinct_by(rows(data_dir, sf, "songs"), "id"):
        for i, e in enumerate(ref.credited(s["artists"])):
            want.add((s["id"], i, e, ref.k1(e)))
    got = {tuple(r) for r in linking.song_artist_pairs(_cat(spark, data_dir, sf).songs).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_dim_artist(spark, data_dir, sf):
    names = set()
    for s in rows(data_dir, sf, "songs"):
        for e in ref.credited(s["artists"]):
            if ref.fold_name(e) != "":
                names.add(ref.fold_name(e))
    best = {}
    for a in rows(data_dir, sf, "artists"):
        key = ref.fold_name(a["name"])
        order = (a["followers"] is None, -(a["followers"] or 0), a["artist_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, a["followers"], a["popularity"])
    cat = _cat(spark, data_dir, sf)
    got = {r.name: (r.followers, r.popularity) for r in warehouse.dim_artist(cat.songs, cat.artists).collect()}
    assert got == {n: (best[n][1], best[n][2]) if n in best else (None, None) for n in names}


@pytest.mark.parametrize("sf", SFS)
def test_release_candidates_best_flags(spark, data_dir, sf):
    cat = _cat(spark, data_dir, sf)
    got = enrichment.release_candidates_scored(cat.songs, cat.responses).collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r.query, []).append(r)
        assert r.score == r.title_score + r.date_score
        assert r.date_score == {10: 3, 7: 2, 4: 1}.get(len(r.release_date), 0)
    for q, rs in by_query.items():
        top = min((-r.score, r.release_date) for r in rs)
        for r in rs:
            assert r.best == ((-r.score, r.release_date) == top)


@pytest.mark.parametrize("sf", SFS)
def test_ingest_artists(spark, data_dir, sf):
    want = {}
    for a in distinct_by(rows(data_dir, sf, "artists"), "artist_id"):
        g = a["genres"]
        try:
            parsed = ast.literal_eval(g) if g is not None else []
        except Exception:
            parsed = []
        want[a["artist_id"]] = [str(x) for x in parsed] if isinstance(parsed, list) else []
    got = {r.artist_id: list(r.genres) for r in ingest.ingest_artists(_cat(spark, data_dir, sf).artists).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_sketch_bounds(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    postings, _ = brute_index(songs, reviews)
    base = f"{data_dir}/{sf}"
    est = {r.source: r.estimate for r in catalogue_plans.approx_vocabulary_size(spark, base).collect()}
    assert abs(est["index_terms"] - len(postings)) <= 0.05 * len(postings)
    tokens = {t for s in distinct_by(songs, "id") if s["lyrics"] for t in ref.clean(s["lyrics"]).split()}
    assert abs(est["lyric_tokens"] - len(tokens)) <= 0.05 * len(tokens)
    cf = {t: sum(p.values()) for t, p in postings.items()}
    total = sum(cf.values())
    heavy = {r.term: r.cf_estimate for r in catalogue_plans.approx_frequent_terms(spark, base).collect()}
    assert {t for t, c in cf.items() if c >= 0.001 * total} <= set(heavy)
    assert all(cf[t] >= 0.0005 * total and abs(heavy[t] - cf[t]) <= 0.0005 * total for t in heavy)
    measures = stats.QUANTILE_MEASURES
    quant = catalogue_plans.approx_measure_quantiles(spark, base).collect()
    values = {m: sorted(float(s[m]) for s in distinct_by(songs, "id") if s[m] is not None) for m in measures}
    for r in quant:
        vals = values[r.measure]
        n = len(vals)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and any(abs(k - target) <= 0.01 * n + 1 for k in ranks), (r.measure, r.q)
