"""Documents, judgments, sampling, filters and dimensions against brute-force Python."""

import hashlib
import json
import math

import pytest

import reference_impl as ref
from test_pipelines import brute_release_dates, distinct_by, rows
from cadenza.operators import documents, evaluation, warehouse
from cadenza.sources.tables import Catalogue

MINMAX = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness"]


def _song_reviews(songs, reviews, blank_keys):
    by_pair = {}
    for r in distinct_by(reviews, "review_id"):
        pair = ref.k1(r["album"]), ref.k1(r["artist"])
        if blank_keys or all(pair):
            by_pair.setdefault(pair, []).append(r)
    out = {}
    for s in distinct_by(songs, "id"):
        matched = {}
        for e in ref.credited(s["artists"]):
            for r in by_pair.get((ref.k1(s["album_name"]), ref.k1(e)), []):
                matched[r["review_id"]] = r
        out[s["id"]] = sorted(matched.values(), key=lambda r: (r["pub_date"], r["review_id"]))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_measure_documents(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    linked = _song_reviews(songs, reviews, blank_keys=True)
    raw = {}
    for s in distinct_by(songs, "id"):
        scores = [r["score"] for r in linked[s["id"]] if r["score"] is not None]
        d = s["duration_ms"]
        raw[s["id"]] = dict(
            s, review_score=sum(scores) / len(scores) if scores else None,
            duration=math.log1p(d) if d else None,
            word_count=math.log1p(len(s["lyrics"].split()) if s["lyrics"] else 0),
        )

    def minmax(col, out_col=None):
        vals = [v[col] for v in raw.values() if v[col] is not None]
        lo, hi = min(vals), max(vals)
        return {k: (None if v[col] is None else (0.0 if hi == lo else (v[col] - lo) / (hi - lo))) for k, v in raw.items()}

    loud = [v["loudness"] for v in raw.values() if v["loudness"] is not None]
    mean = sum(loud) / len(loud)
    sd = math.sqrt(sum((x - mean) ** 2 for x in loud) / len(loud))
    expected = {c: minmax(c) for c in MINMAX + ["review_score"]}
    expected["music_popularity"] = minmax("popularity")
    expected["loudness"] = {k: (None if v["loudness"] is None else (0.0 if sd == 0 else (v["loudness"] - mean) / sd)) for k, v in raw.items()}
    expected["duration"] = {k: v["duration"] for k, v in raw.items()}
    expected["word_count"] = {k: v["word_count"] for k, v in raw.items()}
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = documents.measure_documents(cat.songs, cat.reviews).collect()
    assert len(got) == len(raw)
    for r in got:
        for c in documents.MEASURE_COLUMNS:
            assert _close(r[c], expected[c][r.music_id]), (c, r.music_id)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_documents(spark, data_dir, sf):
    songs, reviews, responses = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews"), rows(data_dir, sf, "responses")
    linked = _song_reviews(songs, reviews, blank_keys=False)
    dates = brute_release_dates(songs, responses)
    by_key = {(ref.k2(n), ref.k2(a)): d for (n, a), d in dates.items()}
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = {r.music_id: r for r in documents.text_documents(cat.songs, cat.reviews, cat.responses).collect()}
    assert set(got) == {s["id"] for s in songs}
    for s in distinct_by(songs, "id"):
        r = got[s["id"]]
        ordered = linked[s["id"]]
        want = "\n\n".join(f"{x['summary'] or ''}\n\n{x['text'] or ''}" for x in ordered) if ordered else None
        assert r.reviews == want, s["id"]
        assert r.artist == ", ".join(ref.credited(s["artists"]))
        assert r.release_date == by_key.get((ref.k2(s["name"]), ref.k2(ref.looked_up(s["artists"])))), s["id"]


MEASURES = {"music_popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "duration", "word_count", "review_score"}


def brute_filters(text):
    if text is None:
        return None, []
    try:
        obj = json.loads(text)
    except Exception:
        return "malformed", []
    if not isinstance(obj, dict):
        return "malformed", []
    if any(m not in MEASURES for m in obj):
        return "unknown_measure", []
    if any(not isinstance(v, dict) or any(o not in ("gt", "gte", "lt", "lte", "eq") for o in v) for v in obj.values()):
        return "unknown_operator", []
    if any(isinstance(x, bool) or not isinstance(x, (int, float)) for v in obj.values() for x in v.values()):
        return "bad_value", []
    return None, sorted((m, o, float(x)) for m, v in obj.items() for o, x in v.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validate_qrels(spark, data_dir, sf):
    qrels, songs, queries = rows(data_dir, sf, "qrels"), rows(data_dir, sf, "songs"), rows(data_dir, sf, "queries")
    ids, qids = {s["id"] for s in songs}, {q["query_id"] for q in queries}
    grades = {}
    for r in qrels:
        if r["rel"] is None or not 0 <= r["rel"] <= 3 or r["music_id"] not in ids or r["query_id"] not in qids:
            continue
        grades.setdefault((r["query_id"], r["music_id"]), set()).add(r["rel"])
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = {(r.query_id, r.music_id): (r.rel, r.conflicts) for r in evaluation.validate_qrels(cat.qrels, cat.songs, cat.queries).collect()}
    assert got == {k: (max(v), len(v)) for k, v in grades.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stratified_sample(spark, data_dir, sf):
    songs = distinct_by(rows(data_dir, sf, "songs"), "id")
    n, seed = 400, 42
    strata = {}
    for s in songs:
        g = ref.fold_name(s["genre"]) if s["genre"] is not None else ""
        strata.setdefault(g, []).append(s["id"])
    total = len(songs)
    if n >= total:
        expected = {i for ids in strata.values() for i in ids}
    else:
        quotas = {g: n * len(ids) // total for g, ids in strata.items()}
        left = n - sum(quotas.values())
        order = sorted(strata, key=lambda g: (-(n * len(strata[g]) / total - quotas[g]), g))
        for g in order[:left]:
            quotas[g] += 1
        expected = set()
        for g, ids in strata.items():
            ranked = sorted(ids, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())
            expected |= set(ranked[: quotas[g]])
    got = {r.music_id for r in evaluation.stratified_sample(Catalogue(spark, f"{data_dir}/{sf}").songs, n, seed).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dim_album(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    by_pair = {}
    for r in distinct_by(reviews, "review_id"):
        by_pair.setdefault((ref.k1(r["album"]), ref.k1(r["artist"])), []).append(r["score"])
    groups = set()
    for s in songs:
        lst = ref.credited(s["artists"])
        if s["album_name"] is not None and lst:
            groups.add((ref.fold_name(s["album_name"]), ref.fold_name(lst[0])))
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = {(r.album, r.artist): r for r in warehouse.dim_album(cat.songs, cat.reviews).collect()}
    assert set(got) == groups
    for (album, artist), r in got.items():
        scores = by_pair.get((ref.k1(album), ref.k1(artist)), [])
        assert r.review_count == len(scores)
        nn = [x for x in scores if x is not None]
        assert _close(r.review_score, sum(nn) / len(nn) if nn else None)
