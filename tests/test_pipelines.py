"""Whole jobs against brute-force Python over the same tables (sf0.01 and the odd-rows copy)."""

import json

import pyarrow.parquet as pq
import pytest

import reference_impl as ref
from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.porter import stem
from cadenza.operators import enrichment, index, linking, search
from cadenza.sources.tables import Catalogue

WEIGHTS = {"title": 5, "artist": 4, "lyrics": 3, "reviews": 2, "genre": 2}


def rows(data_dir, sf, table):
    return pq.read_table(f"{data_dir}/{sf}/{table}.parquet").to_pylist()


def distinct_by(rs, key):
    out = {}
    for r in rs:
        out.setdefault(r[key], r)
    return list(out.values())


def review_pairs(reviews):
    return {(ref.k1(r["album"]), ref.k1(r["artist"])) for r in reviews if ref.k1(r["album"]) and ref.k1(r["artist"])}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reviewed_songs(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    pairs = review_pairs(reviews)
    expected = set()
    for s in distinct_by(songs, "id"):
        for e in ref.credited(s["artists"]):
            if (ref.k1(s["album_name"]), ref.k1(e)) in pairs:
                expected.add((s["id"], e))
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = [(r.id, r.artists) for r in linking.reviewed_songs(cat.songs, cat.reviews).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    one = {r.id for r in linking.reviewed_songs_one_per_song(cat.songs, cat.reviews).collect()}
    assert one == {i for i, _ in expected}


def _escape(s):
    return s.replace("\\", "\\\\").replace('"', '\\"')


def brute_release_dates(songs, responses, n=None):
    kept = {}
    for s in songs:
        ma = ref.looked_up(s["artists"])
        key = (ref.k2(s["name"]), ref.k2(ma))
        pop, name = s["popularity"], s["name"]
        order = (pop is None, -(pop or 0), name is None, name or "", ma is None, ma or "")
        if key not in kept or order < kept[key][0]:
            kept[key] = (order, name, ma)
    chosen = sorted(kept.items(), key=lambda kv: kv[1][0])
    if n is not None:
        chosen = chosen[:n]
    seen, cands = set(), {}
    for r in responses:
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except Exception:
            continue
        recs = body.get("recordings") if isinstance(body, dict) else None
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            for j, rel in enumerate((rec or {}).get("releases") or []):
                date = (rel or {}).get("date")
                k = (r["query"], r["fetched_at"], i, j)
                if date and k not in seen:
                    seen.add(k)
                    cands.setdefault(r["query"], []).append((rec.get("title"), date))
    out = {}
    for (name_key, _), (_, name, ma) in chosen:
        best = None
        if name is not None and ma is not None:
            q = f'recording:"{_escape(name)}" AND artist:"{_escape(ma)}"'
            for title, date in cands.get(q, []):
                t = ref.k2(title)
                score = 2 if t == name_key else (1 if (t in name_key or name_key in t) else 0)
                score += {10: 3, 7: 2, 4: 1}.get(len(date), 0)
                if best is None or (-score, date) < best:
                    best = (-score, date)
        out[(name, ma)] = None if best is None else best[1]
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [None, 100])
def test_enrich_release_dates(spark, data_dir, sf, n):
    songs, responses = rows(data_dir, sf, "songs"), rows(data_dir, sf, "responses")
    expected = brute_release_dates(songs, responses, n)
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    got = {(r.name, r.main_artist): r.release_date for r in enrichment.enrich_release_dates(cat.songs, cat.responses, n).collect()}
    assert got == expected


def brute_index(songs, reviews):
    stop = english_stop_words()
    pairs_reviews = {}
    for r in distinct_by(reviews, "review_id"):
        pair = ref.k1(r["album"]), ref.k1(r["artist"])
        if all(pair):
            pairs_reviews.setdefault(pair, []).append(r)
    postings, dl = {}, {}
    for s in distinct_by(songs, "id"):
        elems = ref.credited(s["artists"])
        matched = {}
        for e in elems:
            for r in pairs_reviews.get((ref.k1(s["album_name"]), ref.k1(e)), []):
                matched[r["review_id"]] = r
        ordered = sorted(matched.values(), key=lambda r: (r["pub_date"], r["review_id"]))
        review_text = "\n\n".join(f"{r['summary'] or ''}\n\n{r['text'] or ''}" for r in ordered) if ordered else None
        fields = {"title": s["name"], "artist": ", ".join(elems), "lyrics": s["lyrics"], "genre": s["genre"], "reviews": review_text}
        tf = {}
        for f, v in fields.items():
            for t in ref.analyze(v, CONTRACTIONS, stop, stem):
                tf[t] = tf.get(t, 0) + WEIGHTS[f]
        dl[s["id"]] = sum(tf.values())
        for t, c in tf.items():
            postings.setdefault(t, {})[s["id"]] = c
    return postings, dl


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_index_and_bm25(spark, data_dir, sf):
    songs, reviews, queries = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews"), rows(data_dir, sf, "queries")
    postings, dl = brute_index(songs, reviews)
    cat = Catalogue(spark, f"{data_dir}/{sf}")
    idx = index.SearchIndex.build(cat.songs, cat.reviews)
    got = {(r.music_id, r.term): r.tf for r in idx.postings.collect()}
    expected = {(d, t): c for t, plist in postings.items() for d, c in plist.items()}
    assert got == expected
    n_docs, avgdl = len(dl), sum(dl.values()) / len(dl)
    stop = english_stop_words()
    want = set()
    for q in queries:
        scores = ref.bm25(ref.analyze(q["text"], CONTRACTIONS, stop, stem), postings, dl, n_docs, avgdl)
        ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:5]
        want |= {(q["query_id"], d, i + 1, round(s, 6)) for i, (d, s) in enumerate(ranked)}
    result = search.bm25_search(idx, search.query_terms(cat.queries), 5).collect()
    assert {(r.query_id, r.music_id, r.rank, round(r.score, 6)) for r in result} == want
