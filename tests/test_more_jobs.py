"""More jobs against brute-force Python over the catalogue tables."""

import datetime as dt
import json
import math

import pytest

import reference_impl as ref
from test_pipelines import brute_index, brute_release_dates, distinct_by, rows
from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.porter import stem
from cadenza.operators import documents, enrichment, index, linking, search, stats, warehouse
from cadenza.sources.tables import Catalogue

SFS = ["sf0.01", "odd"]


def _cat(spark, data_dir, sf):
    return Catalogue(spark, f"{data_dir}/{sf}")


def _escape(s):
    return s.replace("\\", "\\\\").replace('"', '\\"')


def _ok_bodies(responses):
    for r in responses:
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except Exception:
            continue
        if isinstance(body, dict) and isinstance(body.get("recordings"), list):
            yield r, body["recordings"]


@pytest.mark.parametrize("sf", SFS)
def test_decode_lookup_responses(spark, data_dir, sf):
    expected = set()
    for r, recs in _ok_bodies(rows(data_dir, sf, "responses")):
        for i, rec in enumerate(recs):
            for j, rel in enumerate((rec or {}).get("releases") or []):
                date = (rel or {}).get("date")
                if date:
                    expected.add((r["query"], r["fetched_at"], i, j, rec.get("title"), date))
    got = enrichment.decode_responses(_cat(spark, data_dir, sf).responses).collect()
    assert len(got) == len(expected)
    assert {tuple(x) for x in got} == expected


@pytest.mark.parametrize("sf", SFS)
def test_top_popular_pairs_and_requests(spark, data_dir, sf):
    songs = rows(data_dir, sf, "songs")
    kept = {}
    for s in songs:
        ma = ref.looked_up(s["artists"])
        key = (ref.k2(s["name"]), ref.k2(ma))
        pop, name = s["popularity"], s["name"]
        order = (pop is None, -(pop or 0), name is None, name or "", ma is None, ma or "")
        if key not in kept or order < kept[key][0]:
            kept[key] = (order, name, ma, pop)
    ranked = sorted(kept.values())[:50]
    cat = _cat(spark, data_dir, sf)
    got = enrichment.top_popular_pairs(cat.songs, 50).orderBy("rank").collect()
    assert [(r.rank, r.name, r.main_artist, r.popularity) for r in got] == [
        (i + 1, n, a, p) for i, (_, n, a, p) in enumerate(ranked)
    ]
    reqs = {r.rank: r.query for r in enrichment.lookup_requests(enrichment.top_popular_pairs(cat.songs, 50)).collect()}
    want = {i + 1: f'recording:"{_escape(n)}" AND artist:"{_escape(a)}"' for i, (_, n, a, _) in enumerate(ranked) if n is not None and a is not None}
    assert reqs == want


@pytest.mark.parametrize("sf", SFS)
def test_combine_songs(spark, data_dir, sf):
    songs, reviews, responses = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews"), rows(data_dir, sf, "responses")
    dates = brute_release_dates(songs, responses, 10000)
    pairs = {(ref.k1(r["album"]), ref.k1(r["artist"])) for r in reviews if ref.k1(r["album"]) and ref.k1(r["artist"])}
    reviewed = set()
    for s in distinct_by(songs, "id"):
        for e in ref.credited(s["artists"]):
            if (ref.k1(s["album_name"]), ref.k1(e)) in pairs:
                reviewed.add((s["id"], s["name"], e))
    expected = set()
    for (dname, dartist), date in dates.items():
        if dname is None or dartist is None:
            continue
        for sid, sname, e in reviewed:
            sa = ref.leading(e)
            if sname is not None and sa is not None and ref.lower_trim(dname) == ref.lower_trim(sname) and ref.lower_trim(dartist) == ref.lower_trim(sa):
                expected.add((dname, date, sid, e))
    cat = _cat(spark, data_dir, sf)
    merged = enrichment.combine_songs(
        enrichment.enrich_release_dates(cat.songs, cat.responses, 10000), linking.reviewed_songs(cat.songs, cat.reviews)
    ).collect()
    assert {(r.name, r.release_date, r.id, r.artists) for r in merged} == expected


@pytest.mark.parametrize("sf", SFS)
def test_pending_lookups(spark, data_dir, sf):
    songs, responses = rows(data_dir, sf, "songs"), rows(data_dir, sf, "responses")
    dates = brute_release_dates(songs, responses)
    log = {}
    for r in responses:
        log.setdefault(r["query"], []).append(r)
    expected = set()
    for (name, ma) in dates:
        if name is None or ma is None:
            continue
        q = f'recording:"{_escape(name)}" AND artist:"{_escape(ma)}"'
        entries = log.get(q, [])
        done = False
        for e in entries:
            if e["status"] == 200 and e["body"] is not None:
                try:
                    json.loads(e["body"])
                    done = True
                except Exception:
                    pass
        if not done:
            last = max(entries, key=lambda e: e["fetched_at"])["status"] if entries else None
            expected.add((name, ma, q, len(entries), last))
    got = enrichment.pending_lookups(_cat(spark, data_dir, sf).songs, _cat(spark, data_dir, sf).responses).collect()
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_tfidf_and_boolean_on_catalogue(spark, data_dir, sf):
    songs, reviews, queries = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews"), rows(data_dir, sf, "queries")
    postings, dl = brute_index(songs, reviews)
    n = len(dl)
    idf = {t: math.log((1 + n) / (1 + len(p))) + 1 for t, p in postings.items()}
    norms = {}
    for t, p in postings.items():
        for d, tf in p.items():
            norms[d] = norms.get(d, 0.0) + (tf * idf[t]) ** 2
    stop = english_stop_words()
    want_tfidf, want_and, want_or = set(), set(), set()
    for q in queries:
        terms = ref.analyze(q["text"], CONTRACTIONS, stop, stem)
        counts = {}
        for t in terms:
            counts[t] = counts.get(t, 0) + 1
        known = {t: c * idf[t] for t, c in counts.items() if t in postings}
        qn = math.sqrt(sum(v * v for v in known.values()))
        scores = {}
        for t, w in known.items():
            for d, tf in postings[t].items():
                scores[d] = scores.get(d, 0.0) + (w / qn) * tf * idf[t] / math.sqrt(norms[d])
        ranked = sorted(((d, s) for d, s in scores.items() if s > 0), key=lambda kv: (-round(kv[1], 6), kv[0]))[:5]
        want_tfidf |= {(q["query_id"], d, i + 1) for i, (d, _) in enumerate(ranked)}
        distinct = set(counts)
        docs_any = {d for t in distinct for d in postings.get(t, {})}
        want_or |= {(q["query_id"], d, sum(1 for t in distinct if d in postings.get(t, {}))) for d in docs_any}
        if distinct:
            want_and |= {(q["query_id"], d) for d in docs_any if all(d in postings.get(t, {}) for t in distinct)}
    cat = _cat(spark, data_dir, sf)
    idx = index.SearchIndex.build(cat.songs, cat.reviews)
    qt = search.query_terms(cat.queries)
    assert {(r.query_id, r.music_id, r.rank) for r in search.tfidf_search(idx, qt, 5).collect()} == want_tfidf
    assert {(r.query_id, r.music_id, r.matched) for r in search.boolean_or(idx, qt).collect()} == want_or
    assert {(r.query_id, r.music_id) for r in search.boolean_and(idx, qt).collect()} == want_and


@pytest.mark.parametrize("sf", SFS)
def test_dim_date_and_coverage(spark, data_dir, sf):
    dates = brute_release_dates(rows(data_dir, sf, "songs"), rows(data_dir, sf, "responses"))

    def parse(s):
        for fmt, prec in (("%Y-%m-%d", "day"), ("%Y-%m", "month"), ("%Y", "year")):
            if len(s) == len(dt.date(2000, 1, 1).strftime(fmt)):
                try:
                    return prec, dt.datetime.strptime(s, fmt).date()
                except ValueError:
                    return None
        return None

    valid = {s: parse(s) for s in {d for d in dates.values() if d is not None}}
    cat = _cat(spark, data_dir, sf)
    dim = warehouse.dim_date(enrichment.enrich_release_dates(cat.songs, cat.responses, None)).collect()
    known = {r.release_date: (r.precision, r.date) for r in dim if r.date_key != -1}
    assert known == {s: v for s, v in valid.items() if v is not None}
    assert sum(1 for r in dim if r.date_key == -1) == 1
    cov = {r.precision: r.pairs for r in stats.release_date_coverage(enrichment.enrich_release_dates(cat.songs, cat.responses, None)).collect()}
    want = {}
    for d in dates.values():
        p = "none" if d is None else (valid[d][0] if valid[d] else "invalid")
        want[p] = want.get(p, 0) + 1
    assert cov == want


@pytest.mark.parametrize("sf", SFS)
def test_aggregate_reviews_and_profiles(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    groups = {}
    for r in distinct_by(reviews, "review_id"):
        key = (ref.k1(r["album"]), ref.k1(r["artist"]))
        if key[0] and key[1]:
            groups.setdefault(key, []).append(r)
    cat = _cat(spark, data_dir, sf)
    got = {(r.album_key, r.artist_key): r for r in documents.aggregate_reviews(cat.reviews).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r["pub_date"], r["review_id"]))
        g = got[key]
        assert g.n_reviews == len(rs)
        assert g.summaries == "\n".join(r["summary"] for r in rs if r["summary"] is not None)
        texts = [r["text"] for r in rs if r["text"] is not None]
        assert g.texts == ("\n\n".join(texts) if texts else None)
    prof = {}
    for s in distinct_by(songs, "id"):
        g = ref.fold_name(s["genre"]) if s["genre"] is not None else None
        if s["year"] and g:
            prof.setdefault((g, s["year"]), []).append(s)
    got = {(r.genre, r.year): r for r in stats.genre_year_profile(cat.songs).collect()}
    assert set(got) == set(prof)
    for k, ss in prof.items():
        assert got[k].n_songs == len(ss)
    dups = {}
    for s in distinct_by(songs, "id"):
        lst = ref.credited(s["artists"])
        if s["name"] is not None and s["album_name"] is not None and lst:
            dups.setdefault((ref.fold_name(s["name"]), ref.fold_name(s["album_name"]), ref.fold_name(lst[0])), []).append(s["id"])
    want = {k: sorted(v) for k, v in dups.items() if len(v) >= 2}
    got = {(r.title, r.album, r.artist): list(r.ids) for r in stats.duplicate_songs(cat.songs).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_fact_rows(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    pairs = {(ref.k1(r["album"]), ref.k1(r["artist"])) for r in reviews if ref.k1(r["album"]) and ref.k1(r["artist"])}
    want = {}
    for s in distinct_by(songs, "id"):
        for e in ref.credited(s["artists"]):
            if (ref.k1(s["album_name"]), ref.k1(e)) in pairs:
                want[s["id"]] = (s["popularity"], len(s["lyrics"].split()) if s["lyrics"] else 0)
                break
    cat = _cat(spark, data_dir, sf)
    fact = warehouse.build_fact(cat.songs, cat.reviews, cat.responses).collect()
    assert len(fact) == len(want)
    assert {r.music_id: (r.music_popularity, r.word_count) for r in fact} == want


@pytest.mark.parametrize("sf", SFS)
def test_stage_row_counts(spark, data_dir, sf):
    from cadenza.plans.linking import stage_row_counts

    songs, reviews, responses = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews"), rows(data_dir, sf, "responses")
    pairs = {(ref.k1(r["album"]), ref.k1(r["artist"])) for r in reviews if ref.k1(r["album"]) and ref.k1(r["artist"])}
    reviewed = {(s["id"], e) for s in distinct_by(songs, "id") for e in ref.credited(s["artists"]) if (ref.k1(s["album_name"]), ref.k1(e)) in pairs}
    dates = brute_release_dates(songs, responses, 10000)
    got = {r.stage: r.rows for r in stage_row_counts(spark, f"{data_dir}/{sf}").collect()}
    assert got["songs_raw"] == len(songs)
    assert got["songs_distinct"] == len({s["id"] for s in songs})
    assert got["review_pairs"] == len(pairs)
    assert got["reviewed_songs"] == len(reviewed)
    assert got["lookup_pairs"] == len(dates)
    assert got["dated_pairs"] == sum(1 for d in dates.values() if d is not None)


@pytest.mark.parametrize("sf", SFS)
def test_artist_catalogue_summary(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    by_pair = {}
    for r in distinct_by(reviews, "review_id"):
        by_pair.setdefault((ref.k1(r["album"]), ref.k1(r["artist"])), []).append(r)
    per_artist = {}
    albums = {}
    for s in distinct_by(songs, "id"):
        lst = ref.credited(s["artists"])
        if not lst:
            continue
        a = ref.fold_name(lst[0])
        per_artist.setdefault(a, []).append(s)
        if s["album_name"] is not None:
            albums.setdefault(a, set()).add(ref.fold_name(s["album_name"]))
    cat = _cat(spark, data_dir, sf)
    got = {r.artist: r for r in stats.artist_catalogue_summary(cat.songs, warehouse.dim_album(cat.songs, cat.reviews)).collect()}
    assert set(got) == set(per_artist)
    for a, ss in per_artist.items():
        r = got[a]
        assert r.n_songs == len(ss)
        assert r.n_albums == len(albums.get(a, set()))
        pops = [s["popularity"] for s in ss if s["popularity"] is not None]
        assert (r.avg_popularity is None and not pops) or math.isclose(r.avg_popularity, sum(pops) / len(pops))
        reviewed = [al for al in albums.get(a, set()) if by_pair.get((ref.k1(al), ref.k1(a)))]
        assert r.reviewed_albums == len(reviewed)


@pytest.mark.parametrize("sf", SFS)
def test_score_popularity_correlation(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    by_pair = {}
    for r in distinct_by(reviews, "review_id"):
        by_pair.setdefault((ref.k1(r["album"]), ref.k1(r["artist"])), {})[r["review_id"]] = r["score"]
    groups = {}
    for s in distinct_by(songs, "id"):
        g = ref.fold_name(s["genre"]) if s["genre"] is not None else None
        if not g or s["popularity"] is None:
            continue
        matched = {}
        for e in ref.credited(s["artists"]):
            matched.update(by_pair.get((ref.k1(s["album_name"]), ref.k1(e)), {}))
        scores = [x for x in matched.values() if x is not None]
        if scores:
            groups.setdefault(g, []).append((float(s["popularity"]), sum(scores) / len(scores)))
    want = {}
    for g, xy in groups.items():
        if len(xy) < 3:
            continue
        n = len(xy)
        mx, my = sum(x for x, _ in xy) / n, sum(y for _, y in xy) / n
        vx, vy = sum((x - mx) ** 2 for x, _ in xy), sum((y - my) ** 2 for _, y in xy)
        cov = sum((x - mx) * (y - my) for x, y in xy)
        want[g] = (n, cov / math.sqrt(vx * vy) if vx > 0 and vy > 0 else None)
    cat = _cat(spark, data_dir, sf)
    got = {r.genre: (r.n_songs, r.pearson) for r in stats.score_popularity_correlation(documents.raw_measures(cat.songs, cat.reviews), cat.songs).collect()}
    assert set(got) == set(want)
    for g, (n, p) in want.items():
        assert got[g][0] == n
        assert (p is None and got[g][1] is None) or math.isclose(got[g][1], p, rel_tol=1e-9, abs_tol=1e-9)
