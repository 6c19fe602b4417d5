"""Phrases, spelling, genre words, period reports, explained runs, relaxed filters and sound groups against brute force."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference_impl as ref
from test_documents_and_evaluation import _song_reviews
from test_pipelines import distinct_by, rows
from test_unmatched_and_merged import edit_distance
from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.porter import stem
from cadenza.operators import evaluation, phrases, search, stats
from cadenza.operators.documents import AUDIO_FEATURES
from cadenza.operators.sound_groups import group_rows
from cadenza.plans import catalogue
from cadenza.plans import search as plans
from cadenza.plans.evaluation import SearchSetup


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request):
    return request.param


@pytest.fixture(scope="module")
def fields(data_dir, sf):
    """The five indexed texts of every song."""
    songs = rows(data_dir, sf, "songs")
    linked = _song_reviews(songs, rows(data_dir, sf, "reviews"), blank_keys=False)
    return {s["id"]: {
        "title": s["name"], "artist": ", ".join(ref.credited(s["artists"])), "genre": s["genre"], "lyrics": s["lyrics"],
        "reviews": "\n\n".join(f"{r['summary'] or ''}\n\n{r['text'] or ''}" for r in linked[s["id"]]),
    } for s in distinct_by(songs, "id")}


@pytest.fixture(scope="module")
def setup(spark, data_dir, sf):
    return SearchSetup(spark, f"{data_dir}/{sf}")


def terms_of(text):
    return ref.analyze(text, CONTRACTIONS, english_stop_words(), stem)


@pytest.fixture(scope="module")
def analyzed(fields):
    return {i: {f: terms_of(text) for f, text in texts.items()} for i, texts in fields.items()}


def test_phrases(spark, data_dir, sf, analyzed):
    want = {}
    for q in rows(data_dir, sf, "queries"):
        sought = terms_of(q["text"])
        for i, texts in analyzed.items():
            for f, terms in texts.items():
                n = sum(terms[at:at + len(sought)] == sought for at in range(len(terms) - len(sought) + 1)) if sought else 0
                if n:
                    want[q["query_id"], i, f] = n
    got = plans.phrase_search(spark, f"{data_dir}/{sf}").collect()
    assert {tuple(r[:3]): r.n_matches for r in got} == want and len(got) == len(want) > 0


def test_overlapping_phrases(spark):
    docs = spark.createDataFrame([(1, "go go go go", None)], "music_id long, title string, artist string").withColumns(
        {c: F.lit(None).cast("string") for c in ("lyrics", "reviews", "genre")})
    queries = spark.createDataFrame([(1, "Go, gó"), (2, "go"), (3, "the"), (4, "go stop"), (5, None)], "query_id int, text string")
    got = phrases.phrase_search(docs, queries).collect()
    assert {(r.query_id, r.field, r.n_matches) for r in got} == {(1, "title", 3), (2, "title", 4)}


def test_spelling(spark, data_dir, sf, fields):
    held = Counter(w for texts in fields.values() for w in {w for t in texts.values() if t for w in ref.clean(t).split()})
    sought = sorted(held)[::max(1, len(held) // 25)]
    changed = [w[1:] + "x" for w in sought] + [w[:-1] for w in sought] + [w[:1] + "qq" + w[2:] for w in sought] + ["a", "ab", "é", "q" * 300]
    words = {(n % 3, w) for n, w in enumerate([*sought[:5], *changed]) if w}
    want = set()
    for n, w in words:
        if w not in held:
            near = min((d, -held[k], k) for k in held if abs(len(k) - len(w)) <= 2 and (d := edit_distance(w, k)) <= 2) if any(
                abs(len(k) - len(w)) <= 2 and edit_distance(w, k) <= 2 for k in held) else None
            want.add((n, w, near[2], near[0], -near[1]) if near else (n, w, None, None, None))
    got = plans.suggest_spelling(spark, f"{data_dir}/{sf}", spark.createDataFrame(sorted(words), "query_id int, word string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_genre_keywords(spark, data_dir, sf, analyzed, fields):
    genres = {i: ref.fold_name(t["genre"]) for i, t in fields.items() if ref.fold_name(t["genre"])}
    sizes, n = Counter(genres.values()), len(genres)
    total, within = Counter(), Counter()
    for i, g in genres.items():
        total.update(set(analyzed[i]["lyrics"]))
        within.update((g, t) for t in set(analyzed[i]["lyrics"]))
    scored = {g: [] for g in sizes}
    for (g, t), a in within.items():
        if n > sizes[g] and a / sizes[g] > (total[t] - a) / (n - sizes[g]):
            cells = [(a, sizes[g], total[t]), (sizes[g] - a, sizes[g], n - total[t]), (total[t] - a, n - sizes[g], total[t]),
                     (n - sizes[g] - total[t] + a, n - sizes[g], n - total[t])]
            scored[g].append((-round(2 * sum(c * math.log(c * n / (r * k)) for c, r, k in cells if c), 6), t, a))
    want = {(g, i + 1): s for g, found in scored.items() for i, s in enumerate(sorted(found)[:20])}
    got = {(r.genre, r["rank"]): (r.term, r.n_songs) for r in catalogue.genre_keywords(spark, f"{data_dir}/{sf}").collect()}
    assert got == {k: (t, a) for k, (_, t, a) in want.items()}


def test_release_periods(spark):
    tracks = [("2011-04-02", "rock", "a", 10, 8.0), ("2011-05", "rock", "a", None, None), ("2011", "pop", "b", 30, 6.0),
              ("2011-13", None, None, 5, None), (None, "pop", "b", 1, 1.0), ("2011-04-02", "rock", "a", 20, 7.0)]
    frame = spark.createDataFrame(tracks, "release_date string, genre string, artist string, music_popularity int, review_score double")
    periods = {"2011-04-02": ["2011", "2011-Q2", "2011-04"], "2011-05": ["2011", "2011-Q2", "2011-05"], "2011": ["2011"]}
    groups = {}
    for t in tracks:
        for p in ["all", *periods.get(t[0], [])]:
            groups.setdefault((p, False, t[1] or ""), []).append(t)
            groups.setdefault((p, True, ""), []).append(t)
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    want = {k: (len(ts), len({t[2] for t in ts} - {None}), mean([t[3] for t in ts if t[3] is not None]), mean([t[4] for t in ts if t[4] is not None]))
            for k, ts in groups.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in stats.release_period_report(frame).collect()} == want


def test_explained_runs(setup):
    got = evaluation.explain_runs(setup.index, setup.qterms, setup.grades).collect()
    grades = {(g.query_id, g.music_id): g.rel for g in setup.grades.collect()}
    judged, terms, held = {q for q, _ in grades}, {}, {}
    for r in setup.qterms.collect():
        terms.setdefault(r.query_id, set()).add(r.term)
    for p in setup.index.postings.collect():
        held.setdefault(p.music_id, set()).add(p.term)
    want = {}
    for model, run in (("tfidf", search.tfidf_search), ("bm25", search.bm25_search)):
        ranks = {(r.query_id, r.music_id): r["rank"] for r in run(setup.index, setup.qterms, 1_000_000).collect() if r.query_id in judged}
        for pair in {p for p, rank in ranks.items() if rank <= 5} | {p for p, g in grades.items() if g >= 1}:
            rank, grade = ranks.get(pair), grades.get(pair)
            outcome = "missed" if rank is None or rank > 5 else "unjudged" if grade is None else "found" if grade else "irrelevant"
            want[(model, *pair)] = (grade, rank, sorted(terms.get(pair[0], set()) - held.get(pair[1], set())), outcome)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    assert any(r["rank"] and r["rank"] > 5 for r in got)


def test_groups_by_sound(spark, data_dir, sf):
    whole = {s["id"]: [s[c] for c in AUDIO_FEATURES] for s in distinct_by(rows(data_dir, sf, "songs"), "id") if all(s[c] is not None for c in AUDIO_FEATURES)}
    got = {r.music_id: r for r in plans.group_tracks_by_sound(spark, f"{data_dir}/{sf}").collect()}
    assert got.keys() == whole.keys()
    columns = list(zip(*whole.values()))
    means = [sum(c) / len(c) for c in columns]
    sds = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, means)]
    profiles = {i: [(x - m) / sd if sd else 0.0 for x, m, sd in zip(p, means, sds)] for i, p in whole.items()}
    groups = {}
    for i, p in profiles.items():
        groups.setdefault(got[i].group_id, []).append(p)
    assert sorted(groups) == list(range(12))
    centres = {g: [sum(c) / len(c) for c in zip(*ps)] for g, ps in groups.items()}
    assert all(math.isclose(got[i].distance, math.dist(p, centres[got[i].group_id]), abs_tol=1e-6) for i, p in profiles.items())
    assert sum(min(math.dist(p, c) for c in centres.values()) < got[i].distance - 1e-6 for i, p in profiles.items()) <= len(profiles) / 100


@pytest.mark.parametrize("different", [0, 1, 3, 4, 5])
def test_groups_of_few_different_rows(spark, different):
    points = [(i, float(i % different), 0.0) for i in range(40)] if different else []
    got = group_rows(spark.createDataFrame(points, "id long, x double, y double"), "id", ["x", "y"], 4).collect()
    groups = {(points[r.id][1], r.group_id) for r in got}
    assert len(got) == len(points) and len(groups) == different and len({g for _, g in groups}) == min(4, different)
