"""Filtered and measure-ordered searches, BM25 tuning and the saved ranker on one small catalogue."""

import math

import pytest

import reference_impl as ref
from test_pipelines import brute_index, rows
from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.porter import stem
from cadenza.operators import  search
from cadenza.plans import evaluation
from cadenza.plans.evaluation import SearchSetup


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def setup(spark, base):
    return SearchSetup(spark, base)


@pytest.fixture(scope="module")
def scored(data_dir):
    """BM25 scores of every matching document, by query and parameters."""
    songs, reviews, queries = (rows(data_dir, "sf0.001", t) for t in ("songs", "reviews", "queries"))
    postings, dl = brute_index(songs, reviews)
    stop = english_stop_words()
    terms = {q["query_id"]: ref.analyze(q["text"], CONTRACTIONS, stop, stem) for q in queries}

    def scores(k1=1.2, b=0.75):
        return {q: ref.bm25(t, postings, dl, len(dl), sum(dl.values()) / len(dl), k1, b) for q, t in terms.items()}

    return scores


def test_bm25_tuning(spark, base, setup, scored):
    grades = {}
    for r in setup.grades.collect():
        grades.setdefault(r.query_id, {})[r.music_id] = r.rel
    gain = lambda rels: sum((2**g - 1) / math.log2(i + 2) for i, g in enumerate(rels))

    def ndcg(q, scores):
        top = sorted(scores, key=lambda d: (-round(scores[d], 6), d))[:5]
        ideal = gain(sorted(grades[q].values(), reverse=True)[:5])
        return gain([grades[q].get(d, 0) for d in top]) / ideal if ideal else 0.0

    mean = lambda values: sum(values) / len(values) if values else None
    want = {}
    for k1 in (0.6, 1.2, 1.8, 2.4):
        for b in (0.0, 0.25, 0.5, 0.75, 1.0):
            hits = scored(k1, b)
            want[k1, b] = [mean([ndcg(q, hits.get(q, {})) for q in grades if (q % 5 == 0) == held]) for held in (False, True)]
    got = {(r.k1, r.b): r for r in evaluation.tune_bm25(spark, base).collect()}
    assert got.keys() == want.keys()
    for pair, r in got.items():
        assert [r.tuning_ndcg, r.heldout_ndcg] == pytest.approx(want[pair], abs=1e-9)
    assert [p for p, r in got.items() if r.chosen] == [min(want, key=lambda p: (-round(want[p][0], 6), p))]
