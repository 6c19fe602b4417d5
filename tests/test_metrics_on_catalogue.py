"""Per-query metrics on the catalogue's own runs and judgments, recomputed in plain Python."""

import math

from cadenza.operators import evaluation
from cadenza.plans.evaluation import MODELS, SearchSetup


def test_metrics_on_catalogue(spark, data_dir):
    setup = SearchSetup(spark, f"{data_dir}/sf0.01")
    runs = [tuple(r) for r in setup.runs(5).select("model", "query_id", "music_id", "rank").collect()]
    grades = {(r.query_id, r.music_id): r.rel for r in setup.grades.collect()}
    judged = {q for q, _ in grades}
    got = {(r.model, r.query_id): r for r in evaluation.per_query_metrics(setup.runs(5), setup.grades, MODELS, 5).collect()}
    assert set(got) == {(m, q) for m in MODELS for q in judged}
    for m in MODELS:
        for q in judged:
            ranked = sorted((rank, d) for mm, qq, d, rank in runs if mm == m and qq == q and rank <= 5)
            g = [grades.get((q, d), 0) for _, d in ranked]
            hits = sum(1 for x in g if x >= 1)
            R = sum(1 for (qq, _), rel in grades.items() if qq == q and rel >= 1)
            p = hits / 5
            rec = hits / R if R else 0.0
            f1 = 2 * p * rec / (p + rec) if p + rec else 0.0
            seen, ap = 0, 0.0
            for i, x in enumerate(g, start=1):
                if x >= 1:
                    seen += 1
                    ap += seen / i
            ap = ap / min(R, 5) if R else 0.0
            dcg = sum((2 ** x - 1) / math.log2(i + 1) for i, x in enumerate(g, start=1))
            ideal = sorted((rel for (qq, _), rel in grades.items() if qq == q), reverse=True)[:5]
            idcg = sum((2 ** x - 1) / math.log2(i + 1) for i, x in enumerate(ideal, start=1))
            ndcg = dcg / idcg if idcg else 0.0
            r = got[(m, q)]
            for name, want in [("precision", p), ("recall", rec), ("f1", f1), ("ap", ap), ("ndcg", ndcg)]:
                assert math.isclose(r[name], want, abs_tol=1e-9), (m, q, name)
