"""The filter audit, language identification and whitening against direct computations on small made-up rows."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import filter_audit, language_id, whitening

DOCS = "doc_id long, text string, lang string, source string"


# Filter audit -------------------------------------------------------------------------------------------

def replayed(docs, labels):
    """Every order applied left to right to lists of documents."""
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (0, 0))
        marks[i] = (max(good, quality == 1), max(bad, toxic == 1))
    seen, rows = set(), []
    for i, text, lang in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = ("A" if len(words) < 100 else "") + ("B" if 100 * len(set(words)) < 80 * len(words) else "")
        fails += "C" if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else ""
        fails += ("D" if re.search(r"[#$%&*|]", text) else "") + ("E" if text in seen else "")
        seen.add(text)
        rows.append((lang or "", fails, *marks.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        mine, shapley, steps = [r for r in rows if r[0] == part], Counter(), {}
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(f in r[1] for r in mine) - len(gone), sum(r[1] == f for r in mine),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
        out |= {(part, order, step): (*v, shapley[order[step - 1]]) for (order, step), v in steps.items()}
    return out


def audited(spark, docs, labels):
    frame = spark.createDataFrame([(i, t, lang, "web") for i, t, lang in docs], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(frame, marks).collect()}


def test_audit_equals_a_replay_of_all_orders(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    docs = [(9, None, "en"), (4, "", None), (12, "tie # tie", "de"), (3, "É\x0bx\x1cy ß", "de")]
    for i in range(20, 90):
        pool = words if rng.random() < 0.5 else words[:60]
        text = " ".join(rng.choice(pool, rng.integers(80, 160)))
        text = text.upper() if rng.random() < 0.3 else text
        docs.append((i, text + (" & co" if rng.random() < 0.3 else ""), str(rng.choice(["en", "fr"]))))
    copies = [(100 + i, docs[i % 12][1], "en" if i % 3 else "fr") for i in range(30)]
    labels = [(i, int(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(0, 130, 2)] + [(20, None, 1), (22, 1, None), (22, 1, 1)]
    assert audited(spark, docs + copies, labels) == replayed(docs + copies, labels)


def test_audit_of_an_empty_table_has_no_rows(spark):
    assert audited(spark, [], []) == {}


@pytest.mark.parametrize("n", [1, 3, 5])
def test_intervals_name_the_first_failed_filter_of_every_order(n):
    orders = list(itertools.permutations(range(n)))
    covered = {(mask, rank): (step, f) for mask, step, f, first, end in filter_audit.removal_intervals(n) for rank in range(first, end)}
    for mask in range(1, 1 << n):
        for rank, order in enumerate(orders):
            step = next(i for i, f in enumerate(order) if mask >> f & 1)
            assert covered[mask, rank] == (step, order[step])


# Languages ----------------------------------------------------------------------------------------------

# Made-up languages: words put together from syllables of their own and a few that both share.
SYLLABLES = {"xa": ["ka", "lo", "mi", "ter", "an"], "yb": ["sch", "ung", "ber", "ter", "an"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(2, 5))) for _ in range(n))


def test_languages_of_held_out_documents_are_found(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentence(rng, lang := str(rng.choice(["xa", "yb"])), int(rng.integers(4, 40))), lang, "web") for i in range(600)]
    odd = [(1000, None, "xa", None), (1001, "", "yb", None), (1002, "12 -- 7!", None, None),
           (1003, "KALOMI lokami!", None, None), (1004, "Ж", None, None), (None, "schung berung", "yb", None)]
    found = {r.doc_id: r for r in language_id.identify_held_out(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert len(found) == len(rows + odd)
    held = [r for r in rows if found[r[0]].held_out]
    assert 100 < len(held) < 200
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in held) >= 0.98 * len(held)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xa"]
    assert found[1004].lang_pred in SYLLABLES and found[1004].score == 0
    assert found[None].lang_pred == "yb" and not found[None].held_out
    assert all(0 <= r.score <= 1 for r in found.values())


def test_held_out_rows_teach_nothing(spark):
    held = [i for i, in spark.range(200).where(language_id.held_out("id")).collect()]
    docs = spark.createDataFrame([(i, "kalomi", "xa", "web") for i in held], DOCS)
    assert {(r.lang_pred, r.score, r.held_out) for r in language_id.identify_held_out(docs).collect()} == {("und", 0.0, True)}
    assert language_id.identify_held_out(docs.limit(0)).collect() == []


def test_trigrams_of_chunks_are_those_of_the_whole_text(monkeypatch):
    def plain(text):
        marked = " " + re.sub(r"[\W\d_]+", " ", text.lower()).strip() + " "
        return Counter(marked[i:i + 3] for i in range(len(marked) - 2)) if marked.strip() else Counter()

    def named(grams):
        return Counter("".join(chr(int(g) >> s & 0x1FFFFF) for s in (42, 21, 0)) for g in grams)

    for text in ("", "a", "  Ein Wort,\nzwei  Wörter 3x! ", "..", "é" * 9 + " --- " * 5 + "b"):
        for chunk in (1 << 20, 4, 1):
            monkeypatch.setattr(language_id, "CHUNK", chunk)
            assert named(language_id.trigrams(text)) == plain(text), (text, chunk)


def test_filters_hold_what_was_put_in_and_little_else():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 62, 60_000).astype(np.uint64)
    filters = language_id.LanguageFilters.build([f"l{i}" for i in range(10)], grams, np.arange(len(grams)) % 10)
    shares = filters.shares(grams[np.arange(len(grams)) % 10 == 9])
    assert shares[9] == 1 and shares[:9].max() < 0.01


# Whitening ----------------------------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, component int"


def test_whitening_equals_a_direct_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((700, 48)) * np.linspace(2, 0.5, 48)).astype(np.float32)
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[5].tolist(), 0, 1) for i in range(400)]
    bad = [(2000, None, 0, 1), (2001, [None] + [0.0] * 47, 0, 1), (2002, [float("nan")] * 48, 0, 1),
           (2003, [float("inf")] * 48, 0, 1), (2004, [], 0, 1), (2005, [1.0], 0, 1)]
    out = whitening.whiten(spark.createDataFrame(rows + bad, VECTORS)).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes[:, :16] / np.sqrt(values[:16])

    assert set(out["n"]) == {n} and len(out) == 16 * len(rows)
    wide = out.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    assert np.abs(wide * np.sign((wide * want).sum(0)) - want).max() < 1e-8
    first = out[out["component"] == 1].set_index("vec_id").loc[[r[0] for r in rows]]
    assert (first["deviation"].to_numpy() == ((n * x - total) ** 2).sum(1)).all()
    explained = out[out["vec_id"] == 0].sort_values("component")["explained"]
    assert np.allclose(explained, values[:16] / values.sum(), rtol=1e-10)
    assert out["identity_error"].max() < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 1) for i in range(3)], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 3.0, 2.0 * i], 0, 1) for i in range(5)], VECTORS)
    out = whitening.whiten(flat).where(F.col("vec_id") == 4).collect()
    assert [r.component for r in out] == [1] and out[0].explained == pytest.approx(1)


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[1_000_000, 5], [3_000_000, 7]])
    assert whitening.squared_deviation(x, 2, [4_000_000, 12]).tolist() == [2 * 10**6 * 2 * 10**6 + 4, 2 * 10**6 * 2 * 10**6 + 4]
    huge = whitening.squared_deviation(np.array([[0], [4 * 10**9]]), 2, [4 * 10**9])
    assert huge.tolist() == [None, None]


def test_clustered_and_steep_spectra_are_resolved():
    rng = np.random.default_rng(8)
    for values in (np.concatenate([[50, 50, 49.99], np.linspace(10, 9, 97)]), 10.0 ** -np.linspace(0, 12, 100)):
        axes, _ = np.linalg.qr(rng.standard_normal((100, 100)))
        covariance = (axes * values) @ axes.T
        found, vectors, image = whitening.leading_eigenvectors(lambda q: covariance @ q, 100, 16)
        assert np.allclose(found, np.sort(values)[::-1][:16], rtol=1e-10, atol=1e-13)
        assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-12
