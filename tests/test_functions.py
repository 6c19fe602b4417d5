"""Column functions against their plain-Python statements, on edge cases and on the catalogue values."""

import pytest
from pyspark.sql import functions as F

import reference_impl as ref
from cadenza.functions import artists, text
from cadenza.functions.analysis import DEFAULT_ANALYZER
from cadenza.functions.lexicon import CONTRACTIONS, english_stop_words
from cadenza.functions.porter import stem

EDGE_NAMES = [" Björk ", "R&B  Mix", "Don't_Stop", "MØ", "Hit™", "!!!", None, "", "\tTab ", "½ ﬁne", "Łódź", "ß"]
EDGE_ARTISTS = ['["A", "B"]', "['A', 'B']", "['A']", "A", "A, B", '"A"', "[]", "311", '[311, "B"]', None, " ['X'] "]


def _values(spark, data_dir, sf, table, column):
    df = spark.read.parquet(f"{data_dir}/{sf}/{table}.parquet").select(F.col(column).alias("v")).distinct()
    return [r.v for r in df.collect()]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.out for r in df.select("v", fn(F.col("v")).alias("out")).collect()}


@pytest.mark.parametrize("fn,pyfn", [
    (text.match_key, ref.k1), (text.light_key, ref.k2), (text.lower_trim, ref.lower_trim), (text.fold_name, ref.fold_name),
])
def test_name_keys_on_edge_cases(spark, fn, pyfn):
    got = _apply(spark, EDGE_NAMES, fn)
    for v in EDGE_NAMES:
        assert got[v] == pyfn(v), v


def test_match_key_examples(spark):
    got = _apply(spark, [" Björk ", "R&B  Mix", "Don't_Stop", "Hit™", "!!!", None], text.match_key)
    assert got[" Björk "] == "bjork"
    assert got["R&B  Mix"] == "r and b mix"
    assert got["Don't_Stop"] == "don t_stop"
    assert got["Hit™"] == "hitTM"
    assert got["!!!"] == ""
    assert got[None] == ""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,column", [("songs", "album_name"), ("songs", "name"), ("reviews", "album"), ("reviews", "artist")])
def test_name_keys_on_catalogue(spark, data_dir, sf, table, column):
    values = _values(spark, data_dir, sf, table, column)
    for fn, pyfn in [(text.match_key, ref.k1), (text.light_key, ref.k2), (text.lower_trim, ref.lower_trim), (text.fold_name, ref.fold_name)]:
        got = _apply(spark, values, fn)
        bad = [v for v in values if got[v] != pyfn(v)]
        assert not bad, (fn.__name__, bad[:5])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_artist_readings_on_catalogue(spark, data_dir, sf):
    values = _values(spark, data_dir, sf, "songs", "artists") + EDGE_ARTISTS
    lists = _apply(spark, values, artists.artist_list)
    mains = _apply(spark, values, artists.main_artist)
    firsts = _apply(spark, values, artists.first_artist_or_raw)
    for v in values:
        assert list(lists[v]) == ref.credited(v), v
        assert mains[v] == ref.looked_up(v), v
        assert firsts[v] == ref.leading(v), v


def test_artist_text_around_lists_and_quotes(spark):
    expected = {  # all artists, first artist or raw text
        '["A"] live': (['["A"] live'], '["A"] live'),
        '"A" & "B"': (['"A" & "B"'], '"A" & "B"'),
        '"A \\"x\\""': (['"A \\"x\\""'], 'A \\"x\\"'),
        "'A'": (["'A'"], "A"),
        '["A", "B"]': (["A", "B"], "A"),
    }
    lists, firsts = _apply(spark, list(expected), artists.artist_list), _apply(spark, list(expected), artists.first_artist_or_raw)
    assert {v: (list(lists[v]), firsts[v]) for v in expected} == expected


def test_stemmer_takes_long_runs_of_y():
    assert stem("y" * 1201)[:-1] == "y" * 1200
    assert [stem(w) for w in ("syzygy", "toy", "happy", "crying")] == ["syzygi", "toi", "happi", "cry"]


def test_artist_reading_examples(spark):
    mains = _apply(spark, EDGE_ARTISTS, artists.main_artist)
    assert mains['["A", "B"]'] == "A"
    assert mains["['A', 'B']"] == "['A'"
    assert mains["['A']"] is None and mains["A"] is None and mains["[]"] is None
    assert mains["A, B"] == "A"
    firsts = _apply(spark, EDGE_ARTISTS, artists.first_artist_or_raw)
    assert firsts["['A', 'B']"] == "A" and firsts["311"] == "311" and firsts["[]"] == "[]" and firsts['"A"'] == "A"


def test_clean_text_examples(spark):
    got = _apply(spark, ["Don’t STOP—now!", "Björk", "'quoted' rock'n'roll", "a\n\nb\tc", None], text.clean_text)
    assert got["Don’t STOP—now!"] == "don't stop now"
    assert got["Björk"] == "bjork"
    assert got["'quoted' rock'n'roll"] == "quoted rock'n'roll"
    assert got["a\n\nb\tc"] == "a b c"
    assert got[None] is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_analyzer_on_lyrics(spark, data_dir, sf):
    values = _values(spark, data_dir, sf, "songs", "lyrics")
    cleaned = _apply(spark, values, text.clean_text)
    terms = _apply(spark, values, DEFAULT_ANALYZER.terms)
    counts = _apply(spark, values, text.word_count)
    stop = english_stop_words()
    for v in values:
        assert cleaned[v] == ref.clean(v)
        assert list(terms[v]) == ref.analyze(v, CONTRACTIONS, stop, stem)
        assert counts[v] == (len(v.split()) if v else 0)


def test_contractions_whole_tokens_only(spark):
    a = DEFAULT_ANALYZER
    got = _apply(spark, ["wannabe john's can't gonna Don’t"], lambda c: a.expand(a.tokens(c)))
    assert list(got["wannabe john's can't gonna Don’t"]) == ["wannabe", "john's", "cannot", "going", "to", "do", "not"]


def test_porter_published_pairs():
    # Word pairs from the 1980 paper's rule descriptions.
    pairs = {
        "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed", "agreed": "agre",
        "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "conflated": "conflat",
        "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall",
        "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
        "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
        "digitizer": "digit", "radically": "radic", "differently": "differ", "vileli": "vile",
        "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
        "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
        "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
        "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
        "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
        "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
        "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
        "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
        "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
        "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "running": "run", "is": "is", "a": "a",
    }
    for word, expected in pairs.items():
        assert stem(word) == expected, word
