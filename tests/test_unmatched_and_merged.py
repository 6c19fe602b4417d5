"""Unmatched reviews, merges with missing keys and artists' genres against brute force."""

import math
import random

import pytest

import reference_impl as ref
from test_pipelines import brute_release_dates, distinct_by, rows
from cadenza.operators import linking
from cadenza.plans import catalogue
from cadenza.plans import linking as plans


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unmatched_reviews(spark, data_dir, sf):
    albums = {}
    for s in rows(data_dir, sf, "songs"):
        for e in ref.credited(s["artists"]):
            albums.setdefault(ref.k1(e), set()).add(ref.k1(s["album_name"]))
    want = set()
    for r in distinct_by(rows(data_dir, sf, "reviews"), "review_id"):
        album, artist = ref.k1(r["album"]), ref.k1(r["artist"])
        if not album or not artist:
            want.add((r["review_id"], album, artist, "blank_key", None, None))
        elif artist not in albums:
            want.add((r["review_id"], album, artist, "unknown_artist", None, None))
        elif album not in albums[artist]:
            near = min(((edit_distance(album, a), a) for a in albums[artist] if a), default=(None, None))
            want.add((r["review_id"], album, artist, "unknown_album", near[1], near[0]))
    got = plans.unmatched_reviews(spark, f"{data_dir}/{sf}").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_closest_names_over_several_parts(spark):
    """Ties, names without a letter in common, and a group split over many parts."""
    rng = random.Random(1)
    known = {("big", "".join(rng.choices("abcé", k=rng.randint(1, 7)))) for _ in range(400)} | {("small", "zzzzzzzz")}
    wanted = {("big", "".join(rng.choices("abcd", k=rng.randint(0, 9)))) for _ in range(60)} | {("small", "a"), ("none", "b")}
    frames = [spark.createDataFrame(sorted(x), "g string, name string") for x in (wanted, known)]
    got = {(r.g, r.name): (r.distance, r.closest) for r in linking.closest_names(*frames, "g", "name", per_part=20).collect()}
    assert got == {(g, n): min((edit_distance(n, k), k) for h, k in known if h == g) for g, n in wanted if g != "none"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_with_missing_keys(spark, data_dir, sf):
    songs, reviews = rows(data_dir, sf, "songs"), rows(data_dir, sf, "reviews")
    pairs = {(ref.k1(r["album"]), ref.k1(r["artist"])) for r in reviews if ref.k1(r["album"]) and ref.k1(r["artist"])}
    dated = brute_release_dates(songs, rows(data_dir, sf, "responses"))
    want = []
    for s in distinct_by(songs, "id"):
        for e in set(ref.credited(s["artists"])):
            if (ref.k1(s["album_name"]), ref.k1(e)) in pairs:
                key = ref.lower_trim(s["name"]), ref.lower_trim(ref.leading(e))
                want += [(s["id"], e, name, date) for (name, artist), date in dated.items()
                         if (ref.lower_trim(name), ref.lower_trim(artist)) == key]
    got = plans.combine_songs_null_keys(spark, f"{data_dir}/{sf}").collect()
    key = lambda r: tuple((x is None, x or "") for x in r[1:]) + (r[0],)
    assert sorted(((r.id, r.artists, r.name, r.release_date) for r in got), key=key) == sorted(want, key=key)
    assert any(r.name is None for r in got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_artist_genre_profile(spark, data_dir, sf):
    sung, listed = {}, set()
    for s in distinct_by(rows(data_dir, sf, "songs"), "id"):
        artist = ref.fold_name(next(iter(ref.credited(s["artists"])), None))
        if artist and ref.fold_name(s["genre"]):
            counts = sung.setdefault(artist, {})
            counts[ref.fold_name(s["genre"])] = counts.get(ref.fold_name(s["genre"]), 0) + 1
    for a in rows(data_dir, sf, "artists"):
        for g in ref.quoted_items(a["genres"] or "[]"):
            if ref.fold_name(a["name"]) and ref.fold_name(g):
                listed.add((ref.fold_name(a["name"]), ref.fold_name(g)))
    keys = listed | {(a, g) for a, counts in sung.items() for g in counts}
    got = {(r.artist, r.genre): r for r in catalogue.artist_genre_profile(spark, f"{data_dir}/{sf}").collect()}
    assert got.keys() == keys
    for (a, g), r in got.items():
        n, total = sung.get(a, {}).get(g, 0), sum(sung.get(a, {}).values())
        assert (r.n_songs, r.listed) == (n, (a, g) in listed) and math.isclose(r.weight, n / total if total else 0)
