"""Loading raw delimited files: every record is accounted for, and one bad value stops nothing."""

from cadenza.plans import jobs
from cadenza.sources.tables import ARTISTS, REVIEWS, SONGS


def lines(schema, rows, sep=","):
    """A delimited file whose header names are padded; fields are written as given."""
    names = [f.name for f in schema.fields]
    return "\n".join([sep.join(f" {n} " for n in names), *(sep.join(r.get(n, "\\N") for n in names) for r in rows)]) + "\n"


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    # Made up for the test, with deliberately broken values.
    songs = [
        {"id": "1", "name": '"A ""quoted"" name,\nover two lines"', "popularity": "7"}, {"id": "2", "name": "NA", "popularity": "unknown"},
        {"id": "3", "name": '""'}, {"id": "4", "name": "None", "popularity": "101"}, {"id": "x5", "name": "odd id"},
        {"id": "1", "name": '"A ""quoted"" name,\nover two lines"', "popularity": "7"}, {"id": "6"}]
    artists = [{"artist_id": "a", "name": "Ä", "popularity": "50", "genres": "\"['x', 'y']\""}, {"artist_id": "b", "name": "B", "followers": "1e"}]
    reviews = [{"review_id": "1", "album": "One; two".join('""'), "artist": "Ä", "score": "9.5"}, {"review_id": "2", "artist": "Ä"},
               {"review_id": "3", "album": "C", "artist": "Ä", "score": "high", "text": "\"a\n\nb\""}]
    for name, text in {"songs": lines(SONGS, songs), "artists": lines(ARTISTS, artists), "reviews": lines(REVIEWS, reviews, ";")}.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    out = tmp_path / "out"
    jobs.main(["load_raw_catalogue", str(tmp_path), str(out)])

    assert {tuple(r) for r in spark.read.parquet(f"{out}/load_report").collect()} == {
        ("songs", "1", 'A "quoted" name,\nover two lines', None), ("songs", "2", "NA", "unreadable"), ("songs", "3", "", "invalid"),
        ("songs", "4", "None", "invalid"), ("songs", "x5", "odd id", "unreadable"), ("songs", "6", None, "invalid"),
        ("artists", "a", "Ä", None), ("artists", "b", "B", "unreadable"),
        ("reviews", "1", "One; two", None), ("reviews", "2", None, "invalid"), ("reviews", "3", "C", "unreadable")}
    loaded = spark.read.parquet(f"{out}/songs")
    assert [(r.id, r.popularity) for r in loaded.collect()] == [(1, 7)] and loaded.schema["popularity"].dataType.typeName() == "integer"
    kept = {r.id: r.malformed for r in spark.read.parquet(f"{out}/songs_quarantine").collect()}
    assert [tuple(m) for m in kept[2]] == [("popularity", "unknown")] and [tuple(m) for m in kept[None]] == [("id", "x5")]
