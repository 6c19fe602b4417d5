"""Removal of long passages that occur earlier in a corpus, byte-exact.

The order of suffixes is induced from that of a few. In every window of ``LENGTH`` bytes the
``GRAM``-byte string with the least hash is its anchor, so equal windows have equal anchors at equal places.
Only the suffixes at anchors, about one in 35, are sorted over the whole corpus; Spark's spilling
shuffle is the external sort. Windows around one anchor form a run that is named by its text. A run with a
known name is repeated as a whole; only where runs share an anchor but not the name does the order go on, first
to cells of ``CELL`` neighbouring windows, keyed by the bytes all of them share, then within mixed cells to
single windows, told apart by the few bytes around. Texts are never held together, so a corpus may be far
larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.wordhash import U64, mix, prefix_hashes, span_hashes, text_chunks
from cadenza.operators.persist import materialize

LENGTH, GRAM = 100, 32
CELL = 8  # windows of a cell; the bytes that one window has beside the shared ones, and its place, fill one long
_SHARED = LENGTH - CELL + 1
_PLACES = LENGTH - GRAM + 1
_PLACE_BITS = U64(31)


def anchored_runs(texts: list[bytes]) -> pd.DataFrame:
    """The runs of windows with one anchor: text number, start of the first window, number of windows,
    hash of the anchor and name of the run."""
    data = np.frombuffer(b"\n".join(texts) + b"\n" * LENGTH, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + 1) - lengths - 1
    prefix = prefix_hashes(data)
    grams = np.arange(len(data) - GRAM)
    hashes = span_hashes(prefix, grams, grams + GRAM)
    # The least hash of the places in each window, the first of equal ones.
    least = hashes >> _PLACE_BITS << _PLACE_BITS | grams.astype(U64)
    width = 1
    while 2 * width <= _PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (_PLACES - width)], least[_PLACES - width:])
    anchor = (least & ((U64(1) << _PLACE_BITS) - U64(1))).astype(np.int64)

    count = np.maximum(lengths - LENGTH + 1, 0)  # windows of each text
    text = np.repeat(np.arange(len(texts)), count)
    window = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + starts[text]
    anchor = anchor[window]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1
    begin, place = window[first], anchor[first]
    name = mix(span_hashes(prefix, begin, window[last] + LENGTH) + (place - begin).astype(U64))
    return pd.DataFrame({"text": text[first], "start": begin - starts[text[first]], "windows": last - first + 1,
                         "offset": place - begin, "anchor": hashes[place].view(np.int64), "name": name.view(np.int64)})


def window_cells(texts: list[bytes], text: np.ndarray, start: np.ndarray, offset: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """The cells of the given runs: text number, start of the first window, number of windows, key and bytes around.

    Windows whose anchor stands ``g * CELL`` to ``g * CELL + CELL - 1`` bytes after their start are in cell ``g``, and
    all have the same ``_SHARED`` bytes, which with ``g`` are the key. ``left`` and ``right`` hold the bytes beside these
    that the cell's windows reach, the nearest one lowest; above them, ``left`` has the first window's number of
    bytes to the left and the number of windows.
    """
    data = np.frombuffer(b"".join(texts) + b"\n" * CELL, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    base = (np.cumsum(lengths) - lengths)[text]
    lowest = (offset - windows + 1) // CELL
    count = offset // CELL - lowest + 1
    run = np.repeat(np.arange(len(text)), count)
    cell = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + lowest[run]
    most = np.minimum(offset[run] - cell * CELL, CELL - 1)  # bytes to the left in the first window and in the last
    least = np.maximum((offset - windows + 1)[run] - cell * CELL, 0)
    core = (base + start + offset)[run] - cell * CELL
    key = mix(span_hashes(prefix_hashes(data), core, core + _SHARED) + cell.astype(U64))
    left, right = (most << 3 | most - least) << 56, np.zeros(len(run), np.int64)
    for i in range(CELL - 1):
        left |= np.where(i < most, data[core - 1 - i], 0).astype(np.int64) << 8 * i
        right |= np.where(i < CELL - 1 - least, data[np.minimum(core + _SHARED + i, len(data) - 1)], 0).astype(np.int64) << 8 * i
    return pd.DataFrame({"text": text[run], "start": core - most - base[run], "windows": most - least + 1,
                         "key": key.view(np.int64), "left": left, "right": right})


def _known_or_mixed(found: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Rows whose ``key`` occurs with other names too, or earlier with the same names (``known``)."""
    ordered = Window.partitionBy(key).orderBy(*names, F.col("doc_id").asc_nulls_last(), "row", "at")
    group = Window.partitionBy(key)
    known, mixed = F.lit(True), F.lit(False)
    for name in names:
        known &= F.coalesce(F.lag(name).over(ordered) == F.col(name), F.lit(False))
        mixed |= F.min(name).over(group) != F.max(name).over(group)
    return found.withColumns({"known": known, "mixed": mixed}).where("known or mixed").drop("mixed")


def _cover(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that lie in a ``LENGTH``-byte string which starts earlier too.

    Earlier means in a row with a smaller ``doc_id`` or before it in the same text; null ids come last, rows with
    equal ids in the order of their files. Columns: doc_id, n_bytes, ``starts`` and ``ends`` of the removed
    spans, and ``kept``, the remaining bytes, which may end within a character. A null text is empty.
    ``docs`` should be a scan of files, whose rows a retried task numbers alike.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"].tolist()):
                found = anchored_runs(texts)
                own = batch.iloc[at + found["text"].to_numpy()]
                yield pd.DataFrame({"anchor": found["anchor"], "name": found["name"], "doc_id": own["doc_id"].array, "row": own["row"].array,
                                    "at": found["start"] * (1 << 14) + found["offset"] * 128 + found["windows"]})

    anchors = rows.mapInPandas(runs, "anchor long, name long, doc_id long, row long, at long")
    shared = materialize(_known_or_mixed(anchors, "anchor", ["name"]).drop("anchor", "name"), "repeated-runs")

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"].tolist()):
                part = batch.iloc[at:at + len(texts)]
                run = np.concatenate(part["runs"].tolist())
                found = window_cells(texts, np.repeat(np.arange(len(texts)), part["runs"].map(len)), run >> 14, run >> 7 & 127, run & 127)
                own = part.iloc[found["text"].to_numpy()]
                yield pd.DataFrame({"key": found["key"], "left": found["left"], "right": found["right"], "doc_id": own["doc_id"].array,
                                    "row": own["row"].array, "at": found["start"] * 128 + found["windows"]})

    open_runs = shared.where("not known").groupBy("row").agg(F.collect_list("at").alias("runs"))
    parts = rows.join(open_runs, "row").select("doc_id", "row", "text", "runs").mapInPandas(
        cells, "key long, left long, right long, doc_id long, row long, at long")
    parts = materialize(_known_or_mixed(parts, "key", ["left", "right"]), "repeated-cells")
    # A window with n bytes to the left of the shared ones has CELL - 1 - n to their right.
    single = parts.where("not known").selectExpr(
        "key", "left", "right", "doc_id", "row", "shiftright(at, 7) as start", "shiftright(left, 59) as most",
        "explode(sequence(0, cast(at & 127 as int) - 1)) as i").selectExpr("*", "cast(most as int) - i as n").selectExpr(
        "key", "doc_id", "row", "start + i as start",
        f"left & (shiftleft(1L, 8 * n) - 1) | shiftleft(right & (shiftleft(1L, 8 * ({CELL - 1} - n)) - 1), 8 * n)"
        " | shiftleft(cast(n as long), 56) as around")
    earlier = F.lag("row").over(Window.partitionBy("key", "around").orderBy(F.col("doc_id").asc_nulls_last(), "row", "start"))
    again = single.withColumn("earlier", earlier).where("earlier is not null").selectExpr("row", "shiftleft(start, 7) | 1 as at")
    repeats = shared.where("known").selectExpr("row", "shiftleft(shiftright(at, 14), 7) | at & 127 as at").union(
        parts.where("known").select("row", "at")).union(again).groupBy("row").agg(F.collect_list("at").alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                data = row.text.encode("utf-8", "surrogatepass") if isinstance(row.text, str) else b""
                starts = ends = np.zeros(0, np.int64)
                if row.runs is not None:
                    at = np.asarray(row.runs)
                    gone = _cover(len(data), at >> 7, (at >> 7) + (at & 127) - 1 + LENGTH)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                    starts, ends = edges[::2], edges[1::2]
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((row.doc_id, len(data), starts, ends, kept if len(starts) else data))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "starts", "ends", "kept"]).astype({"doc_id": "Int64"})

    return rows.join(repeats, "row", "left").select("doc_id", "text", "runs").mapInPandas(
        cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document of a corpus folder."""
    total = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda a, b: a + b)
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", (total("ends") - total("starts")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
