"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

Documents are sets of hashed shingles. Equal sets are one class. Similar sets must share one
of their few rarest shingles, so only classes that do are compared. A small table of counts for
each set rules out most pairs. What is left is a T-occurrence search: the lists of documents that
hold each shingle of a query set are divided, short lists are merged by a heap, long ones are
probed by binary search, and documents that reach the required overlap are retained.

Classes that hang together already are not compared again, so a group of n near copies costs in
the order of n comparisons, not of their pairs.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.tables import sum_tables
from cadenza.llm.wordhash import U64, Words, mix, text_chunks
from cadenza.operators.persist import materialize

COUNTER_BITS = 21
BITMAP_WORDS = 8
GROUP = 256


def shingle_sets(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a run of texts, in the order of their texts, and the text of each.

    Words are lower-cased A-Z. A text of fewer than ``k`` words is one shingle, one without words none.
    """
    words = Words(texts, lower=True)
    count = words.per_text()
    shingles, owners = [], []
    for n in range(1, k + 1):
        hashes, first = words.windows(n)
        owner = words.text[first]
        own = np.ones(len(owner), bool) if n == k else count[owner] == n
        shingles.append(hashes[own])
        owners.append(owner[own])
    shingle, owner = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], owner[new]


def needed_overlap(a: int | np.ndarray, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Least intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def t_occurrence(query: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Which of ``sets`` are similar to ``query``; all are sorted and hold no value twice.

    Every shingle of the query has a list of the sets that hold it. A set that must be in T lists is in at
    least T - L of the others when L lists are left out, so the L longest are only probed.
    """
    needed = [needed_overlap(len(query), len(s), percent) for s in sets]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, query.dtype)
    at = np.minimum(np.searchsorted(query, values), len(query) - 1)
    held = query[at] == values
    order = np.lexsort((owner[held], at[held]))
    shingle, members = at[held][order], owner[held][order]
    cuts = np.flatnonzero(np.diff(shingle)) + 1
    lists = sorted((x.tolist() for x in np.split(members, cuts)), key=len)
    least = min(needed, default=0)
    n_long = max(0, min(least - 1, len(lists)))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    found = []
    for number, occurrences in groupby(heapq.merge(*short)):
        count, need = sum(1 for _ in occurrences), needed[number]
        for left, probed in zip(range(len(long), 0, -1), long, strict=True):
            if count >= need or count + left < need:
                break
            place = bisect_left(probed, number)
            count += place < len(probed) and probed[place] == number
        if count >= need:
            found.append(number)
    return found


def _describe(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(doc_id, n, key, bitmap, tally, rare): each document's set size, hashes of the whole set, its shingles
    counted in 512 cells (``bitmap`` has the counts' parities), and the rarest shingles, one of which any similar set must share.

    Rarity is read from a table of counts of hashed shingles over all documents; ties are broken by the
    hash, so that all documents order their shingles alike.
    """
    def add(batch: pd.DataFrame, table: np.ndarray) -> None:
        for _, texts in text_chunks(batch["text"].tolist()):
            table += np.bincount((shingle_sets(texts, k)[0] >> U64(64 - COUNTER_BITS)).astype(np.int64), minlength=1 << COUNTER_BITS)

    counts = sum_tables(docs.select("text"), add, 1 << COUNTER_BITS)
    # Only large differences in frequency matter: steps of powers of two keep the table small and the order stable.
    rank = np.ceil(np.log2(counts + 1)).astype(np.uint8)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"].tolist()):
                shingle, owner = shingle_sets(texts, k)
                n = np.bincount(owner, minlength=len(texts))
                ends = np.cumsum(n)
                total = np.concatenate([[U64(0)], np.cumsum(mix(shingle + U64(1)))])
                again = np.concatenate([[U64(0)], np.cumsum(mix(shingle ^ U64(0x5DEECE66D)))])
                cells = owner * 64 * BITMAP_WORDS + (shingle & U64(64 * BITMAP_WORDS - 1)).astype(np.int64)
                bits = np.bincount(cells, minlength=len(texts) * 64 * BITMAP_WORDS).reshape(len(texts), -1)
                bitmap = np.packbits((bits & 1).astype(np.uint8), axis=1).view(np.int64)
                tally = np.minimum(bits, 255).astype(np.uint8)
                order = np.lexsort((shingle, rank[(shingle >> U64(64 - COUNTER_BITS)).astype(np.int64)], owner))
                keep = n - -(-percent * n // 100) + 1
                ranked = shingle[order].view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at:at + len(texts)].array, "n": n,
                    "key": (total[ends] - total[ends - n]).view(np.int64), "key2": (again[ends] - again[ends - n]).view(np.int64),
                    "bitmap": list(bitmap), "tally": [t.tobytes() for t in tally], "rare": [ranked[e - m:e - m + min(m, p)] for e, m, p in zip(ends, n, keep, strict=True)]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n long, key long, key2 long, bitmap array<long>, tally binary, rare array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by T-occurrence searches of one query against up to some hundred sets."""
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    dealt = materialize(pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), "groups").alias("group")), "pairs")
    queries = dealt.select("a", "group").distinct().withColumn("doc_id", F.col("a")).withColumn("query", F.lit(True))
    others = dealt.select("a", "group", F.col("b").alias("doc_id"), F.lit(False).alias("query"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows["set"] = [np.frombuffer(s, "<u8") for s in rows["set"]]
        candidates = rows[~rows["query"]]
        for query in rows["set"][rows["query"]]:
            found += candidates["doc_id"].iloc[t_occurrence(query, candidates["set"].tolist(), percent)].tolist()
        return pd.DataFrame({"a": rows["a"].iloc[0], "b": sorted(set(found))}, dtype="int64")

    return queries.unionByName(others).join(sets, "doc_id").groupBy("a", "group").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``k``-word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest ``doc_id`` that links reach. Texts that are null or hold no word have
    no shingles and are linked with nothing. Rows that repeat an id are one document with several texts. A row
    with a null id is linked with nothing and has a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(_describe(docs, k, percent), "shingles")
    usable = described.where("n > 0 and doc_id is not null")
    classes = usable.groupBy("key", "key2").agg(F.min("doc_id").alias("rep"))
    members = materialize(usable.select("doc_id", "n", "key", "key2").join(classes, ["key", "key2"]).select(
        "doc_id", "rep"), "classes")

    # Classes that share a rare shingle with another.
    reps = usable.join(members.where("doc_id = rep").distinct(), "doc_id", "left_semi").dropDuplicates(["key", "key2"])
    holders = reps.select(F.col("doc_id").alias("rep"), "n", F.size("rare").alias("n_rare"), F.explode("rare").alias("shingle"))
    listed = Window.partitionBy("shingle").orderBy("rep")
    holders = holders.select("*", F.lag("rep").over(listed).alias("before"), F.lead("rep").over(listed).alias("next"))
    holders = materialize(holders.where("coalesce(before, next) is not null").drop("before", "next"), "holders")
    # Each is first compared with the one that has the fewest shingles of its own: the text that the others were
    # copied from, if there is one, is near to all of them.
    own = holders.groupBy("rep").agg((F.max("n_rare") - F.count("*")).alias("own"))
    central = Window.partitionBy("shingle").orderBy("own", F.xxhash64("rep"), "rep")
    holders = materialize(holders.join(own, "rep").select("shingle", "rep", "n", F.first("rep").over(central).alias("first")), "holders")
    sizes = materialize(reps.select(F.col("doc_id").alias("rep"), "n", "bitmap", "tally").join(
        holders.select("rep").distinct(), "rep", "left_semi"), "bitmaps")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"].tolist()):
                shingle, owner = shingle_sets(texts, k)
                cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + len(texts)].array,
                                    "set": [s.astype("<u8").tobytes() for s in np.split(shingle, cuts)]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1).astype(np.int16) for c in ("tally_a", "tally_b"))
                both = batch["both"].to_numpy()
                yield batch.loc[(100 + percent) * (both - np.abs(a - b).sum(1)) >= 2 * percent * both, ["a", "b"]]

    def possible(pairs: DataFrame) -> DataFrame:
        """Distinct pairs that neither sizes nor bitmaps rule out: each differing bit is a shingle in one set only."""
        a = sizes.select(F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("bitmap").alias("bits_a"))
        b = sizes.select(F.col("rep").alias("b"), F.col("n").alias("n_b"), F.col("bitmap").alias("bits_b"))
        differing = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BITMAP_WORDS)), F.lit(0))
        both = F.col("n_a") + F.col("n_b")
        near = pairs.distinct().join(a, "a").join(b, "b").where(
            (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * (both - differing) >= 2 * percent * both)).select("a", "b", both.alias("both"))
        # Large sets fill the bitmap; the counts themselves still tell them apart.
        tally = lambda name: sizes.select(F.col("rep").alias(name), F.col("tally").alias(f"tally_{name}"))
        return near.join(tally("a"), "a").join(tally("b"), "b").mapInPandas(compare, "a long, b long")

    first = materialize(possible(holders.where("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b"))), "candidates")
    links = members.where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    read = lambda pairs: docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi").mapInPandas(
        sets_of, "doc_id long, set binary")
    found = materialize(_similar(first, read(first), percent), "similar")

    # All other pairs that share a rare shingle and do not hang together yet.
    known = connected_components(found)
    placed = holders.join(known.withColumnRenamed("node", "rep"), "rep", "left").select(
        "shingle", "rep", "n", "first", F.coalesce("component", "rep").alias("component"))
    lists = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    mixed = materialize(placed.join(lists.where("low < high and size > 2").select("shingle"), "shingle"), "mixed")
    other = mixed.select("shingle", F.col("rep").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("component_b"))
    crossing = mixed.join(other, "shingle").where(
        (F.col("rep") < F.col("b")) & (F.col("component") != F.col("component_b")) & (F.col("first") != F.col("rep")) & (F.col("first") != F.col("b"))
        & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))).select(F.col("rep").alias("a"), "b")
    rest = materialize(possible(crossing), "candidates")
    if not rest.isEmpty():
        found = found.union(materialize(_similar(rest, read(rest), percent), "similar"))

    components = connected_components(links.union(found))
    return described.join(components, described["doc_id"] == components["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def documents_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus folder: four-word shingles, a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), k=4, percent=85)
