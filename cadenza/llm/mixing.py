"""Mixing sources to target weights, block by block.

The words of each source lie in one line and are cut into blocks of fixed length. Every output
shard draws how many blocks it takes from each source (a multinomial draw over what is still to
be taken). The n-th draw from a source is mapped through a pseudorandom permutation of its block
numbers, a new one each time all blocks have been used, and the blocks are joined by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.wordhash import U64, Words, mix, text_chunks
from cadenza.operators.persist import materialize

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
MAX_SHARDS = 10_000


def share_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    What a capped source cannot take is shared again among the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in above or open_:
            targets[i] = most * sizes[i] if above else weights[i] * unit
        if not above:
            break
        left -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def draw_counts(wanted: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws that add up to ``wanted``."""
    rng = np.random.default_rng(seed)
    left, out = wanted.astype(np.int64).copy(), np.zeros((shards, len(wanted)), np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need > 0:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            out[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return out


def permute_index(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A keyed permutation of 0..size-1 per row: a Feistel network with cycle walking."""
    bits = np.maximum(2, np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64))
    half = ((bits + 1) // 2).astype(U64)
    low = (U64(1) << half) - U64(1)
    value, open_ = index.astype(U64), np.ones(len(index), bool)
    while open_.any():
        left, right = value[open_] >> half[open_], value[open_] & low[open_]
        for i in range(4):
            left, right = right, left ^ mix(right + key[open_] + U64(i << 56)) & low[open_]
        value[open_] = left << half[open_] | right
        open_ &= value >= size.astype(U64)
    return value.astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) of every document; ``row`` is its ``monotonically_increasing_id`` in ``docs``.

    ``docs`` should be a scan of files, whose rows a retried task numbers alike.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["size"] = np.concatenate([Words(t).per_text() for _, t in text_chunks(batch["text"].tolist())] or [[]])
            yield batch[["row", "doc_id", "source", "size"]]

    sized = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("source").cast("string").alias("source"), "text")
    return materialize(sized.mapInPandas(run, "row long, doc_id long, source string, size long"), "word-counts")


def plan_mixture(sized: DataFrame, most: float = 3.0) -> pd.DataFrame:
    """One row per source: its number, size, target and blocks.

    Sources ordered by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on. The sources
    are a dimension of the corpus, so their table is small and comes to the driver.
    """
    plan = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    plan["missing"] = plan["source"].isna()
    plan = plan.sort_values(["missing", "source"], ignore_index=True)
    weights = [w for w, _ in zip(cycle((1.0, 2.0, 3.0)), range(len(plan)))]
    plan["number"] = range(len(plan))
    plan["target"] = np.array(share_targets(plan["source_size"].tolist(), weights, most), float)
    plan["blocks"] = -(-plan["source_size"] // BLOCK_WORDS)
    filled = np.maximum(plan["source_size"] / np.maximum(plan["blocks"], 1), 1)
    plan["draws"] = np.minimum(np.round(plan["target"] / filled), np.floor(most) * plan["blocks"]).astype(np.int64)
    return plan.drop(columns="missing")


def mix_sources(sized: DataFrame, plan: pd.DataFrame, seed: int = 3) -> DataFrame:
    """The mixture as pieces of documents: (shard, draw, row, doc_id, first_word, n_words).

    ``sized`` comes from ``count_words``, ``plan`` from ``plan_mixture``. Each draw is one block; it has a
    piece for every document that the block crosses.
    """
    spark = sized.sparkSession
    numbers = F.broadcast(spark.createDataFrame(
        plan[["source", "number"]].astype(object).where(plan[["source", "number"]].notna(), None), "source string, number long"))
    placed = sized.where("size > 0").join(numbers, sized["source"].eqNullSafe(numbers["source"])).drop("source")
    # Where each document begins in its source's line: the sizes before its part of the table, then those
    # before it in that part. No source is ever ordered by one task.
    part = F.shiftright("row", 33)
    parts = placed.groupBy("number", part.alias("part")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    earlier = Window.partitionBy("number", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (placed.withColumn("part", part)
              .withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(parts, ["number", "part"]).withColumn("begin", F.col("base") + F.col("within")))
    first, last = F.expr(f"begin div {BLOCK_WORDS}"), F.expr(f"(begin + size - 1) div {BLOCK_WORDS}")
    blocks = placed.select("number", "row", "doc_id", "begin", "size", F.explode(F.sequence(first, last)).alias("block"))
    start = F.greatest(F.col("begin"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    blocks = blocks.select("number", "block", "row", "doc_id", (start - F.col("begin")).alias("first_word"), (end - start).alias("n_words"))

    wanted = plan["draws"].to_numpy()
    shards = int(min(MAX_SHARDS, max(1, -(-int(wanted.sum()) // SHARD_BLOCKS))))
    counts = draw_counts(wanted, shards, seed)
    before_shard = np.cumsum(counts, 0) - counts
    shard, number = np.nonzero(counts)
    drawn = pd.DataFrame({"shard": shard, "number": number, "first": before_shard[shard, number],
                          "n": counts[shard, number], "blocks": plan["blocks"].to_numpy()[number]}).astype(np.int64)

    def map_draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, draw = batch["blocks"].to_numpy(), batch["draw"].to_numpy()
            key = mix((batch["number"].to_numpy() * (1 << 32) + draw // size).astype(U64) + U64(seed))
            batch["block"] = permute_index(draw % size, size, key)
            yield batch[["shard", "number", "draw", "block"]]

    draws = spark.createDataFrame(drawn, "shard long, number long, first long, n long, blocks long").repartition("shard", "number")
    draws = draws.select("shard", "number", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
    draws = draws.mapInPandas(map_draws, "shard long, number long, draw long, block long")
    # Both sides grow with the corpus: the few rows that the draws come from must not pass for a small table.
    return draws.hint("merge").join(blocks, ["number", "block"]).select("shard", "number", "draw", "row", "doc_id", "first_word", "n_words")


def mixture_by_document(docs: DataFrame, seed: int = 3) -> DataFrame:
    """How many words the mixture takes of every document, repeats counted.

    Columns: row, doc_id, source, size, source_size, target (its source's) and ``taken``, never above
    three times ``size``. Null texts have size 0 and null sources form one source. Repeated rows are
    documents of their own. Reruns over the same files agree.
    """
    sized = count_words(docs)
    plan = plan_mixture(sized)
    taken = mix_sources(sized, plan, seed).groupBy("row").agg(F.sum("n_words").alias("taken"))
    columns = plan[["source", "source_size", "target"]]
    sources = F.broadcast(sized.sparkSession.createDataFrame(
        columns.astype(object).where(columns.notna(), None), "source string, source_size long, target double"))
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    return known.join(taken, "row", "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The mixture of every document of a corpus folder."""
    return mixture_by_document(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
