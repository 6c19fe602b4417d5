"""Matching many queries with many documents in blocks that fit a task.

Joining every query to the postings of its terms makes a row per query, term and document, which grows with the product
of queries and documents. Here documents and queries are dealt into blocks, every pair of blocks meets in one task,
and a task adds up its scores in arrays. Only results leave it: the best documents of each query, or counts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.persist import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK, ROWS_PER_BLOCK = 100_000, 2_000_000
QUERIES_PER_BLOCK = 50_000
COMPARE = {"gt": np.greater, "gte": np.greater_equal, "lt": np.less, "lte": np.less_equal, "eq": np.equal}


class Block:
    """Some documents: their ids in ascending order, their facts as dense columns, and their postings by term."""

    def __init__(self, rows: pd.DataFrame, facts: list[str]):
        self.ids, at = np.unique(rows["music_id"].to_numpy(), return_inverse=True)
        number, value = rows["number"].to_numpy(), rows["value"].to_numpy(float)
        self.facts, known = {}, np.zeros(len(self.ids), bool)
        for i, name in enumerate(facts):
            mine = number == -1 - i
            self.facts[name] = np.full(len(self.ids), np.nan)
            self.facts[name][at[mine]] = value[mine]
            known[at[mine]] = True
        # Documents without facts are not searched.
        kept = np.flatnonzero((number >= 0) & known[at])
        kept = kept[np.lexsort((at[kept], number[kept]))]
        self.at, self.tf = at[kept], value[kept]
        terms, starts = np.unique(number[kept], return_index=True)
        self.slices = {t: slice(a, b) for t, a, b in zip(terms.tolist(), starts.tolist(), [*starts.tolist()[1:], len(kept)])}
        self.total, self.hit = np.zeros(len(self.ids)), np.zeros(len(self.ids), bool)

    def held(self, query) -> list[tuple[slice, float]]:
        """Where the postings of the query's terms lie, and the terms' weights."""
        return [(self.slices[t], w) for t, w in zip(query.terms.tolist(), query.weights.tolist()) if t in self.slices]

    def matches(self, query, impact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places, ascending, and scores of the documents that hold a term of the query."""
        held = self.held(query)
        if len(held) == 1:
            cut, weight = held[0]
            return self.at[cut], weight * impact[cut]
        for cut, weight in held:
            self.total[self.at[cut]] += weight * impact[cut]
            self.hit[self.at[cut]] = True
        found = np.flatnonzero(self.hit) if held else np.zeros(0, int)
        scores = self.total[found]
        self.total[found], self.hit[found] = 0.0, False
        return found, scores

    def passes(self, query, found: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """For each condition of the query, which of the documents at ``found`` meet it; a missing fact never does."""
        return [COMPARE[op](self.facts[name][found], np.nan if value is None else value)
                for name, op, value in zip(query.measures, query.ops, query.limits)]


def match_blocks(postings: DataFrame, facts: DataFrame, qterms: DataFrame, id_col: str, schema: str,
                 answer: Callable[[Block, Iterator], Iterator[tuple]], requests: DataFrame | None = None) -> DataFrame:
    """(id, the columns of ``requests``, ``schema``): what ``answer`` gives for every block of documents and of queries.

    ``qterms`` are (id, term, df, weight). ``facts`` are numbers by music_id; only its documents are searched. ``answer``
    yields (query number, arrays of results) for each query it has results for. ``requests`` can hold k and conditions.
    """
    numbered = materialize(qterms.groupBy("term").agg(F.max("df").alias("df")).withColumn(
        "number", F.monotonically_increasing_id()), "asked-terms")
    pair = F.struct("number", "weight")
    asked = qterms.join(numbered.drop("df"), "term").groupBy(id_col).agg(F.array_sort(F.collect_list(pair)).alias("t"))
    if requests is not None:
        asked = asked.join(requests, id_col)
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()), "asked-queries")
    facts = materialize(facts, "document-facts")
    names = [c for c in facts.columns if c != "music_id"]
    rows = (numbered.agg(F.sum("df")).first()[0] or 0) + facts.count() * len(names)
    # Fewer rows than a block can hold still spread over all cores.
    cores = min(postings.sparkSession.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))
    document_blocks, query_blocks = max(1, cores, ceil(rows / ROWS_PER_BLOCK)), max(1, ceil(asked.count() / QUERIES_PER_BLOCK))

    # Any number is greater than a limit that it cannot be compared with, as in SQL.
    number = [F.struct(F.lit(-1 - i).cast("long").alias("number"), F.when(F.isnan(c), float("inf")).otherwise(F.col(c)).alias("value"))
              for i, c in enumerate(names)]
    documents = postings.join(numbered.drop("df"), "term").select("music_id", "number", F.col("tf").cast("double").alias("value")).unionByName(
        facts.select("music_id", F.explode(F.array(*number)).alias("f")).select("music_id", "f.*"))
    block = F.pmod(F.xxhash64("music_id"), F.lit(document_blocks)) * query_blocks
    documents = documents.withColumn("cell", F.explode(F.sequence(block, block + query_blocks - 1)))
    part = F.pmod(F.xxhash64("query"), F.lit(query_blocks))
    cells = F.sequence(part, part + (document_blocks - 1) * query_blocks, F.lit(query_blocks).cast("long"))
    conditions = [F.col(f"conditions.{c}").alias(n) for c, n in (("measure", "measures"), ("op", "ops"), ("value", "limits"))]
    queries = asked.select(
        "query", F.col("t.number").alias("terms"), F.col("t.weight").alias("weights"),
        *[c for c in ("k", "marks") if c in asked.columns], *(conditions if "conditions" in asked.columns else []), F.explode(cells).alias("cell"))
    columns = [c.split()[0] for c in schema.split(", ")]

    def meet(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({c: [] for c in ("query", *columns)})
        found = list(answer(Block(held, names), wanted.itertuples(index=False)))
        if not found:
            return pd.DataFrame({c: [] for c in ("query", *columns)})
        numbers, *values = zip(*found)
        out = {"query": np.repeat(numbers, [len(v) for v in values[0]])}
        return pd.DataFrame(out | {c: np.concatenate(v) for c, v in zip(columns, values)})

    results = documents.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(meet, f"query long, {schema}")
    return results.join(asked.drop("t"), "query").drop("query")


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores to 6 decimals; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    scores = np.round(scores, 6)
    last = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > last)
    return np.concatenate([above, np.flatnonzero(scores == last)[:k - len(above)]])


def best_documents(impacts: list[Callable[[np.ndarray, np.ndarray], np.ndarray]], k: int | None):
    """An answer for ``match_blocks``: (music_id, pair, score) of each query's best documents in a block.

    ``impacts`` turn a posting's tf and its document's ``size`` into its share of the score; ``pair`` numbers them. Without
    ``k`` each query has its own.
    """
    def answer(block: Block, queries: Iterator) -> Iterator[tuple]:
        size, queries = block.facts["size"][block.at], list(queries)
        for pair, impact in enumerate(impacts):
            shares = impact(block.tf, size)
            for query in queries:
                found, scores = block.matches(query, shares)
                if hasattr(query, "measures") and len(query.measures) and len(found):
                    kept = np.logical_and.reduce(block.passes(query, found))
                    found, scores = found[kept], scores[kept]
                if len(found):
                    best = best_places(scores, query.k if k is None else k)
                    yield query.query, block.ids[found[best]], np.full(len(best), pair), scores[best]

    return answer


def count_obstacles(block: Block, queries: Iterator) -> Iterator[tuple]:
    """An answer for ``match_blocks``: (obstacle, n) counts each query's matches by the only condition that they fail.

    Those that pass all conditions have the obstacle -1, those that fail several -2.
    """
    hit = np.zeros(len(block.ids), bool)
    for query in queries:
        held = block.held(query)
        if not held:
            continue
        hit[:] = False
        for cut, _ in held:
            hit[block.at[cut]] = True
        # Whole columns are compared, which is faster than picking the matches from each.
        passed = block.passes(query)
        counts = {-1: np.count_nonzero(np.logical_and.reduce([hit, *passed]))}
        for i, met in enumerate(passed):
            counts[i] = np.count_nonzero(np.logical_and.reduce([hit, ~met, *passed[:i], *passed[i + 1:]]))
        counts[-2] = np.count_nonzero(hit) - sum(counts.values())
        some = {obstacle: n for obstacle, n in counts.items() if n}
        yield query.query, np.array(list(some)), np.array(list(some.values()))


def count_ahead(impact: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """An answer for ``match_blocks``: (at, n) counts each query's matches by how many of its ``marks`` are ahead of them.

    ``marks`` are (-score, music_id) in order. Scores count to 6 decimals, and of equal ones the smaller id is ahead.
    """
    def answer(block: Block, queries: Iterator) -> Iterator[tuple]:
        shares = impact(block.tf, block.facts["size"][block.at])
        for query in queries:
            found, scores = block.matches(query, shares)
            if len(found):
                scores, at = -np.round(scores, 6), np.zeros(len(found), int)
                for mark in query.marks:
                    score = np.round(mark["score"], 6)
                    at += (scores > score) | ((scores == score) & (block.ids[found] > mark["music_id"]))
                yield query.query, *np.unique(at, return_counts=True)

    return answer
