"""What each filter of a corpus removes, under every order in which the filters can run.

A document fails a set of filters, its mask. In a given order the first of these removes it. All orders that
begin alike are neighbours when permutations are sorted, so each mask's removal at one step covers a few
intervals of permutation ranks. The audit adds a mask's documents at the ends of its intervals and gets the
totals of every order from one running sum over the ranks, instead of replaying each order over the corpus.
Spark reduces the corpus to its masks; their number does not grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
REPEATED = "E"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ["documents", "good", "toxic"]


def text_failures(text: Column) -> dict[str, Column]:
    """The failure condition of each filter that looks at one text alone."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITAL_PERCENT * F.length(text).cast("long"),
        "D": text.rlike(SYMBOLS),
    }


def failed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents per language and set of failed filters.

    Bit i of ``mask`` stands for the i-th letter of ``FILTERS``. Copies of a text are first counted together,
    in each task before the shuffle, so that a text held by much of the corpus stays a handful of rows. Equal
    texts are those of equal SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, F.lit(1 << FILTERS.index(f))).otherwise(0) for f, failed in text_failures(text).items()]
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    seen = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("mask")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["digest", "mask", "part", "good", "toxic"]
    alike = seen.groupBy(*kinds).agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))

    # Of all rows with one text only the one with the smallest id passes the filter of repeated texts.
    by_text = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    new = F.when(F.row_number().over(by_text) == 1, 1).otherwise(0).cast("long")
    split = alike.withColumn("new", new).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("new").alias("documents")),
        F.struct((F.col("mask") + (1 << FILTERS.index(REPEATED))).alias("mask"), (F.col("documents") - F.col("new")).alias("documents")),
    )).alias("kind"))
    documents = F.col("kind.documents")
    return split.groupBy("part", F.col("kind.mask").alias("mask")).agg(
        F.sum(documents).alias("documents"), F.sum(documents * F.col("good")).alias("good"),
        F.sum(documents * F.col("toxic")).alias("toxic"))


def removal_intervals(n_filters: int) -> np.ndarray:
    """Rows (mask, step, filter, first, end): the ranks [first, end) of the orders in which this filter, at this
    step from 0, is the first of the mask to come up.

    A permutation's rank is the sum of its Lehmer digits, each the place of an element among those not yet
    used, times the number of ways to order what follows.
    """
    rows = []

    def extend(mask: int, unused: tuple[int, ...], first: int) -> None:
        ways = factorial(len(unused) - 1)
        for digit, f in enumerate(unused):
            at = first + digit * ways
            if mask >> f & 1:
                rows.append((mask, n_filters - len(unused), f, at, at + ways))
            else:
                extend(mask, unused[:digit] + unused[digit + 1:], at)

    for mask in range(1, 1 << n_filters):
        extend(mask, tuple(range(n_filters)), 0)
    return np.array(rows)


def audit_orders(masks: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """One row per order of ``filters`` and step, from the ``TOTALS`` of each failure ``mask``.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones fail its filter
    but went earlier; ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` count labelled documents
    among the removed. ``shapley`` sums a filter's removals over all orders.
    """
    n, orders = len(filters), list(permutations(range(len(filters))))
    by_mask = np.zeros((1 << n, len(TOTALS)), np.int64)
    np.add.at(by_mask, masks["mask"].to_numpy(), masks[TOTALS].to_numpy(np.int64))
    mask, step, _, first, end = removal_intervals(n).T
    change = np.zeros((len(orders) + 1, n, len(TOTALS)), np.int64)
    np.add.at(change, (first, step), by_mask[mask])
    np.add.at(change, (end, step), -by_mask[mask])
    lost = change.cumsum(0)[:-1]

    at_step = np.array(orders)
    removed = lost[:, :, 0]
    fails = np.array([by_mask[[m for m in range(1 << n) if m >> f & 1], 0].sum() for f in range(n)])
    alone = by_mask[[1 << f for f in range(n)], 0]
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, at_step, removed)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (by_mask[:, 0].sum() - removed.cumsum(1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails[at_step] - removed).ravel(),
        "unique_fails": alone[at_step].ravel(),
        "good_lost": lost[:, :, 1].ravel(),
        "toxic_lost": lost[:, :, 2].ravel(),
        "shapley": shapley[at_step].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters for each language of ``docs`` (doc_id, text, lang): 120 orders of 5 steps each.

    The filters reject A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals A-Z; D: any of
    ``#$%&*|``; E: the text of a document with a smaller id, wherever it stands and whether or not it was removed.
    ``labels`` (doc_id, quality, toxic) mark good and toxic documents.

    A null text counts as empty and a null language as the empty string. Rows that repeat a document's id and
    text fail E; a null id counts as larger than any. Of several labels of one id the highest count. An empty table gives no rows.
    """
    def audit(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        out = audit_orders(masks)
        out.insert(0, "part", key[0])
        return out

    counts = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return failed_documents(docs, labels).groupBy("part").applyInPandas(
        audit, f"part string, filter_order string, step int, {counts}")


def documents_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit of every document of a corpus folder."""
    return audit_filters(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
