"""Quality rules over text statistics, judged together by an isolation forest.

Each document gets counts of words, symbols, repeated lines and repeated word runs.
Two fixed rules reject documents that are too short or mostly repetition. The rest are
judged by an isolation forest: trees of random splits over ratios of the counts, grown on
documents known to be good. A document that random splits isolate quickly (a short mean
path) is unlike them; the path length from which a document is kept is calibrated on
labelled rows of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.wordhash import Words, span_hashes, text_chunks
from cadenza.operators.persist import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
GOOD_WEIGHT = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]


def count_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``COUNTS`` for each text of a run of texts."""
    words = Words(texts)
    data, n = words.data, words.n_texts

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.text_end] - total[words.text_start]

    out = np.zeros((n, len(COUNTS)), np.int64)
    out[:, 0] = words.per_text()
    spaces = np.isin(data, [9, 10, 11, 12, 13, 32])
    out[:, 1] = per_text(~spaces & ((data & 0xC0) != 0x80))
    out[:, 2] = per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))
    out[:, 6] = per_text((data >= 65) & (data <= 90))
    out[:, 7] = per_text((data >= 33) & (data <= 47) | (data >= 58) & (data <= 64))

    # Lines with a word: the line of a word is the number of newlines before it.
    newline = np.flatnonzero(data == 10)
    line = np.unique(np.searchsorted(newline, words.start))
    begin = np.where(line > 0, newline[line - 1] + 1, 0)
    owner = np.searchsorted(words.text_end, begin, side="right")
    out[:, 5] = np.bincount(owner, minlength=n)
    out[:, 3] = np.bincount(owner[_seen_before(owner, span_hashes(words.prefix, begin, newline[line]))], minlength=n)

    window, first = words.windows(3)
    if len(first):
        owner = words.text[first]
        order = np.lexsort((window, owner))
        same = (window[order][1:] == window[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeated = np.zeros(len(first), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        covered = np.zeros(len(words.hash), bool)
        for j in range(3):
            covered[first[repeated] + j] = True
        out[:, 4] = np.bincount(words.text[covered], minlength=n)
    return out


def _seen_before(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the same value stands earlier under the same owner."""
    order = np.lexsort((np.arange(len(value)), value, owner))
    same = (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(value), bool)
    out[order[1:][same]] = True
    return out


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, counts) for every row of ``docs``; a null text counts as one without words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"].tolist()):
                out = pd.DataFrame(count_statistics(texts), columns=COUNTS)
                out.insert(0, "doc_id", batch["doc_id"].iloc[at:at + len(texts)].array)
                yield out

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInPandas(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def ratios(counts: pd.DataFrame) -> np.ndarray:
    """What the trees split on: ratios, so that a long document is not unusual for its length alone."""
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(float), 1)
    return np.column_stack([
        np.minimum(chars / words, 40), counts["n_symbols"] / words, counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words, counts["n_upper"] / chars, counts["n_marks"] / words])


def _mean_path(n: np.ndarray | float) -> np.ndarray | float:
    """Mean depth of a failed search in a binary tree of ``n`` random keys."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 1.0)


@dataclass
class IsolationForest:
    """Trees as flat arrays: each node's split feature (-1 at a leaf), cut, first child and path length."""

    feature: list[np.ndarray]
    cut: list[np.ndarray]
    child: list[np.ndarray]
    path: list[np.ndarray]
    threshold: float = 0.0

    @staticmethod
    def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256,
             seed: int = 7) -> IsolationForest:
        """Trees over samples of ``rows``, with cuts drawn from the whole range [low, high] of each ratio.

        Cuts thus also fall where good rows never lie, and what lies there is isolated at once.
        """
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(2, min(sample, len(rows)))))) + 2
        feature, cut, child, path = [], [], [], []
        for _ in range(trees):
            own = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            nodes, waiting = [(-1, 0.0, 0, 0.0)], [(0, 0, own, low, high)]
            while waiting:
                node, level, own, least, most = waiting.pop()
                spread = np.flatnonzero(most > least)
                if level == depth or len(own) < 2 or not len(spread):
                    nodes[node] = (-1, 0.0, 0, level + (float(_mean_path(len(own))) if len(own) > 1 else 0.0))
                    continue
                f = rng.choice(spread)
                at = rng.uniform(least[f], most[f])
                nodes[node] = (f, at, len(nodes), 0.0)
                below, above = most.copy(), least.copy()
                below[f] = above[f] = at
                left = own[:, f] <= at
                waiting += [(len(nodes), level + 1, own[left], least, below),
                            (len(nodes) + 1, level + 1, own[~left], above, most)]
                nodes += [(-1, 0.0, 0, 0.0)] * 2
            for held, column in zip((feature, cut, child, path), zip(*nodes, strict=True), strict=True):
                held.append(np.array(column))
        return IsolationForest(feature, cut, child, path)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short paths mark anomalies."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for feature, cut, child, path in zip(self.feature, self.cut, self.child, self.path, strict=True):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[at_row, np.maximum(feature[node], 0)] > cut[node]
                node = np.where(inner, child[node] + right, node)
            total += path[node]
        return total / len(self.feature)


def fit_forest(counts: pd.DataFrame, good: np.ndarray, clean_share: float = 0.99, seed: int = 7) -> IsolationForest | None:
    """Grow the forest on good rows and calibrate its threshold on all labelled rows.

    The threshold best separates good from bad rows, a lost share of good rows counting
    ``GOOD_WEIGHT`` times, among those that keep at least ``clean_share`` of the good ones. None without good rows to learn from.
    """
    rows, good = ratios(counts), np.asarray(good, bool)
    if good.sum() < 2:
        return None
    forest = IsolationForest.grow(rows[good], rows.min(0), rows.max(0), seed=seed)
    length = forest.path_lengths(rows)
    limit = np.quantile(length[good], 1 - clean_share, method="lower")
    cuts = np.unique(length[length <= limit])
    bad = np.sort(length[~good])
    lost = np.searchsorted(np.sort(length[good]), cuts) / good.sum()
    fit = np.searchsorted(bad, cuts) / max(1, len(bad)) - GOOD_WEIGHT * lost
    forest.threshold = float(cuts[np.argmax(fit)]) if len(bad) else float(cuts[0])
    return forest


def quality_rules(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """One row per document: counts, ``base_failed``, its mean ``path_length`` and ``kept``.

    ``labels`` has (doc_id, quality 0/1). At most ``training_rows`` of its rows, chosen by a
    hash of the id, train and calibrate the forest; rows with a null id or quality are no labels.
    Without labelled good documents the fixed rules alone decide. Repeated rows give repeated
    results, an empty table an empty one.
    """
    counts = materialize(rule_statistics(docs), "rule-statistics")
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    trained = counts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    usable = trained["n_words"] >= MIN_WORDS
    forest = fit_forest(trained[usable], (trained["quality"] == 1)[usable].to_numpy())

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["base_failed"] = ((batch["n_words"] < MIN_WORDS)
                                    | (100 * batch["n_repeat_words"] > MAX_REPEAT_PERCENT * batch["n_words"]))
            batch["path_length"] = forest.path_lengths(ratios(batch)) if forest else 0.0
            batch["kept"] = ~batch["base_failed"] & ((batch["path_length"] >= forest.threshold) if forest else True)
            yield batch

    return counts.mapInPandas(judge, counts.schema.simpleString()[7:-1].replace(":", " ")
                              + ", base_failed boolean, path_length double, kept boolean")


def documents_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rules applied to every document of a corpus folder."""
    return quality_rules(spark.read.parquet(f"{base}/documents.parquet"),
                         spark.read.parquet(f"{base}/labels.parquet"))
