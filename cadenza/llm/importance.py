"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one of documents labelled good
(the target) and one of the whole corpus (raw text). The log ratio of a document's likelihood
under the two is its importance weight. Adding Gumbel noise to whole documents' weights and keeping
the k largest sums draws k documents without replacement in proportion to their likelihood ratios.

By default documents are ranked by their weight per feature instead, with very little noise. That is
nearly a fixed cut: whole weights grow with length, so a draw by them favours long texts over good ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import sum_tables
from cadenza.llm.wordhash import U64, Words, mix, text_chunks
from cadenza.operators.persist import materialize

BUCKETS = 1 << 15
# A short text says little of its kind: so many features of neutral weight are added to each text.
PRIOR_FEATURES = 20


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of every feature of a run of texts, and the text of each.

    Features are words, pairs of words, and each word's trailing three bytes with its
    length class, which generalise to words that the labelled documents lack.
    """
    words = Words(texts)
    pairs, first = words.windows(2)
    data, last = words.data.astype(U64), words.end - 1
    tail = (data[last] | data[np.maximum(last - 1, words.start)] << U64(8) | data[np.maximum(last - 2, words.start)] << U64(16)
            | (data[words.start] << U64(24)))
    features = np.concatenate([words.hash, pairs, mix(tail + U64(1 << 40))])
    return (features % U64(BUCKETS)).astype(np.int64), np.concatenate([words.text, words.text[first], words.text]), words.n_texts


def _count_tables(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of target rows (``good`` = 1) and of all rows."""
    def add(batch: pd.DataFrame, table: np.ndarray) -> None:
        good = batch["good"].to_numpy() == 1
        for at, texts in text_chunks(batch["text"].tolist()):
            bucket, text, _ = ngram_buckets(texts)
            table[:BUCKETS] += np.bincount(bucket[good[at + text]], minlength=BUCKETS)
            table[BUCKETS:] += np.bincount(bucket, minlength=BUCKETS)

    table = sum_tables(docs.select("text", "good"), add, 2 * BUCKETS)
    return table[:BUCKETS], table[BUCKETS:]


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each bucket's probability in the target model over that in the raw model.

    Both models are smoothed towards the raw one, so a bucket the target sample never met
    by chance counts little, and one it never met though frequent counts much.
    """
    share = (raw + 0.01) / (raw.sum() + 0.01 * len(raw))
    prior = smoothing * len(raw) * share
    return np.log((target + prior) / (target.sum() + prior.sum())) - np.log(share)


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact k-th largest value of a column, by histograms of ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        inside = df.where(F.col(column).between(low, high))
        bucket = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        rows = inside.groupBy(bucket.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if len(rows) == 1 and width == 0:
            break
    return high


def calibrate(weight: np.ndarray, good: np.ndarray) -> float:
    """The weight that best separates labelled good from bad rows, a lost share of good rows counting double."""
    cuts = np.unique(weight)
    bad_below = np.searchsorted(np.sort(weight[~good]), cuts) / max(1, (~good).sum())
    good_below = np.searchsorted(np.sort(weight[good]), cuts) / max(1, good.sum())
    best = int(np.argmax(bad_below - 2 * good_below))
    return float((cuts[best] + cuts[best - 1]) / 2) if best else float(cuts[0]) - 1.0


def weigh(texts: list[str | None], ids: np.ndarray, ratio: np.ndarray, noise: float, seed: int,
          by_total: bool = False) -> pd.DataFrame:
    """Features, mean log ratio and noisy draw of each text."""
    out = []
    for at, held in text_chunks(texts):
        bucket, text, n = ngram_buckets(held)
        features = np.bincount(text, minlength=n)
        weight = np.bincount(text, ratio[bucket], n) / (features + PRIOR_FEATURES)
        content = np.bincount(text, bucket, n).astype(U64) * U64(BUCKETS) + features.astype(U64)
        key = mix(mix(content + U64(seed)) ^ ids[at:at + n].astype(np.int64).view(U64))
        uniform = ((key >> U64(11)).astype(float) + 0.5) / 2.0 ** 53
        # The noise is that of a whole document's weight, spread over its features like the weight.
        draw = weight - noise * np.log(-np.log(uniform)) / (features + PRIOR_FEATURES)
        if by_total:
            draw *= features + PRIOR_FEATURES
        out.append(pd.DataFrame({"n_features": features, "log_weight": weight, "draw": draw}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["n_features", "log_weight", "draw"], dtype=float)


def importance_sample(docs: DataFrame, labels: DataFrame, k: int | None = None, training_rows: int = 20_000,
                      noise: float = 0.1, seed: int = 11, by_total: bool = False) -> DataFrame:
    """``docs`` with ``n_features``, ``log_weight`` (importance per feature), ``draw`` and ``kept``.

    ``labels`` has (doc_id, quality 0/1); at most ``training_rows`` of them, chosen by a hash of
    the id, are used: two thirds form the target model, the others calibrate. The raw model counts all of ``docs``. ``k`` is how many rows to
    draw; by default as many as weigh more than the point that best separates labelled rows.
    ``noise`` scales the Gumbel noise; the default moves only rows very close to the cut. With ``by_total`` and
    a noise of 1, rows are drawn in proportion to their whole likelihood ratios. The noise is a hash of the row, so reruns and retried tasks agree
    and equal rows share their fate. Texts that are null or hold no word are rejected. Without
    labelled rows of both kinds and without ``k``, all rows with a word are kept. Columns of ``docs``
    that have the name of a new one are replaced.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.join(F.broadcast(chosen), "doc_id", "left").withColumn(
        "fitted", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(3)) > 0)
    target, raw = _count_tables(marked.select("text", F.when(F.col("fitted"), F.col("good")).alias("good")))
    ratio = log_ratios(target, raw) if target.sum() else np.zeros(BUCKETS)

    @F.pandas_udf("n_features long, log_weight double, draw double")
    def weighed(ids: pd.Series, text: pd.Series) -> pd.DataFrame:
        return weigh(text.tolist(), ids.fillna(-1).to_numpy(), ratio, noise, seed, by_total)

    weights = weighed(F.col("doc_id").cast("long"), "text")
    usable = materialize(marked.select("doc_id", "good", "fitted", weights.alias("w")).select("doc_id", "good", "fitted", "w.*"),
                         "importance").where("n_features > 0")
    if k is None:
        known = usable.where("good is not null and not fitted").dropDuplicates(["doc_id"]).select("good", "log_weight").toPandas()
        good = (known["good"] == 1).to_numpy()
        cut = calibrate(known["log_weight"].to_numpy(), good) if good.any() and not good.all() else -np.inf
        k = usable.where(F.col("log_weight") >= float(cut)).count()
    threshold = kth_largest(usable, "draw", k) if 0 < k < usable.count() else (-np.inf if k else np.inf)
    # Weighed once more beside all columns: cheaper than shuffling the texts to their weights.
    out = docs.drop("n_features", "log_weight", "draw", "kept").withColumn("__w", weights)
    return out.select("*", "__w.*").drop("__w").withColumn(
        "kept", (F.col("n_features") > 0) & (F.col("draw") >= float(threshold)))


def documents_by_importance(spark: SparkSession, base: str) -> DataFrame:
    """Importance resampling of every document of a corpus folder."""
    drawn = importance_sample(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
    return drawn.select("doc_id", "n_features", "log_weight", "draw", "kept")
