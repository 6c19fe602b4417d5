"""Document fingerprints by order MinHash, in DataFrame functions alone.

A text's k-mers are runs of ``k`` words, each numbered by its occurrence in the text. In every
bucket of their hashes the few smallest are selected, put back into text order and hashed as a
tuple. Texts share a tuple only where the same k-mers follow each other in the same order, so
the share of equal tuples falls with the edit distance, moved passages included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 2
TUPLE = 2
BUCKET_BITS = 6
RANGE_CHARS = 32_000_000
# A k-mer is one long: its hash in the upper 40 bits, its place in the text in the lower 24.
_PLACE = (1 << 24) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(values: Column, key: Callable[[Column], Column], each: Callable[[Column], Column]) -> Column:
    """``each`` applied to every run of neighbours in ``values`` that agree in ``key``."""
    n = F.size(values)
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(places, lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))))
    return _let(starts, lambda s: F.transform(s, lambda at, j: each(
        F.slice(values, at + 1, F.coalesce(F.get(s, j + 1), n) - at))))


def signature(text: Column) -> Column:
    """The fingerprint of a text column as an array: a bucket number and a tuple's hash in each long.

    Equal texts give equal arrays; a null text, or one without words, an empty one.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), "")

    def kmers(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(w) - K, F.lit(0)))
        hashed = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(K)]).bitwiseAND(F.lit(~_PLACE))
                             .bitwiseOR(i.cast("long").bitwiseAND(F.lit(_PLACE))))
        return F.when(F.size(w) > 0, F.sort_array(hashed)).otherwise(F.array().cast("array<bigint>"))

    def numbered(sorted_kmers: Column) -> Column:
        return F.sort_array(F.flatten(_runs(
            sorted_kmers, lambda x: F.shiftright(x, 24),
            lambda run: F.transform(run, lambda x, o: F.xxhash64(F.shiftright(x, 24), o).bitwiseAND(F.lit(~_PLACE))
                                    .bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))))))

    def tuples(smallest: Column) -> Column:
        bucket = lambda x: F.shiftrightunsigned(x, 64 - BUCKET_BITS)
        in_order = lambda run: F.sort_array(F.transform(
            F.slice(run, 1, TUPLE), lambda x: F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 39).bitwiseOR(F.shiftrightunsigned(x, 25))))
        joined = lambda run: F.xxhash64(F.transform(in_order(run), lambda x: x.bitwiseAND(F.lit((1 << 39) - 1))))
        return _runs(smallest, bucket, lambda run: F.shiftleft(bucket(F.get(run, F.lit(0))), 32 - BUCKET_BITS).bitwiseOR(
            F.shiftrightunsigned(joined(run), 32 + BUCKET_BITS)))

    return _let(words, lambda w: _let(kmers(w), lambda s: _let(numbered(s), tuples)))


def as_text(sign: Column) -> Column:
    """A signature as a string, eight hexadecimal digits for each tuple."""
    return F.array_join(F.transform(sign, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of buckets with equal tuples, from 0 to 1; two empty signatures are alike."""
    buckets = lambda s: F.transform(s, lambda x: F.shiftright(x, 32 - BUCKET_BITS))
    used = F.size(F.array_union(buckets(a), buckets(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(used, F.lit(1))).cast("double")


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, sign) with ``next_text`` and ``next_sign`` of the next row by descending ``doc_id``.

    The row after the last is the first. Null ids come last, equal ids in the order of their texts. Rows are
    dealt to ranges of ids; only each range's first row is looked up from outside.
    """
    chars, rows = docs.agg(F.sum(F.length("text")), F.count("*")).first()
    n = int(min(10_000, max(1, (chars or 0) // RANGE_CHARS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    at = [i / n for i in range(1, n)]
    bounds = docs.agg(F.percentile_approx("doc_id", at, 100 * n)).first()[0] if at else None
    limits = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or []))]).cast("array<bigint>")
    ranged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranged = ranged.withColumn("range", F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))))

    heads = ranged.groupBy("range").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("missing"), (-F.col("doc_id")).alias("down"), "text")).alias("head"))
    order = Window.orderBy(F.col("range").desc())  # one row for each range
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("head.text").over(order), F.first("head.text").over(whole)).alias("head_text"))

    inside = Window.partitionBy("range").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    paired = ranged.withColumn("sign", signature(F.col("text"))).select(
        "*", F.lead(F.struct("text", "sign")).over(inside).alias("next"))
    last = F.col("next").isNull()
    return paired.join(heads, "range").select(
        "doc_id", "text", "sign", F.when(last, F.col("head_text")).otherwise(F.col("next.text")).alias("next_text"),
        F.when(last, signature(F.when(last, F.col("head_text")))).otherwise(F.col("next.sign")).alias("next_sign"))


def documents_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document of a corpus folder, and how they react to an edit.

    The edit replaces the last third of a text by the start of the next document.
    """
    pairs = with_next(spark.read.parquet(f"{base}/documents.parquet"))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = pairs.select("*", n.cast("long").alias("n_chars"),
                          F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    signed = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sign", "next_sign",
                           signature(F.col("edited")).alias("edited_sign"))
    return signed.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sign")).alias("fingerprint"),
                         as_text(F.col("edited_sign")).alias("edited_fingerprint"),
                         likeness(F.col("sign"), F.col("edited_sign")).alias("near_edited"),
                         likeness(F.col("sign"), F.col("next_sign")).alias("near_next"))
