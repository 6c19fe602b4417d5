"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns documents with the same
columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.importance import importance_sample
from cadenza.llm.mixing import mixture_by_document
from cadenza.llm.packing import pack_documents
from cadenza.llm.pseudonyms import pseudonymize, session_key
from cadenza.llm.shingle_join import near_duplicates
from cadenza.operators.persist import materialize

ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with their place in their files, which tells repeated rows and null ids apart."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def select_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return importance_sample(docs, labels).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words stay."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with pseudonyms for personal data and secrets."""
    return pseudonymize(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as often as the mixture takes its words, fractions rounded up or down at random."""
    taken = mixture_by_document(docs).where("taken > 0").select(F.col("row").alias(ROW), "size", "taken")
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(ROW)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = taken.select(ROW, F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    mixed = _numbered(docs).join(copies, ROW)
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("private data", hide_private_data),
    ("mixture", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a corpus folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
