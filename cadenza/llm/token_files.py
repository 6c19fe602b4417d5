"""Compressed token files by a range asymmetric numeral system.

One frequency table, counted over the whole corpus, is shared by all blocks. A block holds whole
documents; its ids are dealt to interleaved lanes that numpy codes side by side. Blocks depend on
nothing but the table, carry a checksum and the lanes' states at regular checkpoints, and so can be
decoded in parallel, from a checkpoint too. The files are Parquet: one row per block with its
documents' ids and lengths beside the coded bytes, so a lost task is written again like any other.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tokens import default_tokenizer, encoder
from cadenza.operators.persist import materialize
from cadenza.session import scratch_path

U64 = np.uint64
SCALE = 20  # frequencies add up to 2**SCALE
LOWEST = U64(1 << 31)  # least state of a lane between steps
LANES = 2048
BLOCK_IDS = 1 << 19
CHECKPOINT_STEPS = 128
_HEAD = struct.Struct("<4sIQII")  # mark, checksum of what follows the head, ids, words, checkpoints
_MARK = b"RAN1"
RANGE_CHARS = 64_000_000


class FrequencyTable:
    """Counts of all ids scaled to 2**SCALE, every id that occurs keeping at least one part."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.int64)
        seen = np.flatnonzero(counts)
        if len(seen) > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different ids")
        share = np.zeros(len(counts), np.int64)
        if len(seen):
            spare = (1 << SCALE) - len(seen)
            share[seen] = 1 + counts[seen] * float(spare) / counts.sum()
            share[np.argmax(counts)] += (1 << SCALE) - share.sum()
        self.share = share.astype(U64)
        self.before = (np.cumsum(share) - share).astype(U64)
        self.owner = np.repeat(np.arange(len(counts), dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Code the ids of one block. All of them must have a share in the table."""
    steps = -(-len(ids) // LANES)
    padded = np.resize(ids, steps * LANES) if steps else ids
    state, words, checkpoints, at = np.full(LANES, LOWEST, U64), [], [], []
    n_words = 0
    for step in range(steps - 1, -1, -1):
        own = padded[step * LANES:(step + 1) * LANES]
        share = table.share[own]
        full = state >= share << U64(63 - SCALE)
        if full.any():
            words.append(state[full].astype("<u4"))
            state[full] >>= U64(32)
            n_words += len(words[-1])
        whole, rest = np.divmod(state, share)
        state = (whole << U64(SCALE)) + rest + table.before[own]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append(state.astype("<u8").tobytes())
            at.append(n_words)
    starts = n_words - np.array(at[::-1], "<i8")  # words that a decoder has read by each checkpoint
    body = starts.tobytes() + b"".join(reversed(checkpoints)) + b"".join(w.tobytes() for w in reversed(words))
    return _HEAD.pack(_MARK, zlib.crc32(body), len(ids), n_words, len(at)) + body


def decode_block(block: bytes, table: FrequencyTable, checkpoint: int = 0) -> np.ndarray:
    """The ids of a block from a checkpoint on; raises if the block is damaged."""
    mark, checksum, n_ids, n_words, n_checkpoints = _HEAD.unpack_from(block)
    if mark != _MARK or zlib.crc32(memoryview(block)[_HEAD.size:]) != checksum:
        raise ValueError("damaged token block")
    if not n_ids:
        return np.zeros(0, np.uint32)
    starts = np.frombuffer(block, "<i8", n_checkpoints, _HEAD.size)
    states = np.frombuffer(block, "<u8", n_checkpoints * LANES, _HEAD.size + 8 * n_checkpoints)
    words = np.frombuffer(block, "<u4", n_words, _HEAD.size + 8 * n_checkpoints * (1 + LANES))
    state, at = states[checkpoint * LANES:(checkpoint + 1) * LANES].copy(), int(starts[checkpoint])
    first, steps = checkpoint * CHECKPOINT_STEPS, -(-n_ids // LANES)
    out = np.zeros((steps - first) * LANES, np.uint32)
    low = U64((1 << SCALE) - 1)
    for step in range(steps - first):
        slot = state & low
        own = table.owner[slot]
        out[step * LANES:(step + 1) * LANES] = own
        state = table.share[own] * (state >> U64(SCALE)) + slot - table.before[own]
        short = np.flatnonzero(state < LOWEST)
        state[short] = state[short] << U64(32) | words[at:at + len(short)]
        at += len(short)
    return out[:n_ids - first * LANES]


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; as long as the vocabulary, whatever the corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    counted = blocks.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    out[counted["id"]] = counted["n"]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode all documents in ascending ``doc_id`` order into token files in the new folder ``path``.

    Null ids come first, equal ids in the order of a hash of their texts; a null text is its ``end_id``
    alone. The folder gets ``blocks`` and ``frequencies``; an existing one is never overwritten.
    """
    name = tokenizer or default_tokenizer()
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // RANGE_CHARS))
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = encoder(name), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(encode(text) + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pd.DataFrame({"part": [part], "block": [number], "doc_ids": [doc_ids],
                                        "lengths": [[len(x) // 4 for x in held]], "ids": [b"".join(held)]})
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield pd.DataFrame({"part": [part], "block": [number], "doc_ids": [doc_ids],
                                "lengths": [[len(x) // 4 for x in held]], "ids": [b"".join(held)]})

    columns = "part long, block long, doc_ids array<long>, lengths array<long>"
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    blocks = materialize(ordered.mapInPandas(tokenize, columns + ", ids binary"), "token-blocks", compression="zstd")
    counts = count_ids(blocks)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = FrequencyTable(counts)
        for batch in batches:
            batch["coded"] = [encode_block(np.frombuffer(ids, "<u4"), table) for ids in batch["ids"]]
            yield batch.drop(columns="ids")

    spark = docs.sparkSession
    blocks.mapInPandas(code, columns + ", coded binary").write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(counts.tolist(),)], "counts array<long>").coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in token files.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit integers.
    """
    counts = np.array(spark.read.parquet(f"{path}/frequencies").first().counts, np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # Ids before each block: those of earlier parts, of which there are as many as files, then of earlier blocks.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("block_start")).join(parts, "part")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = FrequencyTable(counts)
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_block(row.coded, table)
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part, "block": row.block, "doc_id": pd.array(list(row.doc_ids), "Int64"), "at": ends - row.lengths,
                    "n_tokens": row.lengths, "ids": [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, row.lengths)]})

    decoded = blocks.mapInPandas(decode, "part long, block long, doc_id long, at long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(starts), ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids")


def documents_through_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document of a corpus folder to token files and read them back, with a checksum per document."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
