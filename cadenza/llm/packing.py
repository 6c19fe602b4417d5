"""Packing token sequences into fixed-length training sequences with little padding.

Documents are encoded and cut into pieces of at most one sequence. Pieces are dealt to
random groups of bounded size, and each group is packed alone by first-fit decreasing: the
longest piece first, each into the first sequence with room, found in a tournament tree of
free capacities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tokens import default_tokenizer, encoder
from cadenza.llm.wordhash import U64, mix

GROUP_CHARS = 4_000_000
_GROUP_SHIFT = 24


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; no item may be longer than ``capacity``.

    The tournament tree holds at each inner node the largest free capacity below it, so the
    first bin with room is found from the root in a logarithmic number of steps.
    """
    order = np.argsort(-lengths, kind="stable")
    width = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * width)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in order.tolist():
        need, node = int(lengths[item]), 1
        while node < width:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - width, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_length: int = 1024,
                   end_id: int = 0, seed: int = 5) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    Columns: doc_id, start, length, doc_tokens, sequence_id, offset and ``ids``, the piece's ids as
    little-endian unsigned 32-bit integers. A null or empty text is its ``end_id`` alone. Repeated
    rows are packed as often as they occur. A piece's group is drawn from its place in the input
    files, not from its values, so neither repeated ids nor very long documents gather in one group.
    """
    path = tokenizer or default_tokenizer()
    chars = docs.agg(F.sum(F.length("text")), F.count("*")).first()
    n_groups = max(1, -(-((chars[0] or 0) + chars[1]) // GROUP_CHARS))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, at = encoder(path), TaskContext.get().partitionId() << 40
        for batch in (b.iloc[i:i + 500] for b in batches for i in range(0, len(b), 500)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, sequence_length):
                    piece = ids[4 * start:4 * (start + sequence_length)]
                    rows.append((doc_id, start, len(piece) // 4, total, piece))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
            place = np.arange(at, at + len(out), dtype=np.int64).view(U64)
            out["group"] = (mix(place * U64(0x9E3779B97F4A7C15) + U64(seed)) % U64(n_groups)).astype(np.int64)
            at += len(out)
            yield out

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids"], ascending=[False, True, True, True], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_length)
        group["sequence_id"] = group["group"] * (1 << _GROUP_SHIFT) + bins
        group["offset"] = offsets
        return group[["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]]

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary, group long")
    return pieces.groupBy("group").applyInPandas(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document of a corpus folder packed into sequences of 1,024 tokens, with a checksum per piece."""
    packed = pack_documents(spark.read.parquet(f"{base}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
