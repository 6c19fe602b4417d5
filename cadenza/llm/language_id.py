"""The language of a text, by filters that tell in which languages an n-gram is at home.

Every language gets a Bloom filter of the letter trigrams that are common in it and not much rarer than
elsewhere. The filters are stored bit-sliced: each slot of one table holds a bit per language, so that a few
look-ups and an AND return all languages of a trigram at once. A text's trigrams are counted per language, the
false positives to be expected of each filter are taken off, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.persist import materialize

UNKNOWN = "und"
# A trigram is common in a language if it makes up this share of all its trigrams, which bounds their number.
MIN_SHARE = 1 / 50_000
# It is at home there if that share is at least this part of its share in the language that uses it most.
MIN_RELATIVE = 0.5
SLOT_BITS = 21
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHUNK = 1 << 20
HELD = 1 << 22
_letters: list[np.ndarray] = []


def _is_letter(chars: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0][chars]


def trigrams(text: str) -> np.ndarray:
    """The text's trigrams as numbers: its letters in lower case, with one space for whatever stands between words."""
    parts, tail = [], np.array([32], np.uint64)
    for at in range(0, len(text), CHUNK):
        chars = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        end = [32] if at + CHUNK >= len(text) else []
        chars = np.concatenate([tail, np.where(_is_letter(chars), chars, 32), end]).astype(np.uint64)
        chars = chars[np.concatenate([[True], (chars[1:] != 32) | (chars[:-1] != 32)])]
        parts.append(chars[:-2] << np.uint64(42) | chars[1:-1] << np.uint64(21) | chars[2:])
        tail = chars[-2:]
    grams = np.concatenate(parts) if parts else np.array([], np.uint64)
    return grams[grams != 32 << 42 | 32 << 21 | 32]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams[:, None] * MULTIPLIERS) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilters:
    """One Bloom filter per language, bit-sliced: row i of ``table`` holds slot i of all of them."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def build(languages: list[str], grams: np.ndarray, owner: np.ndarray) -> LanguageFilters:
        """Filters in which ``grams[i]`` is in the language numbered ``owner[i]``."""
        bits = np.zeros((1 << SLOT_BITS, (len(languages) + 7) // 8), np.uint8)
        filled = np.zeros(len(languages))
        for i in range(len(languages)):
            slots = np.unique(_slots(grams[owner == i]))
            bits[slots, i // 8] |= np.uint8(128 >> i % 8)
            filled[i] = len(slots) / len(bits)
        return LanguageFilters(languages, bits, filled ** len(MULTIPLIERS))

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """The share of ``grams`` at home in each language, without the expected false positives."""
        held = np.bitwise_and.reduce(self.table[_slots(grams)], axis=1)
        hits = np.unpackbits(held, axis=1, count=len(self.languages)).sum(0, dtype=np.int64)
        return np.clip((hits / len(grams) - self.false_positives) / (1 - self.false_positives), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and its share; ``und`` and 0 for a text without letters."""
        grams = trigrams(text) if text else np.array([], np.uint64)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        total = sum(self.shares(grams[at:at + CHUNK]) * len(grams[at:at + CHUNK]) for at in range(0, len(grams), CHUNK))
        best = int(np.argmax(total))
        return self.languages[best], float(total[best] / len(grams))


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each trigram occurs in the texts of a language. ``docs`` has columns text and lang."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted() -> Iterator[pd.DataFrame]:
            for lang, parts in held.items():
                gram, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                held.setdefault(lang, []).append(grams := trigrams(text))
                size += len(grams)
                if size > HELD:
                    yield from counted()
                    held, size = {}, 0
        yield from counted()

    usable = docs.where("text is not null and lang is not null").select("text", "lang")
    return usable.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, min_share: float = MIN_SHARE, min_relative: float = MIN_RELATIVE) -> LanguageFilters:
    """Filters for each ``lang`` of ``docs`` from all its texts.

    The driver gets at most ``1 / min_share`` trigrams a language, however large the corpus.
    """
    counts = materialize(trigram_counts(docs), "trigram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    rows = common.where(F.col("share") >= min_share).toPandas()
    # A tie goes to the language with more text.
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    home = rows[rows["share"] >= min_relative * rows.groupby("gram")["share"].transform("max")]
    return LanguageFilters.build(languages, home["gram"].to_numpy(np.uint64), home["lang"].map(languages.index).to_numpy(int))


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; ``score`` is the share of the text's trigrams at home
    in the predicted language. A text that is null or has no letter is ``und`` with score 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [filters.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInPandas(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of all documents, by a checksum of the id, that no filter learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_held_out(docs: DataFrame) -> DataFrame:
    """The language of every document of ``docs`` (doc_id, text, lang), learned from the others' texts and languages.

    Returns doc_id, ``held_out`` (whether learning left the document out), ``lang_pred`` and ``score``. Rows with a
    null text or language teach nothing; repeated rows count as often as they occur and each gets its result; an empty
    table gives no rows. If no row can teach, every text is ``und``.
    """
    found = identify(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def documents_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document of a corpus folder."""
    return identify_held_out(spark.read.parquet(f"{base}/documents.parquet"))
