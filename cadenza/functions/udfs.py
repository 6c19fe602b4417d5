"""The Arrow-batched Python helpers Spark has no SQL function for.

Unicode compatibility decomposition (NFKD), Porter stemming and counting the
terms of a text. All run on whole Arrow batches inside tasks. The module is shipped to executors by value,
so they need not have this package installed.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import porter

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(porter)


def fold_marks_value(value: str) -> str:
    """NFKD decomposition with combining marks removed."""
    return "".join(c for c in unicodedata.normalize("NFKD", value) if not unicodedata.combining(c))


@F.pandas_udf(T.StringType())
def fold_marks_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_marks_value, na_action="ignore")


# Stems of terms already seen by this Python worker; workers are reused
# across tasks, so a vocabulary is stemmed about once per worker.
_STEMS: dict[str, str] = {}
_STEMS_LIMIT = 2_000_000


def _stem_cached(term: str) -> str:
    s = _STEMS.get(term)
    if s is None:
        if len(_STEMS) >= _STEMS_LIMIT:
            _STEMS.clear()
        s = porter.stem(term)
        _STEMS[term] = s
    return s


@F.pandas_udf(T.StringType())
def porter_stem_udf(terms: pd.Series) -> pd.Series:
    return terms.map(_stem_cached, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def porter_stem_array_udf(token_lists: pd.Series) -> pd.Series:
    def stem_all(tokens):
        if tokens is None:
            return None
        return [_stem_cached(t) for t in tokens]

    return token_lists.map(stem_all)


TERM_COUNTS = "array<struct<term:string,w:bigint>>"


def term_counts_udf(contractions: dict[str, str], stop_words: list[str], stem: bool, weights: list[int]):
    """A function of one array of cleaned texts and one of counted terms per row.

    It gives the row's distinct terms, each with its occurrences times their text's weight, and the counted terms added.
    """
    stop, known = frozenset(stop_words), {}

    def terms_of(token: str) -> list[str]:
        kept = [word for word in contractions.get(token, token).split(" ") if word not in stop]
        return [_stem_cached(word) for word in kept] if stem else kept

    @F.arrow_udf(TERM_COUNTS)
    def term_counts(rows: pa.Array, counted: pa.Array) -> pa.Array:
        offsets, terms, counts = [0], [], []
        starts, more = counted.offsets.to_pylist(), counted.values
        more = list(zip(more.field("term").to_pylist(), more.field("w").to_pylist()))
        for texts, start, end in zip(rows.to_pylist(), starts, starts[1:]):
            found = {}
            for term, n in more[start:end]:
                found[term] = found.get(term, 0) + n
            for text, weight in zip(texts, weights):
                for token, n in Counter(text.split(" ") if text else ()).items():
                    if token not in known:
                        if len(known) >= _STEMS_LIMIT:
                            known.clear()
                        known[token] = terms_of(token) if token else []
                    for term in known[token]:
                        found[term] = found.get(term, 0) + n * weight
            terms += found
            counts += found.values()
            offsets.append(len(terms))
        held = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int64())], ["term", "w"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held)

    # Where its terms are made into rows, Spark would run a deterministic function twice, first to leave out empty arrays.
    return term_counts.asNondeterministic()
