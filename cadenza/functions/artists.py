"""Parsing of the credited-artists text of a song.

The column mixes JSON lists, Python-style lists with single quotes, bare
names, comma-separated names, ``[]`` and null. Three readings exist, each
matching one job of the linking pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import strip_ws

_LENIENT = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_list(c) -> Column:
    """The text read as a list literal (JSON or single-quoted), else null."""
    # The JSON reader ignores what follows a list, so the text must end with it.
    return F.when(strip_ws(c).endswith("]"), F.from_json(_col(c), "array<string>", _LENIENT))


def artist_list(c) -> Column:
    """All credited artists: list literal -> its elements; null or [] -> none;
    any other text -> one element, the text stripped."""
    c = _col(c)
    parsed = lenient_list(c)
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array(strip_ws(c)))
    )


def main_artist(c) -> Column:
    """Main artist as the release-date lookup reads it, strictly.

    A strict JSON array whose first element is a string gives that element
    stripped; otherwise text holding a comma gives the part before the first
    comma, stripped; otherwise null.
    """
    c = _col(c)
    v = F.try_parse_json(c)
    first = F.try_variant_get(v, "$[0]", "variant")
    strict_string = (
        F.startswith(F.schema_of_variant(v), F.lit("ARRAY"))
        & (F.schema_of_variant(first) == "STRING")
        & strip_ws(c).endswith("]")
    )
    before_comma = strip_ws(F.substring_index(c, ",", 1))
    return (
        F.when(strict_string, strip_ws(F.try_variant_get(v, "$[0]", "string")))
        .when(c.contains(","), before_comma)
    )


def first_artist_or_raw(c) -> Column:
    """Lenient first artist: list literal with elements -> first element;
    quoted scalar -> its value; anything else -> the raw text; null -> null."""
    c = _col(c)
    first = F.get(lenient_list(c), 0)
    # One quoted scalar: no unescaped quote of the same kind inside.
    scalar = r"""(?s)^\s*(?:"((?:[^"\\]|\\.)*)"|'((?:[^'\\]|\\.)*)')\s*$"""
    unquoted = F.when(c.rlike(scalar), F.concat(F.regexp_extract(c, scalar, 1), F.regexp_extract(c, scalar, 2)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(first, unquoted, c))
