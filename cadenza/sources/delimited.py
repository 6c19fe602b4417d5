"""Delimited text files: readers that keep raw values intact and writers that round-trip.

Options are chosen so that what is written reads back equal: doubled quotes
as the escape (RFC 4180), no trimming of leading or trailing spaces, values
spanning lines kept in one record, an unquoted empty field for null and a
quoted empty field for the empty string. Null is written as the marker
``\\N`` (as Hive and MySQL dumps do), because Spark's reader cannot tell an
unquoted empty field from a quoted one. Multi-line files cannot be split
between tasks, so jobs convert them to Parquet first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import strip_ws

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT,
}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space from both ends of every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


NULL_MARKER = "\\N"
# Text that looks like the marker is written with one more backslash.
_MARKER_TEXT, _ESCAPED_MARKER = r"^\\+N$", r"^\\\\+N$"


MALFORMED_TYPE = "array<struct<field: string, text: string>>"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    na_tokens: tuple = (),
    null_marker: str = NULL_MARKER,
    malformed: str | None = None,
) -> DataFrame:
    """Read delimited files with a header into ``schema``.

    Header names are stripped of white space and matched to the schema by
    name; values are read as text and cast, so no inference pass runs. Only
    the null marker is null, unless ``na_tokens`` names more null spellings
    (such as "NA"). A value that its type cannot hold is read as null;
    ``malformed`` names a column that then lists the fields concerned with their
    text, so that ingestion can set such rows aside and nothing of them is lost.
    """
    raw = (
        spark.read.options(**_COMMON)
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", null_marker)
        .csv(path)
    )
    raw = trim_headers(raw)
    cols, broken = [], []
    for field in schema.fields:
        c = F.col(field.name)
        if na_tokens:
            c = F.when(c.isin(list(na_tokens)), F.lit(None)).otherwise(c)
        if isinstance(field.dataType, T.StringType):
            escaped = c.rlike(_ESCAPED_MARKER)
            cols.append(F.when(escaped, F.substring(c, 2, 1 << 30)).otherwise(c).alias(field.name))
        else:
            value = c.try_cast(field.dataType)
            cols.append(value.alias(field.name))
            broken.append(F.when(c.isNotNull() & (strip_ws(c) != "") & value.isNull(), F.struct(F.lit(field.name).alias("field"), c.alias("text"))))
    if malformed:
        cols.append(F.array_compact(F.array(*broken)).cast(MALFORMED_TYPE).alias(malformed))
    return raw.select(*cols)


def csv_sink(df: DataFrame, path: str, sep: str = ",", quote_all: bool = False, mode: str = "overwrite",
             null_marker: str = NULL_MARKER) -> None:
    """Write UTF-8 delimited files with a header; ``quote_all`` quotes every non-null field."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df = df.withColumns({name: F.when(c.rlike(_MARKER_TEXT), F.concat(F.lit("\\"), c)).otherwise(c) for name, c in texts.items()})
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("sep", sep)
        .option("quoteAll", "true" if quote_all else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("nullValue", null_marker)
        .csv(path)
    )
