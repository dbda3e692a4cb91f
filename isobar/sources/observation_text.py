"""Observation rows held as text: exported history files and saved delta files.

Both use the public text formats: signed temperatures (``+21.81``, ``-5.0`` and,
in older files, ``--5.0``), second-precision UTC times with a ``Z`` suffix, and
NULL written as an empty field or the text ``null``.  Typing turns them back into
the declared 17-column schema so that delta and history always compare like with
like.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions import never_updated, parse_iso_timestamp, parse_signed
from isobar.schemas import OBSERVATION_COLUMNS, TEMPERATURE_COLUMNS, observation_type

# Text options shared by the CSV writer and readers: pipe-delimited, header,
# quotes doubled inside quoted fields, blanks kept as they are.
CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A quoted field may hold line breaks.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}

# Columns that must parse as numbers or times; text that fails is reported.
TYPED_TEXT_COLUMNS: tuple[str, ...] = tuple(
    c for c in OBSERVATION_COLUMNS if not isinstance(observation_type(c), T.StringType)
)
# The numeric ones among them.
NUMERIC_TEXT_COLUMNS: tuple[str, ...] = tuple(
    c for c in TYPED_TEXT_COLUMNS if not isinstance(observation_type(c), T.TimestampType)
)


def _blank_to_null(c: Column) -> Column:
    return F.when((c == "") | (c == "null"), F.lit(None).cast("string")).otherwise(c)


def _typed(name: str, text: Column) -> Column:
    kind = observation_type(name)
    text = _blank_to_null(text)
    if name in TEMPERATURE_COLUMNS:
        return parse_signed(text)
    if isinstance(kind, T.TimestampType):
        return parse_iso_timestamp(text)
    if isinstance(kind, T.StringType):
        return text
    return text.try_cast(kind)


def type_observation_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 17 text columns of ``df``; columns named in ``keep`` come first, unchanged."""
    return df.select(*keep, *[_typed(c, F.col(c)).alias(c) for c in OBSERVATION_COLUMNS])


def type_delta_lines(lines: DataFrame) -> DataFrame:
    """Type saved delta lines (``delta_name``, ``line_no`` and 17 text columns)."""
    return type_observation_text(lines, keep=("delta_name", "line_no"))


def _failed(c: str) -> Column:
    return _blank_to_null(F.col(c)).isNotNull() & _typed(c, F.col(c)).isNull()


def unparsed_count() -> Column:
    """Per row of raw text columns: how many numeric or time fields fail to parse."""
    return reduce(lambda a, b: a + b, [F.when(_failed(c), 1).otherwise(0) for c in TYPED_TEXT_COLUMNS])


def unparsed_fields(lines: DataFrame, columns: tuple[str, ...] = TYPED_TEXT_COLUMNS) -> DataFrame:
    """One row per (line, column of ``columns``) whose text is present but does not parse.

    ``lines`` holds the raw text columns plus ``delta_name`` and ``line_no``.
    The per-column checks are unpivoted with ``stack`` so that one pass over the
    lines yields every failure.
    """
    checks = [F.struct(F.lit(c).alias("column"), _failed(c).alias("failed")) for c in columns]
    return (
        lines.select("delta_name", "line_no", F.explode(F.array(*checks)).alias("_c"))
        .where(F.col("_c.failed"))
        .select("delta_name", "line_no", F.col("_c.column").alias("column"))
    )


def _text_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS])


def times_from_zone(df: DataFrame, source_tz: str) -> DataFrame:
    """Put right times that are local to ``source_tz`` but were read as UTC; the never-updated time stays."""
    times = [c for c in df.columns if c in OBSERVATION_COLUMNS and isinstance(observation_type(c), T.TimestampType)]
    moved = {c: F.when(F.col(c) == never_updated(), F.col(c)).otherwise(F.to_utc_timestamp(c, source_tz)) for c in times}
    return df.withColumns(moved)


def read_observations_csv(spark: SparkSession, path: str, typed: bool = True, source_tz: str | None = None) -> DataFrame:
    """Read pipe-delimited observation files with a header (gzip by file name).

    Every file of a folder (or a glob) is read with the declared 17-column text
    schema, then typed unless ``typed`` is false.  An empty field and the text
    ``null`` read as NULL.  ``source_tz`` names the zone of older files whose
    times are local although they end in ``Z``.
    """
    reader = spark.read.schema(_text_schema()).options(**READ_OPTIONS)
    text = reader.csv(path)
    if not typed:
        return text
    rows = type_observation_text(text)
    return times_from_zone(rows, source_tz) if source_tz else rows


def read_delta_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read saved delta files as typed rows, with ``delta_name`` and ``line_no``.

    ``delta_name`` is the file name, or the ``delta_name=<name>`` folder when the
    files are stored in one folder per delta.  ``line_no`` counts data lines
    from 1 within each file.  Files are read whole (gzip cannot be split), so
    the line number comes from a window over one file's rows in their read
    order, which is the file order.
    """
    reader = spark.read.schema(_text_schema()).options(**READ_OPTIONS)
    raw = reader.csv(path)
    file_name = F.regexp_extract(F.input_file_name(), "([^/]+)$", 1)
    name = F.col("delta_name") if "delta_name" in raw.columns else file_name
    text = raw.select(
        name.alias("delta_name"),
        file_name.alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        *OBSERVATION_COLUMNS,
    )
    numbered = text.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("_file").orderBy("_pos")).cast("long")
    ).drop("_pos", "_file")
    return type_delta_lines(numbered)
