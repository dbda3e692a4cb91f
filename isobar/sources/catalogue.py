"""World city catalogue: gzipped multi-line JSON files of city objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.schemas import CITY_CATALOGUE_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"


def read_city_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue files (a file, folder or glob) with the declared schema.

    Each file is a JSON array of city objects (or one object); gzip is detected
    from the file name.  Members outside the schema are ignored and missing ones
    are NULL.  Parsing is permissive: a file that is not valid JSON becomes a row
    whose ``_corrupt_record`` column holds the text, so nothing is dropped in
    silence; see :func:`corrupt_records`.

    Multi-line JSON cannot be split inside a file, so parallelism comes from the
    number of files; export the catalogue as many files rather than one.
    """
    schema = T.StructType(list(CITY_CATALOGUE_SCHEMA.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )


def fail_on_corrupt(catalogue: DataFrame) -> DataFrame:
    """The catalogue rows, failing the job at the first record that is not valid JSON.

    The check is part of the same scan (a filter that raises), so it costs no
    extra pass over the files; the corrupt-record column is dropped.
    """
    corrupt = F.col(CORRUPT_COLUMN)
    # The message also names a parsed column: Spark refuses a scan that reads the
    # corrupt-record column alone.
    where = F.concat_ws(" ", F.input_file_name(), F.col("id").cast("string"))
    message = F.concat(F.lit("corrupt catalogue record in "), where, F.lit(": "), F.substring(corrupt, 1, 200))
    ok = F.when(corrupt.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return catalogue.where(ok).drop(CORRUPT_COLUMN)


def corrupt_records(catalogue: DataFrame) -> DataFrame:
    """The rows of a catalogue read that were not valid JSON, with their file name."""
    return catalogue.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.input_file_name().alias("file"), F.col("id"), F.col(CORRUPT_COLUMN)
    )
