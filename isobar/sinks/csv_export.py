"""Export of observation rows as gzip, pipe-delimited CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions import decimal_text, iso_timestamp, signed
from isobar.schemas import OBSERVATION_COLUMNS, TEMPERATURE_COLUMNS, observation_type
from isobar.sources.observation_text import CSV_OPTIONS


def format_observations(df: DataFrame, double_minus: bool = False) -> DataFrame:
    """The 17 columns as text in the public formats.

    Temperatures are signed (``+21.81``, ``0.0``, ``-5.0``), other doubles are
    their shortest decimal text, integers are digits and times are UTC
    ``yyyy-MM-ddTHH:mm:ssZ``.  NULL stays NULL, which the writer leaves empty.
    """
    out = []
    for c in OBSERVATION_COLUMNS:
        kind = observation_type(c)
        if c in TEMPERATURE_COLUMNS:
            e = signed(c, double_minus)
        elif isinstance(kind, T.TimestampType):
            e = iso_timestamp(c)
        elif isinstance(kind, T.DoubleType):
            e = decimal_text(c)
        else:
            e = F.col(c).cast("string")
        out.append(e.alias(c))
    return df.select(*out)


def write_observations_csv(df: DataFrame, path: str, single_file: bool = False, double_minus: bool = False) -> None:
    """Replace ``path`` with gzip, pipe-delimited CSV files, one header each.

    Files are written in parallel, one per partition; ``single_file`` gathers the
    rows into one task first and is meant for small exports only.  Fields that
    hold ``|`` or a double quote are quoted, with quotes doubled.
    """
    text = format_observations(df, double_minus)
    if single_file:
        text = text.coalesce(1)
    (
        text.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("compression", "gzip")
        .option("emptyValue", "")
        .csv(path)
    )
