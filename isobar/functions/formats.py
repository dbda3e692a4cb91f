"""Text formats of the public files and the conversions back.

Times are always written in UTC, whatever the session time zone: a timestamp is
first turned into a zone-less timestamp holding its UTC wall clock, and only that
is formatted.  Parsing uses an explicit ``Z`` offset for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-precision UTC time with a Z suffix, as in 2017-12-10T06:29:50Z.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Compact run id, as in 20171210T062950Z.
RUN_ID_PATTERN = "yyyyMMdd'T'HHmmss'Z'"
# The never-updated value of Update_Timestamp.
NEVER_UPDATED_TEXT = "1900-01-01T00:00:00Z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of a timestamp as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, fractions dropped."""
    return F.date_format(_utc_wall_clock(_col(ts)), ISO_PATTERN)


def run_id(ts: Column | str) -> Column:
    """Compact run id ``yyyyMMddTHHmmssZ`` of a run time, in UTC."""
    return F.date_format(_utc_wall_clock(_col(ts)), RUN_ID_PATTERN)


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.to_date(F.timestamp_add("SECOND", _col(epoch_seconds), F.expr(_EPOCH_NTZ)))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC timestamp; other text gives NULL."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def parse_run_id(text: Column | str) -> Column:
    """Read a compact run id ``yyyyMMddTHHmmssZ`` as a UTC timestamp; other text gives NULL."""
    return F.when(_col(text).endswith("Z"), F.try_to_timestamp(_col(text), F.lit("yyyyMMdd'T'HHmmssX")))


def never_updated() -> Column:
    """The sentinel expiry time of a live row, 1900-01-01T00:00:00Z."""
    return F.expr("TIMESTAMP'1900-01-01 00:00:00Z'")


def decimal_text(x: Column | str) -> Column:
    """Shortest decimal text of a double that reads back as the same value.

    Always plain notation with at least one fractional digit (1006.92, 152.0,
    -28.0, 10000000.0, 0.0001).  Spark's own cast gives the shortest digits but
    switches to scientific notation outside [1e-3, 1e7); there the decimal point is
    moved within the text, so that no digit is lost.
    """
    v = _col(x)
    plain = v.cast("string")
    sign = F.when(v < 0, "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(plain, "E.*|[-.]", ""), "0+$", "")
    power = F.regexp_extract(plain, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    fraction = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, "0"), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(~plain.contains("E"), plain).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def signed(x: Column | str, double_minus: bool = False) -> Column:
    """Temperature text with an explicit sign: ``+21.81``, ``0.0``, ``-5.0``.

    ``double_minus=True`` reproduces the older files, which put a second minus
    before a negative number (``--5.0``).  NULL stays NULL.  Every branch is text,
    so the sign can never be lost to a numeric result type.
    """
    v = _col(x)
    text = decimal_text(v)
    negative = F.concat(F.lit("-"), text) if double_minus else text
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == 0, F.lit("0.0"))
        .when(v > 0, F.concat(F.lit("+"), text))
        .otherwise(negative)
    )


def parse_signed(text: Column | str) -> Column:
    """Read signed temperature text back as a double.

    A leading ``+`` is dropped and a leading ``--`` read as ``-``; empty text,
    the text ``null`` and anything that is still not a number give NULL.
    """
    t = _col(text)
    t = F.regexp_replace(F.regexp_replace(t, "^\\+", ""), "^--", "-")
    return F.when(t == "null", F.lit(None)).otherwise(t).try_cast("double")


def city_id(x: Column | str) -> Column:
    """Catalogue id (read as a number) as integer text; any fraction is dropped toward zero."""
    return _col(x).try_cast("long").cast("string")


def coordinates(lat: Column | str, lon: Column | str) -> Column:
    """``lat,lon`` as one text; a NULL part is skipped with its comma, two NULLs give ''."""
    return F.concat_ws(",", decimal_text(lat), decimal_text(lon))
