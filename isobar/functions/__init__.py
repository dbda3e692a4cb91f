"""Column expressions: unit conversion, text formats, audit values and run ids.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from isobar.functions.formats import (
    ISO_PATTERN,
    RUN_ID_PATTERN,
    city_id,
    coordinates,
    decimal_text,
    iso_timestamp,
    never_updated,
    parse_iso_timestamp,
    parse_run_id,
    parse_signed,
    run_id,
    signed,
    utc_date,
)
from isobar.functions.units import celsius, wind_degrees

__all__ = [
    "ISO_PATTERN",
    "RUN_ID_PATTERN",
    "celsius",
    "city_id",
    "coordinates",
    "decimal_text",
    "iso_timestamp",
    "never_updated",
    "parse_iso_timestamp",
    "parse_run_id",
    "parse_signed",
    "run_id",
    "signed",
    "utc_date",
    "wind_degrees",
]
