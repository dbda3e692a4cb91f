"""Unit conversion of reported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the kelvin and Celsius scales.
KELVIN_OFFSET = "273.15"


def celsius(kelvin: Column | str) -> Column:
    """Kelvin to Celsius, rounded half-even to two places.

    The subtraction is done on the decimal value of the reading (Spark turns a
    double into its shortest decimal text when casting to decimal), so ties are
    decided on the number as written rather than on its binary neighbour.  A
    value too large for the decimal falls back to double arithmetic.  Zero is
    never negative, and NULL stays NULL.
    """
    k = F.col(kelvin) if isinstance(kelvin, str) else kelvin
    exact = F.bround(k.try_cast("decimal(30,12)") - F.lit(KELVIN_OFFSET).cast("decimal(8,2)"), 2).cast("double")
    approx = F.bround(k - F.lit(float(KELVIN_OFFSET)), 2) + F.lit(0.0)
    return F.coalesce(exact, approx)


def wind_degrees(bearing: Column | str) -> Column:
    """Wind bearing rounded half-even to two places (0.125 -> 0.12, 0.135 -> 0.14)."""
    b = F.col(bearing) if isinstance(bearing, str) else bearing
    return F.bround(b, 2)
