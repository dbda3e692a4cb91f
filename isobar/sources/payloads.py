"""Parsers for downloaded JSON payloads held as text in a table.

Payloads are parsed with ``from_json`` against a declared schema, on the
executors, one row at a time: nothing is gathered on the driver, and pages or
fetches can be spread over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.schemas import AIRPORT_PAGE_SCHEMA, WEATHER_BODY_SCHEMA
from isobar.storage import scratch_dir


def _starts_with_brace(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def complete_json(body: Column, arrays: bool = True) -> Column:
    """True when ``body`` is one complete JSON object (or, with ``arrays``, array).

    The parser behind ``from_json`` keeps the fields it read before a
    truncation, so a cut-off download can look like a valid record.  Counting the
    elements of ``[body]`` walks the text to its end: one element means one value
    with nothing behind it, and text that ends early gives NULL.  A body that closes
    the bracket itself, and has anything after that, fails as a member of an object.
    """
    text = F.ltrim(body)
    kind = text.startswith("{") | text.startswith("[") if arrays else text.startswith("{")
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    one_member = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(kind & one_value & one_member, F.lit(False))


def parse_airport_payloads(pages: DataFrame, body: str = "body") -> DataFrame:
    """Parse airport-code pages into ``response`` arrays.

    Adds ``response`` (array of code, name, country_code in page order; an empty
    array stays empty, a missing member gives NULL) and ``accepted``: false for a
    body that is not one complete JSON object, such as a truncated download.
    Truncated text is caught by :func:`complete_json` before it is parsed.
    """
    complete = complete_json(F.col(body), arrays=False)
    parsed = F.when(complete, F.from_json(F.col(body), T.ArrayType(AIRPORT_PAGE_SCHEMA)))
    once = pages.select("*", F.explode(F.array(parsed)).alias("_pages"))
    ok = F.col("_pages").isNotNull() & _starts_with_brace(F.col(body))
    return once.select(
        *[c for c in pages.columns],
        F.when(ok, F.col("_pages")[0]["response"]).alias("response"),
        F.coalesce(ok, F.lit(False)).alias("accepted"),
    )


def parse_weather_payloads(fetches: DataFrame) -> DataFrame:
    """Classify every fetch and parse the bodies of successful ones.

    Adds ``responses`` (the parsed array; a plain object becomes a one-element
    array) and ``reject``: ``timeout`` (no status), ``http_error`` (status not
    200), ``bad_json`` (not a complete JSON object or array of objects) or NULL
    for a parsed fetch.  Completeness is checked by :func:`complete_json`, then
    the body is parsed once; unused members are pruned by the schema.  A table that
    has both columns already is returned as it is, so that a caller can parse once,
    store the result and pass it to every step that takes a fetch log.
    """
    if {"responses", "reject"} <= set(fetches.columns):
        return fetches
    status = F.col("status")
    complete = complete_json(F.col("body"))
    parsed = F.when((status == 200) & complete, F.from_json(F.col("body"), WEATHER_BODY_SCHEMA))
    # The parser runs inside a one-element generator: filters on its result can
    # then not be pushed below it, where they would run the parser again.
    once = fetches.select("*", F.explode(F.array(parsed)).alias("responses"))
    return once.withColumn(
        "reject",
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col("responses").isNull(), F.lit("bad_json")),
    )


def without_used_bodies(parsed: DataFrame) -> DataFrame:
    """The parsed fetch log with the bodies of rejected fetches and those without conditions only."""
    usable = F.exists("responses", lambda r: F.coalesce(F.size(r["weather"]) > 0, F.lit(False)))
    return parsed.withColumn("body", F.when(F.coalesce(usable, F.lit(False)), F.lit(None)).otherwise(F.col("body")))


def store_parsed(fetches: DataFrame, metrics: str | None = None) -> DataFrame:
    """The parsed fetch log, written once to the scratch folder and read back.

    Bodies are kept for rejected fetches and those without conditions only.
    ``metrics`` names an observed metric that counts the rejected fetch rows.
    """
    spark = fetches.sparkSession
    parsed = without_used_bodies(parse_weather_payloads(fetches))
    if metrics:
        parsed = parsed.observe(metrics, F.count("reject").alias("rejected_fetches"))
    path = scratch_dir(spark, "parsed-fetches")
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def _whole_id(x: Column) -> Column:
    """A numeric id with zero fraction (123 or 123.0) as a long, else NULL."""
    return F.when(x == F.floor(x), x.try_cast("long"))


def weather_responses(fetches: DataFrame, metrics: str | None = None, dedup: bool = True) -> DataFrame:
    """One typed row per response object of each parsed fetch.

    Input: the fetch log.  Repeated landings of a fetch are removed *after*
    parsing, on the narrow parsed rows rather than on the raw bodies, so the
    shuffle that removes them moves little data.  Output columns: fetch_id,
    element (position in an array body, 0 for a plain object), run_ts, fetched_at,
    landed_at, city_id, id, name, dt, lat, lon, weather, temp, temp_min,
    temp_max, pressure, humidity, wind_speed, wind_deg.  ``metrics`` names an
    observed metric that counts the rejected fetch rows.
    """
    parsed = parse_weather_payloads(fetches)
    if metrics:
        parsed = parsed.observe(metrics, F.count("reject").alias("rejected_fetches"))
    parsed = parsed.where(F.col("reject").isNull())
    rows = parsed.select(
        "fetch_id",
        "run_ts",
        "fetched_at",
        "landed_at",
        "city_id",
        F.posexplode("responses").alias("element", "r"),
    ).select(
        "fetch_id",
        F.col("element").cast("int").alias("element"),
        "run_ts",
        "fetched_at",
        "landed_at",
        "city_id",
        _whole_id(F.col("r.id")).alias("id"),
        F.col("r.name").alias("name"),
        F.col("r.dt").alias("dt"),
        F.col("r.coord.lat").alias("lat"),
        F.col("r.coord.lon").alias("lon"),
        F.col("r.weather").alias("weather"),
        F.col("r.main.temp").alias("temp"),
        F.col("r.main.temp_min").alias("temp_min"),
        F.col("r.main.temp_max").alias("temp_max"),
        F.col("r.main.pressure").alias("pressure"),
        F.col("r.main.humidity").alias("humidity"),
        F.col("r.wind.speed").alias("wind_speed"),
        F.col("r.wind.deg").alias("wind_deg"),
    )
    return rows.dropDuplicates(["fetch_id", "element"]) if dedup else rows
