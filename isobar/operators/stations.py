"""Station selection: catalogue cities matched to airport city codes.

A *station* is a catalogue city whose exact name appears among the airport city
codes of the same country.  The ids of the station list drive the weather
requests of a poll run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import city_id
from isobar.operators.joins import join_small
from isobar.sources.payloads import parse_airport_payloads

# Request template of the current-weather endpoint; credentials are added by the fetcher.
DEFAULT_REQUEST_TEMPLATE = "https://api.weather.example.org/data/2.5/weather?id={id}"


def project_cities(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows as ``id`` (integer text), ``name`` and ``country``, repeats kept."""
    return catalogue.select(city_id("id").alias("id"), "name", "country")


def in_country(df: DataFrame, column: str = "country", country: str = "AU") -> DataFrame:
    """Rows whose ``column`` equals ``country`` exactly (case and blanks matter; NULL never matches)."""
    return df.where(F.col(column) == F.lit(country))


def flatten_airports(pages: DataFrame) -> DataFrame:
    """One row per element of the accepted airport-code pages.

    Columns page_id, position (0-based in the page), code, name, country_code,
    as written.  Rejected pages and empty or missing arrays give no row.
    """
    parsed = parse_airport_payloads(pages).where(F.col("accepted"))
    return parsed.select("page_id", F.posexplode("response").alias("position", "e")).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("e.code").alias("code"),
        F.col("e.name").alias("name"),
        F.col("e.country_code").alias("country_code"),
    )


def airport_code_table(pages: DataFrame) -> DataFrame:
    """Distinct (code, name, country_code) entries of all accepted pages."""
    return flatten_airports(pages).select("code", "name", "country_code").distinct()


def country_airports(pages: DataFrame, country: str = "AU") -> DataFrame:
    """Airport elements of one country: ``code`` and ``name``, repeats kept."""
    return in_country(flatten_airports(pages), "country_code", country).select("code", "name")


def match_stations(catalogue: DataFrame, pages: DataFrame, country: str = "AU") -> DataFrame:
    """Pairs of a catalogue city and an airport code of ``country`` with the same exact name.

    Namesakes fan out and repeated rows on either side multiply.  The code list
    is small next to the catalogue, so it is broadcast after a size check.
    """
    cities = in_country(project_cities(catalogue), "country", country).select("id", "name")
    airports = country_airports(pages, country)
    return join_small(cities, airports, on="name", how="inner").select("id", "name", "code")


def station_list(catalogue: DataFrame, pages: DataFrame, country: str = "AU") -> DataFrame:
    """Distinct (id, name, code) stations; a NULL id is kept as one value."""
    return match_stations(catalogue, pages, country).distinct()


def request_table(stations: DataFrame, template: str = DEFAULT_REQUEST_TEMPLATE) -> DataFrame:
    """One request per distinct non-NULL station id: ``id`` and ``url``.

    A city with several codes or names is requested once.  ``template`` holds
    ``{id}``; credentials are never part of it.
    """
    ids = stations.where(F.col("id").isNotNull()).select("id").distinct()
    head, _, tail = template.partition("{id}")
    return ids.select("id", F.concat(F.lit(head), F.col("id"), F.lit(tail)).alias("url"))


def station_namesakes(stations: DataFrame) -> DataFrame:
    """Station names with more than one distinct id or code: name, n_ids, n_codes."""
    return (
        stations.groupBy("name")
        .agg(F.countDistinct("id").alias("n_ids"), F.countDistinct("code").alias("n_codes"))
        .where((F.col("n_ids") > 1) | (F.col("n_codes") > 1))
    )
