"""Reference SQL (DuckDB dialect) for the catalogue and station queries, used by the tests."""

from __future__ import annotations

from isobar.sources.payloads_sql import AIRPORT_ELEMENTS_SQL

# DuckDB rounds when casting a double to an integer; truncate first.
_CITY_ID = "CAST(TRY_CAST(trunc(id) AS BIGINT) AS VARCHAR)"

CITY_PROJECT_SQL = f"SELECT {_CITY_ID} AS id, name, country FROM city_catalogue"

COUNTRY_FILTER_SQL = f"SELECT * FROM ({CITY_PROJECT_SQL}) WHERE country = 'AU'"

CITY_ID_NORMALIZE_SQL = f"SELECT id, {_CITY_ID} AS city_id FROM city_catalogue"

COORDINATES_FORMAT_SQL = """
SELECT id, concat_ws(',', CAST(coord.lat AS VARCHAR), CAST(coord.lon AS VARCHAR)) AS coordinates
FROM city_catalogue
"""

AIRPORT_FLATTEN_SQL = AIRPORT_ELEMENTS_SQL

AIRPORT_CODE_TABLE_SQL = f"SELECT DISTINCT code, name, country_code FROM ({AIRPORT_ELEMENTS_SQL})"

CITY_AIRPORT_JOIN_SQL = f"""
SELECT c.id, c.name, a.code
FROM ({COUNTRY_FILTER_SQL}) c
JOIN (SELECT * FROM ({AIRPORT_ELEMENTS_SQL}) WHERE country_code = 'AU') a ON c.name = a.name
"""

STATION_LIST_SQL = f"SELECT DISTINCT id, name, code FROM ({CITY_AIRPORT_JOIN_SQL})"

STATION_NAMESAKES_SQL = f"""
SELECT name, count(DISTINCT id) AS n_ids, count(DISTINCT code) AS n_codes
FROM ({STATION_LIST_SQL}) GROUP BY name
HAVING count(DISTINCT id) > 1 OR count(DISTINCT code) > 1
"""

REQUEST_URLS_SQL = f"""
SELECT DISTINCT id, 'https://api.weather.example.org/data/2.5/weather?id=' || id AS url
FROM ({STATION_LIST_SQL}) WHERE id IS NOT NULL
"""
