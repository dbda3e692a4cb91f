"""Readers and parsers: every input is read with a declared schema."""

from isobar.sources.catalogue import corrupt_records, fail_on_corrupt, read_city_catalogue
from isobar.sources.fetch import fetch_payloads, http_fetcher
from isobar.sources.observation_text import (
    NUMERIC_TEXT_COLUMNS,
    TYPED_TEXT_COLUMNS,
    read_delta_csv,
    read_observations_csv,
    type_delta_lines,
    type_observation_text,
    unparsed_fields,
)
from isobar.sources.payloads import (
    parse_airport_payloads,
    parse_weather_payloads,
    weather_responses,
)
from isobar.sources.run_log import parse_run_log, read_run_log_text
from isobar.sources.views import register_views

__all__ = [
    "NUMERIC_TEXT_COLUMNS",
    "TYPED_TEXT_COLUMNS",
    "corrupt_records",
    "fail_on_corrupt",
    "fetch_payloads",
    "http_fetcher",
    "parse_airport_payloads",
    "parse_run_log",
    "parse_weather_payloads",
    "read_city_catalogue",
    "read_delta_csv",
    "read_observations_csv",
    "read_run_log_text",
    "register_views",
    "type_delta_lines",
    "type_observation_text",
    "unparsed_fields",
    "weather_responses",
]
