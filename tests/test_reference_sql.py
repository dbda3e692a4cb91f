"""Every job with reference SQL gives the same rows as the SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from isobar import jobs
from isobar.operators import history_sql, merge_sql, quality_sql, stations_sql
from isobar.sources import payloads_sql
from tests.oracle import bag_diff

CHECKS = {
    "airport_code_table": (jobs.airport_code_table, stations_sql.AIRPORT_CODE_TABLE_SQL),
    "run_id_format": (jobs.run_id_format, payloads_sql.RUN_ID_FORMAT_SQL),
    "fetch_rejects": (jobs.fetch_rejects, payloads_sql.FETCH_REJECTS_SQL),
    "fetch_dedup": (jobs.fetch_dedup, payloads_sql.FETCH_DEDUP_SQL),
    "delta_validation": (jobs.delta_validation, history_sql.DELTA_VALIDATION_SQL),
    "city_catalog_validate": (jobs.city_catalog_validate, quality_sql.CITY_CATALOG_VALIDATE_SQL),
    "station_namesakes": (jobs.station_namesakes, stations_sql.STATION_NAMESAKES_SQL),
    "station_coverage_per_run": (jobs.station_coverage_per_run, payloads_sql.STATION_COVERAGE_PER_RUN_SQL),
    "reading_age_by_run": (jobs.reading_age_by_run, payloads_sql.READING_AGE_BY_RUN_SQL),
    "delta_file_status": (jobs.delta_file_status, history_sql.DELTA_FILE_STATUS_SQL),
    "history_current_view": (jobs.history_current_view, history_sql.HISTORY_CURRENT_VIEW_SQL),
    "history_as_of": (jobs.history_as_of, history_sql.HISTORY_AS_OF_SQL),
    "correction_chain": (jobs.correction_chain, history_sql.CORRECTION_CHAIN_SQL),
    "history_key_conflicts": (jobs.history_key_conflicts, history_sql.HISTORY_KEY_CONFLICTS_SQL),
    "history_dedup": (jobs.history_dedup, history_sql.HISTORY_DEDUP_SQL),
    "latest_reading_per_station": (jobs.latest_reading_per_station, history_sql.LATEST_READING_PER_STATION_SQL),
    "daily_station_summary": (jobs.daily_station_summary, history_sql.DAILY_STATION_SUMMARY_SQL),
    "condition_frequency": (jobs.condition_frequency, history_sql.CONDITION_FREQUENCY_SQL),
    "run_log_parse": (jobs.run_log_parse, quality_sql.RUN_LOG_PARSE_SQL),
    "run_log_summary": (jobs.run_log_summary, quality_sql.RUN_LOG_SUMMARY_SQL),
    "run_log_continuity": (jobs.run_log_continuity, quality_sql.RUN_LOG_CONTINUITY_SQL),
    "stale_reading_share": (jobs.stale_reading_share, payloads_sql.STALE_READING_SHARE_SQL),
    "tracked_equal": (jobs.tracked_equal, merge_sql.TRACKED_EQUAL_SQL),
    "tracked_changed": (jobs.tracked_changed, merge_sql.TRACKED_CHANGED_SQL),
    "history_merge": (jobs.history_merge, merge_sql.HISTORY_MERGE_SQL),
    "history_merge_pairwise": (jobs.history_merge_pairwise, merge_sql.HISTORY_MERGE_PAIRWISE_SQL),
    "merge_retained": (jobs.merge_retained, merge_sql.change_feed_sql("retained")),
    "merge_inserted": (jobs.merge_inserted, merge_sql.change_feed_sql("inserted")),
    "merge_unchanged": (jobs.merge_unchanged, merge_sql.change_feed_sql("unchanged")),
    "merge_expired": (jobs.merge_expired, merge_sql.change_feed_sql("expired")),
    "merge_new_versions": (jobs.merge_new_versions, merge_sql.change_feed_sql("new_version")),
    "merge_actions": (jobs.merge_actions, merge_sql.MERGE_ACTIONS_SQL),
    "run_counts": (jobs.run_counts, merge_sql.RUN_COUNTS_SQL),
    "merge_stats": (jobs.merge_stats, merge_sql.MERGE_STATS_SQL),
    "history_bootstrap": (jobs.history_bootstrap, merge_sql.HISTORY_BOOTSTRAP_SQL),
    "history_partition_overwrite": (jobs.history_partition_overwrite, merge_sql.HISTORY_MERGE_SQL),
    "history_publish": (jobs.history_publish, f"SELECT {merge_sql.COLUMNS} FROM observation_history"),
    "city_id_normalize": (jobs.city_id_normalize, stations_sql.CITY_ID_NORMALIZE_SQL),
    "coordinates_format": (jobs.coordinates_format, stations_sql.COORDINATES_FORMAT_SQL),
    "kelvin_to_celsius": (jobs.kelvin_to_celsius, payloads_sql.KELVIN_TO_CELSIUS_SQL),
    "wind_degrees_round": (jobs.wind_degrees_round, payloads_sql.WIND_DEGREES_ROUND_SQL),
    "temperature_signed": (jobs.temperature_signed, history_sql.TEMPERATURE_SIGNED_SQL),
    "timestamp_iso": (jobs.timestamp_iso, history_sql.TIMESTAMP_ISO_SQL),
    "update_sentinel": (jobs.update_sentinel, history_sql.UPDATE_SENTINEL_SQL),
    "airport_payload_parse": (jobs.airport_payload_parse, payloads_sql.AIRPORT_PAYLOAD_PARSE_SQL),
    "weather_payload_parse": (jobs.weather_payload_parse, payloads_sql.WEATHER_PAYLOAD_PARSE_SQL),
    "delta_csv_scan": (jobs.delta_csv_scan, merge_sql.TYPED_DELTA_SQL),
    "city_project": (jobs.city_project, stations_sql.CITY_PROJECT_SQL),
    "airport_flatten": (jobs.airport_flatten, stations_sql.AIRPORT_FLATTEN_SQL),
    "conditions_explode": (jobs.conditions_explode, payloads_sql.CONDITIONS_EXPLODE_SQL),
    "weather_flatten": (jobs.weather_flatten, payloads_sql.WEATHER_FLATTEN_SQL),
    "country_filter": (jobs.country_filter, stations_sql.COUNTRY_FILTER_SQL),
    "audit_stamp": (jobs.audit_stamp, payloads_sql.AUDIT_STAMP_SQL),
    "city_airport_join": (jobs.city_airport_join, stations_sql.CITY_AIRPORT_JOIN_SQL),
    "station_enrich": (jobs.station_enrich, payloads_sql.STATION_ENRICH_SQL),
    "station_list": (jobs.station_list, stations_sql.STATION_LIST_SQL),
    "request_urls": (jobs.request_urls, stations_sql.REQUEST_URLS_SQL),
    "delta_build": (jobs.delta_build, payloads_sql.DELTA_BUILD_SQL),
    "weather_rejects_per_run": (jobs.weather_rejects_per_run, payloads_sql.WEATHER_REJECTS_PER_RUN_SQL),
    "delta_parse_failures": (jobs.delta_parse_failures, history_sql.DELTA_PARSE_FAILURES_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    job, sql = CHECKS[name]
    root = os.path.join(data_dir, tables)
    diff = bag_diff(job(spark, root), root, sql)
    assert not diff, f"{name} on {tables}: {diff}"
