"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and a folder holding the collector's tables as
Parquet (``<root>/<table>.parquet``) and returns a DataFrame.  Output folders
(archives, history versions, logs) go under the session's shared checkpoint
folder, a new sub-folder per call, so that jobs can be run side by side.

Tables: ``city_catalogue``, ``airport_code_payloads``, ``weather_fetches``,
``observation_history``, ``delta_files`` and ``run_log_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import functions as fx
from isobar.operators import analytics, drift, forecast, history, merge, names, nearby, observations, quality, series, stations
from isobar.plans import runs
from isobar.schemas import OBSERVATION_COLUMNS
from isobar.sinks import csv_export, partitioned, summaries, versions
from isobar.sinks.archive import archive_deltas, read_archive
from isobar.sinks.run_log import read_run_log
from isobar.sources import observation_text, payloads, run_log
from isobar.storage import scratch_dir

# Run time of the replayed merge of the saved delta files.
REPLAY_RUN_TS = "2024-03-02T00:00:00Z"
# Run time of the single poll run job.
POLL_RUN_TS = "2024-03-01T00:00:00Z"
# Point in time of the as-of view job.
AS_OF_TS = "2024-02-27T12:00:00Z"
# Span of the hourly series, both ends included.
SERIES_SPAN = ("2024-02-23T00:00:00Z", "2024-03-01T00:00:00Z")
# The day whose temperatures are forecast, from its start until before its end.
FORECAST_DAY = ("2024-02-29T00:00:00Z", "2024-03-01T00:00:00Z")
# Country whose stations are tracked.
COUNTRY = "AU"
# Zone of the times in delta files of the old collector.
LOCAL_ZONE = "Australia/Sydney"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _paths(spark: SparkSession, label: str) -> runs.RunPaths:
    base = scratch_dir(spark, label)
    return runs.RunPaths(
        archive=f"{base}/archive",
        history=f"{base}/history",
        log=f"{base}/run_log",
        quarantine=f"{base}/quarantine",
        requests=f"{base}/requests",
        withdrawn=f"{base}/withdrawn",
    )


# ---- sources -------------------------------------------------------------


def airport_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Accepted airport-code pages with their ``response`` arrays; rejected pages are counted."""
    parsed = payloads.parse_airport_payloads(table(spark, root, "airport_code_payloads"))
    parsed = parsed.observe("airport_pages", F.count(F.when(~F.col("accepted"), 1)).alias("rejected_pages"))
    return parsed.where(F.col("accepted")).select("page_id", "response")


def weather_payload_parse(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """One typed row per weather response object.

    Bodies are parsed once.  The rejected fetches of every run are counted by reason in a
    table at ``rejects``, by default in the scratch folder.
    """
    parsed = payloads.store_parsed(table(spark, root, "weather_fetches"))
    quality.rejects_per_run(parsed).write.parquet(rejects or scratch_dir(spark, "rejects-per-run"))
    responses = payloads.weather_responses(parsed)
    return responses.select(
        "fetch_id",
        "element",
        "run_ts",
        "id",
        "name",
        "dt",
        "lat",
        "lon",
        "weather",
        "temp",
        "temp_min",
        "temp_max",
        "pressure",
        "humidity",
        "wind_speed",
        "wind_deg",
    )


def weather_rejects_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Rejected fetches (timeout, HTTP error, bad JSON) per poll run and reason."""
    return quality.rejects_per_run(table(spark, root, "weather_fetches"))


def delta_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Saved delta lines typed into the 17 history columns; unparsed fields are counted."""
    lines = table(spark, root, "delta_files")
    lines = lines.observe("delta_lines", F.sum(observation_text.unparsed_count()).alias("unparsed_fields"))
    return observation_text.type_delta_lines(lines)


def delta_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Fields of saved delta lines whose text does not parse: delta_name, line_no, column."""
    return observation_text.unparsed_fields(table(spark, root, "delta_files"))


def run_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid run-log records; blank or damaged lines are counted as rejects."""
    parsed = run_log.parse_run_log(table(spark, root, "run_log_lines"))
    parsed = parsed.observe("run_log_lines", F.count(F.when(~F.col("valid"), 1)).alias("rejected_lines"))
    return parsed.where(F.col("valid")).select(
        "started", "ended", "delta_name", "delta_rows", "rows_before", "rows_after", "status"
    )


# ---- projections, joins and the delta -----------------------------------


def city_project(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue as id (integer text), name, country."""
    return stations.project_cities(table(spark, root, "city_catalogue"))


def country_filter(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue cities of the tracked country, by exact code."""
    return stations.in_country(stations.project_cities(table(spark, root, "city_catalogue")), "country", COUNTRY)


def airport_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per airport-code element of the accepted pages."""
    return stations.flatten_airports(table(spark, root, "airport_code_payloads"))


def airport_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airport code entries."""
    return stations.airport_code_table(table(spark, root, "airport_code_payloads"))


def city_airport_join(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue cities matched to airport codes of the tracked country by exact name."""
    return stations.match_stations(
        table(spark, root, "city_catalogue"), table(spark, root, "airport_code_payloads"), COUNTRY
    )


def station_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations (id, name, code)."""
    return stations.station_list(
        table(spark, root, "city_catalogue"), table(spark, root, "airport_code_payloads"), COUNTRY
    )


def station_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Station names with several ids or codes."""
    return stations.station_namesakes(station_list(spark, root))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """One weather request per distinct station id."""
    return stations.request_table(station_list(spark, root))


def conditions_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per weather condition of each parsed response."""
    return observations.explode_conditions(payloads.weather_responses(table(spark, root, "weather_fetches")))


def weather_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Responses lifted into the 13 public observation columns, one row per condition."""
    return observations.flatten_weather(payloads.weather_responses(table(spark, root, "weather_fetches")))


def audit_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Flattened observations stamped as new live rows of their run."""
    responses = payloads.weather_responses(table(spark, root, "weather_fetches"))
    flat = observations.flatten_weather(responses, keep=("fetch_id", "element", "run_ts"))
    return observations.stamp_new(flat, "run_ts").drop("run_ts")


def station_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Flattened observations with their airport station code, matched by response city name."""
    flat = weather_flatten(spark, root)
    airports = stations.country_airports(table(spark, root, "airport_code_payloads"), COUNTRY)
    return observations.attach_station(flat, airports).select(
        "fetch_id", "element", "position", "City_Id", "City", "Station"
    )


def delta_build(spark: SparkSession, root: str) -> DataFrame:
    """The 17-column delta of the whole fetch log."""
    fetches = table(spark, root, "weather_fetches")
    return observations.build_delta(
        fetches, table(spark, root, "airport_code_payloads"), COUNTRY, metrics="delta_build"
    )


# ---- scalar formats -----------------------------------------------------


def city_id_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids with their integer text."""
    return table(spark, root, "city_catalogue").select("id", fx.city_id("id").alias("city_id"))


def coordinates_format(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue coordinates as ``lat,lon`` text."""
    return table(spark, root, "city_catalogue").select(
        "id", fx.coordinates("coord.lat", "coord.lon").alias("coordinates")
    )


def kelvin_to_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Response temperatures in Celsius."""
    r = payloads.weather_responses(table(spark, root, "weather_fetches"))
    return r.select(
        "fetch_id",
        "element",
        fx.celsius("temp").alias("temp_c"),
        fx.celsius("temp_min").alias("temp_min_c"),
        fx.celsius("temp_max").alias("temp_max_c"),
    )


def wind_degrees_round(spark: SparkSession, root: str) -> DataFrame:
    """Response wind bearings rounded to two places."""
    r = payloads.weather_responses(table(spark, root, "weather_fetches"))
    return r.select("fetch_id", "element", "wind_deg", fx.wind_degrees("wind_deg").alias("wind_degrees"))


def temperature_signed(spark: SparkSession, root: str) -> DataFrame:
    """History temperatures with their signed text."""
    h = table(spark, root, "observation_history")
    return h.select(
        "Temperature",
        "Min_Temperature",
        "Max_Temperature",
        fx.signed("Temperature").alias("t_text"),
        fx.signed("Min_Temperature").alias("t_min_text"),
        fx.signed("Max_Temperature").alias("t_max_text"),
    )


def timestamp_iso(spark: SparkSession, root: str) -> DataFrame:
    """History audit times as UTC text."""
    h = table(spark, root, "observation_history")
    return h.select(
        "Create_Timestamp",
        "Update_Timestamp",
        fx.iso_timestamp("Create_Timestamp").alias("create_text"),
        fx.iso_timestamp("Update_Timestamp").alias("update_text"),
    )


def run_id_format(spark: SparkSession, root: str) -> DataFrame:
    """Each poll run time with its compact run id."""
    return analytics.run_ids(table(spark, root, "weather_fetches"))


def update_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """History rows that break the audit convention, one row per problem."""
    return history.sentinel_violations(table(spark, root, "observation_history"))


# ---- the merge ------------------------------------------------------------


def _merge_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    hist = table(spark, root, "observation_history")
    delta = observation_text.type_delta_lines(table(spark, root, "delta_files")).select(*OBSERVATION_COLUMNS)
    return hist, delta


def merge_actions(spark: SparkSession, root: str) -> DataFrame:
    """The saved deltas merged into the history, each row labelled with its merge action."""
    hist, delta = _merge_inputs(spark, root)
    return merge.merge_actions(hist, delta, REPLAY_RUN_TS)


def history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The saved deltas merged into the history (null-safe ``current`` mode)."""
    return merge_actions(spark, root).drop(merge.ACTION)


def history_merge_pairwise(spark: SparkSession, root: str) -> DataFrame:
    """The saved deltas merged into the history with the original pairwise semantics."""
    hist, delta = _merge_inputs(spark, root)
    return merge.merge_pairwise(hist, delta, REPLAY_RUN_TS)


def merge_retained(spark: SparkSession, root: str) -> DataFrame:
    """History rows the merge keeps untouched."""
    return merge.change_feed(merge_actions(spark, root), "retained")


def merge_inserted(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows added under keys without a live row."""
    return merge.change_feed(merge_actions(spark, root), "inserted")


def merge_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Live rows confirmed by an identical delta row."""
    return merge.change_feed(merge_actions(spark, root), "unchanged")


def merge_expired(spark: SparkSession, root: str) -> DataFrame:
    """Live rows replaced by a correction, stamped as expired."""
    return merge.change_feed(merge_actions(spark, root), "expired")


def merge_new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows that correct a live reading."""
    return merge.change_feed(merge_actions(spark, root), "new_version")


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each merge action."""
    return merge.merge_stats(merge_actions(spark, root))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows and history rows before and after the merge, as one row.

    The three counts are aggregates of one union, computed in a single job.
    """
    hist, delta = _merge_inputs(spark, root)
    merged = merge.merge_history(hist, delta, REPLAY_RUN_TS)
    tagged = (
        delta.select(F.lit(0).alias("_side"))
        .unionByName(hist.select(F.lit(1).alias("_side")))
        .unionByName(merged.select(F.lit(2).alias("_side")))
    )
    return tagged.agg(
        F.count(F.when(F.col("_side") == 0, 1)).alias("delta_rows"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("rows_before"),
        F.count(F.when(F.col("_side") == 2, 1)).alias("rows_after"),
    )


def tracked_equal(spark: SparkSession, root: str) -> DataFrame:
    """History and delta-line pairs of one key: are all tracked values equal?"""
    hist = table(spark, root, "observation_history")
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    return merge.tracked_comparison(hist, lines).drop("changed_null_safe", "changed_strict")


def tracked_changed(spark: SparkSession, root: str) -> DataFrame:
    """History and delta-line pairs of one key: does any tracked value differ?"""
    hist = table(spark, root, "observation_history")
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    return merge.tracked_comparison(hist, lines).drop("equal_null_safe", "equal_strict")


# ---- whole runs -------------------------------------------------------------


def history_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """First run: the typed saved deltas become the first history version."""
    _, delta = _merge_inputs(spark, root)
    return runs.bootstrap_history(spark, delta, REPLAY_RUN_TS, _paths(spark, "bootstrap"))


def history_replay_all(spark: SparkSession, root: str) -> DataFrame:
    """Every saved delta run replayed into the history in run-id order."""
    hist = table(spark, root, "observation_history")
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    return runs.replay_saved_runs(spark, hist, lines, _paths(spark, "replay-all"))


def history_growth_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each saved delta run adds to the history, by merge action."""
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    return runs.growth_by_run(table(spark, root, "observation_history"), lines)


def history_run_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """The replayed history without the saved run that has the most lines, as if it had never been merged."""
    paths, hist = _paths(spark, "withdrawal"), table(spark, root, "observation_history")
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    replayed = runs.replay_saved_runs(spark, hist, lines, paths)
    sizes = runs.saved_deltas(lines).groupBy("run_key").count()
    largest = sizes.orderBy(F.desc("count"), "run_key").first()
    return runs.withdraw_run(spark, hist, lines, replayed, largest["run_key"], paths) if largest else replayed


def weather_poll_run(spark: SparkSession, root: str) -> DataFrame:
    """One whole poll run at the job's run time; returns the new history."""
    return runs.poll_run(
        spark,
        table(spark, root, "city_catalogue"),
        table(spark, root, "airport_code_payloads"),
        table(spark, root, "weather_fetches"),
        table(spark, root, "observation_history"),
        POLL_RUN_TS,
        _paths(spark, "poll-run"),
        COUNTRY,
    )


def _poll_runs(spark: SparkSession, root: str) -> tuple[DataFrame, runs.RunPaths]:
    paths = _paths(spark, "poll-runs")
    final = runs.poll_runs_in_order(
        spark,
        table(spark, root, "airport_code_payloads"),
        table(spark, root, "weather_fetches"),
        table(spark, root, "observation_history"),
        paths,
        COUNTRY,
    )
    return final, paths


def poll_runs_sequential(spark: SparkSession, root: str) -> DataFrame:
    """Every poll run of the fetch log folded into the history in run order."""
    return _poll_runs(spark, root)[0]


def run_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The run log written while folding every poll run: one record per run."""
    _, paths = _poll_runs(spark, root)
    return read_run_log(spark, paths.log)


def history_partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The merged history stored by observation date, rewriting only the delta's dates.

    The history is stored partitioned once; the merge then reads only the
    partitions of the delta's dates, stages their merged rows and overwrites
    those partitions from the staged copy.  Other dates are neither read nor
    written.
    """
    hist, delta = _merge_inputs(spark, root)
    store = f"{scratch_dir(spark, 'partitioned')}/history"
    partitioned.ensure_store(spark, store, hist)
    dates = partitioned.with_partition(delta).select(partitioned.PARTITION).distinct()
    run = _compact_run_id(REPLAY_RUN_TS)
    partitioned.merge_into_dates(spark, store, run, dates, lambda rows: merge.merge_history(rows, delta, REPLAY_RUN_TS))
    return partitioned.read_partitioned_history(spark, store).select(*OBSERVATION_COLUMNS)


def observations_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """The history exported as gzip pipe-delimited CSV, read back as text."""
    path = scratch_dir(spark, "csv-export")
    csv_export.write_observations_csv(table(spark, root, "observation_history"), path)
    return observation_text.read_observations_csv(spark, path, typed=False)


def delta_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every run's delta archived under its run id, read back."""
    path = scratch_dir(spark, "archive")
    delta = observations.build_delta(
        table(spark, root, "weather_fetches"), table(spark, root, "airport_code_payloads"), COUNTRY
    )
    archive_deltas(delta, path)
    return read_archive(spark, path).select(*OBSERVATION_COLUMNS, "run_id")


def history_publish(spark: SparkSession, root: str) -> DataFrame:
    """The history published as a new version and the newest complete version read back."""
    path = scratch_dir(spark, "versions")
    versions.publish_history(table(spark, root, "observation_history"), path, _compact_run_id(REPLAY_RUN_TS))
    return versions.read_history(spark, path)


def _compact_run_id(iso: str) -> str:
    """Compact run id of an ISO UTC time text."""
    return iso.replace("-", "").replace(":", "")


# ---- history views ----------------------------------------------------------


def history_current_view(spark: SparkSession, root: str) -> DataFrame:
    """Live history rows."""
    return history.current_view(table(spark, root, "observation_history"))


def history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """History rows live at the job's point in time."""
    return history.as_of(table(spark, root, "observation_history"), AS_OF_TS)


def correction_chain(spark: SparkSession, root: str) -> DataFrame:
    """Version chain of every reading."""
    return history.correction_chain(table(spark, root, "observation_history"))


def history_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Readings with more than one live row."""
    return history.key_conflicts(table(spark, root, "observation_history"))


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The history without exact repeated rows, published as a new version and read back."""
    path = scratch_dir(spark, "dedup")
    repaired = history.deduplicate(table(spark, root, "observation_history"))
    versions.publish_history(repaired, path, _compact_run_id(REPLAY_RUN_TS))
    return versions.read_history(spark, path)


def latest_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Latest live reading of every city."""
    return history.latest_per_city(table(spark, root, "observation_history"))


def daily_station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: readings and temperature range."""
    return history.daily_station_summary(table(spark, root, "observation_history"))


def condition_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each condition occurs among live readings."""
    return history.condition_frequency(table(spark, root, "observation_history"))


def temperature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile temperature per station."""
    return history.temperature_quantiles(table(spark, root, "observation_history"))


# ---- quality and reports --------------------------------------------------


def fetch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Fetches that yield no observation, with the first reason.

    The rejected fetches are first written to a quarantine table with their raw
    status, body and error, partitioned by reason; the report is read from it.
    """
    path = scratch_dir(spark, "fetch-quarantine")
    quarantined = quality.fetch_rejects(table(spark, root, "weather_fetches"), keep_body=True)
    quarantined.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path).select("fetch_id", "run_ts", "city_id", "reason")


def fetch_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log without repeated landings."""
    return quality.dedup_fetches(table(spark, root, "weather_fetches"))


def delta_validation(spark: SparkSession, root: str) -> DataFrame:
    """Saved delta lines with missing keys or unparseable numbers.

    The flagged lines, as written, are also set aside in a quarantine table
    (one row per line, with its reasons) so they can be fixed and replayed.
    """
    lines = table(spark, root, "delta_files")
    problems = quality.delta_line_problems(lines)
    path = scratch_dir(spark, "delta-quarantine")
    quality.quarantine_lines(lines, problems).write.mode("overwrite").parquet(path)
    return problems


def city_catalog_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of the city catalogue."""
    return quality.catalogue_checks(table(spark, root, "city_catalogue"))


def delta_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per saved delta file: lines already merged, corrections, new keys, NULL keys."""
    lines = observation_text.type_delta_lines(table(spark, root, "delta_files"))
    return quality.delta_file_status(lines, table(spark, root, "observation_history"))


def station_coverage_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: cities requested, answered usably, and delta rows built."""
    return analytics.station_coverage(
        table(spark, root, "weather_fetches"), table(spark, root, "airport_code_payloads"), COUNTRY
    )


def reading_age_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: age of the returned readings."""
    return analytics.reading_age(table(spark, root, "weather_fetches"))


def distinct_readings_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: estimated distinct readings returned."""
    return analytics.distinct_readings(table(spark, root, "weather_fetches"))


def hot_city_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Cities taking a large share of all fetches."""
    return analytics.heavy_hitters(table(spark, root, "weather_fetches"))


def landing_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: approximate median and 99th percentile landing delay."""
    return analytics.landing_delay_quantiles(table(spark, root, "weather_fetches"))


def stale_reading_share(spark: SparkSession, root: str) -> DataFrame:
    """Per poll run: share of responses whose reading is older than the previous run."""
    return analytics.stale_readings(table(spark, root, "weather_fetches"))


def local_time_import(spark: SparkSession, root: str) -> DataFrame:
    """Saved delta lines of the old collector, which wrote local times marked ``Z``, put right in UTC."""
    return observation_text.times_from_zone(delta_csv_scan(spark, root), LOCAL_ZONE)


def run_log_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run with the rows its history lost or gained since the run before."""
    return analytics.run_log_gaps(run_log_parse(spark, root))


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of past runs by status."""
    return analytics.run_log_summary(run_log_parse(spark, root))


# ---- series, neighbours and forecasts ---------------------------------------


def hourly_city_series(spark: SparkSession, root: str) -> DataFrame:
    """Each city's temperature at every full hour, carried on from its last reading."""
    return series.hourly_series(table(spark, root, "observation_history"), *SERIES_SPAN)


def station_silence(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest stretch of poll runs without a usable reading."""
    return series.longest_silence(request_urls(spark, root), table(spark, root, "weather_fetches"))


def town_weather(spark: SparkSession, root: str) -> DataFrame:
    """Current weather of every town, from the nearest city that has readings."""
    return nearby.town_weather(table(spark, root, "city_catalogue"), table(spark, root, "observation_history"), COUNTRY)


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures of the forecast day, from what every city and all cities did before."""
    return forecast.forecast_temperatures(table(spark, root, "observation_history"), *FORECAST_DAY)


def sensor_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """How each city's fresh hourly temperatures differ from those of the nearest cities."""
    fresh = hourly_city_series(spark, root).where(F.col("age_s") < series.HOUR)
    return nearby.neighbour_check(table(spark, root, "observation_history"), fresh)


def distinct_readings_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct readings over the last hour, the last day and all runs, from one stored summary per run."""
    path = f"{scratch_dir(spark, 'summaries')}/runs"
    summaries.store_summaries(table(spark, root, "weather_fetches"), path)
    return summaries.distinct_by_span(spark, path)


def station_code_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Cities without an airport code, with the codes whose names are nearly the same."""
    return names.code_proposals(table(spark, root, "city_catalogue"), table(spark, root, "airport_code_payloads"), COUNTRY)


def payload_format_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every member of the raw answers by path and type, with the runs that first and last had it."""
    return drift.payload_members(table(spark, root, "weather_fetches"))
