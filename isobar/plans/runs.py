"""Whole runs of the collector.

A *poll run* picks the stations, takes the fetch results of the run, builds the
delta, archives it, merges it into the newest history version, publishes the
result as a new version and logs the row counts.  The delta is archived first
and the merge reads it back from the archive, so the fetch bodies are parsed
once and a retried run merges exactly what was archived.

Many runs are folded into the history in one job by
:func:`isobar.operators.merge.fold_deltas`, which equals merging them one at a
time but does not loop over runs on the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isobar.functions import parse_run_id, run_id
from isobar.operators.joins import join_small
from isobar.operators.merge import as_timestamp, fold_deltas, key_present, merge_history
from isobar.operators.observations import build_delta
from isobar.operators.quality import fetch_rejects
from isobar.operators.stations import request_table, station_list
from isobar.schemas import FETCH_LOG_SCHEMA, KEY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RUN_LOG_SCHEMA
from isobar.sinks.archive import archive_deltas, read_archive
from isobar.sinks.partitioned import (
    PARTITION,
    ensure_store,
    merge_into_dates,
    read_partitioned_history,
    with_partition,
)
from isobar.sinks.run_log import append_run_log, run_log_row
from isobar.sinks.versions import is_published, publish_history, read_history
from isobar.sources.observation_text import read_delta_csv
from isobar.sources.payloads import store_parsed
from isobar.storage import exists, scratch_dir, work_root


@dataclass(frozen=True)
class RunPaths:
    """Where a run keeps its outputs."""

    archive: str
    history: str
    log: str
    quarantine: str | None = None
    requests: str | None = None
    answers: str | None = None
    withdrawn: str | None = None


# Turns the request table of a run time into rows of the fetch log, such as
# ``lambda requests, run_ts: fetch_payloads(requests, http_fetcher(), run_ts)``.
Fetch = Callable[[DataFrame, Any], DataFrame]


class PollFailed(RuntimeError):
    """Too many requests of a poll run failed."""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _run_text(run_ts) -> str:
    if isinstance(run_ts, _dt.datetime):
        return run_ts.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    ts = _dt.datetime.fromisoformat(str(run_ts).replace("Z", "+00:00"))
    return ts.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _publish_counted(merged: DataFrame, paths: RunPaths, run: str, replace: bool = False) -> int:
    """Publish a version and return its row count, observed during the write."""
    spark = merged.sparkSession
    if not replace and is_published(spark, paths.history, run):
        return read_history(spark, paths.history, run).count()
    seen = Observation(f"rows_after_{run}")
    publish_history(merged.observe(seen, F.count(F.lit(1)).alias("n")), paths.history, run, replace)
    return int(seen.get["n"])


def merge_and_publish(
    spark: SparkSession,
    history: DataFrame,
    delta: DataFrame,
    run_ts,
    paths: RunPaths,
    mode: str = "current",
    layout: str = "versions",
    replace: bool = False,
) -> DataFrame:
    """Merge a delta into the history, store the result and log the run.

    ``layout="versions"`` publishes the whole merged history as the run's new
    version (``history`` is the version being read).  ``layout="by_date"`` keeps
    the history at ``paths.history`` partitioned by observation date, seeded
    from ``history`` on first use, and rewrites only the dates the delta holds,
    through a staged, committed copy; use it when the history is large.  The
    run id is derived from ``run_ts``.  A run that is already published is taken for a
    retry and changes nothing; with ``replace`` it is a replay, whose result takes the
    place of the earlier version and is logged once more.  A failure logs a FAILED record
    and is raised again.  Returns the stored history.
    """
    run = _run_text(run_ts)
    started = _now()
    delta_rows = rows_before = 0
    try:
        delta_rows = delta.count()
        if layout == "by_date":
            ensure_store(spark, paths.history, history)
            rows_before = read_partitioned_history(spark, paths.history).count()
            dates = with_partition(delta).select(PARTITION).distinct()
            merge_into_dates(
                spark, paths.history, run, dates, lambda rows: merge_history(rows, delta, run_ts, mode=mode)
            )
            rows_after = read_partitioned_history(spark, paths.history).count()
        elif layout == "versions":
            rows_before = history.count()
            merged = merge_history(history, delta, run_ts, mode=mode)
            rows_after = _publish_counted(merged, paths, run, replace)
        else:
            raise ValueError(f"unknown layout: {layout!r}")
        record = run_log_row(spark, run, started, _now(), delta_rows, rows_before, rows_after)
        append_run_log(record, paths.log, again=replace)
    except Exception:
        append_run_log(
            run_log_row(spark, run, started, _now(), delta_rows, rows_before, rows_before, "FAILED"), paths.log
        )
        raise
    if layout == "by_date":
        return read_partitioned_history(spark, paths.history).select(*OBSERVATION_COLUMNS)
    return read_history(spark, paths.history, run)


def poll_run(
    spark: SparkSession,
    catalogue: DataFrame,
    airport_pages: DataFrame,
    fetch_log: DataFrame | None,
    history: DataFrame,
    run_ts,
    paths: RunPaths,
    country: str = "AU",
    layout: str = "versions",
    fetch: Fetch | None = None,
    max_failed_share: float = 0.5,
) -> DataFrame:
    """One whole poll run; returns the new history.

    The station list and request table are built from the catalogue and the code
    pages.  With ``fetch`` the run fetches its requests itself (see
    :func:`fetch_requests`) and ``fetch_log`` may be None; otherwise the rows of
    ``fetch_log`` with this ``run_ts`` are its answers.  Bodies are parsed once;
    rejected fetches are counted as the observed metric ``poll_run_fetches``.
    """
    ts = as_timestamp(run_ts)
    run = _run_text(run_ts)
    requests = request_table(station_list(catalogue, airport_pages, country))
    if paths.requests:
        write_by_run(requests, paths.requests, run)
    if fetch:
        fetch_log = fetch_requests(requests, fetch, run_ts, paths, max_failed_share)
    fetches = store_parsed(fetch_log.where(F.col("run_ts") == ts), metrics="poll_run_fetches")
    if paths.quarantine:
        write_by_run(fetch_rejects(fetches, keep_body=True), paths.quarantine, run)
    delta = build_delta(fetches, airport_pages, country)
    archive_deltas(delta, paths.archive, run)
    archived = read_archive(spark, paths.archive, run).select(*OBSERVATION_COLUMNS)
    return merge_and_publish(spark, history, archived, run_ts, paths, layout=layout)


def fetch_requests(requests: DataFrame, fetch: Fetch, run_ts, paths: RunPaths, max_failed_share: float = 0.5) -> DataFrame:
    """Fetch a run's requests once and keep the answers, failed ones included, as a table.

    Answers are kept below ``paths.answers`` by run id, or else in the scratch folder.
    Raises :class:`PollFailed`, with a FAILED record in the log, if more than
    ``max_failed_share`` of the requests got no answer with status 200.
    """
    spark = requests.sparkSession
    started, run = _now(), _run_text(run_ts)
    root = paths.answers or scratch_dir(spark, "fetches")
    write_by_run(fetch(requests, run_ts), root, run)
    answers = read_answers(spark, root).where(F.col("run_id") == run).drop("run_id")
    failed = F.count(F.when(F.coalesce(F.col("status") != 200, F.lit(True)), 1))
    n_failed, n = answers.agg(failed, F.count(F.lit(1))).first()
    if n_failed > max_failed_share * n:
        append_run_log(run_log_row(spark, run, started, _now(), 0, 0, 0, "FAILED"), paths.log)
        raise PollFailed(f"{n_failed} of {n} requests failed")
    return answers


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """All answers kept below ``root``: the fetch log with its ``run_id``."""
    return spark.read.schema(StructType([*FETCH_LOG_SCHEMA.fields, StructField("run_id", StringType())])).parquet(root)


def poll_service(
    spark: SparkSession,
    catalogue: DataFrame,
    airport_pages: DataFrame,
    history: DataFrame,
    polls: Iterable,
    fetch: Fetch,
    paths: RunPaths,
    country: str = "AU",
) -> DataFrame:
    """Poll the weather service at each of ``polls`` (run times, in order); returns the history after the last.

    Each poll is a :func:`poll_run` on the history that the last successful one left,
    ``history`` at first.  A poll with too many failed requests is logged as FAILED and
    leaves the history as it is; the next one goes on from there.
    """
    for run_ts in polls:
        try:
            history = poll_run(spark, catalogue, airport_pages, None, history, run_ts, paths, country, fetch=fetch)
        except PollFailed:
            continue
    return history


def write_by_run(df: DataFrame, root: str, run: str) -> None:
    """Write a run's table under ``root/run_id=<id>``, replacing only that run's folder."""
    (
        df.withColumn("run_id", F.lit(run))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )


def replay_delta_files(spark: SparkSession, history: DataFrame, delta_path: str, run_ts, paths: RunPaths) -> DataFrame:
    """Merge saved delta files (pipe-delimited text with header) without fetching weather.

    Replaying a run again, with mended files, replaces its version.
    """
    delta = read_delta_csv(spark, delta_path).select(*OBSERVATION_COLUMNS)
    return merge_and_publish(spark, history, delta, run_ts, paths, replace=True)


def bootstrap_history(spark: SparkSession, delta: DataFrame, run_ts, paths: RunPaths) -> DataFrame:
    """First run: merge the delta into an empty history, publish it and log ``rows_before`` 0."""
    empty = spark.createDataFrame([], OBSERVATION_SCHEMA)
    return merge_and_publish(spark, empty, delta.select(*OBSERVATION_COLUMNS), run_ts, paths)


def fold_runs(
    spark: SparkSession,
    history: DataFrame,
    deltas: DataFrame,
    runs: DataFrame,
    paths: RunPaths,
    order: str = "run_ts",
) -> DataFrame:
    """Fold many runs' deltas into ``history`` in run order, in one job; returns the final history.

    ``deltas`` has the 17 columns plus ``order`` and ``run_ts`` (the run time of
    the delta that holds the row); ``runs`` lists every run (``order`` and
    ``run_ts``), including runs whose delta is empty.  Writes one run-log record
    per run and publishes the final history as the version of the last run.
    """
    started = _now()
    last = runs.agg(F.max_by("run_ts", order).alias("t")).first()
    final_run = _run_text(last["t"]) if last and last["t"] is not None else "00000000T000000Z"
    base = history.count()
    try:
        fold = fold_deltas(history, deltas, order, "run_ts", materialize=True)
        _publish_counted(fold.history, paths, final_run)
        append_run_log(run_records(base, fold.added, runs, order, started, _now()), paths.log)
    except Exception:
        append_run_log(run_log_row(spark, final_run, started, _now(), 0, base, base, "FAILED"), paths.log)
        raise
    return read_history(spark, paths.history, final_run)


def run_records(
    base: int,
    added: DataFrame,
    runs: DataFrame,
    order: str,
    started: _dt.datetime,
    ended: _dt.datetime,
) -> DataFrame:
    """Run-log records of a fold: delta size and history sizes before and after each run.

    ``base`` is the history size before the first run and ``added`` the rows each
    run adds.  A merge only adds rows, so the size after a run is ``base`` plus
    a running sum over the runs, which are few: they grow with time, not with
    data volume, so the running window over all runs is small.
    """
    per_run = runs.select(order, "run_ts").distinct().join(added, order, "left").select(
        order,
        "run_ts",
        F.coalesce("delta_rows", F.lit(0)).cast("long").alias("delta_rows"),
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("_added"),
    )
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.lit(base) + F.sum("_added").over(running)
    return per_run.select(
        run_id("run_ts").alias("run_id"),
        F.lit(started).cast("timestamp").alias("started"),
        F.lit(ended).cast("timestamp").alias("ended"),
        "delta_rows",
        (after - F.col("_added")).cast("long").alias("rows_before"),
        after.cast("long").alias("rows_after"),
        F.lit("FIN").alias("status"),
    ).select(*RUN_LOG_SCHEMA.fieldNames())


def poll_runs_in_order(
    spark: SparkSession,
    airport_pages: DataFrame,
    fetch_log: DataFrame,
    history: DataFrame,
    paths: RunPaths,
    country: str = "AU",
) -> DataFrame:
    """Fold every poll run of the fetch log into the history, in run order.

    All runs' deltas are built and archived in one write (partitioned by run
    id); the fold reads them back from the archive.
    """
    delta = build_delta(fetch_log, airport_pages, country)
    archive_deltas(delta, paths.archive)
    archived = read_archive(spark, paths.archive).select(*OBSERVATION_COLUMNS, F.col("Create_Timestamp").alias("run_ts"))
    runs = fetch_log.select("run_ts").distinct()
    return fold_runs(spark, history, archived, runs, paths, order="run_ts")


def replay_saved_runs(spark: SparkSession, history: DataFrame, delta_lines: DataFrame, paths: RunPaths) -> DataFrame:
    """Replay every saved delta run in run-id order, one merge per run id.

    The run id is the first 16 characters of the file name; all files of a run
    form one delta, stamped with the run id's time.  Withdrawn runs are left out.
    """
    deltas = saved_deltas(delta_lines)
    if paths.withdrawn and exists(spark, paths.withdrawn):
        deltas = join_small(deltas, spark.read.schema("run_key string").parquet(paths.withdrawn).distinct(), "run_key", "left_anti")
    runs = deltas.select("run_key", "run_ts").distinct()
    return fold_runs(spark, history, deltas, runs, paths, order="run_key")


def saved_deltas(delta_lines: DataFrame) -> DataFrame:
    """Typed lines of saved delta files with the run id (``run_key``) and run time of their file."""
    rid = F.substring("delta_name", 1, 16)
    return delta_lines.select(*OBSERVATION_COLUMNS, rid.alias("run_key"), parse_run_id(rid).alias("run_ts"))


def growth_by_run(history: DataFrame, delta_lines: DataFrame) -> DataFrame:
    """Rows that each saved run adds to the history when all are replayed in order.

    Returns ``run_id, inserted`` (under keys without a live row), ``new_versions``
    (corrections of live readings) and ``rows_added``, their sum.
    """
    growth = fold_deltas(history, saved_deltas(delta_lines), "run_key", "run_ts", materialize=True).growth
    added = (F.col("inserted") + F.col("new_versions")).alias("rows_added")
    return growth.select(F.col("run_key").alias("run_id"), "inserted", "new_versions", added)


def withdraw_run(spark: SparkSession, history: DataFrame, delta_lines: DataFrame, replayed: DataFrame, run: str, paths: RunPaths) -> DataFrame:
    """Take run ``run`` out of the history, as if it had never been merged; returns the repaired history.

    ``replayed`` is the history to repair, ``history`` the one from before the saved
    runs and ``delta_lines`` their typed lines.  Only readings that the run holds are
    replayed, without it; all other rows stay as they are.  Rows without a whole key never
    meet others, so those of the run are the only ones to go.  The result is published as
    a new version of the last run, and later replays with these ``paths`` leave the run out.
    """
    deltas = saved_deltas(delta_lines).withColumn("_whole", key_present(KEY_COLUMNS))
    faulty = deltas.where(F.col("run_key") == run)
    keys = faulty.where("_whole").select(*KEY_COLUMNS).distinct().withColumn("_held", F.lit(True))
    work_root(spark)
    keys = keys.checkpoint()

    def held(rows: DataFrame) -> DataFrame:
        return join_small(rows, keys.drop("_held"), list(KEY_COLUMNS), "left_semi")

    others = join_small(replayed, keys, list(KEY_COLUMNS), "left").where("_held is null").select(*OBSERVATION_COLUMNS)
    # Equal rows without a whole key may come from several runs; only as many go as the run brought.
    loose = faulty.where(~F.col("_whole")).select(*OBSERVATION_COLUMNS)
    others = others.where(key_present(KEY_COLUMNS)).unionByName(others.where(~key_present(KEY_COLUMNS)).exceptAll(loose))
    again = fold_deltas(held(history), held(deltas.where(F.col("run_key") != run)), "run_key", "run_ts", materialize=True).history
    last = deltas.where(F.col("run_key") != run).agg(F.max("run_key")).first()[0] or run
    publish_history(others.unionByName(again), paths.history, last, replace=True)
    if paths.withdrawn:
        spark.createDataFrame([(run,)], "run_key string").write.mode("append").parquet(paths.withdrawn)
    return read_history(spark, paths.history, last)
