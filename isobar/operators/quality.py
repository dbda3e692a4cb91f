"""Data-quality checks of the raw inputs and of saved deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.joins import join_small
from isobar.schemas import KEY_COLUMNS, TRACKED_COLUMNS
from isobar.sources.observation_text import NUMERIC_TEXT_COLUMNS, type_delta_lines, unparsed_fields
from isobar.sources.payloads import parse_weather_payloads, weather_responses

# Reject reasons of a fetch, in the order they are tested.
REJECT_REASONS: tuple[str, ...] = ("timeout", "http_error", "bad_json", "no_conditions")


def dedup_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id; repeated landings of a fetch are identical copies."""
    return fetches.dropDuplicates(["fetch_id"])


def _has_conditions(response):
    return F.coalesce(F.size(response["weather"]) > 0, F.lit(False))


def fetch_rejects(fetches: DataFrame, keep_body: bool = False) -> DataFrame:
    """Fetches that yield no observation row, with the first reason that applies.

    Reasons: timeout, http_error, bad_json, no_conditions (parsed, but no
    response has a non-empty weather array).  With ``keep_body`` the raw body and
    error are kept, for a quarantine table.  Repeated landings count once.
    """
    return classify_rejects(fetches, keep_body).dropDuplicates(["fetch_id"])


def classify_rejects(fetches: DataFrame, keep_body: bool = False) -> DataFrame:
    """Row-wise part of :func:`fetch_rejects`: each rejected fetch row with its reason."""
    classified = parse_weather_payloads(fetches).withColumn(
        "_usable", F.exists(F.coalesce(F.col("responses"), F.array()), _has_conditions)
    )
    reason = F.coalesce(F.col("reject"), F.when(~F.col("_usable"), F.lit("no_conditions")))
    extra = ["status", "body", "error"] if keep_body else []
    return classified.select("fetch_id", "run_ts", "city_id", reason.alias("reason"), *extra).where(
        F.col("reason").isNotNull()
    )


def rejects_per_run(fetches: DataFrame) -> DataFrame:
    """Rejected fetches per poll run and reason (``run_ts, reject, rejects``), repeated landings once."""
    rejected = parse_weather_payloads(fetches).where(F.col("reject").isNotNull()).select("fetch_id", "run_ts", "reject")
    return rejected.dropDuplicates(["fetch_id"]).groupBy("run_ts", "reject").agg(F.count(F.lit(1)).alias("rejects"))


def delta_line_problems(lines: DataFrame) -> DataFrame:
    """Saved delta lines that cannot enter the history cleanly: (line, reason, column).

    ``null_key``: a key column is NULL after typing; ``bad_number``: a numeric
    column holds text that does not parse.  Clean lines give no row.
    """
    typed = type_delta_lines(lines)
    null_keys = typed.select(
        "delta_name",
        "line_no",
        F.explode(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in KEY_COLUMNS])).alias("column"),
    ).where(F.col("column").isNotNull())
    bad = unparsed_fields(lines, NUMERIC_TEXT_COLUMNS)
    return null_keys.select("delta_name", "line_no", F.lit("null_key").alias("reason"), "column").unionByName(
        bad.select("delta_name", "line_no", F.lit("bad_number").alias("reason"), "column")
    )


def quarantine_lines(lines: DataFrame, problems: DataFrame) -> DataFrame:
    """The flagged delta lines as written, one row each, with their (reason, column) list.

    Problems are few per line, so they are gathered per line; the lines table
    is joined on its key (file name, line number).
    """
    per_line = problems.groupBy("delta_name", "line_no").agg(
        F.collect_list(F.struct("reason", "column")).alias("problems")
    )
    return lines.join(per_line, ["delta_name", "line_no"], "inner")


def catalogue_checks(catalogue: DataFrame) -> DataFrame:
    """Six quality counts of the city catalogue (0 when none), as (check, row_count).

    One grouping by id gives per-id counts of every row-level check, so repeated
    ids and the row checks come out of the same pass.
    """
    name = F.col("name")
    blank = name.isNull() | F.regexp_like(name, F.lit("^\\s*$"))
    padded = ~blank & F.regexp_like(name, F.lit("^\\s|\\s$"))
    bad_country = F.col("country").isNull() | ~F.regexp_like(F.col("country"), F.lit(r"\A[A-Z]{2}\z"))
    per_id = catalogue.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(blank, 1)).alias("_blank"),
        F.count(F.when(F.coalesce(padded, F.lit(False)), 1)).alias("_padded"),
        F.count(F.when(bad_country, 1)).alias("_bad_country"),
    )
    totals = per_id.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_n"))).alias("null_id"),
        F.sum(F.when(F.col("id") != F.floor(F.col("id")), F.col("_n"))).alias("fractional_id"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias("repeated_id"),
        F.sum("_blank").alias("blank_name"),
        F.sum("_padded").alias("padded_name"),
        F.sum("_bad_country").alias("bad_country"),
    )
    checks = ["null_id", "fractional_id", "repeated_id", "blank_name", "padded_name", "bad_country"]
    stack = ", ".join(f"'{c}', coalesce(cast({c} as bigint), 0L)" for c in checks)
    return totals.select(F.expr(f"stack({len(checks)}, {stack}) as (check, row_count)"))


def usable_fetch_ids(fetches: DataFrame) -> DataFrame:
    """Fetches that give at least one flattened observation row: fetch_id, run_ts, city_id."""
    r = weather_responses(fetches).where(F.size("weather") > 0)
    return r.select("fetch_id", "run_ts", "city_id").distinct()


def delta_file_status(delta_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per saved delta file: lines, merged, corrections, new_keys and null_key counts.

    Each line is compared with the live history rows of its key (NULL equal to
    NULL): already merged (an equal live row exists), a correction (its key has
    live rows, none equal) or new.  Only history rows of keys the lines hold
    are read into the joins (picked map-side when the key set can be
    broadcast), and live keys and tuples are reduced to distinct values first.
    """
    key_ok = F.col("City_Id").isNotNull() & F.col("Source_Date_Time").isNotNull()
    line_keys = delta_lines.where(key_ok).select(*KEY_COLUMNS).distinct()
    live = join_small(history.where((F.col("Record_Delete_Flag") == 0) & key_ok), line_keys, list(KEY_COLUMNS), "left_semi")
    live_tuples = live.select(*KEY_COLUMNS, F.struct(*TRACKED_COLUMNS).alias("_t")).distinct().withColumn(
        "_same", F.lit(True)
    )
    live_keys = live.select(*KEY_COLUMNS).distinct().withColumn("_known", F.lit(True))
    lines = delta_lines.select("delta_name", *KEY_COLUMNS, F.struct(*TRACKED_COLUMNS).alias("_t"), key_ok.alias("_ok"))
    joined = lines.join(live_tuples, [*KEY_COLUMNS, "_t"], "left").join(live_keys, list(KEY_COLUMNS), "left")
    return joined.groupBy("delta_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_ok") & F.col("_same").isNotNull(), 1)).alias("merged"),
        F.count(F.when(F.col("_ok") & F.col("_same").isNull() & F.col("_known").isNotNull(), 1)).alias(
            "corrections"
        ),
        F.count(F.when(F.col("_ok") & F.col("_known").isNull(), 1)).alias("new_keys"),
        F.count(F.when(~F.col("_ok"), 1)).alias("null_key"),
    )
