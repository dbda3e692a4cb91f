"""Physical plans: no Python per row, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

from isobar import jobs
from isobar.operators.merge import merge_history
from isobar.sources import type_delta_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python_no_cartesian(plan: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_delta_build_stays_in_the_jvm_and_broadcasts_the_code_list(spark, sf_small):
    plan = _plan(jobs.delta_build(spark, sf_small))
    _no_python_no_cartesian(plan)
    assert "BroadcastHashJoin" in plan


def test_merge_broadcasts_the_delta_keys_and_never_crosses(spark, sf_small):
    history = jobs.table(spark, sf_small, "observation_history")
    delta = type_delta_lines(jobs.table(spark, sf_small, "delta_files"))
    plan = _plan(merge_history(history, delta, "2024-03-02T00:00:00Z"))
    _no_python_no_cartesian(plan)
    assert "BroadcastHashJoin" in plan


def test_merge_without_broadcast_when_the_key_set_is_large(spark, sf_small):
    history = jobs.table(spark, sf_small, "observation_history")
    delta = type_delta_lines(jobs.table(spark, sf_small, "delta_files"))
    # Past the row bound the merge does not ask for a broadcast; with Spark's own
    # size-based broadcast also off, the joins shuffle.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(merge_history(history, delta, "2024-03-02T00:00:00Z", max_broadcast_keys=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    _no_python_no_cartesian(plan)
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


def test_views_prune_columns_and_push_filters(spark, sf_small):
    plan = _plan(jobs.history_current_view(spark, sf_small))
    assert "PushedFilters: [IsNotNull(Record_Delete_Flag), EqualTo(Record_Delete_Flag,0)]" in plan
    plan = _plan(jobs.condition_frequency(spark, sf_small))
    assert "ReadSchema: struct<Conditions:string,Source_Date_Time:bigint,City_Id:bigint,Record_Delete_Flag:int>" in plan


def test_fetch_reports_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.landing_delay_quantiles(spark, sf_small))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fold_plan_has_no_cartesian_and_windows_by_key(spark, sf_small):
    from pyspark.sql import functions as F

    from isobar.operators.merge import fold_deltas
    from isobar.schemas import OBSERVATION_COLUMNS

    history = jobs.table(spark, sf_small, "observation_history")
    lines = type_delta_lines(jobs.table(spark, sf_small, "delta_files"))
    deltas = lines.select(*OBSERVATION_COLUMNS, F.substring("delta_name", 1, 16).alias("run"), F.col("Create_Timestamp").alias("t"))
    fold = fold_deltas(history, deltas, "run", "t")
    plan = _plan(fold.history)
    _no_python_no_cartesian(plan)
    # Every window is partitioned by the reading key, never over the whole table:
    # a window line ends with "[partition keys], [order keys]".
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows
    for line in windows:
        partition = line.rstrip().rsplit("], [", 2)[-2]
        assert partition.startswith("City_Id"), partition[:80]
