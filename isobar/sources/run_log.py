"""Run log lines: ``started|ended|delta_name|delta_rows|rows_before|rows_after|status``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions import parse_run_id

RUN_STATUSES = ("FIN", "FAILED")


def read_run_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read run-log files as one ``line`` per text line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_run_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Type run-log lines; adds ``valid`` and the seven typed fields.

    A line is valid when it has exactly seven ``|`` fields: two compact UTC run
    ids, a delta name, three non-negative integers and the status FIN or FAILED.
    Filter on ``valid`` to keep the run records; the rest are rejects.
    """
    parts = F.split(F.col(line), "\\|", -1)

    def field(i: int):
        return F.try_element_at(parts, F.lit(i + 1))

    def count(i: int):
        text = field(i)
        return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))

    typed = lines.select(
        F.col(line),
        F.size(parts).alias("_n"),
        parse_run_id(field(0)).alias("started"),
        parse_run_id(field(1)).alias("ended"),
        field(2).alias("delta_name"),
        count(3).alias("delta_rows"),
        count(4).alias("rows_before"),
        count(5).alias("rows_after"),
        field(6).alias("status"),
    )
    valid = (
        (F.col("_n") == 7)
        & F.col("started").isNotNull()
        & F.col("ended").isNotNull()
        & F.col("delta_rows").isNotNull()
        & F.col("rows_before").isNotNull()
        & F.col("rows_after").isNotNull()
        & F.col("status").isin(*RUN_STATUSES)
    )
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_n")
