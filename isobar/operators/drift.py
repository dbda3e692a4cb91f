"""What the weather service's answers are made of, member by member."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.sources.payloads import parse_weather_payloads
from isobar.storage import scratch_dir

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
_MEMBERS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
# A task forgets which shapes it has told after so many, so that it stays small if all answers differ.
MOST_TOLD = 10_000


def members(body: str) -> list[tuple[str, str]]:
    """Path and type of every member of an answer, each once, in order.

    An answer is one response object or an array of them.  Paths are names joined by dots;
    an array's elements add ``[]`` to its path.
    """
    answer = json.loads(body)
    found: set[tuple[str, str]] = set()
    left = [("", response) for response in (answer if isinstance(answer, list) else [answer])]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        else:
            inside = [(f"{path}[]", element) for element in value]
        found.update((place, _KINDS[type(member)]) for place, member in inside)
        left += [(place, member) for place, member in inside if isinstance(member, (dict, list))]
    return sorted(found)


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shape of every body as a number; what it stands for is told once, and again after many others."""
    told: set[int] = set()
    for batch in batches:
        numbers, meanings = [], []
        for body in batch.column("body").to_pylist():
            found = members(body)
            number = int.from_bytes(hashlib.blake2b(json.dumps(found).encode(), digest_size=8).digest(), "big", signed=True)
            numbers.append(number)
            meanings.append(None if number in told else [{"path": path, "type": kind} for path, kind in found])
            told.add(number)
        if len(told) > MOST_TOLD:
            told.clear()
        columns = [batch.column("fetch_id"), batch.column("run_ts"), pa.array(numbers, pa.int64()), pa.array(meanings, _MEMBERS)]
        yield pa.record_batch(columns, ["fetch_id", "run_ts", "shape", "members"])


def payload_members(fetches: DataFrame) -> DataFrame:
    """Every path and type that occurs in the parsed answers: ``path, type, answers, first_run, last_run``.

    ``answers`` is the number of fetches that have it.  Most answers have one of a few
    shapes, so fetches are counted by the number of their shape, and only shapes are taken
    apart.  A row per fetch is written to the scratch folder on the way.
    """
    spark = fetches.sparkSession
    accepted = parse_weather_payloads(fetches).where(F.col("reject").isNull())
    # Spark's parser allows more than the standard does; it also writes the body in standard form.
    bodies = accepted.select("fetch_id", "run_ts", F.get_json_object("body", "$").alias("body"))
    shaped = bodies.mapInArrow(_shapes, "fetch_id long, run_ts timestamp, shape long, members array<struct<path: string, type: string>>")
    path = scratch_dir(spark, "payload-shapes")
    shaped.write.parquet(path)
    shaped = spark.read.schema(shaped.schema).parquet(path)

    counted = shaped.select("fetch_id", "run_ts", "shape").dropDuplicates(["fetch_id"]).groupBy("shape").agg(
        F.count(F.lit(1)).alias("answers"), F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run")
    )
    shapes = shaped.where(F.col("members").isNotNull()).select("shape", "members").dropDuplicates(["shape"])
    taken_apart = counted.join(shapes, "shape").select(F.explode("members").alias("member"), "answers", "first_run", "last_run")
    return taken_apart.groupBy("member.path", "member.type").agg(
        F.sum("answers").alias("answers"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run")
    )
