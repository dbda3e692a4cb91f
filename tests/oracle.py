"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as bags."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as UTC epoch microseconds and dates as ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(r[i]) for i in range(len(cols))))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            sel.append(f'epoch_us("{n}") AS "{n}"')
        elif t == "DATE":
            sel.append(f'CAST("{n}" AS VARCHAR) AS "{n}"')
        else:
            sel.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(v) for v in r) for r in rows]


def bag_diff(df: DataFrame, root: str, sql: str, limit: int = 5) -> str:
    """'' when ``df`` and the SQL result hold the same rows (as bags), else a short report."""
    con = duck(root)
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {names}"
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    if a == b:
        return ""
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"spark {len(got)} rows, sql {len(expected)} rows\nonly in spark: {extra}\nonly in sql: {missing}"
