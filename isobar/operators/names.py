"""Place names that are nearly the same, found without comparing all with all.

Two names at most two edits apart share one of three pieces of the shorter or longer one:
two edits cannot touch all three.  So each code's name is cut into three pieces, and a
city's name is looked up by its own pieces of that length near the same place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from isobar.operators.joins import join_small
from isobar.operators.stations import airport_code_table, in_country, project_cities, station_list

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Letters and their accents as characters of their own."""
    return text.str.normalize("NFD")


def plain_name(name: Column | str) -> Column:
    """Lower case without accents, blanks trimmed and reduced to one; NULL for an empty name."""
    letters = F.regexp_replace(_decomposed(F.lower(name)), r"\p{M}+", "")
    return F.nullif(F.trim(F.regexp_replace(letters, r"[\s\p{Z}]+", " ")), F.lit(""))


def _piece(text: str, length: Column, piece: Column, shift) -> tuple[Column, Column]:
    """Start and text of a piece of a name of ``length``, taken from ``text`` at ``shift`` from its place."""
    start = F.floor(piece * length / PIECES)
    end = F.floor((piece + 1) * length / PIECES)
    return start + shift, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` name at most two edits apart, with their ``distance``.

    An edit inserts, deletes or replaces one character.  Both tables have distinct names in
    a column of their side's name.
    """
    pieces = F.explode(F.array(*[F.lit(i) for i in range(PIECES)])).alias("piece")
    cut = right.select("right", F.length("right").alias("length"), pieces)
    cut = cut.withColumn("text", _piece("right", F.col("length"), F.col("piece"), 0)[1])
    size = F.length("left")
    probes = left.select("left", F.explode(F.sequence(F.greatest(size - MAX_EDITS, F.lit(1)), size + MAX_EDITS)).alias("length"))
    probes = probes.select("*", pieces).select("*", F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))).alias("shift"))
    start, text = _piece("left", F.col("length"), F.col("piece"), F.col("shift"))
    probes = probes.where(start >= 0).select("left", "length", "piece", text.alias("text")).distinct()
    pairs = join_small(probes, cut, ["length", "piece", "text"]).select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right", MAX_EDITS)).where("distance >= 0")


def code_proposals(catalogue: DataFrame, airport_pages: DataFrame, country: str = "AU") -> DataFrame:
    """Cities that exact name matching leaves without an airport code, with the codes of nearly the same name.

    Returns ``id, name, code, code_name, distance``: one row per code at the city's smallest
    distance, at most two edits between the plain forms of the names; a city without such a
    code has one row with NULLs.
    """
    coded = station_list(catalogue, airport_pages, country).select("id").where(F.col("id").isNotNull()).distinct()
    cities = in_country(project_cities(catalogue), "country", country).where(F.col("id").isNotNull()).select("id", "name").distinct()
    cities = join_small(cities, coded, "id", "left_anti").withColumn("left", plain_name("name"))
    codes = in_country(airport_code_table(airport_pages), "country_code", country).where(F.col("code").isNotNull())
    codes = codes.select("code", F.col("name").alias("code_name")).distinct().withColumn("right", plain_name("code_name"))
    pairs = similar_names(*(side.select(name).where(F.col(name).isNotNull()).distinct() for side, name in ((cities, "left"), (codes, "right"))))
    nearest = pairs.groupBy("left").agg(F.min("distance").alias("distance"))
    proposals = pairs.join(nearest, ["left", "distance"]).join(codes, "right").select("left", "code", "code_name", "distance")
    return cities.join(proposals, "left", "left").select("id", "name", "code", "code_name", "distance")
