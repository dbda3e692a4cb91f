"""Named SQL views over the collector's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(**frames: DataFrame) -> list[str]:
    """Expose DataFrames to ``spark.sql`` under the given names; returns the names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)
