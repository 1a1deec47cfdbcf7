"""Sinks: JSON Lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON Lines), keyed by column name, NULLs kept as null.

    Spark drops NULL fields by default; ``ignoreNullFields`` false keeps them so every
    object carries every column.  A rerun replaces the folder.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
