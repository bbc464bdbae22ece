"""Table outputs: typed reports, alerts, winners and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table, so nothing is computed twice."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
