"""Typed report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtime.schema import REPORT_FIELDS


def read_position_reports(spark: SparkSession, path: str) -> DataFrame:
    """The typed report feed: one row per delivered record (Parquet)."""
    return spark.read.parquet(path)


def typed_reports(df: DataFrame) -> DataFrame:
    """The nine report fields, in line order."""
    return df.select(*REPORT_FIELDS)
