"""Joins stretches of time that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_spans(spans: DataFrame, gap_s: int, keys: tuple[str, ...], **measures: Column) -> DataFrame:
    """One row per run of ``spans`` (``start_s, end_s``) of equal ``keys`` that start at most ``gap_s`` after the last end.

    ``measures`` are aggregates over the joined spans.  Spans must not overlap.
    """
    in_order = Window.partitionBy(*keys).orderBy("start_s")
    apart = F.coalesce(F.try_subtract("start_s", F.lag("end_s").over(in_order)) > gap_s, F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), *(c.alias(name) for name, c in measures.items())).drop("_run")
