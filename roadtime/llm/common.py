"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadtime.session import hadoop_fs, scratch_path

#: Tables written by ``stored`` since each open ``scratch_tables`` block began.
_written: list[list[str]] = []


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside, once the block is done.

    What is needed afterwards is stored with ``keep``; an outer block removes it, if there is one.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            fs, folder = hadoop_fs(spark, path)
            fs.delete(folder, True)


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return the written table.

    Later steps read the files instead of recomputing what came before, also after
    an executor is lost, and a join on the result gets a shuffle of its own, which
    adaptive execution can split where a key is hot.
    """
    path = scratch_path(df.sparkSession, purpose)
    owners = _written[:-1] if keep else _written
    if owners:
        owners[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most ``rows`` rows, so few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``doc_id`` and ``text`` renamed out of the way, and the function that restores them.

    An operator's new columns then can't clash with what the table already holds.
    """
    names = {c: c if c in ("doc_id", "text") else f"aside_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), lambda df: df.select(*(df[new].alias(old) for old, new in names.items()))
