"""Starting and finishing streaming queries with exactly-once file output."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, rocksdb: bool = False, count_state: bool = False):
    """Temporarily set what a new streaming query records in its checkpoint.

    The shuffle width (``n``), the state store and the watermark policy are fixed
    for the life of a checkpoint, so they are chosen at first start.  ``rocksdb`` keeps window and
    join state in RocksDB on local disk instead of the executor heap, which is what
    large per-vehicle state needs.  To count what it holds, it would look up
    every row before a write, so only ``count_state`` has it do so.
    """
    # Every branch of the braking chain reads one source under one watermark
    # definition, and Catalyst may push a filter (``speed < 10``) below the watermark
    # on the report branch.  "max" guarantees that such a filtered branch can never
    # hold the shared watermark back to its newest row: the watermark follows the
    # newest report of all, which is the watermark the chain means.
    settings = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
    if n:
        settings["spark.sql.shuffle.partitions"] = str(n)
    if rocksdb:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = str(count_state).lower()
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_to_files(df: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet",
                   available_now: bool = True, partitions: int | None = None,
                   query_name: str | None = None, rocksdb: bool = True, count_state: bool = False) -> StreamingQuery:
    """Append a stream to a file sink; the sink's log and the checkpoint make it exactly-once.

    ``available_now`` processes what is there and stops, so a scheduled job can be
    rerun on the same checkpoint to pick up only new files.  ``count_state`` has its progress
    tell how many rows its state holds.
    """
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", sink_path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(df.sparkSession, partitions, rocksdb, count_state):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
