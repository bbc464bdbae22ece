"""Shards brought to new capacities by a minimum-cost flow, rewriting affected files only.

Each old shard is a run of documents, file after file.  A flow from old sizes to new
capacities says how many bytes leave which shard for which, at the least cost; the end
of each run leaves, so most files stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from roadtime.llm.common import stored


def cheapest_transfers(sizes: list[int], capacities: list[int], costs: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old shard to each new one, at the least total cost.

    ``capacities`` must sum to at least ``sizes``.  A byte that stays costs nothing and
    any other 1, unless ``costs`` says otherwise.  Solved by successive shortest paths.
    """
    n, m = len(sizes), len(capacities)
    costs = 1.0 - np.eye(n, m) if costs is None else costs
    flow, supply, room = np.zeros((n, m), np.int64), np.array(sizes, np.int64), np.array(capacities, np.int64)
    if supply.sum() > room.sum():
        raise ValueError("the capacities hold less than the shards")
    while supply.any():
        old, new = np.where(supply > 0, 0.0, np.inf), np.full(m, np.inf)
        from_old, from_new = np.zeros(m, int), np.full(n, -1)
        for _ in range(n + m):
            reach = old[:, None] + costs
            better = reach.min(axis=0) < new - 1e-9
            new, from_old = np.where(better, reach.min(axis=0), new), np.where(better, reach.argmin(axis=0), from_old)
            back = np.where(flow > 0, new[None, :] - costs, np.inf)
            closer = back.min(axis=1) < old - 1e-9
            old, from_new = np.where(closer, back.min(axis=1), old), np.where(closer, back.argmin(axis=1), from_new)
            if not better.any() and not closer.any():
                break
        j = int(np.where(room > 0, new, np.inf).argmin())
        path, end = [], j
        while True:
            i = int(from_old[end])
            path.append((i, end, 1))
            if from_new[i] < 0:
                break
            end = int(from_new[i])
            path.append((i, end, -1))
        amount = min(supply[i], room[j], *(flow[a, b] for a, b, way in path if way < 0))
        for a, b, way in path:
            flow[a, b] += way * amount
        supply[i] -= amount
        room[j] -= amount
    return flow


@dataclass
class Resharded:
    """``assigned`` has one row per document; the new layout is ``kept_files`` where they are and ``new_folder``."""

    assigned: DataFrame
    kept_files: DataFrame
    new_folder: str


def _target(flow: np.ndarray, shard: Column, middle: Column) -> Column:
    """The new shard of the document whose middle byte lies at ``middle`` of its old shard."""
    out = F.when(F.lit(False), F.lit(0))
    for i, row in enumerate(flow):
        order = [i] * (i < len(row)) + [j for j in range(len(row)) if j != i]
        end = 0
        for j in (j for j in order if row[j]):
            end += int(row[j])
            out = out.when((shard == i) & (middle < end), F.lit(j))
    return out.otherwise(shard)


def reshard(layout: DataFrame, shards: int, new_folder: str) -> Resharded:
    """Bring a table of files, dealt by a column ``shard``, to ``shards`` shards of near equal bytes.

    ``layout`` is read from Parquet and has ``doc_id``, ``text`` and ``shard`` from 0 on;
    a document weighs the UTF-8 bytes of its text plus 1.  A shard that goes away gives
    all its documents.  Files from which a document leaves are written anew, by new shard,
    below ``new_folder``, which must not exist; no file is changed or removed.

    ``assigned`` has ``doc_id, size, text_crc32, shard, slot``; slots number a shard's
    documents from 0.  Null texts weigh 1; repeated rows are documents of their own.  An
    empty table gives no rows and no files.
    """
    row = layout.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.col("shard").cast("int").alias("old"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    row = stored(row, "document-sizes")
    files = row.groupBy("old", "file").agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("old").orderBy("file")) - F.col("bytes")
    files = stored(files.select("file", "old", "bytes", before.alias("before")), "shard-files")
    sizes = {r.old: r.bytes for r in files.groupBy("old").agg(F.sum("bytes").alias("bytes")).collect()}  # one row per shard
    old = [sizes.get(k, 0) for k in range(max([*sizes, shards - 1]) + 1)]
    flow = cheapest_transfers(old, [(sum(old) + k) // shards for k in range(shards)])
    # Rounded down, so the middle of a document of one byte still lies inside its shard.
    inside = F.sum("size").over(Window.partitionBy("file").orderBy("row")) - F.ceil(F.col("size") / 2)
    placed = row.withColumn("inside", inside).join(files.select("file", "before"), "file")
    placed = stored(placed.select("doc_id", "size", "text_crc32", "old", "file", "row", _target(flow, F.col("old"), F.col("before") + F.col("inside")).alias("shard")), "placed")
    # In each file the documents of one new shard are a run of rows.
    runs = placed.groupBy("file", "old", "shard").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.count("*").alias("n"))
    start = F.sum("n").over(Window.partitionBy("shard").orderBy("old", "file")) - F.col("n")
    runs = stored(runs.withColumn("start", start), "file-runs")
    slots = placed.join(runs.select("file", "shard", "first", "start"), ["file", "shard"])
    assigned = slots.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row") - F.col("first")).alias("slot"))
    affected = stored(runs.where("old <> shard").select("file").distinct(), "affected-files")
    moved = runs.join(affected, "file", "left_semi").select(F.col("file").alias("from_file"), F.col("shard").alias("new_shard"), "first", "last")
    texts = layout.withColumns({"from_path": F.col("_metadata.file_path"), "from_row": F.col("_metadata.row_index")}).drop("shard")
    texts = texts.join(moved, (F.col("from_path") == F.col("from_file")) & F.col("from_row").between(F.col("first"), F.col("last")))
    kept = [c for c in layout.columns if c != "shard"]
    texts.select(*kept, F.col("new_shard").alias("shard")).write.partitionBy("shard").parquet(new_folder)
    return Resharded(assigned, files.join(affected, "file", "left_anti").select("file", "old"), new_folder)


def even_shards(spark: SparkSession, layout: str, schema: StructType, new_folder: str, shards: int = 8) -> DataFrame:
    """Documents of a sharded folder after their shards were made equal in bytes; a folder without files gives no rows."""
    done = reshard(spark.read.schema(schema).parquet(layout), shards, new_folder).assigned
    return done.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
