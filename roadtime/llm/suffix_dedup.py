"""Long repeated byte strings removed across all documents, by a cover of sampled suffixes.

Sorting every suffix of a corpus moves many times its size.  A difference cover avoids
that: a sample of positions such that any two equal strings have sampled positions at
the same distance from their starts.  Here the sample is chosen by content, the smallest
hash in every window, which keeps one position in forty.  Sampled suffixes are named by
what they and their surroundings say, equal names are folded into their first
occurrence, and only where one sampled string has different surroundings are the
remaining suffixes compared, by their prefixes of the full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadtime.llm.common import slices, stored, table

GRAM = 34  # bytes of a sampled string
BLOCK = 1 << 19  # suffixes handled at once, so a very long text needs little memory
_BASE = 0x9E3779B97F4A7C15 | 5
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """64-bit hashes of any substrings of one block of bytes."""

    def __init__(self, data: np.ndarray):
        if not _powers:
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                each = np.full(BLOCK + 4096, np.uint64(base))
                each[0] = 1
                _powers.append(np.multiply.accumulate(each))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _powers[0][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * _powers[1][start])


def _sampled(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of suffixes that share a sampled string: its name, the run's name, first suffix and number."""
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at:at + BLOCK + length - 1]
        hashes = _Hashes(part)
        grams = hashes.of(np.arange(len(part) - GRAM + 1), GRAM)
        width = length - GRAM + 1
        low, span = (grams & ~np.uint64(2**20 - 1)) | np.arange(len(grams), dtype=np.uint64), 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[:span - width], low[width - span:])
        chosen = (low & np.uint64(2**20 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        number = np.diff(first, append=len(chosen))
        anchor = chosen[first]
        around = hashes.of(first, number + length - 1) ^ _mixed((anchor - first + 256 * number).astype(np.uint64))
        yield grams[anchor].view(np.int64), around.view(np.int64), first + at, number


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[list[np.ndarray]] = [[], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = _bytes(text.as_py())
                for name, around, first, number in _sampled(data, length):
                    for column, value in zip(rows, (name, around, np.full(len(name), doc), first * 256 + number), strict=True):
                        column.append(value)
            if rows[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in rows], names=["name", "around", "doc_id", "run"])

    return run


def _prefixes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            rows: list[list[np.ndarray]] = [[], [], []]
            for doc, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data, runs = _bytes(text), np.sort(np.array(runs, np.int64))
                first, number = runs // 256, runs % 256
                starts = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
                for at in range(0, len(data), BLOCK):
                    here = starts[(starts >= at) & (starts < at + BLOCK)]
                    if len(here):
                        found = _Hashes(data[at:at + BLOCK + length]).of(here - at, length)
                        for column, value in zip(rows, (found.view(np.int64), np.full(len(here), doc), here), strict=True):
                            column.append(value)
            if rows[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in rows], names=["prefix", "doc_id", "start"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            rows: list[list] = [[], [], [], [], []]
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = _bytes(text)
                runs = np.array(runs or [], np.int64)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, runs // 256, 1)
                np.add.at(change, runs // 256 + runs % 256 + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept = data[~gone].tobytes()
                spans = [{"first_byte": a, "end_byte": b} for a, b in edges.tolist()]
                for column, value in zip(rows, (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept), strict=True):
                    column.append(value)
            types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64())])), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(rows, types, strict=True))],
                                             names=["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])

    return run


def without_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes that a ``length``-byte string seen earlier covers.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.
    Strings are judged on the input, never cross documents, and may overlap.  Returns
    ``doc_id, n_bytes, n_removed, spans`` (maximal removed byte ranges),
    ``kept_sha256`` and ``kept`` (the remaining bytes, which need not be whole
    characters).  ``length`` is 50 to 255.

    Null texts are empty and short ones stay whole.  Rows without a ``doc_id`` stay
    whole too, as they have no place in the order; rows that repeat one count as the
    same document.  Other columns are ignored.
    """
    if not 50 <= length <= 255:
        raise ValueError(f"length must be 50 to 255")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long_enough = docs.where("doc_id is not null").where(F.octet_length("text") >= length)
    runs = long_enough.mapInArrow(_runs(length), "name long, around long, doc_id long, run long")
    place = F.struct("doc_id", "run")
    known = stored(runs.groupBy("name").agg(F.count("*").alias("times"), F.min("around").alias("low"), F.max("around").alias("high"))
                   .where("times > 1").select("name", (F.col("low") < F.col("high")).alias("varied")), "repeated-names")
    repeated = stored(runs.join(known, "name"), "repeated-runs")
    firsts = stored(repeated.groupBy("name", "around").agg(F.min(place).alias("first"), F.max("varied").alias("varied")), "first-runs")
    later = (repeated.join(firsts.select("name", "around", "first"), ["name", "around"]).where(place > F.col("first")).select("doc_id", "run"))
    open_runs = firsts.where("varied").groupBy(F.col("first.doc_id").alias("id")).agg(F.collect_list("first.run").alias("runs"))
    texts = long_enough.join(stored(open_runs, "open-runs"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "runs")
    prefixes = stored(texts.mapInArrow(_prefixes(length), "prefix long, doc_id long, start long"), "prefixes")
    spot = F.struct("doc_id", "start")
    earliest = stored(prefixes.groupBy("prefix").agg(F.min(spot).alias("first"), F.count("*").alias("times")).where("times > 1")
                      .select("prefix", "first"), "repeated-prefixes")
    again = prefixes.join(earliest, "prefix").where(spot > F.col("first")).select("doc_id", (F.col("start") * 256 + 1).alias("run"))
    gone = later.union(again).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("run").alias("runs"))
    joined = docs.join(stored(gone, "removed-runs"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, "
                             "spans array<struct<first_byte: long, end_byte: long>>, kept_sha256 string, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    done = without_repeated_strings(table(spark, data_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
