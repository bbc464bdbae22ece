"""Documents packed into fixed-length token sequences by fitting repeated length patterns.

Every document becomes its token ids and an end id.  What is packed is only the
histogram of lengths: patterns of a few lengths that fill a sequence are enumerated,
non-negative least squares says how often to repeat each, the counts are rounded, and
what is left over is packed best fit first.  The plan has a few thousand patterns at any
data size; Spark deals the documents out to it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadtime.llm.common import slices, stored, table

END_ID = 0
#: The vocabulary's one special token, which a text may hold.
END_OF_TEXT = "<|endoftext|>"
Pattern = tuple[tuple[tuple[int, int], ...], int]  # ((length, how many in a row), ...), repeats


#: How this byte-level vocabulary splits a text before it is merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_encodings: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of these merge ranks, built once per worker; ``END_OF_TEXT`` has the id after the last rank."""
    name = zlib.crc32(ranks.encode())
    if name not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        _encodings[name] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
    return _encodings[name]


def _pieces(ranks: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for batch in slices(batches, 256):
            rows: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*tokenizer.encode(text or "", allowed_special="all"), END_ID], "<u4").tobytes()
                total = len(ids) // 4
                first = total % size or size
                for k, start in enumerate([0, *range(first, total, size)]):
                    stop = first if k == 0 else start + size
                    for column, value in zip(rows, (doc, k, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), *(pa.array(c, pa.int64()) for c in rows[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _patterns(counts: np.ndarray) -> np.ndarray:
    """Up to four lengths that fill a sequence, one pattern a row, zeros where fewer.

    All pairs are taken.  A third and fourth length come from the histogram's
    quantiles; the more documents there are, the more quantiles are used.
    """
    size = len(counts) - 1
    a = np.arange(1, size // 2 + 1)
    rows = [np.stack([a, size - a, 0 * a, 0 * a], axis=1)]
    total = int(counts[:size].sum())
    if total:
        levels = min(16, total // 50_000 + 1)
        middle = np.searchsorted(np.cumsum(counts[:size]), total * (np.arange(levels) + 0.5) / levels, side="right")
        for n, b in enumerate(np.unique(middle)):
            a = np.arange(1, max(1, size - b))
            rows.append(np.stack([a, 0 * a + b, size - b - a, 0 * a], axis=1))
            for c in np.unique(middle)[:n + 1]:
                a = np.arange(1, max(1, size - b - c))
                rows.append(np.stack([a, 0 * a + b, 0 * a + c, size - b - c - a], axis=1))
    found = np.unique(np.sort(np.concatenate(rows), axis=1), axis=0)
    return found[((counts[found] > 0) | (found == 0)).all(axis=1)]


def _fit(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeats of each pattern, at least 0, whose lengths come closest to ``counts`` (accelerated projected gradient)."""
    goal = counts.astype(float)
    goal[0] = 0

    def lengths(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        out[0] = 0
        return out

    v = np.ones(len(patterns))
    for _ in range(20):
        v = lengths(v)[patterns].sum(axis=1)
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - (lengths(y) - goal)[patterns].sum(axis=1) / (1.05 * norm))
        grown = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / grown * (new - x), grown
    return x


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best fit, longest first, on a histogram: equal sequences are handled together."""
    size, bins, open_rooms, full = len(counts) - 1, {}, 0, []

    def put(room: int, content: tuple, number: int) -> None:
        nonlocal open_rooms
        if room == 0:
            full.append((content, number))
        elif number:
            bins.setdefault(room, []).append((content, number))
            open_rooms |= 1 << room

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            fitting = open_rooms >> length
            if not fitting:
                each = size // length
                if left >= each:
                    put(size - each * length, ((length, each),), left // each)
                if left % each:
                    put(size - left % each * length, ((length, left % each),), 1)
                break
            room = length + (fitting & -fitting).bit_length() - 1
            content, number = bins[room].pop()
            if not bins[room]:
                open_rooms &= ~(1 << room)
            each = min(room // length, left)
            used = min(number, left // each)
            put(room, content, number - used)
            put(room - each * length, (*content, (length, each)), used)
            left -= used * each
    return full + [x for group in bins.values() for x in group]


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Patterns and repeats that hold exactly ``counts[length]`` pieces of each length.

    Fitted patterns are rounded down to what is there and the rest is packed best fit first.
    """
    left, planned = counts.copy(), []
    left[0] = 0
    patterns = _patterns(left)
    if len(patterns):
        repeats = _fit(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            number = int(min(round(float(repeats[k])), (left[lengths] // each).min()))
            if repeats[k] < 0.5:
                break
            if number:
                left[lengths] -= number * each
                planned.append((tuple(zip(lengths.tolist(), each.tolist(), strict=True)), number))
    return planned + best_fit(left)


def _places(plan: list[Pattern]) -> np.ndarray:
    """Rows of length, first rank, pieces in a row, first sequence and offset, sorted by length and rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for content, number in plan:
        offset = 0
        for length, each in content:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * number
            offset += length * each
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(places: np.ndarray):
    keys = (places[:, 0] << 44) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            row = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            within = rank - row[:, 1]
            columns = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row[:, 3] + within // row[:, 2]), pa.array(row[:, 4] + within % row[:, 2] * length)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, ranks: str, size: int = 2048, group_rows: int = 1_000_000) -> DataFrame:
    """One row per piece of a document: where it starts and in which sequence and place it lies.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; documents longer
    than ``size`` tokens are cut, the first piece taking what is over.  Null and empty
    texts are one end id.  Repeated rows are packed as often as they occur; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.mapInArrow(_pieces(ranks, size), schema), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = number
    places = _places(plan_packing(counts))
    # Pieces of one length are numbered group by group, so a common length is no single task's work.
    groups = 256 + int(counts.sum()) // group_rows
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("before")), "piece-offsets")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own", F.row_number().over(order)).join(offsets, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank")))
    return ranked.mapInArrow(_placed(places), schema + ", sequence_id long, offset long")


def vocabulary(folder: str | None = None) -> str:
    """The merge ranks of the 50,257-token byte-level vocabulary; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(table(spark, data_dir, "documents"), vocabulary())
