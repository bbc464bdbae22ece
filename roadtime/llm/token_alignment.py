"""Which tokens of one vocabulary stand where in another one's.

Two tokenizers cut the same bytes at different places.  Where both end a token at the same
byte, a group of matching tokens ends.  Finding those places is a merge of two sorted lists
of ends.  Binary searches along the diagonals of the merge cut it into pieces of equal
work, whatever the lengths of the texts; the pieces are merged independently, each
looking one end ahead, so an end on a border is found as well.

How often two token ids are linked is counted over all texts: a dictionary from one
vocabulary to the other, with which every text's own links are then judged.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from roadtime.llm.common import slices, stored, table
from roadtime.llm.packing import encoding, vocabulary

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string()),
                     ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
#: A pair of ids is one number, the first id times this plus the second.
PAIR = 1 << 20
#: Groups with more links than this are reduced to distinct ids before they are linked.
LARGE_GROUP = 4096


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` that cut their merge into pieces of ``work`` elements; of equal ones, that of ``a`` is first."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the ends that both hold."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cut_a, cut_b = merge_pieces(a, b, work)
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:], strict=False):
        ahead = b[b0:b1 + 1]
        place = np.searchsorted(ahead, a[a0:a1])
        inside = np.flatnonzero(place < len(ahead))
        both = inside[ahead[place[inside]] == a[a0:a1][inside]]
        in_a.append(a0 + both)
        in_b.append(b0 + place[both])
    return np.concatenate(in_a), np.concatenate(in_b)


def linked_pairs(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids that share a group, per text: text, pair, how often.

    ``a`` and ``b`` are the ids in order, ``n_a`` and ``n_b`` how many each group has.
    """
    at_a, at_b, links = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
    small = np.flatnonzero(links <= LARGE_GROUP)
    group = np.repeat(small, links[small])
    within = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    row, column = np.divmod(within, n_b[group])
    keys, times = np.unique((text[group] * PAIR + a[at_a[group] + row]) * PAIR + b[at_b[group] + column], return_counts=True)
    more = [(keys, times)]
    for g in np.flatnonzero(links > LARGE_GROUP):
        ids_a, times_a = np.unique(a[at_a[g]:at_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[at_b[g]:at_b[g] + n_b[g]], return_counts=True)
        more.append((((text[g] * PAIR + ids_a[:, None]) * PAIR + ids_b).ravel(), np.outer(times_a, times_b).ravel()))
    if len(more) > 1:
        keys, place = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, place, np.concatenate([t for _, t in more]))
    return keys // PAIR ** 2, keys % PAIR ** 2, times


class Aligner:
    """Both tokenizers and, for every id, its bytes and how it is written in a text's list of groups."""

    def __init__(self, ranks: str, model: bytes):
        self.first = encoding(ranks)
        self.second = SentencePieceProcessor(model_proto=model)
        lines = [line.split() for line in ranks.splitlines()]
        bytes_a = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.bytes_b = [self._piece_bytes(k) for k in range(self.second.vocab_size())]
        self.length_a = np.array([len(bytes_a.get(k, b"")) for k in range(max(bytes_a) + 1)])
        self.length_b = np.array([len(x) for x in self.bytes_b])
        # Written ids: within a group, last of its group; those of the second vocabulary follow.
        self.written = [b"%d%c" % (k, mark) for size, marks in ((len(self.length_a), b",|"), (len(self.length_b), b",;")) for k in range(size) for mark in marks]

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a blank and the text in both vocabularies, or none where the second one changes the text."""
        if text:
            b = self.second.encode(text, num_threads=1)
            if b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode():
                return self.first.encode_ordinary(" " + text), b
        return [], []

    def align(self, texts: list[str]) -> list[list]:
        """The columns of ``ALIGNED`` from ``n_a`` on, one row per text."""
        tokens = [self.tokens(text) for text in texts]
        size_a, size_b = (np.array([len(t[k]) for t in tokens], np.int64) for k in (0, 1))
        a, b = (np.array([i for t in tokens for i in t[k]], np.int64) for k in (0, 1))
        end_a, end_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        n_a, n_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
        text = np.searchsorted(np.cumsum(size_a), end_a, side="right")
        key, pair, times = linked_pairs(a, b, n_a, n_b, text)
        n_groups = np.bincount(text, minlength=len(texts))
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, text, n_a * n_b)
        # Where each id stands when every group lists its first ids and then its second ones.
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[end_a], last_b[end_b] = 1, 1
        order[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = 2 * (len(self.length_a) + b) + last_b
        cuts = np.append(0, np.cumsum(size_a + size_b))
        digests = ["" if lo == hi else hashlib.sha256(b"".join(map(self.written.__getitem__, order[lo:hi].tolist()))[:-1]).hexdigest()
                   for lo, hi in zip(cuts, cuts[1:], strict=False)]
        offsets = pa.array(np.searchsorted(key, np.arange(len(texts) + 1)), pa.int32())
        return [*(pa.array(c, pa.int64()) for c in (size_a, size_b, n_groups, n_links)), pa.array(digests, pa.string()),
                *(pa.ListArray.from_arrays(offsets, pa.array(c, pa.int64())) for c in (pair, times))]


def _aligned(ranks: str, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in slices(batches, 256):
            columns = aligner.align([text or "" for text in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema=ALIGNED)

    return run


def align_tokens(docs: DataFrame, ranks: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """One row per text with its groups and links, and the dictionary of linked ids.

    ``ranks`` are the merge ranks of a byte-level vocabulary, ``model`` is a sentence-piece
    model that puts a blank before a text; the first one gets that blank too.

    The first table has ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: tokens in each vocabulary, groups, pairs of tokens in a group, how
    many of these pairs are the most frequent of their first id (ties included), the sum of the pairs'
    counts, and the digest of the groups as ``a1,a2|b1;a3|b2``.  The second one has
    ``a_id, b_id, documents, best``: how many texts link the two ids.

    Null and empty texts, and texts that the model changes, have no tokens: zeros and an
    empty digest.  Repeated rows count as often as they occur, a null ``doc_id`` stays
    null, other columns are ignored, and an empty table gives two empty ones.  A task holds
    the distinct pairs of at most 256 texts.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = f"row long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs array<long>, times array<long>"
    aligned = stored(docs.mapInArrow(_aligned(ranks, model), schema), "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.count("*").alias("documents")).withColumn("a_id", F.expr(f"pair div {PAIR}"))
    most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))
    pairs = stored(counts.join(most, "a_id").select("pair", "a_id", (F.col("pair") % PAIR).alias("b_id"), "documents", (F.col("documents") == F.col("most")).alias("best")), "linked-ids")
    judged = links.join(pairs.select("pair", "documents", "best"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    per_text = aligned.drop("pairs", "times").join(judged, "row", "left").select(
        "doc_id", *COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
    return per_text, pairs.drop("pair")


def piece_model(folder: str | None = None) -> bytes:
    """The 32,000-piece model; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the byte-level vocabulary and the piece model."""
    return align_tokens(table(spark, data_dir, "documents"), vocabulary(), piece_model())[0]
