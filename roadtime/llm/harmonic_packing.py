"""Documents packed into fixed-length token sequences by classes of reciprocal length.

A document of more than 1/(k+1) and at most 1/k of a sequence belongs to class k, and k
such documents always fit into one sequence.  So every task fills the sequences of each
class with its own documents, k at a time, without knowing what other tasks do: there
is no shuffle, no shared plan, and one open sequence per class in memory.  What k
documents leave free is filled with text cut from a few others, so nothing is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from roadtime.llm.common import slices, table

END_ID = 2
COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: White space in this vocabulary, which it drops before it merges anything.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{SPACE}]+")
#: Parts of words that are merged on their own: letters, one digit, or signs.  Where characters
#: outside Latin-1 or combining marks make that unsure, the rest of the word stays whole.
PARTS = re.compile(
    r"[a-zA-ZÀ-ÖØ-öø-ÿ]++(?=[\x00-@\[-`{-\x7f]|\Z)"
    r"|[0-9](?=[\x00-\x7f]|\Z)"
    r"|[!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*+(?=[ \t-\r0-9a-zA-ZÀ-ÖØ-öø-ÿ]|\Z)"
    f"|[^{SPACE}]+")
#: A capital with one of these may compose differently from its small letter.
COMBINING = re.compile("[\u0300-\u036f]")
#: Stands between words that are encoded together.
MARK = "\0"


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Merges never cross white space, nor the border between letters, digits and signs, so
    a text's ids are those of such parts.  Case makes no difference.  A part is encoded
    once as long as the cache holds it; there are far fewer parts than words with their
    punctuation.  ``characters`` bounds the cache.
    """

    def __init__(self, path: str, characters: int = 24_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark, = self._encode(MARK)
        self.limit, self.held = characters, 0
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    @staticmethod
    def _parts(text: str) -> list[str]:
        if "<|" in text:  # may begin a special token, which counts as written
            return WORDS.findall(text)
        if text.isascii():
            text = text.lower()
        elif not COMBINING.search(text):
            text = text.encode().lower().decode()  # A to Z only
        return PARTS.findall(text)

    def _learn(self, words: list[str]) -> None:
        ids = self._encode(f" {MARK} ".join(words))
        cuts = np.flatnonzero(ids == self.mark)
        for word, a, b in zip(words, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True):
            self.known[word] = ids[a:b].tobytes()
            self.held += len(word) + 16

    def __call__(self, text: str) -> bytes:
        if self.held > self.limit:
            self.known, self.held = {}, 0
        words, known = self._parts(text), self.known
        new = set(words).difference(known)
        rare = {word: self._encode(word).tobytes() for word in new if len(word) > 64 or MARK in word}
        new = [word for word in new if word not in rare]
        for at in range(0, len(new), 4096):
            self._learn(new[at:at + 4096])
        if rare:
            return b"".join([rare[word] if word in rare else known[word] for word in words])
        return b"".join(map(known.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """The vocabulary of a file, built once per worker, so a task starts with what earlier ones have encoded."""
    return WordIds(path)


class Packer:
    """Fills sequences of ``size`` tokens with documents and collects one row per piece."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.classes: dict[int, list[tuple]] = {}
        self.spare: deque[tuple] = deque()  # documents that may be cut to fill what others leave free
        self.spare_tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self._write([(doc, total, start, ids[4 * start:4 * (start + self.size)])])
            start += self.size
        if start == total:
            return
        piece, length = (doc, total, start, ids[4 * start:]), total - start
        if self.spare_tokens < self.size // 2:  # the most that a full set of one class leaves free
            self._keep(piece)
            return
        number = self.size // length
        members = self.classes.setdefault(number, [])
        members.append(piece)
        if len(members) == number:
            free = self.size - sum(len(m[3]) // 4 for m in members)
            self._write(members + self._cut(free))
            del self.classes[number]

    def finish(self) -> None:
        """Chain what is left into full sequences, and the last tokens into sequences of a power of two."""
        for members in self.classes.values():
            for piece in members:
                self._keep(piece)
        self.classes = {}
        while self.spare_tokens:
            self._write(self._cut(self.size if self.spare_tokens >= self.size else 1 << self.spare_tokens.bit_length() - 1))

    def _keep(self, piece: tuple) -> None:
        self.spare.append(piece)
        self.spare_tokens += len(piece[3]) // 4

    def _cut(self, tokens: int) -> list[tuple]:
        taken = []
        self.spare_tokens -= tokens
        while tokens:
            doc, total, start, ids = self.spare.popleft()
            if len(ids) > 4 * tokens:
                self.spare.appendleft((doc, total, start + tokens, ids[4 * tokens:]))
                ids = ids[:4 * tokens]
            taken.append((doc, total, start, ids))
            tokens -= len(ids) // 4
        return taken

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, total, start, ids in pieces:
            self.rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1


def _packed(path: str, size: int):
    schema = pa.schema([(column.split()[0], pa.int64()) for column in COLUMNS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_ids(path), np.array([END_ID], "<u4").tobytes()
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def written() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=schema)

        for batch in slices(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                packer.add(doc, encode(text or "") + end)
            if packer.rows:
                yield written()
        packer.finish()
        if packer.rows:
            yield written()

    return run


def pack_by_class(docs: DataFrame, tokenizer_file: str, size: int = 4096) -> DataFrame:
    """One row per piece of a document: where it starts and in which sequence and place it lies.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.  A document is
    its token ids and an end id; null and empty texts are the end id alone.  Sequences
    hold ``size`` tokens; each task's last few hold a smaller power of two.  ``size``
    must itself be a power of two.  Most documents stay whole; a longer one is cut into
    full sequences and a rest.  Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, other columns are ignored, and an empty table gives no rows.
    """
    if size < 2 or size & size - 1:
        raise ValueError("size must be a power of two")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_packed(tokenizer_file, size), COLUMNS)


def documents_packed_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack_by_class(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
