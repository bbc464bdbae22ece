"""Benchmark passages in documents, found by one Aho-Corasick automaton over all test items."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadtime.llm.common import slices, table

#: A-Z become a-z; every other ASCII character that is no digit or letter becomes a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCHEMA = ("n_words long, n_hit long, item_ids array<string>, "
          "hit_spans array<struct<first_byte: long, end_byte: long>>, hit_words array<int>")


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(_NORMAL).split() if text else []


def item_windows(items: list[tuple[object, str | None]], width: int) -> dict[str, tuple[int, set[str]]]:
    """Each window of ``width`` words with its length in words and the items that hold it.

    An item with fewer words is one window; an item without words has none.
    """
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            part = words[k:k + width]
            key = (b" " + b" ".join(part) + b" ").decode("latin-1")
            found.setdefault(key, (len(part), set()))[1].add(str(item))
    return found


_built: dict[str, ahocorasick.Automaton] = {}


def _automaton(name: str, windows: dict[str, tuple[int, set[str]]]) -> ahocorasick.Automaton:
    """The automaton of these windows, built once per worker."""
    if name not in _built:
        _built.clear()
        built = ahocorasick.Automaton()
        for key, value in windows.items():
            built.add_word(key, value)
        built.make_automaton()
        _built[name] = built
    return _built[name]


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges of the original text that runs of hit words cover."""
    found, at = [], [m.span() for m in re.finditer(rb"[^ ]+", text.encode().translate(_NORMAL))]
    for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
        found.append({"first_byte": at[run[0]][0], "end_byte": at[run[-1]][1]})
    return found


def _scan(windows: dict[str, tuple[int, set[str]]], schema: pa.Schema, text_at: int, again: bool):
    name = hashlib.sha256(repr(sorted((key, sorted(where)) for key, (_, where) in windows.items())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, windows) if windows else None
        for batch in slices(batches):
            made: list[list] = [[], [], [], [], []]
            before = zip(batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist(), strict=True) if again else None
            for text in batch.column(text_at).to_pylist():
                words = normal_words(text)
                old_hit, items = next(before) if before else ([], [])
                hits, items = [np.array(old_hit, np.int64)], set(items)
                if words and automaton:
                    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
                    ends = None
                    for end, (length, where) in automaton.iter(joined):
                        if ends is None:
                            ends = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
                        last = int(np.searchsorted(ends, end))
                        hits.append(np.arange(last - length, last))
                        items |= where
                hit = np.unique(np.concatenate(hits))
                for column, value in zip(made, (len(words), len(hit), sorted(items), _spans(text, hit) if len(hit) else [], hit), strict=True):
                    column.append(value)
            kept = batch.columns[:len(schema) - 5]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(v, schema.field(len(kept) + k).type) for k, v in enumerate(made))], schema=schema)

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 13, block_bytes: int = 64_000_000) -> DataFrame:
    """``docs`` with the words of each whole text that lie in a benchmark window.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (items with a window in the text, sorted
    as strings), ``hit_spans`` (byte ranges of the original text) and ``hit_words``
    (word numbers).  ``items`` needs ``item_id`` and ``text``.

    All items form one automaton.  Test sets are small; one whose texts exceed
    ``block_bytes`` is split by item into several automata, each scanned in turn, so
    the result stays exact and no worker holds more than one block.

    Null and empty texts have no words and no hits; repeated items count once; with
    an empty benchmark nothing is hit.  Columns of ``docs`` with the names of the new
    ones are replaced.
    """
    items = items.select(F.col("item_id"), F.col("text").cast("string"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    new = ["n_words", "n_hit", "item_ids", "hit_spans", "hit_words"]
    out = docs.drop(*new)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        windows = item_windows([(r[0], r[1]) for r in rows], width)
        out = _with_hits(out, windows, again=k > 0)
    return out


def _with_hits(docs: DataFrame, windows: dict[str, tuple[int, set[str]]], again: bool) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kept = [f for f in docs.schema if not again or f.name not in ("n_words", "n_hit", "item_ids", "hit_spans", "hit_words")]
    schema = StructType(kept + StructType.fromDDL(SCHEMA).fields)
    text_at = docs.columns.index("text")
    return docs.mapInArrow(_scan(windows, to_arrow_schema(schema), text_at, again), schema)


def contaminated(share: int = 20):
    """True where at least one word in ``share`` lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether they contaminate it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
