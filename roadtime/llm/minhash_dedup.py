"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles.  Instead of fresh minhashes for
every table, a few small collections of minhashes are computed once, and every pair
of collections forms the key of one table: ``m`` collections give ``m(m-1)/2``
tables.  Documents that meet in a table are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadtime.llm.common import scratch_tables, slices, stored, table
from roadtime.llm.components import connected_components

#: Eighteen collections of two minhashes make 153 tables; a pair at similarity 0.75
#: misses all of them with probability 0.00001.
COLLECTIONS, PER_COLLECTION = 18, 2
#: Other documents with which those that meet another group are compared before the last step.
DRAWS = 8
#: Bits of a set's parity sketch.
SKETCH_BITS = 512
MIX = np.uint64(0x9E3779B97F4A7C15)


#: Random numbers by which a word's bytes and their places in it are hashed; longer words are hashed on their own.
_LETTERS, _PLACES = (np.random.default_rng(k).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for k in (3, 5))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WORDS = 16_384  # words hashed at once, so a very long text needs little memory


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    letters, lengths = data[inside], edges[:, 1] - edges[:, 0]
    ends = np.cumsum(lengths)
    starts, found, at = ends - lengths, np.zeros(len(lengths), np.uint64), 0
    for stop in [*np.flatnonzero(lengths > len(_PLACES)).tolist(), len(lengths)]:
        for low in range(at, stop, _WORDS):
            high = min(low + _WORDS, stop)
            begin, end = starts[low], ends[high - 1]
            place = np.arange(begin, end) - np.repeat(starts[low:high], lengths[low:high])
            found[low:high] = np.add.reduceat(_LETTERS[letters[begin:end]] * _PLACES[place], starts[low:high] - begin)
        if stop < len(lengths):
            found[stop] = xxhash.xxh64_intdigest(letters[starts[stop]:ends[stop]])
        at = stop + 1
    return _mixed(found)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  Fewer
    than ``words`` words are one shingle; no word or a null text gives an empty set.
    """
    each = _word_hashes((text or "").encode().lower())
    if not len(each):
        return each
    width = min(words, len(each))
    n = len(each) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * MIX + each[k:k + n]
    total = np.sort(_mixed(total))
    return total[np.diff(total, prepend=~total[:1]) != 0]


def _sketch(found: np.ndarray) -> np.ndarray:
    """For each of SKETCH_BITS places, whether an odd number of the set's hashes fall there.

    Elements that two sets share cancel out, so the bits in which two sketches differ
    tell how many elements the sets do not share.
    """
    odd = np.bincount((found >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(words: int, collections: int, per_collection: int):
    seeds = np.random.default_rng(7).integers(1, 2**63, collections * per_collection, dtype=np.uint64)
    factors = (seeds << np.uint64(1)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, same, keys, sketches = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, words)
                sizes.append(len(found))
                same.append(xxhash.xxh128_digest(found.tobytes()) if len(found) else None)
                if not len(found):
                    keys.append(None)
                    sketches.append(None)
                    continue
                sketches.append(_sketch(found))
                lows = np.full(len(factors), np.uint64(2**64 - 1))
                for at in range(0, len(found), 1024):  # the elements are hashes, which an odd factor orders anew
                    lows = np.minimum(lows, np.multiply.outer(factors, found[at:at + 1024]).min(axis=1))
                lows = lows.reshape(collections, per_collection)
                key = np.arange(collections, dtype=np.uint64)
                for column in lows.T:
                    key = _mixed(key * MIX + column)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "same", "keys", "sketch"])

    return run


def _packed_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [_pack(shingle_set(t, words)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _pack(found: np.ndarray) -> bytes:
    """The upper six bytes of each hash: two sets of 20,000 differ by a false match once in a million pairs."""
    return found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(">u8").ravel().astype(np.uint64)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep, last, left = [], None, None
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                one, two = one.as_py(), two.as_py()
                if one != last:
                    last, left = one, _unpack(one)
                right = _unpack(two)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    joined = pairs.join(two, "b").join(one, "a").select("a", "b", "one", "two")
    return stored(joined.mapInArrow(_confirm(percent), "a long, b long"), "confirmed")


def _table_key(keys: Column) -> Column:
    return F.xxhash64(keys[0], keys[1])


def _table_keys(rows: DataFrame) -> DataFrame:
    """One row per document and pair of its sorted collection keys."""
    first = rows.select("id", F.posexplode("keys").alias("i", "x"), "keys")
    rest = F.explode(F.expr("slice(keys, i + 2, size(keys))"))
    return first.select("id", "x", rest.alias("y")).select("id", _table_key(F.array("x", "y")).alias("bucket"))


def _may_be_near(percent: int) -> Column:
    """False for pairs whose sizes or sketches rule out a similarity of ``percent``.

    Sets that are similar enough differ in at most ``(n + m)(100 - p) / (100 + p)``
    elements.  Each of these flips one bit, so no more bits than that can differ.  In
    large sets many flips cancel out, and six standard deviations above the expected
    number of bits is the lower bound.
    """
    sizes = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    most = (F.col("n") + F.col("m")) * (100 - percent) / (100 + percent)
    share = (1 - F.exp(-2 * most / SKETCH_BITS)) / 2
    bits = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("other_sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return sizes & (bits <= F.least(most, SKETCH_BITS * share + 6 * F.sqrt(SKETCH_BITS * share * (1 - share)) + 1))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, collections: int = COLLECTIONS,
                    per_collection: int = PER_COLLECTION) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when they share at least ``percent`` of the union of
    their ``words``-word shingles; ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks it.

    Documents with equal sets are folded into one before anything is compared.  The
    rest meet in the tables in three steps.  First each one is compared with the
    smallest document it meets, which joins most of every group with one comparison
    per document.  Those that meet a document of another group are then compared with
    a few others that meet very many documents: the original of a large group of near copies
    is one of these, even where the copies are too different from each other.
    Last, documents that meet but are still in different groups are compared
    directly, so no link that could join two groups is left out.

    Texts that are null, empty or without words link with nothing and are kept.
    Repeated rows of one ``doc_id`` give equal rows; a null ``doc_id`` stays null,
    links with nothing and is kept.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(docs.mapInArrow(_signatures(words, collections, per_collection),
                                    "doc_id long, n_shingles long, same binary, keys array<long>, sketch array<long>"), "signatures")
    with scratch_tables(docs.sparkSession):
        final = stored(_components(docs, signed, words, percent), "components", keep=True)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.join(final, "same", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def _components(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """``same, component_id`` for every distinct shingle set."""
    usable = signed.where("doc_id is not null and same is not null")
    folded = stored(usable.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                               F.first("keys").alias("keys"), F.first("sketch").alias("sketch")), "distinct-sets")
    # Only collections that some other document shares can take part in a table.
    single = folded.select("id", F.explode("keys").alias("key"))
    shared = stored(single.groupBy("key").agg(F.count("*").alias("met")).where("met > 1").select("key"), "shared-keys")
    meeting = stored(single.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_set("key")).alias("keys"))
                     .where("size(keys) > 1"), "shared-collections")
    buckets = stored(_table_keys(meeting), "buckets")
    centres = stored(buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("met"))
                     .where("met > 1").select("bucket", "centre"), "centres")
    met = buckets.join(centres, "bucket")
    first = stored(met.groupBy(F.col("id").alias("b")).agg(F.min("centre").alias("a")).where("a < b").select("a", "b"), "first-pairs")
    compared = stored(met.select("id").distinct(), "compared-ids")
    texts = docs.join(compared, F.col("doc_id") == F.col("id"), "left_semi")
    sets = stored(texts.mapInArrow(_packed_sets(words), "id long, shingles binary"), "shingles")
    traits = meeting.join(folded.select("id", "n", "sketch"), "id")
    groups = connected_components(_confirmed(sets, first, percent))
    drawn = _drawn_pairs(_mixed_tables(met, groups), traits, percent)
    groups = stored(connected_components(groups.toDF("a", "b").union(_confirmed(sets, drawn, percent))), "groups")
    # Each pair is compared in the first table that it shares.
    left = stored(_mixed_tables(met, groups).join(traits, "id"), "mixed-members")
    right = left.select(*(F.col(a).alias(b) for a, b in (
        ("bucket", "met_in"), ("id", "other"), ("component", "group"), ("n", "m"), ("sketch", "other_sketch"), ("keys", "other_keys"))))
    once = _table_key(F.array_intersect("keys", "other_keys")) == F.col("bucket")
    across = (left.join(right, (F.col("bucket") == F.col("met_in")) & (F.col("component") < F.col("group")) & _may_be_near(percent) & once)
              .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))
    across = stored(across, "last-pairs")
    groups = connected_components(groups.toDF("a", "b").union(_confirmed(sets, across, percent)))
    return (folded.select("same", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("same", F.coalesce("component", "id").alias("component_id")))


def _mixed_tables(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket, id, component`` of the tables in which documents of different groups meet."""
    named = stored(met.select("bucket", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                   .select("bucket", "id", F.coalesce("component", "id").alias("component")), "grouped")
    mixed = stored(named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("bucket"), "mixed-buckets")
    return stored(named.join(mixed, "bucket"), "mixed-tables")


def _drawn_pairs(mixed: DataFrame, traits: DataFrame, percent: int, draws: int = DRAWS) -> DataFrame:
    """Pairs ``(a, b)`` of each document with up to ``draws`` others of other groups that it meets.

    In every draw a table offers the member that meets most documents, and a document takes
    the best offer, so there are at most ``draws`` comparisons per document.  From the second
    draw on, up to half of what a member meets is left out at random, so others get their turn.
    """
    sizes = mixed.groupBy("bucket").agg(F.count("*").alias("size"))
    known = stored(mixed.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("meets")), "met-documents")
    share = lambda k: 1 - (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 2000 if k else F.lit(0))
    member = lambda k: F.struct((F.col("meets") * share(k)).alias("meets"), "id", "component")
    centres = stored(mixed.join(known, "id").groupBy("bucket").agg(*(F.max(member(k)).alias(f"draw_{k}") for k in range(draws))), "drawn-members")
    other = lambda k: F.when(F.col(f"draw_{k}.component") != F.col("component"), F.col(f"draw_{k}"))
    chosen = mixed.join(centres, "bucket").groupBy("id").agg(*(F.max(other(k)).alias(f"draw_{k}") for k in range(draws)))
    pairs = chosen.select("id", F.explode(F.array_distinct(F.array(*(F.col(f"draw_{k}.id") for k in range(draws))))).alias("other")).where("other is not null")
    right = traits.select(F.col("id").alias("other"), F.col("n").alias("m"), F.col("sketch").alias("other_sketch"))
    near = stored(pairs, "drawn-pairs").join(traits.select("id", "n", "sketch"), "id").join(right, "other").where(_may_be_near(percent))
    return stored(near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), "second-pairs")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` count as one document, of which one row stays; rows
    without a ``doc_id`` all stay.
    """
    with scratch_tables(docs.sparkSession):
        found = stored(near_duplicates(docs, words, percent).select("doc_id", "kept"), "near-duplicates", keep=True)
    gone = found.where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    one = kept.join(repeated, "doc_id", "left_semi").withColumn("repeated_row", place).where("repeated_row = 1")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one.select(docs.columns))
