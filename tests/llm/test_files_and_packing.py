"""Packing, archives and resharding: exact round trips."""

import base64
import gzip
import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadtime.llm.packing import pack, plan_packing, vocabulary
from roadtime.llm.sharding import cheapest_transfers, even_shards, reshard
from roadtime.llm.warc import read_warc, salvage, write_warc


@pytest.mark.parametrize("number", [0, 1, 300, 40_000])
def test_packing_plan_holds_every_piece(number):
    lengths = np.minimum(512, np.random.default_rng(number).gamma(1.5, 90, number).astype(int) + 1)
    counts = np.bincount(lengths, minlength=513)
    plan, held = plan_packing(counts), np.zeros(513, int)
    for content, repeats in plan:
        assert sum(length * each for length, each in content) <= 512
        for length, each in content:
            held[length] += each * repeats
    assert (held == counts).all()
    assert sum(n for _, n in plan) <= 1 + 1.02 * lengths.sum() / 512


def test_packed_pieces_are_whole_and_gapless(spark, odd, empty):
    rows = sorted(pack(odd, vocabulary(), size=256).collect(), key=lambda r: (r.sequence_id, r.offset))
    for before, row in zip([None, *rows], rows):
        same = before is not None and before.sequence_id == row.sequence_id
        assert row.offset == (before.offset + before.length if same else 0) and row.offset + row.length <= 256
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in odd.where("doc_id in (1, 4, 7, 8)").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        found = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert sum(r.length for r in found) == len(ids) and all(r.length == 256 for r in found[1:])
        for r in found:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    assert pack(empty, vocabulary()).count() == 0


def test_special_tokens_in_a_text_have_their_ids(spark):
    text = "a <|endoftext|> b<|endoftext|><|endof"
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    row, = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary()).collect()
    assert 50256 in ids and (row.length, row.ids_crc32) == (len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\n", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "WARC/1.1\r\nWARC-Type: x\r\n\r\n"), (None, "n", "none")]
    path = tempfile.mkdtemp(prefix="run-") + "/warc"
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(got) == 6 and all(r.problem is None for r in got.values())
    assert got["<urn:page:1>"].record_type == "revisit" and got["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert got["<urn:page:1>"].payload_bytes == 9 and bytes(got["<urn:page:2>"].payload).decode() == "<p>é</p>"
    assert got["<urn:page:3>"].refers_to == "<urn:page:4>" and bytes(got["<urn:page:5>"].payload).decode() == pages[4][2]
    assert got["<urn:page:5>"].payload_digest == base64.b32encode(hashlib.sha1(pages[4][2].encode()).digest()).decode()


def _record(number: int) -> bytes:
    body = b"payload %d" % number
    sha = base64.b32encode(hashlib.sha1(body).digest())
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %d\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (number, sha, len(body), body)


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_are_salvaged(packed):
    records = [gzip.compress(_record(k), mtime=0) if packed else _record(k) for k in range(5)]
    # Damage made on purpose: a byte changed in the second record, junk before the fourth, the last one cut.
    second = bytearray(records[1])
    second[-12] ^= 0x5A
    data = records[0] + bytes(second) + records[2] + b"junk" + records[3] + records[4][:-9]
    rows = list(salvage(data))
    assert [r["record_id"] for r in rows if "problem" not in r] == ["0", "2", "3"]
    gaps = [(r["first_byte"], r["end_byte"]) for r in rows if "problem" in r]
    ends = np.cumsum([0, *map(len, (records[0], second, records[2], b"junk", records[3]))]).tolist()
    assert gaps == [(ends[1], ends[2]), (ends[3], ends[4]), (ends[5], len(data))]
    assert list(salvage(b"")) == []


@pytest.mark.parametrize("algorithm", ["sha256", "sha1", "blake9"])
def test_digests_of_other_writers(algorithm):
    body = b"payload 1"
    stated = f"{algorithm}:{hashlib.new(algorithm, body).hexdigest() if algorithm != 'blake9' else 'abc'}".encode()
    record = _record(1).replace(b"sha1:" + base64.b32encode(hashlib.sha1(body).digest()), stated)
    assert [r.get("record_id") for r in salvage(record)] == ["1"]
    changed = [r.get("record_id") for r in salvage(record.replace(body, b"payload 2"))]
    assert changed == (["1"] if algorithm == "blake9" else [None])


@pytest.mark.parametrize("level", [0, 9])
def test_members_of_several_records_are_salvaged(level):
    # Damage made on purpose: a wrong payload in an intact member, a cut end, a wrong checksum.
    records = [_record(k) for k in range(4)]
    records[1] = records[1].replace(b"payload 1", b"payload X")
    whole = gzip.compress(b"".join(records), level, mtime=0)
    wrong = bytearray(whole)
    wrong[-6] ^= 1
    for data in (whole, whole + whole, whole[:-9] + whole, bytes(wrong) + whole):
        rows = list(salvage(data))
        found = [r["record_id"] for r in rows if "problem" not in r]
        assert found[-3:] == ["0", "2", "3"] and found[:2] == ["0", "2"] and len(found) <= 6
        assert any("problem" in r for r in rows)
        assert len(found) >= 5 or data == whole


def test_transfers_cost_least():
    flow = cheapest_transfers([10, 0, 5, 9], [6, 6, 6, 6])
    assert flow.sum(axis=1).tolist() == [10, 0, 5, 9] and flow.sum(axis=0).tolist() == [6, 6, 6, 6] and np.trace(flow) == 17
    far = np.array([[0, 9, 1], [9, 0, 1], [1, 1, 0]], float)
    assert (cheapest_transfers([8, 0, 4], [4, 4, 4], far) * far).sum() == 8
    with pytest.raises(ValueError):
        cheapest_transfers([3], [2])


def test_resharding_rewrites_affected_files_only(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 40).cast("int")).alias("text"), F.when(F.col("id") < 300, 0).otherwise(F.col("id") % 3 + 1).alias("shard"))
    rows = rows.union(odd.where("length(text) < 100 or text is null").select("doc_id", "text", F.lit(2)))
    rows.repartition(12, "doc_id").write.partitionBy("shard").parquet(f"{folder}/old")
    done = reshard(spark.read.parquet(f"{folder}/old"), 4, f"{folder}/new")
    plan = done.assigned.collect()
    sizes = [sum(r.size for r in plan if r.shard == k) for k in range(4)]
    assert len(plan) == rows.count() and max(sizes) - min(sizes) <= 2 * 80
    for k in range(4):
        assert sorted(r.slot for r in plan if r.shard == k) == list(range(sum(r.shard == k for r in plan)))
    kept = {r.file: r.old for r in done.kept_files.collect()}
    assert kept
    old = spark.read.parquet(*kept).select("doc_id", "text").withColumn("file", F.col("_metadata.file_path")).collect()
    layout = [(r.doc_id, r.text, kept[r.file]) for r in old] + [(r.doc_id, r.text, r.shard) for r in spark.read.parquet(f"{folder}/new").collect()]
    assert sorted((str(a), len((b or "").encode()) + 1, c) for a, b, c in layout) == sorted((str(r.doc_id), r.size, r.shard) for r in plan)


@pytest.mark.parametrize("shards", [1, 2])
def test_resharding_moves_empty_texts_at_the_end(spark, shards):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(0, "x", 0), *((k, "x" * 9, 1) for k in range(1, 9)), (9, "", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int").coalesce(1).write.partitionBy("shard").parquet(f"{folder}/old")
    plan = reshard(spark.read.parquet(f"{folder}/old"), shards, f"{folder}/new").assigned.collect()
    assert next(r.shard for r in plan if r.doc_id == 9) == 0
    for k in range(shards):
        assert sorted(r.slot for r in plan if r.shard == k) == list(range(sum(r.shard == k for r in plan)))
    moved = [r.doc_id for r in spark.read.parquet(f"{folder}/new").collect()]
    assert len(moved) == len(set(moved)) and {r.shard for r in plan} == set(range(shards))


def test_resharding_an_empty_table(spark, empty):
    folder = tempfile.mkdtemp(prefix="run-")
    dealt = empty.withColumn("shard", F.lit(0))
    dealt.write.partitionBy("shard").parquet(f"{folder}/old")
    assert even_shards(spark, f"{folder}/old", dealt.schema, f"{folder}/new").collect() == []
