import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadtime.llm.harmonic_packing import END_ID, Packer, WordIds, documents_packed_by_class, pack_by_class

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID], "<u4") for t in texts]


def check(rows, documents, size):
    """Every id lies in one piece, and sequences are full or a power of two."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= size and end & end - 1 == 0
    assert pieces.keys() == documents.keys()
    for doc, ids in documents.items():
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    return sequences


def test_words_have_the_ids_of_the_whole_text():
    rng = random.Random(5)
    parts = ["The", "don't", " ", "  ", "\n", "\t", "\u3000", "\x1c", "\0", "é", "e\u0301", "\u0301x", "ΑΣ", "İ", "x" * 90, "<|endoftext|>", "<|", "!?", "12", "漢字", "\u200b", "🙂", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encode = WordIds(FILE, characters=2000)
    assert all(encode(t) == ids[:-1].tobytes() for t, ids in zip(texts, whole_ids(texts), strict=True))


def test_parts_of_words_have_the_ids_of_the_whole_text():
    rng = random.Random(6)
    parts = ["Road", "time", "É", "ß", "'s", "'", "'LL", "T\u0308", "H", "\u0331", "<", "|", "<|endoftext|>", "<|EndOfText|>", "=", "\u0338", ".", ",\"", "7", "42", "½", "µ", "Ω", "\x01", "\xa0", " ", "\n", "—", "_", "\u0e33", "\u1161"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(6000)]
    encode = WordIds(FILE)
    assert all(encode(t) == ids[:-1].tobytes() for t, ids in zip(texts, whole_ids(texts), strict=True))


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation():
    encode = WordIds(FILE)
    encode("Road, road. (ROAD) road's")
    assert set(encode.known) == {"road", ",", ".", "(", ")", "'s"}


def test_class_members_share_a_sequence():
    packer = Packer(16, 0)
    for doc, length in enumerate([9, 5, 5, 4, 5, 16, 20, 3]):
        packer.add(doc, bytes(4 * length))
    packer.finish()
    placed = defaultdict(list)
    for doc, start, length, _, _, sequence, offset in packer.rows:
        placed[sequence].append((doc, start, length, offset))
    # The first document may be cut.  Three of length 5 fill a sequence with one token of it.
    assert placed[0] == [(1, 0, 5, 0), (2, 0, 5, 5), (4, 0, 5, 10), (0, 0, 1, 15)]
    assert placed[1] == [(5, 0, 16, 0)] and placed[2] == [(6, 0, 16, 0)]
    assert sum(length for rows in placed.values() for _, _, length, _ in rows) == 67


def test_pieces_cover_every_token(spark, odd, scratch):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    rng = random.Random(3)
    more = [(100 + k, " ".join(rng.choices(["road", "Time", "naïve", "x7"], k=int(rng.paretovariate(0.7)) % 9000))) for k in range(300)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")).repartition(3)
    texts = {r.doc_id: r.text for r in docs.collect()}
    sequences = check(pack_by_class(docs, FILE).collect(), dict(zip(texts, whole_ids(texts.values()), strict=True)), 4096)
    short = [s for s in sequences.values() if sum(n for _, n in s) < 4096]
    assert len(short) <= 3 * 12


def test_odd_rows(spark, odd, empty):
    rows = pack_by_class(odd, FILE).collect()
    assert sum(r.length for r in rows) == sum(map(len, whole_ids(r.text for r in odd.collect())))
    assert any(r.doc_id is None for r in rows)
    assert pack_by_class(empty, FILE).collect() == []
    with pytest.raises(ValueError):
        pack_by_class(odd, FILE, 1000)


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    check(documents_packed_by_class(spark, f"{data_root}/sf0.001").collect(), dict(zip([d.doc_id for d in docs], whole_ids(d.text for d in docs), strict=True)), 4096)
