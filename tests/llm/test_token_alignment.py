import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadtime.llm.packing import vocabulary
from roadtime.llm.token_alignment import align_tokens, aligned_documents, common_ends, linked_pairs, merge_pieces, piece_model

FOLDER = os.environ["TOKENIZER_DIR"]


def letters():
    """The byte for each letter of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def brute_force(texts):
    """Groups and links of every text, from the tokenizers' own pieces, byte by byte."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second, byte_of = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"), letters()
    groups = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(k, bytes(byte_of[c] for c in t)) for k, t in zip(a.ids, a.tokens, strict=True)]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k, p in ((k, second.id_to_piece(k)) for k in second.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            groups.append([])
            continue
        found, at_a, at_b = [([], [])], 0, 0
        while a or b:
            side = 0 if at_a <= at_b else 1
            k, piece = (a, b)[side].pop(0)
            found[-1][side].append(k)
            at_a, at_b = at_a + len(piece) * (side == 0), at_b + len(piece) * (side == 1)
            if at_a == at_b and (a or b):
                found.append(([], []))
        groups.append(found)
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(pair for one in links for pair in set(one))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    rows = [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(one), sum(counts[p] == most[p[0]] for p in one), sum(counts[p] for p in one),
             hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g).encode()).hexdigest() if g else "")
            for g, one in zip(groups, links, strict=True)]
    return rows, {(x, y, n, n == most[x]) for (x, y), n in counts.items()}


def test_pieces_of_a_merge():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        for work in (1, 2, 7, 100):
            i, j = merge_pieces(a, b, work)
            assert (np.diff(i + j)[:-1] == work).all() and i[-1] == len(a) and j[-1] == len(b)
            x, y = common_ends(a, b, work)
            assert a[x].tolist() == b[y].tolist() == np.intersect1d(a, b).tolist()


def test_large_groups_link_the_same_pairs():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 5, 200)
    n_a, n_b = np.array([100, 3, 197]), np.array([150, 2, 48])
    text, pair, times = linked_pairs(a, b, n_a, n_b, np.array([0, 0, 1]))
    plain = Counter((t, x * (1 << 20) + y) for t, ra, rb in ((0, a[:100], b[:150]), (0, a[100:103], b[150:152]), (1, a[103:], b[152:])) for x in ra.tolist() for y in rb.tolist())
    assert dict(zip(zip(text.tolist(), pair.tolist(), strict=True), times.tolist(), strict=True)) == plain


def compare(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    per_text, pairs = align_tokens(docs, vocabulary(), piece_model())
    rows, counts = brute_force(texts)
    assert {r.doc_id: tuple(r)[1:] for r in per_text.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in pairs.collect()} == counts


def test_links_equal_brute_force(spark):
    rng = random.Random(6)
    parts = ["the ", "straße", " road", "  ", "\n", "é", "漢字", "🙂", "<|endoftext|>", "</s>", "!!!!", "aaaaa", "12", "▁", "\t", "\0", "Naïve", "ly."]
    compare(spark, [None, "", " ", "!" * 3001, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300))])


def test_odd_rows(spark, odd, empty):
    per_text, _ = align_tokens(odd, vocabulary(), piece_model())
    texts = [(r.doc_id, r.text) for r in odd.collect()]
    rows, _ = brute_force([t for _, t in texts])
    assert sorted(map(str, per_text.collect())) == sorted(map(str, spark.createDataFrame([(d, *r) for (d, _), r in zip(texts, rows, strict=True)], per_text.schema).collect()))
    assert [df.count() for df in align_tokens(empty, vocabulary(), piece_model())] == [0, 0]


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    rows, _ = brute_force([d.text for d in docs])
    assert {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, f"{data_root}/sf0.001").collect()} == {d.doc_id: r for d, r in zip(docs, rows, strict=True)}
