"""MinHash groups and links of embeddings against all-pairs comparison."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from roadtime.llm.components import connected_components
from roadtime.llm.embedding_dedup import near_duplicate_vectors, reference_points
from roadtime.llm.minhash_dedup import near_duplicates, shingle_set, without_near_duplicates


def _smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_documents_equal_all_pairs(spark):
    rnd = random.Random(3)
    word = lambda: rnd.choice("ab") + str(rnd.randint(0, 400))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(80)]
        for edits in (0, 0, 1, 2, 4, 7):
            copy = base[:]
            for k in rnd.sample(range(80), edits):
                copy[k] = word()
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _smallest_reachable(range(len(texts)), linked)
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id for r in rows if r.kept} == set(want.values())


def test_odd_documents(spark, odd, empty):
    got = sorted({(r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd).collect()})
    assert [g[:1] + g[2:] for g in got] == [(0, None, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False),
                                            (6, 6, True), (7, 6, False), (8, 8, True)]
    assert [g[1] for g in got][:6] == [1, 0, 0, 0, 1, 1]
    left = without_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 6, 8]
    assert near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5] * 2, base[:1] + rng.normal(size=(40, 16)) * 0.1])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None]), (905, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = _smallest_reachable(range(len(vectors)), np.argwhere(near).tolist())
    got = {r.vec_id: r for r in near_duplicate_vectors(table, block=16).collect()}
    assert len(got) == len(vectors) + len(odd)
    found = sum(got[k].n_links for k in range(len(vectors)))
    assert 0.9 * near.sum() <= found <= near.sum()
    assert all(got[k].n_links <= near[k].sum() for k in range(len(vectors)))
    assert sum(got[k].component_id != c for k, c in want.items()) <= 3
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 906))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_copies_do_not_use_up_the_reference_points(spark):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(40, 4)))], "vec_id long, embedding array<double>")
    lowest = table.orderBy(F.xxhash64("embedding")).limit(1)
    copies = lowest.crossJoin(spark.range(100, 200)).select(F.col("id").alias("vec_id"), "embedding")
    assert len(reference_points(table.union(copies), 20, 0.95)) == 20


def test_vectors_with_one_reference_point(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.12]), (4, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == {1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (0, 4)}


def test_shingle_sets_equal_plain_ones():
    """Equal sets of shingles give equal hashes and different ones differ, also for very long words."""
    rnd, seen = random.Random(1), {}
    parts = ["a", "B", "b", "é", "x" * 300, "X" * 300 + "y", " ", "\n", "\t ", " ", " ab "]
    for text in [None, "", " \n", *("".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(3000))]:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        plain = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
        found = shingle_set(text)
        assert len(found) == len(plain)
        assert seen.setdefault(plain, found.tobytes()) == found.tobytes()
    assert len(set(seen.values())) == len(seen)
