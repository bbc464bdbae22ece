"""Repeated strings, benchmark words, personal data, toxicity and token counts."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtime.llm.decontamination import SCHEMA, _scan, benchmark_hits, contaminated, item_windows
from roadtime.llm.pii import collisions, replace_personal_data, with_surrogates
from roadtime.llm.suffix_dedup import without_repeated_strings
from roadtime.llm.token_counts import LONG, SPACE, WordTrie, piece_scores, token_counts
from roadtime.llm.toxicity import fit_toxicity


def _without_repeats(texts, length):
    seen, out = set(), []
    for text in texts:
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = [True] * length
            seen.add(data[k:k + length])
        out.append((sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out


def test_repeated_strings_equal_brute_force(spark, odd, empty):
    rnd = random.Random(1)
    parts = ["".join(rnd.choice("ab é") for _ in range(rnd.randint(20, 260))) for _ in range(25)]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 6))) for _ in range(60)] + ["a" * 500, "a" * 99, "xy" * 200]
    got = without_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept_sha256) for r in got] == _without_repeats(texts, 100)
    assert all(r.n_removed == sum(s.end_byte - s.first_byte for s in r.spans) for r in got)
    rows = {r.doc_id: r for r in without_repeated_strings(odd).collect()}
    assert rows[1].n_bytes == rows[2].n_bytes == 0 and rows[None].n_removed == 0
    assert rows[7].n_removed > 0.99 * rows[7].n_bytes
    assert without_repeated_strings(empty).count() == 0


def test_benchmark_words(spark, odd, empty):
    item = "Which of the two rivers, one or TWO, is the longer one in this short test?"
    items = spark.createDataFrame([(7, item), (8, "Four small words"), (8, "Four small words"), (9, None), (10, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Before. WHICH of the two rivers one; or two is the longer one in -- this short test after " + "x " * 30),
                                  (2, "just four small, words here"), (3, "which of the two rivers")], "doc_id long, text string")
    got = {r.doc_id: r for r in benchmark_hits(docs, items).withColumn("bad", contaminated()).collect()}
    assert (got[1].n_hit, got[1].item_ids, got[1].bad) == (16, ["7"], True)
    span = got[1].hit_spans[0]
    assert docs.first().text.encode()[span.first_byte:span.end_byte].startswith(b"WHICH of")
    assert (got[2].n_words, got[2].n_hit, got[2].item_ids, got[3].n_hit) == (5, 3, ["8"], 0)
    split = benchmark_hits(docs, items, block_bytes=40)
    assert split.exceptAll(benchmark_hits(docs, items)).isEmpty()
    assert benchmark_hits(odd, items).count() == odd.count() and benchmark_hits(odd, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert benchmark_hits(empty, items).count() == 0


def test_personal_data(spark, odd, empty):
    # All people, addresses and secrets below are made up for this test.
    texts = ["Write to ann.lee@mail.example.com or call +1 (964) 555-6364.", "Ask ann.lee@mail.example.com, not bob.ray@mail.example.com.",
             "Card 4111 1111 1111 1111, host 92.63.188.190, password=b7db7aa4a5fcc78305", "Mrs. Anna Petrova met Mr. Lee. Госпожа Петрова"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    for secret in ("ann.lee", "bob.ray", "555-6364", "4111 1111", "92.63", "b7db7a", "Petrova", "Петрова"):
        assert all(secret not in r.text for r in rows.values())
    first = [x.surrogate for x in rows[0].replaced if x.kind == "email"] + [x.surrogate for x in rows[1].replaced]
    assert first[0] == first[1] != first[2]
    assert all(len(rows[k].text) == len(t) for k, t in enumerate(texts) if k != 2)
    digits = [int(c) for c in next(x.surrogate for x in rows[2].replaced if x.kind == "card") if c.isdigit()]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert rows[3].text.startswith("Mrs. ") and "Госпожа " in rows[3].text
    many = spark.range(20_000).select("id", F.concat(F.lit("at "), F.col("id") % 250, F.lit("."), F.floor(F.col("id") / 250), F.lit(".0.1")).alias("text"))
    assert collisions(with_surrogates(many, "key")).isEmpty()
    kept = replace_personal_data(odd, "key")
    assert kept.select("doc_id", "text").exceptAll(odd.select("doc_id", "text")).isEmpty() and kept.count() == odd.count()
    assert replace_personal_data(empty, "key").count() == 0


def test_patterns_that_repeat_a_group(spark):
    # Made-up texts that repeat what a pattern may repeat.
    texts = ["x@a" + ".a" * 50_000, "Mr. " * 50_000, "Mr. " + "A. " * 50_000 + "Lee", "Anna" + " van" * 50_000, "Anna" + " Lee" * 50_000,
             "+1" + " 234" * 50_000, "1." * 50_000, "4111 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    done = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert len(done) == len(texts) and not done[0].startswith("x@a.a")


def test_spellings_of_one_address_are_one_value(spark):
    # The addresses are made up for this test.
    docs = spark.createDataFrame([(1, "at 192.168.01.10 and 10.0.0.7"), (2, "at 192.168.1.10")], "doc_id long, text string")
    done = with_surrogates(docs, "key")
    assert collisions(done).isEmpty()
    (first, other), (second,) = (r.replaced for r in done.orderBy("doc_id").collect())
    assert first == second != other
    again = with_surrogates(docs, "key", {first.digest: 1}).orderBy("doc_id").first().replaced
    assert again[0].digest == first.digest and again[0].surrogate != first.surrogate and again[1] == other


def test_names_are_replaced_wherever_they_are_repeated(spark):
    # All people are made up for this test.
    texts = ["Smithson came. Mr. Smithson called. Smithson's wife and the Smithsons said SMITHSON, not Smithsonian.",
             "Robert J. Quillby wrote. Later Quillby left.", "Frau Dr. McDonnel-Orff spoke; Orff sat.", "Hello, my name is Zelda. Zelda!",
             "Mr. He And The others. He went.", "The Smithson report"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    name = new[0].split()[0]
    assert name != "Smithson" and new[0] == texts[0].replace("Smithsonian", "#").replace("Smithson", name).replace("SMITHSON", name.upper()).replace("#", "Smithsonian")
    assert new[1].split()[2] == new[1].split()[5] != "Quillby" and "Robert" not in new[1]
    assert "Donnel" not in new[2] and "Orff" not in new[2] and new[2].startswith("Frau Dr. ")
    assert "Zelda" not in new[3] and new[3].startswith("Hello, my name is ")
    assert new[4].endswith(" And The others. He went.") and new[5] == texts[5]


def test_numbers_that_are_no_cards_stay(spark):
    # Both numbers are made up for this test; only the first has the checksum of a card.
    docs = spark.createDataFrame([(1, "4111 1111 1111 1111 and 4111 1111 1111 1112")], "doc_id long, text string")
    row = with_surrogates(docs, "key").first()
    assert row.text.endswith(" and 4111 1111 1111 1112") and not row.text.startswith("4111 1111") and [r.kind for r in row.replaced] == ["card"]


def test_renumbered_items_are_told_apart():
    text = "which of the two rivers is the longer one"
    schema = to_arrow_schema(StructType.fromDDL("text string, " + SCHEMA))
    batch = pa.record_batch({"text": [text]})
    for item in (1, 2):
        found = next(_scan(item_windows([(item, text)], 13), schema, 0, False)(iter([batch])))
        assert found.column("item_ids").to_pylist() == [[str(item)]]


def test_toxicity_on_held_out_texts(spark, odd, empty):
    rnd = random.Random(2)
    clean = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    rows = []
    for k in range(900):  # invented insults, so nothing but the labels gives them away
        words = rnd.choices(clean, k=60)
        if k % 4 == 0:
            for at in rnd.sample(range(60), 4):
                words[at] = rnd.choice(["grumblik", "snorfel", "plonkar"]) + rnd.choice(["", "en", "s"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    scored = model.score(docs.where("doc_id >= 600")).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    assert model.score(odd).where("toxicity between 0 and 1").count() == odd.count()
    assert model.score(empty).count() == 0
    nothing = fit_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {r.toxicity for r in nothing.score(odd).collect()} == {0.0}


def test_token_counts_equal_best_split(spark, odd, empty):
    letters = {c: -9.0 for c in SPACE + "abc"}
    scores = letters | {SPACE + "ab": -3.0, "abc": -4.0, "bc": -2.0, "ca": -2.5, "aa": -17.0}

    def best(text):
        if not text:
            return 0.0, 0
        splits = [(scores[text[k:]] + best(text[:k])[0], best(text[:k])[1] - 1) for k in range(len(text)) if text[k:] in scores]
        return max(splits)

    rnd = random.Random(4)
    words = ["".join(rnd.choices("abc", k=rnd.randint(1, 9))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, scores).collect()} == {k: -best(SPACE + w)[1] for k, w in enumerate(words)}
    rows = {r.doc_id: r for r in token_counts(odd, scores).collect()}
    assert rows[1].n_tokens == rows[2].n_tokens == rows[3].n_tokens == 0 and rows[6].n_words == 60_000
    assert token_counts(empty, scores).count() == 0


def test_long_words_have_the_same_tokens_in_stretches():
    rnd = random.Random(7)
    word = "".join(rnd.choices("theinrsé漢🙂", k=3 * LONG + 17))
    trie = WordTrie(piece_scores())
    for length in (LONG, LONG + 1, 2 * LONG - 1, 2 * LONG, len(word)):
        best, fewest = [0.0], [0]
        trie._extend(SPACE + word[:length], 0, best, fewest)
        assert trie.tokens([[word[:length]], [], [word[:length], "the"]]) == [fewest[-1], 0, fewest[-1] + trie.tokens([["the"]])[0]]
