"""All chat turns here are made up for the tests."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadtime.llm.conversations import COSTS, TRUNCATED, cheapest_edits, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
LETTER = {0: "", 1: "x", 2: "s", 3: "u", 4: "a"}


def brute_force(symbols):
    """Cheapest and then first letters among all edits, tried one by one."""
    best = []

    def search(at, done, letters, cost):
        if best and cost > best[0][0] or len(letters) > 2 * len(symbols) + 3:
            return
        following = "a" if done.endswith("u") else "u"
        if at == len(symbols) and (not done or done.endswith("a")):
            best.append((cost, letters))
            best.sort()
        search(at, done + following, letters + "I", cost + 3)
        if at < len(symbols):
            role, cut = LETTER[(symbols[at] - 1) % 4 + 1] if symbols[at] else "", 3 * (symbols[at] > 4)
            search(at + 1, done, letters + "D", cost + 4)
            if role:
                search(at + 1, done + following, letters + "R", cost + 3 + cut)
                if role == following or role == "s" and not done:
                    search(at + 1, done + role, letters + "K", cost + cut)

    search(0, "", "", 0)
    return best[0][1]


def test_edits_equal_brute_force():
    for length in range(4):
        for symbols in product(range(9), repeat=length):
            assert cheapest_edits(bytes(symbols)) == brute_force(symbols), symbols
    rng = random.Random(4)
    for _ in range(150):
        symbols = [s for s in rng.choices(range(9), k=3) for _ in range(rng.randint(1, 3))][:6]
        assert cheapest_edits(bytes(symbols)) == brute_force(symbols), symbols


def test_long_runs():
    assert cheapest_edits(b"\3\4" * 50_000) == "KK" * 50_000
    assert cheapest_edits(b"\0" * 99_999) == "D" * 99_999
    assert cheapest_edits(b"\3" * 100_001) == "KI" + "KR" * 50_000


def summaries(df):
    return {r.conv_id: tuple(r)[1:] for r in df.collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_hand_worked_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 0, "user", "Where?"), (2, 3, "assistant", "There"), (2, 3, "assistant", "There"),
        (3, 5, "assistant", "Alone."),
        (4, 1, "user", " \t"), (4, 2, "user", "One."), (4, 4, "user", "Two."), (4, 5, "assistant", "Three."),
        (5, None, None, None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = summaries(summarize_repairs(turns, spark.createDataFrame([(1,), (6,), (6,)], "conv_id long")))
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello. ")),
        # The second answer repeats the first, which lacks its end: kept, at a price.
        2: (2, 0, 1, 1, 1, 7, "KKD", sha("user:Where?", "assistant:There")),
        3: (0, 0, 0, 0, 0, 3, "IK", sha("user:", "assistant:Alone.")),
        # Deleting the first user turn or adding an answer: the insertion is cheaper.
        4: (1, 1, 0, 0, 2, 7, "DKIKK", sha("user:One.", "assistant:", "user:Two.", "assistant:Three.")),
        5: (0, 1, 0, 0, 0, 4, "D", sha("")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_repaired_rows(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 3, "tool", "42.")], SCHEMA).withColumn("fault", F.lit("a column of the caller"))
    rows = [tuple(r) for r in repair_conversations(turns).orderBy("place").collect()]
    assert rows == [(1, 0, "K", 1, None, "user", "user", "Hi!"), (1, 1, "D", 2, "duplicate", "user", None, "Hi!"),
                    (1, 2, "R", 3, None, "tool", "assistant", "42.")]


def plain_summary(rows):
    """The same summary for one conversation, in plain Python."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for _, t, r, x in rows))
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        symbols.append(0 if fault in ("blank", "duplicate") else 1 + {"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + 4 * (fault == "truncated"))
    letters, lines, at, cost = brute_force(symbols), [], 0, 0
    for letter in letters:
        following = "assistant" if lines and lines[-1].startswith("u") else "user"
        cost += COSTS[letter]
        if letter == "I":
            lines.append(following + ":")
            continue
        if letter != "D":
            lines.append((rows[at][2] if letter == "K" else following) + ":" + rows[at][3])
            cost += TRUNCATED * (symbols[at] > 4)
        at += 1
    turns = [t for known, t, _, _ in rows if known]
    initials = [r[:1] for _, _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters, sha(*lines)


def test_random_conversations_equal_plain_python(spark):
    rng = random.Random(8)
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 4, 9]), rng.choice(["user", "user", "assistant", "system", None, "", "tool"]),
             rng.choice(["Yes.", "No", "", None, "\n", "Why?\t", "é…", "One. Two"])) for c in range(150) for _ in range(rng.randint(1, 6))]
    found = summaries(summarize_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    for c in range(150):
        assert found[c] == plain_summary([r for r in rows if r[0] == c])


def test_one_long_conversation_and_an_empty_table(spark):
    turns = spark.range(60_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    lines = [f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(60_000)]
    assert summaries(summarize_repairs(turns)) == {7: (0, 0, 0, 0, 0, 0, "K" * 60_000, sha(*lines))}
    assert summarize_repairs(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["x" * 2_000_000, ". " * 500_000])
def test_very_long_text(spark, text):
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Ok.")], SCHEMA)
    assert summaries(summarize_repairs(turns))[1][-1] == sha("user:" + text, "assistant:Ok.")
