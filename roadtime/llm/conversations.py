"""Damaged conversations repaired with the cheapest edits.

A conversation should be a system turn at most, then user and assistant in turns, the
assistant last.  Every row gets a fault first (blank, said before, cut short); then the
cheapest edits that restore the order are found and applied.

The order of a conversation is all the search needs, so a row is one symbol there.
Equal symbols in a row form a run, and a whole run is passed at once with binary powers
of its min-plus transition matrix.  Spark sorts each conversation's rows so that their
symbols arrive before their texts: a task holds one byte per row, never the texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from roadtime.llm.common import slices

EDITS = "conv_id long, place long, edit string, turn long, fault string, old_role string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")
#: What counts as blank in a text, as opposed to words.
BLANKS = " \t\n\x0b\x0c\r"

# What the repaired conversation ends in so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # who may speak next, besides a system turn at the start
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
TO_END = (0, 2 * INSERT, INSERT, 0)  # cost of turns inserted after the last row
NEVER = 1 << 60

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]

# A symbol is 0 for a row that must go, else 1 + initial's state + 4 if it is cut short; other initials count as NOTHING.


def kept_state(state: int, symbol: int) -> int | None:
    """What a conversation in ``state`` ends in after the row is kept as it is, if that is allowed."""
    role = (symbol - 1) % 4
    return role if symbol and (role == FOLLOWING[state] or (state, role) == (NOTHING, SYSTEM)) else None


def edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of one row, in order of the letters."""
    yield "D", DELETE, state
    if symbol:
        extra = TRUNCATED * (symbol > 4)
        kept = kept_state(state, symbol)
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, FOLLOWING[state]


def times(a: Matrix, b: Matrix) -> Matrix:
    """Cheapest way through two steps."""
    return tuple(tuple(min(row[k] + b[k][j] for k in STATES) for j in STATES) for row in a)


def before(step: Matrix, after: Vector) -> Vector:
    """Cheapest cost to the end from each state before a step, given those after it."""
    return tuple(min(row[k] + after[k] for k in STATES) for row in step)


@lru_cache(None)
def power(symbol: int, exponent: int) -> Matrix:
    """Costs between states over ``2 ** exponent`` rows of one symbol; turns may be inserted before each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    row = [[NEVER] * 4 for _ in STATES]
    for state in STATES:
        inserted, cost = state, 0
        for _ in range(3):
            for _, price, target in edits(inserted, symbol):
                row[state][target] = min(row[state][target], cost + price)
            inserted, cost = FOLLOWING[inserted], cost + INSERT
    return tuple(map(tuple, row))


def advance(symbol: int, length: int, after: Vector) -> Vector:
    """Costs to the end before a run, given those after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = before(power(symbol, exponent), after)
    return after


def unrolled(symbol: int, length: int, after: Vector) -> Iterator[Vector]:
    """The costs after each row of a run, first row first."""
    if length == 1:
        yield after
    else:
        half = length // 2
        yield from unrolled(symbol, length - half, advance(symbol, half, after))
        yield from unrolled(symbol, half, after)


def cheapest_edits(symbols: bytes) -> str:
    """Letters of the cheapest edits, of equally cheap ones the first in ASCII order.

    ``D`` deletes a row, ``I`` inserts a turn, ``K`` keeps a row and ``R`` changes its role.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    costs = [TO_END]
    for symbol, length in reversed(runs):
        costs.append(advance(symbol, length, costs[-1]))
    left, state, audit = costs.pop()[NOTHING], NOTHING, []
    for symbol, length in runs:
        for after in unrolled(symbol, length, costs.pop()):
            here, letter = before(power(symbol, 0), after), "I"
            while letter == "I":
                choices = [e for e in edits(state, symbol) if e[1] + after[e[2]] == left]
                if INSERT + here[FOLLOWING[state]] == left:
                    choices.append(("I", INSERT, FOLLOWING[state]))
                letter, cost, state = min(choices)
                left -= cost
                audit.append(letter)
    return "".join(audit) + "I" * (left // INSERT)


#: Most conversations are short and alike.
_edits_of_short = lru_cache(50_000)(cheapest_edits)


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per edit, in the order of ``EDITS``, from rows in the order that ``_ordered`` gives them."""
    for conversation, own in groupby(rows, itemgetter(0)):
        symbols, first = bytearray(), None
        for first in own:
            if first[1]:
                break
            if first[4] is not None:
                symbols.append(first[4])
        if not symbols:
            yield (conversation, *[None] * 7)
            continue
        search = _edits_of_short if len(symbols) <= 64 else cheapest_edits
        letters, state, place = iter(search(bytes(symbols))), NOTHING, 0
        for _, _, turn, fault, symbol, role, text in chain([first], own):
            for letter in letters:
                new = None
                if letter == "K":
                    state, new = kept_state(state, symbol), role
                elif letter != "D":
                    state = FOLLOWING[state]
                    new = NAMES[state]
                if letter != "I":
                    yield conversation, place, letter, turn, fault, role, new, text
                    place += 1
                    break
                yield conversation, place, letter, None, None, None, new, ""
                place += 1
        for place, letter in enumerate(letters, place):
            state = FOLLOWING[state]
            yield conversation, place, letter, None, None, None, NAMES[state], ""


def summary(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation, in the order of ``SUMMARY``, from the rows of ``edited``."""
    for conversation, own in groupby(rows, itemgetter(0)):
        faults, letters, digest = Counter(), [], hashlib.sha256()
        illegal = cost = turns = 0
        lowest = highest = last = None
        separator = ""
        for _, _, letter, turn, fault, old, role, text in own:
            if letter is None:
                continue
            letters.append(letter)
            cost += COSTS[letter] + TRUNCATED * (fault == "truncated" and letter != "D")
            if role is not None:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if letter != "I":
                faults[fault] += 1
                illegal += last is not None and last + old[:1] not in ("su", "ua", "au")
                last = old[:1]
                if turn is not None and turn != highest:
                    lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
        gaps = highest - lowest + 1 - turns if turns else 0
        yield (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
               "".join(letters), digest.hexdigest())


def _in_batches(steps: list[Callable[[Iterator[tuple]], Iterator[tuple]]], columns: str):
    names, kinds = zip(*(c.split() for c in columns.split(", ")), strict=True)
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string()}[k]) for n, k in zip(names, kinds, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for step in steps:
            rows = step(rows)
        while some := list(islice(rows, 512)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)

    return run


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every row twice, as a symbol and with its text: a conversation's symbols come first, both in order of turn.

    The first window brings a conversation's rows into one task.  All that follows sorts them there again.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lit(True).alias("said"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_order))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    words = F.rtrim("text", F.lit(BLANKS))
    rows = rows.withColumn("fault", F.when(words == "", "blank").when(repeat, "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated"))
    state = F.lit(NOTHING)
    for initial, number in INITIALS.items():
        state = F.when(F.substring("role", 1, 1) == initial, number).otherwise(state)
    symbol = F.when(F.coalesce("fault", F.lit("")).isin("blank", "duplicate"), 0).otherwise(1 + state + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    rows = rows.withColumn("symbol", F.when(F.col("said"), symbol))
    both = F.when(F.col("said"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = rows.withColumn("with_text", F.explode(both))
    return rows.sortWithinPartitions("conv_id", "with_text", "place").select(
        "conv_id", "with_text", "turn", "fault", "symbol", *(F.when(F.col("with_text"), F.col(c)).alias(c) for c in ("role", "text")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit that repairs ``turns`` (``conv_id, turn, role, text``): ``conv_id, place, edit, turn, fault, old_role, role, text``.

    The rows with a ``role`` are the repaired conversation, in order of ``place``: kept
    (``K``), with another role (``R``) or inserted without text (``I``).  Deleted rows
    (``D``) have none.  A row's first ``fault`` counts: ``blank`` text, ``duplicate`` of an
    earlier row's role and text, or ``truncated``, without ``.``, ``!`` or ``?`` at the end.
    Blank and duplicate rows always go.

    Rows without a turn come first; rows of one turn are ordered by role and text.  A null
    role or text counts as one blank.  Rows without ``conv_id`` are one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    return _ordered(turns, None).mapInArrow(_in_batches([edited], EDITS), EDITS)


def summarize_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, what its repair costs, the edits' letters and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the
    neighbours that may not follow each other.  ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.  Conversations that only ``conversations`` lists get a
    row of zeros.  Rows are read as ``repair_conversations`` reads them.
    """
    return _ordered(turns, conversations).mapInArrow(_in_batches([edited, summary], SUMMARY), SUMMARY)
