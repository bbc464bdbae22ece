import pytest

LONG = " ".join(f"word{k % 977} of{k % 31}" for k in range(30_000))
#: Invented rows: a missing id, missing and empty texts, white space only, repeated rows and a very long text.
ODD = [(None, "a text without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "just four small words"), (5, "just four small words"),
       (6, LONG), (6, LONG), (7, LONG + " end"), (8, "é ñ ß 漢字 \u0000 x")]


@pytest.fixture
def odd(spark):
    """Odd documents with extra columns named like what operators add."""
    names = ["kept", "replaced", "n_hit", "hit_words", "toxicity", "prediction", "size", "id", "shard"]
    return spark.createDataFrame([(*r, *["x"] * len(names)) for r in ODD],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
