"""Turn folded rows (one row plus a copy count) back into repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def expand_copies(df: DataFrame, copies: str = "copies", chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times and drop the count.

    Copies are made in chunks of at most ``chunk``, so a row that stands for a very
    large group needs no more memory than any other.
    """
    c = F.col(copies).cast("long")
    starts = df.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), c - 1, F.lit(chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), c - F.col("_start")).cast("int")
    return starts.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), size))).drop("_start", "_rep", copies)
