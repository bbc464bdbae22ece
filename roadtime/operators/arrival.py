"""Arrival-order analysis: the highest event time that arrived before each record.

``prior_max`` of a record is the largest ``time_s`` among records strictly earlier
in arrival order.  A record with ``time_s < prior_max`` arrived behind a newer one:
it is what a zero-delay event-time watermark treats as late.

A plain ``Window.orderBy(order)`` would move every row into one task.  Instead:

1. identical copies of a record are folded into one row with a ``copies`` count
   (map-side partial aggregation, so a hot group of copies never moves whole);
2. arrival order is cut into ranges by approximate quantiles of a numeric key
   that never decreases along the order (arrival time with the report id breaking
   ties, so even one instant shared by many reports splits), one range per bucket;
3. a window partitioned by bucket gives the running maximum inside each range, which
   holds about a million rows at most, however large the table;
4. the per-bucket maxima form a table with one row per bucket (a bounded, known
   size); its prefix maximum is broadcast back as each bucket's carry-in;
5. ``prior_max = greatest(carry_in, running maximum before the row)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtime.schema import ARRIVAL_ORDER


#: Rows of a range at most, about; one task sorts a range.
RANGE_ROWS = 1_000_000


def default_buckets(df: DataFrame) -> int:
    """Two ranges per shuffle partition, or more where they would grow with a large table."""
    return max(8, _session_ranges(df), math.ceil(df.count() / RANGE_ROWS))


def _session_ranges(df: DataFrame) -> int:
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def own_tasks(df: DataFrame, buckets: int) -> DataFrame:
    """Give each ``bucket`` a task of its own if there are too many for the session's shuffle width."""
    return df.repartitionById(buckets, "bucket") if buckets > _session_ranges(df) else df


def wide_shuffle(df: DataFrame) -> int | None:
    """Tasks for a shuffle of a large table's rows, a million in each; None if the session's width does."""
    tasks = math.ceil(df.count() / RANGE_ROWS)
    return tasks if 2 * tasks > _session_ranges(df) else None


def _numeric_key(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    return F.col(col).cast("double")


def composite_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """A double that never decreases along ``order`` = (timestamp or integer, integer).

    The first column (microseconds for a timestamp) is shifted to start at 0 and
    scaled by a power of two that keeps it exact in a double; the second column,
    rescaled into the gap between two consecutive first values, breaks ties.  So a
    single arrival instant shared by very many reports is still cut into several
    ranges.  One small aggregate (minimum and maximum of both columns) sizes it.
    """
    first = F.col(order[0])
    if isinstance(rows.schema[order[0]].dataType, (T.TimestampType, T.TimestampNTZType)):
        first = F.unix_micros(first.cast("timestamp"))
    second = F.col(order[1])
    lo1, hi1, lo2, hi2 = rows.agg(F.min(first), F.max(first), F.min(second), F.max(second)).first()
    if lo1 is None:
        return F.lit(0.0)
    span_bits = max(1, int(hi1 - lo1).bit_length())
    scale = 2.0 ** max(0, 53 - span_bits)
    width = float(hi2 - lo2 + 1) if lo2 is not None else 1.0
    tie = ((second - F.lit(lo2 if lo2 is not None else 0)).cast("double") / F.lit(width)) * F.lit(scale)
    return (first - F.lit(lo1)).cast("double") * F.lit(scale) + F.coalesce(tie, F.lit(0.0))


def range_splits(df: DataFrame, key: Column, buckets: int) -> list[float]:
    """Boundaries cutting ``key`` into roughly equal ranges (approximate quantiles).

    The driver receives at most ``buckets - 1`` numbers whatever the data size.
    """
    if buckets <= 1:
        return [-float("inf"), float("inf")]
    probs = [i / buckets for i in range(1, buckets)]
    # A rank error of a quarter bucket keeps ranges within about 1.5x of each other.
    rel_err = max(1e-6, 1.0 / (4 * buckets))
    bounds = df.select(key.alias("_bkey")).stat.approxQuantile("_bkey", probs, rel_err)
    inner = sorted({b for b in bounds if b is not None})
    return [-float("inf")] + inner + [float("inf")]


def with_bucket(df: DataFrame, key: Column, splits: list[float]) -> DataFrame:
    """Add ``bucket``: the range of ``splits`` holding ``key`` (a binary search in the JVM)."""
    if len(splits) < 3:
        return df.withColumn("bucket", F.lit(0))
    keyed = df.withColumn("_bkey", key)
    bucketed = Bucketizer(splits=splits, inputCol="_bkey", outputCol="_bucket",
                          handleInvalid="keep").transform(keyed)
    return bucketed.withColumn("bucket", F.col("_bucket").cast("int")).drop("_bkey", "_bucket")


def with_prior_max(positions: DataFrame, order: Sequence[str], time_col: str = "time_s",
                   key: Column | None = None, buckets: int | None = None,
                   rows: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max`` to rows that each hold one distinct position of ``order``.

    ``rows`` (the unfolded input, by default ``positions``) supplies the range
    boundaries and the per-range maxima: both need only the key and the time, a
    narrow scan with map-side partial aggregation.
    """
    source = rows if rows is not None else positions
    n = buckets or default_buckets(source)
    if key is None:
        key = _numeric_key(positions, order[0])
    splits = range_splits(source, key, n)
    pos = own_tasks(with_bucket(positions, key, splits), n)
    local = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pos = pos.withColumn("_local_prior", F.max(time_col).over(local))
    per_bucket = with_bucket(source.select(key.alias("_k"), F.col(time_col).alias("_t")), F.col("_k"), splits)
    per_bucket = per_bucket.groupBy("bucket").agg(F.max("_t").alias("_bmax"))
    # One row per bucket: a size fixed by the bucket count, safe to broadcast.
    carry = per_bucket.select(
        "bucket",
        F.max("_bmax").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    out = pos.join(F.broadcast(carry), "bucket", "left")
    return out.withColumn("prior_max", F.greatest("_local_prior", "_carry")).drop(
        "_local_prior", "_carry", "bucket")


def arrival_positions(rows: DataFrame, carry: Sequence[str] = ("time_s", "vid", "speed"),
                      order: Sequence[str] = ARRIVAL_ORDER, time_col: str = "time_s",
                      fold_copies: bool = True, key: Column | None = None,
                      buckets: int | None = None) -> DataFrame:
    """One row per distinct arrival position with ``copies`` and ``prior_max``.

    Identical repeated records share one position; with ``fold_copies`` they are
    folded into one row whose ``copies`` says how many there were.  Columns are
    ``order``, ``carry`` (which must include ``time_col``), ``copies``, ``prior_max``.
    """
    cols = list(dict.fromkeys([*order, *carry, time_col]))
    if fold_copies:
        pos = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    else:
        pos = rows.select(*cols, F.lit(1).cast("long").alias("copies"))
    if key is None:
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        if len(order) >= 2 and isinstance(rows.schema[order[1]].dataType, integral):
            key = composite_key(rows, order)
        else:
            key = _numeric_key(rows, order[0])
    return with_prior_max(pos, order, time_col, key, buckets, rows=rows)


def lateness(prior_max: str = "prior_max", time_col: str = "time_s") -> Column:
    """Seconds a record is behind the newest earlier arrival, or null when in order."""
    return F.when(F.col(time_col) < F.col(prior_max), F.col(prior_max) - F.col(time_col))


def is_late(prior_max: str = "prior_max", time_col: str = "time_s", delay_s: int = 0) -> Column:
    """True when the record is more than ``delay_s`` seconds behind the newest earlier arrival."""
    return F.coalesce(F.col(time_col) < F.col(prior_max) - F.lit(delay_s), F.lit(False))
