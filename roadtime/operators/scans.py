"""The extreme of a column over all rows before or after each one, without one task for all of them.

The order is cut into ranges.  A window finds the extreme within a row's own range; what the
other ranges hold is one row each, passed on from range to range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtime.operators.arrival import default_buckets, range_splits, with_bucket


def in_ranges(df: DataFrame, key: Column, buckets: int | None = None) -> DataFrame:
    """Add ``bucket``, the range of the row's ``key``, a number that never decreases along the order."""
    return with_bucket(df, key, range_splits(df, key, buckets or default_buckets(df)))


def extreme_beside(df: DataFrame, pick: Callable[[Column], Column], value: str, out: str, order: Sequence[str],
                   groups: Sequence[str] = (), after: bool = False) -> DataFrame:
    """Add ``out``: ``F.min`` or ``F.max`` of ``value`` over the rows before each row, or ``after`` it.

    ``df`` comes from ``in_ranges``, and ``order`` tells any two rows apart.  With ``groups``
    only rows of the same group count.  Null where no such row has a value.
    """
    rows = (1, Window.unboundedFollowing) if after else (Window.unboundedPreceding, -1)
    choose = F.greatest if pick is F.max else F.least
    ranges = df.groupBy(*groups, "bucket").agg(pick(value).alias("_range"))
    passed_on = ranges.withColumn("_passed_on", pick("_range").over(Window.partitionBy(*groups).orderBy("bucket").rowsBetween(*rows))).drop("_range")
    within = df.withColumn("_within", pick(value).over(Window.partitionBy(*groups, "bucket").orderBy(*order).rowsBetween(*rows)))
    return within.join(passed_on, [*groups, "bucket"]).withColumn(out, choose("_within", "_passed_on")).drop("_within", "_passed_on")
