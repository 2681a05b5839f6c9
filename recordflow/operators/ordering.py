"""Order-sensitive operators that stay safe under skewed keys.

A plain ``row_number()`` or ``lag()`` window partitioned by a record key sends
every row of that key to one task; one hot key holding a third of a topic
would then run on a single core.  These operators split each key's rows into
buckets of ``bucket_width`` consecutive offsets:

1. aggregate per (key, bucket), which combines map-side, so the result is at
   most one row per bucket of each key,
2. take a prefix (sum, max, next) over a key's buckets, a small window,
3. join that back and finish with a window over (key, bucket), whose size is
   bounded by the bucket width times the number of topic partitions.

Rows must be unique in their order columns (run ``distinct_positions``
first).  The first row of a key by (offset, partition) is an aggregate, not a
window, so it also combines map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.topics import ORDER

DEFAULT_BUCKET_WIDTH = 4096

_BUCKET = "__bucket"


def _bucketed(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Equi-join on ``cols`` where nulls match nulls, keeping the left's copy of the columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols])
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__r_{c}" for c in cols])


def first_by(df: DataFrame, keys: list[str], payload: list[str], order: tuple[str, ...] = ORDER) -> DataFrame:
    """One row per ``keys``: the row first in ``order``, with its order columns and ``payload``.

    Planned as a min aggregate over a struct, so a hot key is reduced map-side
    to one candidate per task before the shuffle.
    """
    carried = [c for c in payload if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("__first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col("__first")[c].alias(c) for c in [*order, *carried]]
    )


def running_count(
    df: DataFrame,
    keys: list[str],
    out: str = "count",
    order: tuple[str, ...] = ORDER,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the number of rows with the same ``keys`` at or before each row in ``order``.

    Equal to ``row_number()`` over ``keys`` ordered by ``order``, which the
    first order column must lead (buckets are ranges of it).
    """
    b = _bucketed(df, order[0], bucket_width)
    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    base = per_bucket.select(*keys, _BUCKET, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    joined = _join_on(b, base, [*keys, _BUCKET])
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return joined.withColumn(out, (F.col("__base") + F.row_number().over(within)).cast("bigint")).drop(
        _BUCKET, "__base"
    )


def prior_max(
    df: DataFrame,
    group: list[str],
    value: str,
    out: str,
    order_col: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``group`` with a smaller ``order_col``."""
    b = _bucketed(df, order_col, bucket_width)
    per_bucket = b.groupBy(*group, _BUCKET).agg(F.max(value).alias("__bmax"))
    before = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    base = per_bucket.select(*group, _BUCKET, F.max("__bmax").over(before).alias("__base"))
    joined = _join_on(b, base, [*group, _BUCKET])
    within = Window.partitionBy(*group, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out, F.greatest(F.col("__base"), F.max(value).over(within))).drop(_BUCKET, "__base")


def next_in_group(
    df: DataFrame,
    group: list[str],
    out: str,
    order_col: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: the next larger ``order_col`` in the same ``group``, null for the last row."""
    b = _bucketed(df, order_col, bucket_width)
    per_bucket = b.groupBy(*group, _BUCKET).agg(F.min(order_col).alias("__bmin"))
    buckets = Window.partitionBy(*group).orderBy(_BUCKET)
    nxt = per_bucket.select(*group, _BUCKET, F.lead("__bmin").over(buckets).alias("__next_bucket"))
    joined = _join_on(b, nxt, [*group, _BUCKET])
    within = Window.partitionBy(*group, _BUCKET).orderBy(order_col)
    return joined.withColumn(out, F.coalesce(F.lead(order_col).over(within), F.col("__next_bucket"))).drop(
        _BUCKET, "__next_bucket"
    )


def previous(
    df: DataFrame, keys: list[str], value: str, out: str, order: tuple[str, ...] = ORDER, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add ``out``: ``value`` of the row before in ``order`` with the same ``keys``, null for the first."""
    b = _bucketed(df, order[0], bucket_width)
    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.max(F.struct(*order, value))[value].alias("__last"))
    buckets = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = per_bucket.select(*keys, _BUCKET, F.lag("__last").over(buckets).alias("__carried"))
    joined = _join_on(b, carried, [*keys, _BUCKET])
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return joined.withColumn(out, F.coalesce(F.lag(value).over(within), F.col("__carried"))).drop(_BUCKET, "__carried")
