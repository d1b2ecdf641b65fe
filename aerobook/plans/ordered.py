"""Order-dependent computations without single-task windows.

Sequential semantics (ids in request order, "earlier accepted requests on
this flight", "the previous change of this airport") are naturally written
as windows. A window over the whole table runs in one task, and a window
partitioned by a key runs a hot key (a hub airport, a popular flight) in
one task. The helpers here cut the order key at its quantiles into buckets of
about equal size and work in two levels:

1. aggregate each (key, bucket) to one row (partial aggregation, so hot keys
   shrink before the shuffle);
2. carry the totals of earlier buckets with a window over that small
   aggregate (a key has at most one row per bucket);
3. finish inside each (key, bucket) with a window bounded by the bucket size.

Results are exact and do not depend on partitioning. The order key must be
integral and, within a key, unique.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 18
# The bucket table is broadcast; this bounds it.
MAX_BUCKETS = 1 << 16


def halving_steps(size: Column) -> Column:
    """The steps in which ``at_or_below`` searches an array of this size."""
    rounds = F.ceil(F.log2(size + 1)).cast("int")
    return F.when(size > 0, F.transform(F.sequence(rounds - 1, F.lit(0), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def at_or_below(ascending: Column, value: Column, steps: Column) -> Column:
    """How many values of an ascending array are at or below ``value``, by binary search."""
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(ascending, at + step - 1) <= value, step).otherwise(0))


@dataclass(frozen=True)
class Buckets:
    """``cuts`` are the first keys of all buckets but the lowest, ascending."""

    cuts: tuple[int, ...] = ()

    def of(self, order: Column) -> Column:
        """The number of cuts at or below ``order``, by binary search; NULL keys go to the first bucket."""
        if not self.cuts:
            return F.lit(0).cast("bigint")
        cuts = F.array(*[F.lit(c).cast("bigint") for c in self.cuts])
        steps = [1 << i for i in reversed(range(len(self.cuts).bit_length()))]
        return at_or_below(cuts, order, F.array(*[F.lit(s) for s in steps])).cast("bigint")


def balanced_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
    """Bucket layout for ``order_col``; one small aggregate goes to the driver."""
    # At least two, so that a bucket is never a constant and joins on it stay joins on a key.
    return equal_shares(df, order_col, max(2, min(MAX_BUCKETS, math.ceil(df.count() / rows_per_bucket))))


def equal_shares(df: DataFrame, order_col: str, n_buckets: int) -> Buckets:
    """At most ``n_buckets`` buckets of about equal size; rows with equal keys share one."""
    if n_buckets < 2:
        return Buckets()
    shares = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(order_col, shares, max(10_000, 20 * n_buckets))).first()[0]
    return Buckets(tuple(sorted({int(c) for c in cuts or ()})))


def _after_carry(base: DataFrame, carry: DataFrame, keys: list[str], value: str, order_col: str) -> tuple[DataFrame, WindowSpec]:
    """``base`` with what each (key, bucket) carries as a row of its own, and the window of the rows before each.

    The carried ``value`` stands first in its bucket, so one shuffle brings it and the rows together; ``_own`` marks the rows of ``base``.
    """
    carried = carry.where(F.col("_carry").isNotNull()).select(*keys, "_bucket", F.col("_carry").alias(value), F.lit(False).alias("_own"))
    rows = base.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    return rows, Window.partitionBy(*keys, "_bucket").orderBy("_own", order_col).rowsBetween(Window.unboundedPreceding, -1)


def consecutive_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: int | Column = 1,
    tie_cols: tuple[str, ...] = (),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending (order_col, *tie_cols).

    No gaps and no repeats. Rows are numbered inside order-preserving
    buckets and shifted by the counts of the earlier buckets. ``buckets``
    may come from a superset of the rows (the layout stays valid), which
    saves a pass over a derived frame.
    """
    b = buckets or balanced_buckets(df, order_col)
    bucketed = df.withColumn("_bucket", b.of(F.col(order_col)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col), *[F.col(c) for c in tie_cols])
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def prefix_count(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    flag: Column,
    out_col: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``out_col``: rows of the same key, earlier in ``order_col``, with ``flag`` true.

    Keys compare null-safely, so NULL keys form one group.
    """
    b = buckets or balanced_buckets(df, order_col)
    base = df.withColumn("_bucket", b.of(F.col(order_col))).withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
    per = base.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_n"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, "_bucket", F.sum("_n").over(earlier_buckets).alias("_carry"))
    rows, earlier = _after_carry(base, carry, keys, "_flag", order_col)
    counted = rows.withColumn(out_col, F.coalesce(F.sum("_flag").over(earlier), F.lit(0)).cast("bigint"))
    return counted.where("_own").drop("_bucket", "_flag", "_own")


def latest_before(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value: Column,
    out_col: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the latest earlier row of the same key where it is not NULL.

    ``value`` must be a struct whose first field is the order column, so the
    maximum struct is the latest one. With another first field, the result is
    the earlier row's struct that is largest by that field.
    """
    b = buckets or balanced_buckets(df, order_col)
    base = df.withColumn("_bucket", b.of(F.col(order_col))).withColumn("_v", value)
    per = base.groupBy(*keys, "_bucket").agg(F.max("_v").alias("_m"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, "_bucket", F.max("_m").over(earlier_buckets).alias("_carry"))
    rows, earlier = _after_carry(base, carry, keys, "_v", order_col)
    return rows.withColumn(out_col, F.max("_v").over(earlier)).where("_own").drop("_bucket", "_v", "_own")
