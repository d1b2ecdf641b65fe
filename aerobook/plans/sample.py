"""Random samples of an exact size that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Draws below 2**32 are counted by their upper half.
SLOT_BITS = 16


def lowest_draws(df: DataFrame, draw: str, n: int, tie: str) -> DataFrame:
    """The ``n`` rows of ``df`` with the lowest values of ``draw`` (see ``functions.draws``), then of ``tie``.

    A histogram tells which slot holds the last row. All rows of the slots
    below are taken, and only that one is ranked, a small part of the table.
    """
    slot = F.shiftright(F.col(draw), SLOT_BITS).alias("_slot")
    earlier = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(slot).agg(F.count(F.lit(1)).alias("_held"))
    slots = counts.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0))).where(F.col("_before") < n)
    # At most 65,536 rows.
    rows = df.withColumn("_slot", slot).join(F.broadcast(slots), "_slot")
    last = F.col("_before") + F.col("_held") > n
    rank = F.row_number().over(Window.partitionBy("_slot").orderBy(draw, tie))
    ranked = rows.where(last).withColumn("_rank", rank).where(F.col("_before") + F.col("_rank") <= n)
    return rows.where(~last).select(*df.columns).unionByName(ranked.select(*df.columns))
