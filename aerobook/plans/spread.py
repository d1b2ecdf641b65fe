"""Spreading a table over as many tasks as its size asks for."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def parts_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many parts of about ``rows_per_task`` rows ``df`` makes; at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with equal ``keys`` together, in parts of about ``rows_per_task`` rows.

    Removing repeated rows keeps a task's rows in memory. Nearly all rows are
    different, so doing it before the shuffle would only fill the memory of the
    tasks that read the table, and a fixed number of parts would let each of
    them grow with it. Grouping by ``keys`` or more columns needs no other shuffle.
    """
    return df.repartition(parts_for(df, rows_per_task), *keys)
