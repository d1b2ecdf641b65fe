"""Seeded, partition-independent random draws.

``rand(seed)`` depends on how rows fall into partitions, so a re-run on a
different cluster, or a recomputed task after an executor loss, would draw
different values. Every random choice in the library instead hashes a tag,
the seed and the row's key:

    h = the first 8 hex digits of md5('<seed>:<tag>:<key>:...') as an integer

which lies in [0, 2**32). The same expression is available in SQL engines
that have md5, so results can be checked outside Spark (see ``draw_sql``).
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHANUMERIC = string.ascii_uppercase + string.digits
LOWERCASE = string.ascii_lowercase
GRID_TURNS = 3


def _key(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def draw(seed: int, tag: str, *keys) -> Column:
    """Integer hash draw in [0, 2**32) for the given seed, tag and key columns."""
    text = F.concat_ws(":", F.lit(f"{seed}:{tag}"), *[_key(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_int(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """Whole number from lo to hi, both included, roughly uniform."""
    return (F.lit(lo) + draw(seed, tag, *keys) % F.lit(hi - lo + 1)).cast("bigint")


def draw_char(seed: int, tag: str, alphabet: str, *keys) -> Column:
    """One character of ``alphabet``."""
    return F.substring(F.lit(alphabet), (draw(seed, tag, *keys) % F.lit(len(alphabet)) + 1).cast("int"), 1)


def shuffled(position: Column, size: Column | int, seed: int, tag: str, key: Column) -> Column:
    """Where ``position`` (0 to size - 1) goes in a random permutation of that range, computed from the position alone.

    Every value of ``key`` has a permutation of its own. The range is laid out
    as a nearly square grid. Turning each row of the grid by a random amount,
    then each column, and so on, moves no two positions to one place. The
    grid's last cells lie beyond the range, fewer than it is wide: a position
    that lands there is moved again until it is back.
    """
    size = (F.lit(size) if isinstance(size, int) else size).cast("bigint")
    width = F.ceil(F.sqrt(size))
    height = F.ceil(size / width)

    def turned(place: Column, other: Column, turn: int, length: Column) -> Column:
        return F.pmod(place + F.pmod(F.xxhash64(F.lit(f"{seed}:{tag}:{turn}"), key, other), length), length)

    def moved(at: Column) -> Column:
        column, row = at % width, F.floor(at / width)
        for turn in range(GRID_TURNS):
            column = turned(column, row, 2 * turn, width)
            row = turned(row, column, 2 * turn + 1, height)
        return row * width + column

    back = lambda at: F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), width), at, lambda now, _: F.when(now < size, now).otherwise(moved(now))
    )
    first = moved(position.cast("bigint"))
    return F.when(first < size, first).otherwise(back(first))


def draw_sql(seed: int, tag: str, *key_sql: str) -> str:
    """The same draw written as DuckDB SQL over key expressions."""
    keys = ", ".join(f"CAST({k} AS VARCHAR)" for k in key_sql)
    text = f"concat_ws(':', '{seed}:{tag}', {keys})"
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


def draw_int_sql(seed: int, tag: str, lo: int, hi: int, *key_sql: str) -> str:
    return f"({lo} + {draw_sql(seed, tag, *key_sql)} % {hi - lo + 1})"
