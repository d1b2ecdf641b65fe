"""Row-level expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(fields: dict[str, Column]) -> Column:
    """A JSON object with the given keys in order; NULL values are written as null."""
    return F.to_json(F.struct(*[value.alias(key) for key, value in fields.items()]), {"ignoreNullFields": "false"})


def too_long(col: str, limit: int) -> Column:
    """True when a non-NULL text value has more than ``limit`` characters (code points)."""
    return F.char_length(F.col(col)) > F.lit(limit)


def microseconds(time: Column) -> Column:
    """Microseconds from 1970 of a timestamp without time zone, whatever the session's zone."""
    in_day = (F.hour(time) * 3600 + F.minute(time) * 60).cast("bigint") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")
    return F.unix_date(F.to_date(time)).cast("bigint") * 86_400_000_000 + in_day + seconds
