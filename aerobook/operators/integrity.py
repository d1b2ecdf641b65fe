"""Integrity checks of the booking model, each a job returning the violating rows.

The source database enforced these on every write. Raw extracts arrive
without them, so each rule is a query over whole tables: NOT NULL, primary
keys, the unique email, foreign keys and the declared type limits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.rows import too_long
from aerobook.schema import DECIMAL_5_2_BOUND, FOREIGN_KEYS, LOADED_TABLES, REQUIRED, TEXT_LIMITS
from aerobook.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, id, column_name) for each NULL in a required column, in one pass."""
    cols = REQUIRED[table]
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (
        df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
        .select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.explode(failed).alias("column_name"))
    )


def check_not_null(db: Tables) -> DataFrame:
    """NULLs in the required non-key columns of the seven loaded tables."""
    return _union([null_violations(db.table(t), t) for t in LOADED_TABLES]).distinct()


def check_primary_key(db: Tables) -> DataFrame:
    """Ids that are NULL or held by more than one row, with the number of rows holding them."""
    parts = [
        db.table(t)
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col("id").isNull())
        .select(F.lit(t).alias("table_name"), "id", "row_count")
        for t in LOADED_TABLES
    ]
    return _union(parts)


def check_unique_email(db: Tables) -> DataFrame:
    """Emails held by two or more passenger rows, compared exactly."""
    return (
        db.passengers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("passenger_count"))
        .where(F.col("passenger_count") > 1)
    )


def orphans(child: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent id.

    The distinct reference values are checked first (a hot value becomes one
    row before any shuffle), then only the orphan values go back to the
    child rows.
    """
    refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref")).distinct()
    missing = refs.join(parent_ids.select(F.col("id").alias("_ref")), "_ref", "left_anti")
    return child.join(missing, F.col(column) == F.col("_ref"), "left_semi")


def check_foreign_keys(db: Tables) -> DataFrame:
    """Orphans on the seven foreign keys among the loaded tables; NULL references pass."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if child not in LOADED_TABLES:
            continue
        found = orphans(db.table(child).select("id", column), column, db.table(parent).select("id"))
        parts.append(
            found.select(
                F.lit(child).alias("table_name"),
                F.col("id").cast("bigint").alias("id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_id"),
            )
        )
    return _union(parts).distinct()


def limit_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, id, column_name, value) for over-long text and weights outside DECIMAL(5,2)."""
    checks = [
        F.when(too_long(c, n), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in TEXT_LIMITS[table].items()
    ]
    if table == "baggage":
        weight = F.col("weight").cast("decimal(38,2)")
        checks.append(
            F.when(
                F.abs(weight) >= F.lit(DECIMAL_5_2_BOUND),
                F.struct(F.lit("weight").alias("column_name"), weight.cast("string").alias("value")),
            )
        )
    if not checks:
        return None
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("id").cast("bigint").alias("id"),
        F.explode(F.array_compact(F.array(*checks))).alias("v"),
    ).select("table_name", "id", "v.column_name", "v.value")


def check_type_limits(db: Tables) -> DataFrame:
    """Text over its declared length (in characters) and weights that do not fit DECIMAL(5,2)."""
    parts = [limit_violations(db.table(t), t) for t in LOADED_TABLES]
    return _union([p for p in parts if p is not None]).distinct()


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'airports' AS table_name, id, 'name' AS column_name FROM airports WHERE name IS NULL
  UNION ALL SELECT 'airports', id, 'city' FROM airports WHERE city IS NULL
  UNION ALL SELECT 'airports', id, 'country' FROM airports WHERE country IS NULL
  UNION ALL SELECT 'airlines', id, 'name' FROM airlines WHERE name IS NULL
  UNION ALL SELECT 'planes', id, 'model' FROM planes WHERE model IS NULL
  UNION ALL SELECT 'planes', id, 'manufacturer' FROM planes WHERE manufacturer IS NULL
  UNION ALL SELECT 'planes', id, 'capacity' FROM planes WHERE capacity IS NULL
  UNION ALL SELECT 'planes', id, 'range_km' FROM planes WHERE range_km IS NULL
  UNION ALL SELECT 'flights', id, 'flight_number' FROM flights WHERE flight_number IS NULL
  UNION ALL SELECT 'passengers', id, 'first_name' FROM passengers WHERE first_name IS NULL
  UNION ALL SELECT 'passengers', id, 'last_name' FROM passengers WHERE last_name IS NULL
  UNION ALL SELECT 'passengers', id, 'email' FROM passengers WHERE email IS NULL
  UNION ALL SELECT 'tickets', id, 'seat_number' FROM tickets WHERE seat_number IS NULL
  UNION ALL SELECT 'tickets', id, 'price' FROM tickets WHERE price IS NULL
  UNION ALL SELECT 'baggage', id, 'weight' FROM baggage WHERE weight IS NULL
)
"""

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS row_count FROM {t} GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    for t in LOADED_TABLES
)

CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS passenger_count FROM passengers WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, id, '{col}' AS column_name, {col} AS missing_id FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for c, col, p in FOREIGN_KEYS
    if c in LOADED_TABLES
) + ")"

CHECK_TYPE_LIMITS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, {c} AS value FROM {t} WHERE length({c}) > {n}"
        for t in LOADED_TABLES
        for c, n in TEXT_LIMITS[t].items()
    ]
    + ["SELECT 'baggage', id, 'weight', CAST(CAST(weight AS DECIMAL(18,2)) AS VARCHAR) FROM baggage WHERE abs(weight) >= 1000"]
) + ")"
