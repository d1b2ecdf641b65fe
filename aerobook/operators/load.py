"""Validated load of the seven airline tables, parents before children.

Every source constraint is checked as a query over the whole table. Rows
that pass are written typed as the source DDL; every violation goes to a
quarantine table ``(table_name, id, rule, column_name)``. A child is
checked against the *accepted* rows of its parents, which are written and
read back first, so a ticket of a rejected flight is rejected too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.functions.rows import too_long
from aerobook.plans.materialize import materialize
from aerobook.plans.spread import spread
from aerobook.schema import DECIMAL_5_2_BOUND, FOREIGN_KEYS, LOADED_TABLES, REQUIRED, SCHEMAS, TABLES, TEXT_LIMITS
from aerobook.sources.tables import Tables, read_table, table_path

QUARANTINE_COLUMNS = ("table_name", "id", "rule", "column_name")

# Required columns of the validated load; passengers require every column.
LOAD_REQUIRED = {
    "passengers": ("id", "first_name", "last_name", "email"),
}


def _violation(cond, rule: str, column: str):
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def checked_rows(table: str, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of ``stored`` with a ``violations`` array of (rule, column_name).

    Only ids are shuffled to find those on several rows. The rows of these ids
    are then shuffled too, which brings repeated rows together and those that
    differ under one id; all others stay where they are. Repeated ids and
    emails and orphan references are found in their own columns alone and
    stored, so that Spark knows how few they are when they are joined back.
    """
    checks = []
    required = LOAD_REQUIRED.get(table, ("id",) + REQUIRED[table])
    for c in dict.fromkeys(("id",) + tuple(required)):
        checks.append(_violation(F.col(c).isNull(), "not_null", c))
    for c, n in TEXT_LIMITS[table].items():
        checks.append(_violation(too_long(c, n), "too_long", c))
    if table == "baggage":
        checks.append(_violation(F.abs(F.col("weight")) >= F.lit(DECIMAL_5_2_BOUND), "not_fit", "weight"))

    several = stored.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    several = materialize(several.where((F.col("_rows") > 1) | F.col("_id").isNull()))
    among = F.col("id").eqNullSafe(F.col("_id"))
    alike = F.count(F.lit(1)).over(Window.partitionBy("id"))
    repeated = spread(stored.join(several, among, "left_semi"), "id").distinct().withColumn("_alike", alike)
    rows = stored.join(several, among, "left_anti").withColumn("_alike", F.lit(1).cast("bigint")).unionByName(repeated)
    checks.append(_violation(F.col("id").isNotNull() & (F.col("_alike") > 1), "primary_key", "id"))
    if table == "passengers":
        first = materialize(
            stored.where(F.col("email").isNotNull())
            .groupBy(F.col("email").alias("_email"))
            .agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
            .where(F.col("_first") < F.col("_last"))
            .drop("_last")
        )
        rows = rows.join(first, F.col("email") == F.col("_email"), "left")
        checks.append(_violation(F.col("id") > F.col("_first"), "unique_email", "email"))
    for child, column, parent in FOREIGN_KEYS:
        if child == table and parent in parents:
            refs = stored.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref")).distinct()
            missing = materialize(refs.join(parents[parent].select(F.col("id").alias("_ref")), "_ref", "left_anti"))
            flag = f"_orphan_{column}"
            rows = rows.join(missing.select(F.col("_ref").alias(flag)), F.col(column) == F.col(flag), "left")
            checks.append(_violation(F.col(flag).isNotNull(), "foreign_key", column))
    names = [f.name for f in SCHEMAS[table].fields]
    return rows.select(*names, F.array_compact(F.array(*checks)).alias("violations"))


def table_violations(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Quarantine rows (table_name, id, rule, column_name) of one table."""
    return (
        checked_rows(table, rows, parents)
        .select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.explode("violations").alias("v"))
        .select("table_name", "id", "v.rule", "v.column_name")
        .distinct()
    )


def typed(table: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def load_airline_tables(db: Tables, location: str) -> DataFrame:
    """Load the seven tables into ``location``; returns the quarantine read back.

    Writes each table's accepted rows, empty discounts and audit_log tables
    and the quarantine table, parents first. Nearly all rows are accepted, so
    they are written once, as accepted rows; the quarantine is found in a pass
    of its own.
    """
    spark = db.spark
    accepted: dict[str, DataFrame] = {}
    quarantine_path = f"{location.rstrip('/')}/quarantine.parquet"
    for n, table in enumerate(LOADED_TABLES):
        stored = db.table(table).select(*[f.name for f in SCHEMAS[table].fields])
        checked = checked_rows(table, stored, accepted)
        (
            checked.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.explode("violations").alias("v"))
            .select("table_name", "id", "v.rule", "v.column_name")
            .distinct()
            .write.mode("overwrite" if n == 0 else "append")
            .parquet(quarantine_path)
        )
        good = checked.where(F.size("violations") == 0).drop("violations")
        typed(table, good).write.mode("errorifexists").parquet(table_path(location, table))
        accepted[table] = read_table(spark, location, table)
    for table in TABLES:
        if table not in LOADED_TABLES:
            spark.createDataFrame([], SCHEMAS[table]).write.mode("errorifexists").parquet(table_path(location, table))
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)


def _quarantine_sql() -> str:
    """Reference SQL for the quarantine: each table's rules over its distinct rows, parents first."""
    parts = []
    ctes = []
    for table in LOADED_TABLES:
        cols = ", ".join(f.name for f in SCHEMAS[table].fields)
        ctes.append(f"{table}_rows AS (SELECT DISTINCT {cols} FROM {table})")
        rules = []
        required = LOAD_REQUIRED.get(table, ("id",) + REQUIRED[table])
        for c in dict.fromkeys(("id",) + tuple(required)):
            rules.append(f"SELECT id, 'not_null' AS rule, '{c}' AS column_name FROM {table}_rows WHERE {c} IS NULL")
        for c, n in TEXT_LIMITS[table].items():
            rules.append(f"SELECT id, 'too_long', '{c}' FROM {table}_rows WHERE length({c}) > {n}")
        if table == "baggage":
            rules.append(f"SELECT id, 'not_fit', 'weight' FROM {table}_rows WHERE abs(weight) >= {DECIMAL_5_2_BOUND}")
        rules.append(f"SELECT id, 'primary_key', 'id' FROM {table}_rows GROUP BY id HAVING count(*) > 1")
        if table == "passengers":
            rules.append(
                "SELECT p.id, 'unique_email', 'email' FROM passengers_rows p JOIN "
                "(SELECT email, min(id) AS first_id FROM passengers_rows WHERE email IS NOT NULL GROUP BY email) e "
                "ON p.email = e.email WHERE p.id > e.first_id"
            )
        for child, column, parent in FOREIGN_KEYS:
            if child == table and parent in LOADED_TABLES:
                rules.append(
                    f"SELECT id, 'foreign_key', '{column}' FROM {table}_rows WHERE {column} IS NOT NULL "
                    f"AND {column} NOT IN (SELECT id FROM {parent}_accepted)"
                )
        ctes.append(f"{table}_bad AS (" + " UNION ALL ".join(rules) + ")")
        ctes.append(
            f"{table}_accepted AS (SELECT id FROM {table}_rows WHERE id IS NOT NULL "
            f"AND id NOT IN (SELECT id FROM {table}_bad WHERE id IS NOT NULL))"
        )
        parts.append(f"SELECT DISTINCT '{table}' AS table_name, id, rule, column_name FROM {table}_bad")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


LOAD_QUARANTINE_SQL = _quarantine_sql()


def quarantine_summary(quarantine: DataFrame, db: Tables, accepted: Tables | None = None) -> DataFrame:
    """(table_name, rule, rejected_rows, table_rows): distinct ids that break each rule, and all distinct ids of the table.

    A row that breaks a rule in several columns counts once; rules that reject nothing are absent.
    With the ``accepted`` tables of the load, the ids of ``db`` need not be compared: each accepted
    row has an id of its own, and all other ids are in the quarantine.
    """
    found = quarantine.select("table_name", "rule", "id").distinct()
    rejected = found.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rejected_rows"))
    ids = lambda table, rows: rows.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"))
    count = F.count(F.lit(1)).alias("table_rows")
    if accepted is None:
        every = reduce(DataFrame.unionByName, [ids(t, db.table(t)) for t in LOADED_TABLES])
        sizes = every.distinct().groupBy("table_name").agg(count)
    else:
        held = [accepted.table(t).agg(count).select(F.lit(t).alias("table_name"), "table_rows") for t in LOADED_TABLES]
        held.append(found.select("table_name", "id").distinct().groupBy("table_name").agg(count))
        sizes = reduce(DataFrame.unionByName, held).groupBy("table_name").agg(F.sum("table_rows").alias("table_rows"))
    return rejected.join(sizes, "table_name").select("table_name", "rule", "rejected_rows", "table_rows")
