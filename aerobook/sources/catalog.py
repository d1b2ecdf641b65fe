"""Creating the booking tables at a location and appending rows to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.operators import integrity
from aerobook.plans.materialize import materialize
from aerobook.plans.ordered import consecutive_ids
from aerobook.schema import FOREIGN_KEYS, SCHEMAS, TABLES, type_name
from aerobook.sources.tables import Tables, table_exists, table_path


def declared_columns(spark: SparkSession) -> DataFrame:
    """(table_name, position, column_name, data_type, nullable) for the nine tables as declared."""
    rows = [
        (table, pos, field.name, type_name(field.dataType), field.nullable)
        for table in TABLES
        for pos, field in enumerate(SCHEMAS[table].fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def create_tables(spark: SparkSession, location: str, given: str | None = None) -> DataFrame:
    """Create each of the nine tables that is missing at ``location`` with zero rows.

    Existing tables are left as they are, and so are those of ``given``, a
    read-only folder that the location adds to. Returns the declared schemas.
    """
    for table in TABLES:
        if not any(table_exists(spark, place, table) for place in (location, given) if place):
            spark.createDataFrame([], SCHEMAS[table]).write.mode("errorifexists").parquet(table_path(location, table))
    return declared_columns(spark)


class ConstraintViolation(ValueError):
    """Rows given to append_rows break a constraint of the target table.

    ``violations`` has all of them as (id, rule, column_name); the message names the first few.
    """

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


def _conform(spark: SparkSession, table: str, rows: DataFrame, by_position: bool, existing: DataFrame) -> DataFrame:
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    if by_position:
        if len(rows.columns) > len(names):
            raise ConstraintViolation(f"{len(rows.columns)} values for {len(names)} columns of {table}")
        rows = rows.toDF(*names[: len(rows.columns)])
    unknown = set(rows.columns) - set(names)
    if unknown:
        raise ConstraintViolation(f"{table} has no columns {sorted(unknown)}")
    if "id" not in rows.columns:
        start = existing.select((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint")).scalar()
        # Stored once, so that the ids that are checked are the ids that are written.
        ordered = materialize(rows.withColumn("_order", F.monotonically_increasing_id()))
        rows = consecutive_ids(ordered, "_order", "id", start=start)
    cols = []
    unparsed = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            unparsed.append(F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)))
        else:
            cols.append(_default(table, f.name).cast(f.dataType).alias(f.name))
    bad = F.array_compact(F.array(*unparsed)) if unparsed else F.array().cast("array<string>")
    return rows.select(*cols, bad.alias("_unparsed"))


def _default(table: str, column: str) -> Column:
    if table == "audit_log" and column == "operation_time":
        return F.localtimestamp()
    return F.lit(None)


def append_rows(db: Tables, table: str, rows: DataFrame, by_position: bool = False) -> DataFrame:
    """The rows to append to ``table``, with defaults filled, after the table's constraints pass.

    Missing columns get their defaults (NULL, or the current time for
    audit_log.operation_time); without an id column, ids continue from the
    largest stored id. Raises ConstraintViolation if the new rows hold a
    NULL in a required column, text over its limit, an id already stored or
    repeated, a reference to no parent row, or an email already taken.
    """
    existing = db.table(table)
    conformed = _conform(db.spark, table, rows, by_position, existing)
    new = conformed.drop("_unparsed")
    staged = db.with_table(table, new)
    problems = [
        conformed.select("id", F.lit("bad_type").alias("rule"), F.explode("_unparsed").alias("column_name")),
        integrity.null_violations(new, table).select("id", F.lit("not_null").alias("rule"), "column_name"),
    ]
    limits = integrity.limit_violations(new, table)
    if limits is not None:
        problems.append(limits.select("id", F.lit("too_long").alias("rule"), "column_name"))
    clash = new.groupBy("id").count().where("count > 1").select("id").unionByName(
        new.select("id").join(existing.select("id"), "id", "left_semi")
    )
    problems.append(clash.select("id", F.lit("primary_key").alias("rule"), F.lit("id").alias("column_name")))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            parents = staged.table(parent).select("id")
            found = integrity.orphans(new.select("id", column), column, parents)
            problems.append(found.select("id", F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_name")))
    if table == "passengers":
        taken = new.where(F.col("email").isNotNull()).join(existing.select("email"), "email", "left_semi")
        dup = new.where(F.col("email").isNotNull()).groupBy("email").count().where("count > 1").select("email")
        bad = taken.select("id").unionByName(new.join(dup, "email", "left_semi").select("id"))
        problems.append(bad.select("id", F.lit("unique_email").alias("rule"), F.lit("email").alias("column_name")))
    found = problems[0]
    for p in problems[1:]:
        found = found.unionByName(p)
    sample = found.limit(5).collect()
    if sample:
        first = "; ".join(f"id {r['id']} {r['rule']} {r['column_name']}" for r in sample)
        raise ConstraintViolation(f"{table}: {found.count()} violations, such as {first}", found)
    return new


def write_appended(df: DataFrame, location: str, table: str) -> None:
    """Append checked rows to the stored table."""
    df.write.mode("append").parquet(table_path(location, table))
