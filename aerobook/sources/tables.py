"""Reading the booking tables from a folder of Parquet tables.

A table ``name`` lives at ``<location>/<name>.parquet``, either as one file
or as a folder written by Spark. Reads are lazy: only the columns and rows a
query uses reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerobook.schema import SCHEMAS, TABLES


STARTS_EMPTY = ("discounts", "audit_log")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    path = table_path(location, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Tables:
    """The booking model as a bundle of lazily read DataFrames.

    ``db.flights`` reads ``flights`` on first use. ``discounts`` and
    ``audit_log`` start without rows and so come back empty while they are
    missing; any other missing table is an error. Any table can be replaced
    with ``db.with_table(name, df)``.

    ``appended`` names folders with rows that jobs added to the tables, such
    as new tickets: each table is read with its rows from all of them, and
    nothing stored is copied.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, frames=None, appended: tuple[str, ...] = ()):
        self.spark = spark
        self.location = location
        self.appended = tuple(appended)
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is not None and table_exists(self.spark, self.location, name):
                self._frames[name] = read_table(self.spark, self.location, name)
            elif name in SCHEMAS and (self.location is None or name in STARTS_EMPTY):
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                raise KeyError(f"table {name!r} not found at {self.location!r}")
            for folder in self.appended:
                if table_exists(self.spark, folder, name):
                    self._frames[name] = self._frames[name].unionByName(read_table(self.spark, folder, name))
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.location, frames, self.appended)

    def names(self) -> tuple[str, ...]:
        return TABLES


def load_tables(spark: SparkSession, location: str, appended: tuple[str, ...] = ()) -> Tables:
    return Tables(spark, location, appended=appended)


def register_tables(spark: SparkSession, db: Tables, database: str, names: tuple[str, ...]) -> None:
    """Enter the stored tables of ``db`` into the catalog's ``database``; tables that are not stored are left out."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        if not table_exists(spark, db.location, name):
            continue
        table = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=table_path(db.location, name), source="parquet")
        if "Partition Provider" in {r["col_name"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}:
            spark.catalog.recoverPartitions(table)
