import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerobook.operators import integrity, load
from aerobook.schema import SCHEMAS, TABLES, relaxed
from aerobook.sources import catalog
from aerobook.sources.tables import Tables, load_tables, read_table, table_path


def _tmp(scratch, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=scratch)


def test_quarantine_summary_counts_rows_once_per_rule(spark):
    db = Tables(spark, None, {"airlines": spark.createDataFrame([(1, "A"), (2, None), (2, None), (3, "B")], relaxed(SCHEMAS["airlines"]))})
    found = [("airlines", 2, "not_null", "name"), ("airlines", 2, "not_null", "id"), ("airlines", 3, "too_long", "name")]
    quarantine = spark.createDataFrame(found, "table_name string, id bigint, rule string, column_name string")
    rows = sorted(map(tuple, load.quarantine_summary(quarantine, db).collect()))
    assert rows == [("airlines", "not_null", 1, 3), ("airlines", "too_long", 1, 3)]


def test_load_stores_rows_once_and_sums_up_all_ids(spark, scratch, monkeypatch):
    """Ids 2 and NULL are on several rows, some repeated; only ids and such rows may be stored on the way."""
    rows = [(1, "A"), (2, "B"), (2, "C"), (2, "C"), (3, "D"), (3, "D"), (4, None), (None, "E"), (None, "E")]
    frames = {t: spark.createDataFrame([], relaxed(SCHEMAS[t])) for t in TABLES} | {"airlines": spark.createDataFrame(rows, relaxed(SCHEMAS["airlines"]))}
    stored = []
    monkeypatch.setattr(load, "materialize", lambda df: stored.append(df.columns) or df)
    db, place = Tables(spark, None, frames), _tmp(scratch, "load-")
    quarantine = load.load_airline_tables(db, place)
    assert not any("name" in columns for columns in stored)
    accepted = load_tables(spark, place)
    assert sorted(map(tuple, accepted.airlines.collect())) == [(1, "A"), (3, "D")]
    summed = sorted(map(tuple, load.quarantine_summary(quarantine, db, accepted).collect()))
    assert summed == sorted(map(tuple, load.quarantine_summary(quarantine, db).collect()))
    assert summed == [("airlines", "not_null", 2, 5), ("airlines", "primary_key", 1, 5)]


def test_create_tables_keeps_existing(spark, scratch):
    loc = _tmp(scratch, "create-")
    spark.createDataFrame([(1, "A", "c", "k")], SCHEMAS["airports"]).write.parquet(table_path(loc, "airports"))
    report = catalog.create_tables(spark, loc)
    assert report.count() == sum(len(SCHEMAS[t].fields) for t in TABLES)
    db = Tables(spark, loc)
    assert db.airports.count() == 1 and db.audit_log.count() == 0 and db.discounts.columns == ["id", "plane_id", "discount"]
    types = {(r["table_name"], r["column_name"]): (r["data_type"], r["nullable"]) for r in report.collect()}
    assert types[("tickets", "price")] == ("DECIMAL(10,2)", False)
    assert types[("flights", "departure_time")] == ("TIMESTAMP_NTZ", True)
    assert types[("audit_log", "user_name")] == ("STRING", True)


def test_validated_load_quarantines_and_accepts(spark, data_root, scratch):
    src = f"{data_root}/odd"
    db = load_tables(spark, src)
    out = _tmp(scratch, "load-")
    quarantine = load.load_airline_tables(db, out).cache()
    assert quarantine.where(F.col("rule").isNull()).count() == 0
    loaded = Tables(spark, out)
    for check in (integrity.check_not_null, integrity.check_primary_key, integrity.check_unique_email, integrity.check_foreign_keys, integrity.check_type_limits):
        assert check(loaded).count() == 0, check.__name__
    for table in ("airports", "airlines", "planes", "flights", "passengers", "tickets", "baggage"):
        distinct_ids = db.table(table).select("id").distinct().count()
        rejected = quarantine.where(F.col("table_name") == table).select("id").distinct().count()
        assert read_table(spark, out, table).count() + rejected == distinct_ids, table
    assert loaded.discounts.count() == 0 and loaded.audit_log.count() == 0
    rules = {r["rule"] for r in quarantine.select("rule").distinct().collect()}
    assert {"not_null", "too_long", "unique_email", "foreign_key", "not_fit"} <= rules
    assert dict(loaded.baggage.dtypes)["weight"] == "decimal(5,2)"


def test_validated_load_rejects_differing_rows_on_one_id(spark, scratch):
    frames = {
        "airports": spark.createDataFrame([(1, "A", "c", "k"), (1, "A", "c", "k"), (2, "B", "c", "k"), (2, "B2", "c", "k")], SCHEMAS["airports"]),
        "flights": spark.createDataFrame(
            [(None, 10, "FL-10", None, 1, 2, None, None), (None, 11, "FL-11", None, 1, 1, None, None)],
            relaxed(SCHEMAS["flights"]),
        ),
    }
    out = _tmp(scratch, "pk-")
    quarantine = {tuple(r) for r in load.load_airline_tables(Tables(spark, None, frames), out).collect()}
    # the exact copy of airport 1 loads once; airport 2 has two different rows and is rejected,
    # which rejects flight 10 that arrives there
    assert quarantine == {("airports", 2, "primary_key", "id"), ("flights", 10, "foreign_key", "arrival_airport")}
    assert read_table(spark, out, "airports").count() == 1
    assert [r["id"] for r in read_table(spark, out, "flights").collect()] == [11]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validated_load_matches_reference_sql(spark, data_root, scratch, folder):
    from tests.oracle import assert_same

    src = f"{data_root}/{folder}"
    out = _tmp(scratch, "load-sql-")
    assert_same(load.load_airline_tables(load_tables(spark, src), out), src, load.LOAD_QUARANTINE_SQL)
