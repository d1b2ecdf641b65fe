from decimal import Decimal

import pytest

from aerobook.operators import integrity
from aerobook.schema import SCHEMAS, relaxed
from aerobook.sources.tables import Tables, load_tables
from tests.oracle import assert_same

CASES = [
    ("check_not_null", integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    ("check_primary_key", integrity.check_primary_key, integrity.CHECK_PRIMARY_KEY_SQL),
    ("check_unique_email", integrity.check_unique_email, integrity.CHECK_UNIQUE_EMAIL_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_type_limits", integrity.check_type_limits, integrity.CHECK_TYPE_LIMITS_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checks_match_reference_sql(spark, data_root, folder, name, op, sql):
    path = f"{data_root}/{folder}"
    assert_same(op(load_tables(spark, path)), path, sql)


def test_planted_violations(spark):
    frames = {
        "flights": spark.createDataFrame(
            [(None, 1, "FL-1", None, None, None, None, None), (7, 2, "FL-2", None, None, None, None, None)],
            relaxed(SCHEMAS["flights"]),
        ),
        "tickets": spark.createDataFrame(
            [(1, None, None, "1A", Decimal("1.00")), (2, 99, None, "12345678901", Decimal("1.00"))],
            relaxed(SCHEMAS["tickets"]),
        ),
        "baggage": spark.createDataFrame(
            [(1, 1, Decimal("999.99")), (2, 1, Decimal("1000.00")), (3, None, Decimal("-1.00"))],
            "id bigint, ticket_id bigint, weight decimal(7,2)",
        ),
    }
    db = Tables(spark, None, frames)
    fk = {(r["table_name"], r["id"], r["column_name"], r["missing_id"]) for r in integrity.check_foreign_keys(db).collect()}
    # NULL references pass; an orphan flight and an orphan plane are found
    assert fk == {("flights", 2, "plane_id", 7), ("tickets", 2, "flight_id", 99)}
    limits = {(r["table_name"], r["id"], r["column_name"], r["value"]) for r in integrity.check_type_limits(db).collect()}
    assert limits == {("tickets", 2, "seat_number", "12345678901"), ("baggage", 2, "weight", "1000.00")}
