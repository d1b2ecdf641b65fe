import tempfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from aerobook.operators import  journeys, passengers, search
from aerobook.plans.materialize import materialize
from aerobook.schema import FEED_SCHEMAS, SCHEMAS, relaxed
from aerobook.sources.tables import Tables, load_tables
from tests.oracle import rows_of, sql_rows

NOON = datetime(2025, 1, 1, 12)


def _db(spark, **tables):
    schema = lambda name: relaxed(SCHEMAS.get(name) or FEED_SCHEMAS[name])
    return Tables(spark, None, {name: spark.createDataFrame(rows, schema(name)) for name, rows in tables.items()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_earliest_arrivals_equal_sql(spark, data_root, folder):
    found = journeys.earliest_journeys(load_tables(spark, f"{data_root}/{folder}"))
    want = sql_rows(f"{data_root}/{folder}", journeys.EARLIEST_ARRIVALS_SQL)
    assert Counter(rows_of(found.select("search_id", "arrival_time", "legs"))) == Counter(want)


def test_earliest_journey_cases(spark):
    at = lambda hours: NOON + timedelta(hours=hours)
    flight = lambda i, origin, target, leaves, lands: (1, i, "FL", 1, origin, target, at(leaves), at(lands))
    search = lambda i, origin, target, hours: (i, 1, None, origin, target, at(hours))
    db = _db(
        spark,
        airports=[(1, "A", "", ""), (2, "B", "", ""), (3, "C", "", ""), (4, "twin", "", ""), (5, "twin", "", "")],
        flights=[
            flight(1, 1, 3, 0, 9),
            flight(2, 1, 2, 1, 2),
            flight(3, 2, 3, 2, 5),  # leaves as flight 2 lands
            flight(4, 1, 3, 3, 5),  # as early as the change, with one flight
            flight(5, 1, 3, 6, 4),  # lands before it leaves
        ],
        flight_searches=[
            search(1, "A", "C", 0),
            search(2, "A", "C", 3),
            search(3, "A", "C", 4),
            search(4, "A", "twin", 0),
            search(5, "A", "A", 0),
            search(6, "B", "C", 2),
        ],
    )
    assert sorted(map(tuple, journeys.earliest_journeys(db).collect())) == [
        (1, at(5), 1, 4, None),
        (2, at(5), 1, 4, None),
        (6, at(5), 1, 3, None),
    ]
    without = db.with_table("flights", db.flights.where("id <> 4"))
    assert tuple(journeys.earliest_journeys(without).where("search_id = 1").first()) == (1, at(5), 2, 2, 3)


def test_passengers_merge_by_email(spark):
    ticket = lambda i, holder: (i, 1, holder, "1A", Decimal("1.00"))
    db = _db(
        spark,
        passengers=[(3, "c", "x", " Ann@x.example"), (1, "a", "x", "ann@X.example "), (2, "b", "x", None), (4, "d", "x", None), (5, "e", "x", "  "), (6, "f", "x", "ä@x"), (7, "g", "x", "Ä@x")],
        tickets=[ticket(1, 1), ticket(2, 3), ticket(2, 3), ticket(3, None), ticket(4, 99), ticket(5, 2)],
    )
    merged, tickets, kept = passengers.merge_duplicates(db)
    assert {r["id"]: (r["first_name"], r["registrations"], r["tickets"]) for r in merged.collect()} == {
        1: ("a", 2, 2), 2: ("b", 1, 1), 4: ("d", 1, 0), 5: ("e", 1, 0), 6: ("f", 1, 0), 7: ("g", 1, 0)
    }
    assert sorted((r["id"], r["passenger_id"] or 0) for r in tickets.collect()) == [(1, 1), (2, 1), (2, 1), (3, 0), (4, 99), (5, 2)]
    assert dict(map(tuple, kept.collect())) == {1: 1, 3: 1, 2: 2, 4: 4, 5: 5, 6: 6, 7: 7}


def test_merged_passengers_equal_sql(spark, sf01):
    merged, _, _ = passengers.merge_duplicates(load_tables(spark, sf01))
    assert Counter(rows_of(merged)) == Counter(sql_rows(sf01, passengers.MERGED_PASSENGERS_SQL))


def test_answers_list_all_searches_of_a_flight_together(spark):
    db = _db(
        spark,
        airports=[(1, "A", "", ""), (2, "B", "", "")],
        airlines=[(1, "L")],
        planes=[(1, "P", "M", 9, 9)],
        flights=[(1, i, f"F{i}", 1, 1, 2, NOON, NOON) for i in range(3)],
        tickets=[],
        flight_searches=[(i, 1, None, "A", "B", NOON) for i in range(5)],
    )
    answers = [r["id"] for r in search.find_flights(db).collect()]
    assert len(answers) == 15
    assert len([1 for a, b in zip(answers, answers[1:]) if a != b]) == 2


def test_materialized_rows_are_stored_as_parquet(spark):
    stored = materialize(spark.range(10).selectExpr("id", "CAST(NULL AS STRING) AS note", "named_struct('a', id) AS held"))
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())
    assert sorted(r["held"]["a"] for r in stored.collect()) == list(range(10))
