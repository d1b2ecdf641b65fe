"""Looking back in time, and the small copy, against reference SQL and their promises."""

import pytest
from pyspark.sql import functions as F

from aerobook import jobs
from aerobook.functions.draws import draw
from aerobook.operators import search, search_history, small_copy
from aerobook.plans.sample import lowest_draws
from aerobook.sources.tables import load_tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_availability_when_searched(spark, data_root, folder):
    db = load_tables(spark, f"{data_root}/{folder}")
    assert_same(search_history.availability_when_searched(db), f"{data_root}/{folder}", search_history.AVAILABILITY_WHEN_SEARCHED_SQL)


def test_availability_without_requests_is_that_of_the_search(spark, sf001):
    db = load_tables(spark, sf001)
    db = db.with_table("booking_requests", db.booking_requests.where("false"))
    found = search_history.availability_when_searched(db).select("search_id", "flight_id", "availability").collect()
    want = search.find_flights(db).select("search_id", "id", "availability").collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, want), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_behind_booking(spark, data_root, folder):
    found = search_history.search_behind_booking(load_tables(spark, f"{data_root}/{folder}"))
    assert_same(found, f"{data_root}/{folder}", search_history.SEARCH_BEHIND_BOOKING_SQL)
    assert found.where("search_id IS NOT NULL").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_copy(spark, data_root, folder):
    assert_same(jobs.small_test_copy(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", small_copy.SMALL_COPY_IDS_SQL)


def test_small_copy_has_a_flight_at_least(spark, sf001):
    db = load_tables(spark, sf001)
    assert small_copy.small_copy(db, share=0.0001)["flights"].select("id").distinct().count() == 1
    none = db.with_table("flights", db.flights.where("false"))
    assert all(rows.count() == 0 for rows in small_copy.small_copy(none).values())


@pytest.mark.parametrize("n", [0, 1, 777, 5000])
def test_lowest_draws(spark, n):
    rows = spark.range(5000).withColumn("key", draw(3, "t", "id") % (1 << 20))
    found = sorted(map(tuple, lowest_draws(rows, "key", n, "id").select("key", "id").collect()))
    assert found == sorted(map(tuple, rows.select("key", F.col("id")).collect()))[:n]


def test_what_a_flight_offers_is_known_before_searches_find_it(spark, sf001):
    """Matches grow with searches times flights, so the join that forms them is the last one and nothing shuffles them."""
    db = load_tables(spark, sf001)
    for found in (search.find_flights(db), search_history.availability_when_searched(db)):
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
        assert "_number" in next(line for line in plan if "Join" in line)


def test_looking_for_the_search_forms_no_matches(spark, sf001, monkeypatch):
    """One passenger searches one route all the time, and every flight is on it."""
    db = load_tables(spark, sf001)
    names = db.airports.groupBy("name").agg(F.min("id").alias("id"), F.count("id").alias("n")).where("n = 1").orderBy("id").take(2)
    route = {"departure": names[0], "arrival": names[1]}
    flights = db.flights.withColumns({f"{side}_airport": F.lit(a["id"]) for side, a in route.items()})
    searches = db.flight_searches.withColumns({f"{side}_name": F.lit(a["name"]) for side, a in route.items()})
    one = {"passenger_id": F.lit(1).cast("bigint")}
    db = db.with_table("flights", flights).with_table("flight_searches", searches.withColumns(one))
    db = db.with_table("booking_requests", db.booking_requests.withColumns(one))
    kept = []
    monkeypatch.setattr(search_history, "materialize", lambda rows: kept.append(rows.count()) or rows)
    assert search_history.search_behind_booking(db).where("search_id IS NOT NULL").count() > 0
    assert sum(kept) <= 2 * db.booking_requests.count() + searches.count()
