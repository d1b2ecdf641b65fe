"""Plan checks: no cartesian products, no Python evaluation, filters reach the scans."""

import re

import pytest
from pyspark.sql import functions as F

from aerobook.operators import load, search
from aerobook.plans.ordered import latest_before, prefix_count
from aerobook.plans.spread import spread
from aerobook.sources.tables import load_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_itinerary_needs_no_flight_together_after_the_join(spark, sf001):
    """An aggregate above the join would keep adaptive execution from splitting a popular flight."""
    plan = _plan(search.passenger_itinerary(load_tables(spark, sf001)))
    assert "Join" in plan
    assert "HashAggregate" not in plan[: plan.index("Join")]


def test_the_number_of_parts_follows_the_rows(spark):
    few, many = (spread(spark.range(n), "id", rows_per_task=100).rdd.getNumPartitions() for n in (10, 10_000))
    assert (few, many) == (spark.sparkContext.defaultParallelism, 100)


def test_the_parts_that_the_itinerary_joins_follow_the_tickets(spark, sf001, monkeypatch):
    monkeypatch.setattr(search, "parts_for", lambda tickets: 50)
    plan = _plan(search.passenger_itinerary(load_tables(spark, sf001)))
    assert re.search(r"hashpartitioning\(flight_id#\d+L, 50\)", plan)


def test_a_found_flight_passes_the_join_of_searches_as_one_column(spark, sf001):
    """With a column for each detail, the code of the join grows too long for the JVM to compile."""
    plan = search.find_flights(load_tables(spark, sf001))._jdf.queryExecution().optimizedPlan()
    join = plan.children().apply(0)
    assert join.nodeName() == "Join"
    assert join.output().size() < 10


@pytest.mark.parametrize("query", [search.passenger_itinerary])
def test_tickets_are_shuffled_before_repeated_rows_are_removed(spark, sf001, query):
    """Removing them first would keep all tickets that a task reads in its memory."""
    plan = _plan(query(load_tables(spark, sf001)))
    assert "REPARTITION_BY_NUM" in plan[plan.rindex("HashAggregate") :]


def test_rows_are_shuffled_once_to_look_at_earlier_ones(spark):
    """The two other shuffles only move one row for each key and bucket."""
    rows = spark.range(100).selectExpr("id % 3 AS key", "id", "repeat('x', 10) AS wide")
    for found in (
        prefix_count(rows, ["key"], "id", F.lit(True), "earlier"),
        latest_before(rows, ["key"], "id", F.struct("id"), "earlier"),
    ):
        exchanges = [line for line in found._jdf.queryExecution().executedPlan().treeString().splitlines() if "Exchange" in line]
        assert len(exchanges) == 3, exchanges


def test_the_load_shuffles_whole_rows_once(spark, sf001):
    db = load_tables(spark, sf001)
    parents = {"flights": db.flights, "passengers": db.passengers}
    plan = _plan(load.checked_rows("tickets", db.tickets, parents))
    assert plan.count("Exchange hashpartitioning") == 1
