"""The earliest arrival for every searched route, direct or with one change.

Both questions, "which onward flight lands first among those that leave after
this one has landed" and "which journey lands first among those that leave
after the search", look for the best value among rows later in time. Each is
one scan in descending time, cut into buckets, so neither a hub nor a popular
route is a single task and no pairs of flights are formed. A first flight is
joined with the searched destinations that are served from where it lands,
which is at most one row per flight and airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.functions.rows import microseconds
from aerobook.operators.search import airport_name_matches
from aerobook.plans.materialize import materialize
from aerobook.plans.ordered import balanced_buckets, latest_before
from aerobook.sources.tables import Tables


def searched_routes(db: Tables) -> DataFrame:
    """(search_id, origin, target, searched_at) of searches that name two different airports, each by a name only it has."""
    named = airport_name_matches(db).where(F.col("airport_id").isNotNull())
    side = lambda column, alias: named.select(F.col("name").alias(column), F.col("airport_id").alias(alias))
    return (
        db.flight_searches.join(side("departure_name", "origin"), "departure_name")
        .join(side("arrival_name", "target"), "arrival_name")
        .where(F.col("origin") != F.col("target"))
        .select("search_id", "origin", "target", "searched_at")
    )


def usable_flights(db: Tables) -> DataFrame:
    """(flight, origin, target, leaves, lands) of flights with both airports and both times that land no earlier than they leave.

    Flights back to where they started are left out: they never bring an arrival forward.
    """
    return db.flights.where(F.col("arrival_time") >= F.col("departure_time")).select(
        F.col("id").alias("flight"),
        F.col("departure_airport").alias("origin"),
        F.col("arrival_airport").alias("target"),
        F.col("departure_time").alias("leaves"),
        F.col("arrival_time").alias("lands"),
    ).where(F.col("origin") != F.col("target"))


def _first_to_land(offers: DataFrame, asks: DataFrame, not_before: str) -> DataFrame:
    """Each row of ``asks`` with ``best``: the offer on its route that lands first among those leaving at or after ``not_before``.

    ``offers`` has origin, target, leaves and a struct ``journey`` (lands, legs,
    first, second). Rows without any offer are left out.
    """
    journey = F.col("journey")
    rank = F.struct(
        (-microseconds(journey["lands"])).alias("soonest"),
        (-journey["legs"]).alias("fewest"),
        journey["lands"].alias("lands"),
        journey["legs"].alias("legs"),
        journey["first"].alias("first"),
        journey["second"].alias("second"),
    )
    # Latest first; an offer comes before the asks of the same instant.
    turn = lambda time, after: (-2 * microseconds(time) + after).alias("turn")
    offered = offers.select("origin", "target", turn(F.col("leaves"), 0), rank.alias("offer"))
    asked = asks.select("origin", "target", turn(F.col(not_before), 1), F.struct(*asks.columns).alias("ask"))
    both = materialize(offered.unionByName(asked, allowMissingColumns=True))
    found = latest_before(both, ["origin", "target"], "turn", F.col("offer"), "best", balanced_buckets(both, "turn"))
    return found.where(F.col("ask").isNotNull() & F.col("best").isNotNull()).select("ask.*", "best")


def _direct() -> Column:
    return F.struct(
        F.col("lands"), F.lit(1).alias("legs"), F.col("flight").alias("first"), F.lit(None).cast("bigint").alias("second")
    ).alias("journey")


def earliest_journeys(db: Tables) -> DataFrame:
    """One row per search that has a journey: its arrival, the fewest flights that reach it, and those flights.

    Full flights count; a search without a time has no journey.
    """
    searches = materialize(searched_routes(db).where(F.col("searched_at").isNotNull()))
    flights = materialize(usable_flights(db))
    routes = searches.select("origin", "target").distinct()
    direct = flights.select("origin", "target", "leaves", _direct())

    served = flights.select(F.col("origin").alias("change"), "target").distinct()
    first_legs = (
        flights.withColumnRenamed("target", "change")
        .join(routes, "origin")
        .join(served, ["change", "target"], "left_semi")
        .select(F.col("change").alias("origin"), "target", F.col("origin").alias("start"), "flight", "leaves", "lands")
    )
    changed = _first_to_land(direct, first_legs, "lands").select(
        F.col("start").alias("origin"),
        "target",
        "leaves",
        F.struct(
            F.col("best.lands").alias("lands"),
            F.lit(2).alias("legs"),
            F.col("flight").alias("first"),
            F.col("best.first").alias("second"),
        ).alias("journey"),
    )
    offers = direct.join(routes, ["origin", "target"], "left_semi").unionByName(changed)
    return _first_to_land(offers, searches, "searched_at").select(
        "search_id",
        F.col("best.lands").alias("arrival_time"),
        F.col("best.legs").alias("legs"),
        F.col("best.first").alias("first_flight_id"),
        F.col("best.second").alias("second_flight_id"),
    )


EARLIEST_ARRIVALS_SQL = """
WITH named AS (SELECT name, min(id) AS id FROM airports GROUP BY name HAVING count(*) = 1),
searches AS (
  SELECT s.search_id, d.id AS origin, a.id AS target, s.searched_at
  FROM flight_searches s JOIN named d ON s.departure_name = d.name JOIN named a ON s.arrival_name = a.name
  WHERE d.id <> a.id
), legs AS (
  SELECT id, departure_airport AS origin, arrival_airport AS target, departure_time AS leaves, arrival_time AS lands
  FROM flights WHERE arrival_time >= departure_time
), journeys AS (
  SELECT origin, target, leaves, lands, 1 AS legs FROM legs
  UNION ALL
  SELECT f.origin, g.target, f.leaves, min(g.lands), 2
  FROM legs f JOIN legs g ON f.target = g.origin AND g.leaves >= f.lands AND f.id <> g.id
  GROUP BY f.id, f.origin, g.target, f.leaves
), ranked AS (
  SELECT s.search_id, j.lands, j.legs, row_number() OVER (PARTITION BY s.search_id ORDER BY j.lands, j.legs) AS place
  FROM searches s JOIN journeys j ON s.origin = j.origin AND s.target = j.target AND j.leaves >= s.searched_at
)
SELECT search_id, lands AS arrival_time, legs FROM ranked WHERE place = 1
"""
