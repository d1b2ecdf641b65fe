"""A small copy of the booking database for tests, in which every reference still finds its row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.draws import draw, draw_sql
from aerobook.plans.sample import lowest_draws
from aerobook.sources.tables import Tables


def _held_by(rows: DataFrame, *references: tuple[DataFrame, str], key: str = "id") -> DataFrame:
    """The ``rows``, as often as they are stored, whose ``key`` some reference names."""
    named = None
    for df, column in references:
        one = df.select(F.col(column).alias(key)).where(F.col(key).isNotNull())
        named = one if named is None else named.unionByName(one)
    return rows.join(named.distinct(), key, "left_semi").select(*rows.columns)


def small_copy(db: Tables, share: float = 0.1, seed: int = 0) -> dict[str, DataFrame]:
    """The seven tables with a random ``share`` of the flights and all that belongs to them.

    Of F flights, the whole part of share * F is chosen, but at least one. The
    copy has their tickets, the baggage of those and the passengers who hold
    them, and the planes, airlines and airports of the flights. The choice
    depends on the seed alone, not on the partitioning.
    """
    ids = db.flights.select("id").distinct()
    n = max(1, int(Decimal(str(share)) * ids.count()))
    chosen = lowest_draws(ids.withColumn("_draw", draw(seed, "copy", "id")), "_draw", n, "id")
    flights = _held_by(db.flights, (chosen, "id"))
    tickets = _held_by(db.tickets, (flights, "id"), key="flight_id")
    return {
        "airports": _held_by(db.airports, (flights, "departure_airport"), (flights, "arrival_airport")),
        "airlines": _held_by(db.airlines, (flights, "airline_id")),
        "planes": _held_by(db.planes, (flights, "plane_id")),
        "flights": flights,
        "passengers": _held_by(db.passengers, (tickets, "passenger_id")),
        "tickets": tickets,
        "baggage": _held_by(db.baggage, (tickets, "id"), key="ticket_id"),
    }


SMALL_COPY_IDS_SQL = f"""
WITH f AS (SELECT DISTINCT id FROM flights),
chosen AS (
  SELECT id FROM f ORDER BY {draw_sql(0, 'copy', 'id')}, id LIMIT (SELECT greatest(1, count(*) // 10) FROM f)
),
cf AS (SELECT * FROM flights WHERE id IN (SELECT id FROM chosen)),
ct AS (SELECT * FROM tickets WHERE flight_id IN (SELECT id FROM chosen))
SELECT 'flights' AS table_name, id FROM chosen
UNION SELECT 'tickets', id FROM ct
UNION SELECT 'baggage', id FROM baggage WHERE ticket_id IN (SELECT id FROM ct)
UNION SELECT 'passengers', id FROM passengers WHERE id IN (SELECT passenger_id FROM ct)
UNION SELECT 'planes', id FROM planes WHERE id IN (SELECT plane_id FROM cf)
UNION SELECT 'airlines', id FROM airlines WHERE id IN (SELECT airline_id FROM cf)
UNION SELECT 'airports', id FROM airports
WHERE id IN (SELECT departure_airport FROM cf) OR id IN (SELECT arrival_airport FROM cf)
"""
