"""Merging passengers who registered several times under one email."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.plans.materialize import materialize
from aerobook.sources.tables import Tables


def kept_ids(passengers: DataFrame) -> DataFrame:
    """(id, kept_id) for every passenger: the lowest id among those with the same email.

    Outer spaces and the case of A-Z do not matter; a missing or blank email
    matches no other. Only emails held more than once are joined back.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    keyed = passengers.select("id", F.when(email != "", email).alias("person"))
    shared = (
        keyed.where(F.col("person").isNotNull())
        .groupBy("person")
        .agg(F.min("id").alias("lowest"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("person", "lowest")
    )
    return keyed.join(shared, "person", "left").select("id", F.coalesce("lowest", "id").alias("kept_id"))


def merge_duplicates(db: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(merged, tickets, kept)``: one row per person, every ticket under the id kept, and the id that each id became.

    ``merged`` has the kept row's own values, the number of passengers rows
    merged (registrations) and their distinct tickets. Tickets of no known
    passenger stay as they are and count nowhere.
    """
    kept = materialize(kept_ids(db.passengers))
    # Counted per passenger first, so a frequent flyer is one row when the persons are summed up.
    per_passenger = (
        db.tickets.where(F.col("passenger_id").isNotNull())
        .select("id", F.col("passenger_id").alias("holder"))
        .distinct()
        .groupBy("holder")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    totals = (
        kept.join(per_passenger, F.col("id") == F.col("holder"), "left")
        .groupBy(F.col("kept_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("registrations"), F.coalesce(F.sum("held"), F.lit(0)).alias("tickets"))
    )
    merged = db.passengers.join(totals, "id").select("id", "first_name", "last_name", "email", "registrations", "tickets")
    moved = kept.where(F.col("id") != F.col("kept_id")).select(F.col("id").alias("passenger_id"), "kept_id")
    tickets = (
        db.tickets.join(moved, "passenger_id", "left")
        .withColumn("passenger_id", F.coalesce("kept_id", "passenger_id"))
        .select(*db.tickets.columns)
    )
    return merged, tickets, kept


MERGED_PASSENGERS_SQL = """
WITH keyed AS (
  SELECT *, CASE WHEN trim(email, ' ') <> '' THEN
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS person
  FROM passengers
), kept AS (
  SELECT id, CASE WHEN person IS NULL THEN id ELSE min(id) OVER (PARTITION BY person) END AS kept_id FROM keyed
), held AS (
  SELECT kept_id, count(DISTINCT k.id) AS registrations, count(DISTINCT t.id) AS tickets
  FROM kept k LEFT JOIN tickets t ON t.passenger_id = k.id GROUP BY kept_id
)
SELECT p.id, first_name, last_name, email, registrations, tickets FROM passengers p JOIN held ON p.id = kept_id
"""
