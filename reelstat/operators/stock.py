"""Shelf state of copies, set-based: one DataFrame answers for every copy at once.

A copy is out while one of its current rentals has no return date. The per-copy
lookups of a database become joins of ``inventory`` against the open rentals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.operators.billing import timestamp_literal
from reelstat.operators.history import current_rentals


def open_rentals(rental: DataFrame) -> DataFrame:
    """Current rentals without a return date."""
    return current_rentals(rental).where(F.col("return_date").isNull())


def _filtered(inventory: DataFrame, film_id=None, store_id=None) -> DataFrame:
    copies = inventory.select("film_id", "store_id", "inventory_id")
    if film_id is not None:
        copies = copies.where(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        copies = copies.where(F.col("store_id") == F.lit(store_id))
    return copies


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """For every copy, ``in_stock``: false while a current rental of it is open; never-rented copies are in."""
    out = open_rentals(rental).select("inventory_id").distinct().withColumn("out", F.lit(True))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("out").isNull().alias("in_stock")))


INVENTORY_IN_STOCK_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """For every copy, the customer of its latest open rental (by rental_date, then rental_id), else NULL."""
    holder = (open_rentals(rental)
              .groupBy("inventory_id")
              .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


INVENTORY_HELD_BY_CUSTOMER_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT inventory_id, customer_id FROM cur WHERE return_date IS NULL
      QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1)
SELECT i.inventory_id, o.customer_id FROM inventory i LEFT JOIN o ON i.inventory_id = o.inventory_id
"""


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies on the shelf, optionally for one film and one store."""
    out = open_rentals(rental).select("inventory_id")
    return (_filtered(inventory, film_id, store_id).join(out, "inventory_id", "left_anti")
            .select("film_id", "store_id", "inventory_id"))


FILM_IN_STOCK_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.film_id, i.store_id, i.inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies currently out, optionally for one film and one store; each copy once."""
    out = open_rentals(rental).select("inventory_id")
    return (_filtered(inventory, film_id, store_id).join(out, "inventory_id", "left_semi")
            .select("film_id", "store_id", "inventory_id"))


FILM_NOT_IN_STOCK_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.film_id, i.store_id, i.inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


SHORTAGE_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SHORTAGE_TO = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def film_shortages(inventory: DataFrame, rental: DataFrame, period_from=SHORTAGE_FROM, period_to=SHORTAGE_TO) -> DataFrame:
    """Maximal intervals in which a store had all its copies of a film out on loan.

    Each copy's loans are first joined to stretches without a break. Per film and
    store the copies out are then counted at every instant at which that number
    changes. Copies without a loan in the period settle a film and store at once.
    Windows hold the loans of one copy, or of one film in one store.
    """
    low, high = timestamp_literal(period_from), timestamp_literal(period_to)
    loans = (current_rentals(rental).where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
             .select("inventory_id", F.greatest("rental_date", low).alias("start"), F.least(F.coalesce("return_date", high), high).alias("end"))
             .where("start < end"))
    by_start = Window.partitionBy("inventory_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("start") <= F.col("before"), 0).otherwise(1)).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    out = (loans.withColumn("before", before).withColumn("stretch", stretch)
           .groupBy("inventory_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    place = ["film_id", "store_id"]
    copies = inventory.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"))
    changes = (out.join(inventory.select("inventory_id", *place), "inventory_id")
               .select(*place, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .groupBy(*place, "at").agg(F.sum("change").alias("change")).where("change <> 0"))
    by_time = Window.partitionBy(*place).orderBy("at")
    return (changes.select(*place, F.col("at").alias("starts_at"), F.lead("at").over(by_time).alias("ends_at"), F.sum("change").over(by_time).alias("out"))
            .join(copies, place).where(F.col("out") == F.col("copies")).select(*place, "starts_at", "ends_at", "copies"))


FILM_SHORTAGES_SQL = """
WITH loans AS (
  SELECT i.film_id, i.store_id, r.inventory_id, greatest(r.rental_date, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS s,
         least(coalesce(r.return_date, TIMESTAMPTZ '2025-07-01 00:00:00+00'), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS e
  FROM (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1) r
  JOIN inventory i ON i.inventory_id = r.inventory_id WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
instants AS (SELECT DISTINCT film_id, store_id, t FROM (
  SELECT film_id, store_id, s AS t FROM loans WHERE s < e UNION ALL SELECT film_id, store_id, e FROM loans WHERE s < e)),
slices AS (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS t2 FROM instants),
counted AS (
  SELECT x.film_id, x.store_id, x.t, x.t2, count(DISTINCT l.inventory_id) AS out
  FROM slices x LEFT JOIN loans l ON l.film_id = x.film_id AND l.store_id = x.store_id AND l.s <= x.t AND l.e > x.t GROUP BY ALL),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
full_out AS (
  SELECT c.*, copies, row_number() OVER (PARTITION BY film_id, store_id ORDER BY t) AS place FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id, store_id ORDER BY t) AS slice FROM counted) c JOIN copies USING (film_id, store_id) WHERE out = copies)
SELECT film_id, store_id, min(t) AS starts_at, max(t2) AS ends_at, copies FROM full_out GROUP BY film_id, store_id, copies, slice - place
"""
