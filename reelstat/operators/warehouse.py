"""Payments as a star schema: a fact table and the dimensions that its keys lead to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.history import current_rentals, distinct_payments

UNKNOWN = -1
DIMENSIONS = {"dim_customer": "customer_key", "dim_film": "film_key", "dim_store": "store_key", "dim_date": "date_key"}


def dimension(table: DataFrame, key: str, name: str) -> DataFrame:
    """Every row of ``table`` under its key, and one with the key ``UNKNOWN`` and nothing else."""
    rows = table.withColumnRenamed(key, name)
    unknown = rows.sparkSession.range(1).select(*(F.lit(UNKNOWN if f.name == name else None).cast(f.dataType).alias(f.name) for f in rows.schema.fields))
    return rows.unionByName(unknown)


def date_dimension(fact: DataFrame) -> DataFrame:
    """Each day of the facts once, with its parts."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return (fact.select("date_key").distinct().withColumn("date", day)
            .select("date_key", "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.weekday("date").alias("weekday")))


def payment_facts(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame, store: DataFrame) -> DataFrame:
    """One row per distinct payment, with the keys of its day, customer, film and store; ``UNKNOWN`` where one can't be found.

    Film and store are those of the copy that the payment's current rental names.
    """
    def known(table: DataFrame, column: str, key: str) -> DataFrame:
        return table.select(column).distinct().withColumn(key, F.col(column))

    copies = (inventory.select("inventory_id", "film_id", "store_id")
              .join(known(film, "film_id", "film_key"), "film_id", "left").join(known(store, "store_id", "store_key"), "store_id", "left")
              .select("inventory_id", "film_key", "store_key"))
    copy_of_rental = current_rentals(rental).select("rental_id", "inventory_id").join(copies, "inventory_id").drop("inventory_id")
    return (distinct_payments(payment, joined_on="rental_id").join(copy_of_rental, "rental_id", "left")
            .join(known(renter, "customer_id", "customer_key"), "customer_id", "left")
            .select("payment_id", F.date_format("payment_date", "yyyyMMdd").cast("int").alias("date_key"),
                    *(F.coalesce(key, F.lit(UNKNOWN).cast("bigint")).alias(key) for key in ("customer_key", "film_key", "store_key")), "amount"))


def unresolved_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Fact keys that their dimension doesn't hold exactly once: ``dimension``, ``key`` and how often it is there."""
    found = None
    for name, key in DIMENSIONS.items():
        held = dimensions[name].groupBy(F.col(key).cast("bigint").alias("key")).agg(F.count(F.lit(1)).alias("times"))
        bad = (fact.select(F.col(key).cast("bigint").alias("key")).distinct().join(held, "key", "left").na.fill(0, ["times"])
               .where("times <> 1").select(F.lit(name).alias("dimension"), "key", "times"))
        found = bad if found is None else found.unionByName(bad)
    return found


PAYMENT_FACTS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT p.payment_id, strftime(p.payment_date, '%Y%m%d')::INTEGER AS date_key, coalesce(c.customer_id, -1)::BIGINT AS customer_key,
       coalesce(f.film_id, -1)::BIGINT AS film_key, coalesce(s.store_id, -1)::BIGINT AS store_key, p.amount
FROM (SELECT DISTINCT * FROM payment) p LEFT JOIN cur ON cur.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = cur.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN renter c ON c.customer_id = p.customer_id
"""
