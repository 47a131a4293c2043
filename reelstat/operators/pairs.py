"""Films rented together: pairs of films that several customers rented on the same day.

Pairs are only ever listed inside ordinary customer-days. With a threshold of
``m`` customers, the ``m - 1`` customers with the largest customer-days (the
shop's counter account among them) are set apart. No pair can reach ``m``
customers from them alone, so every answer has at least one ordinary customer and
appears among the ordinary pairs. For each ordinary pair the set-apart customers
are then counted by checking whether one of their days holds both films, starting
from the days of the film that they rented less often; their own days are never
expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.operators.history import current_rentals
from reelstat.session import saved


def customer_day_films(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct (customer_id, day, film_id) of current rentals whose copy exists; day is the UTC date.

    Rows lie by customer-day, so that further steps per customer-day need no shuffle.
    """
    dated = rental.select("rental_id", "last_update", "inventory_id", "customer_id", F.to_date("rental_date").alias("day"))
    return (current_rentals(dated).select("inventory_id", "customer_id", "day")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .select("customer_id", "day", "film_id").repartition("customer_id", "day").distinct())


def with_rarer_film(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs whose films both occur in ``rows``, with the film that has fewer rows there (``rarer``) and the ``other`` one."""
    sizes = rows.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    a_is_rarer = F.col("n_a") <= F.col("n_b")
    return (pairs.join(sizes.select(F.col("film_id").alias("film_a"), F.col("n").alias("n_a")), "film_a")
            .join(sizes.select(F.col("film_id").alias("film_b"), F.col("n").alias("n_b")), "film_b")
            .select("film_a", "film_b", F.when(a_is_rarer, F.col("film_a")).otherwise(F.col("film_b")).alias("rarer"),
                    F.when(a_is_rarer, F.col("film_b")).otherwise(F.col("film_a")).alias("other")))


def co_rented_film_pairs(rental: DataFrame, inventory: DataFrame, min_customers: int = 3) -> DataFrame:
    """``film_a < film_b`` pairs co-rented on a customer-day by at least ``min_customers`` distinct customers.

    Customer-days of one film hold no pair. The others are saved, as several steps read them.
    """
    films = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "day"))
    rows = saved(customer_day_films(rental, inventory).withColumn("films", films).where(F.col("films") > 1), "customer-day-films")
    set_apart = max(min_customers - 1, 0)
    widest = (rows.groupBy("customer_id").agg(F.max("films").alias("widest"))
              .orderBy(F.desc("widest"), "customer_id").limit(set_apart).select("customer_id"))
    ordinary = rows.join(F.broadcast(widest), "customer_id", "left_anti")
    heavy = rows.join(F.broadcast(widest), "customer_id", "left_semi")
    a = ordinary.select("customer_id", "day", F.col("film_id").alias("film_a"))
    b = ordinary.select("customer_id", "day", F.col("film_id").alias("film_b"))
    pairs = (a.join(b, ["customer_id", "day"]).where(F.col("film_a") < F.col("film_b"))
             .select("customer_id", "film_a", "film_b").distinct()
             .groupBy("film_a", "film_b").agg(F.count(F.lit(1)).alias("ordinary")))
    extra = (with_rarer_film(pairs.select("film_a", "film_b"), heavy)
             .join(heavy.select("customer_id", "day", F.col("film_id").alias("rarer")), "rarer")
             .join(heavy.select("customer_id", "day", F.col("film_id").alias("other")), ["customer_id", "day", "other"], "left_semi")
             .select("film_a", "film_b", "customer_id").distinct()
             .groupBy("film_a", "film_b").agg(F.count(F.lit(1)).alias("extra")))
    counted = (pairs.join(extra, ["film_a", "film_b"], "left")
               .select("film_a", "film_b", (F.col("ordinary") + F.coalesce("extra", F.lit(0))).alias("customers"))
               .where(F.col("customers") >= min_customers))
    return counted.select("film_a", "film_b", F.col("customers").cast("bigint"))


CO_RENTED_FILM_PAIRS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT DISTINCT r.customer_id, CAST(r.rental_date AS DATE) AS day, i.film_id
      FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT x.film_id AS film_a, y.film_id AS film_b, count(DISTINCT x.customer_id)::BIGINT AS customers
FROM r x JOIN r y ON x.customer_id = y.customer_id AND x.day = y.day AND x.film_id < y.film_id
GROUP BY 1, 2 HAVING count(DISTINCT x.customer_id) >= 3
"""
