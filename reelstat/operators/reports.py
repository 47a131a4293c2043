"""Business reports over the rental database.

Every report is a function from DataFrames to a DataFrame. Aggregation is pushed
below many-to-many joins (film to categories, copies to customers) so that no
intermediate grows faster than the input, and top-k with ties is computed by
joining to the k largest distinct values instead of ranking all rows in one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.operators.history import current_rentals, distinct_payments


def top_values_with_ties(df: DataFrame, value: str, k: int, rank_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``value`` is among the ``k`` largest distinct values (dense-rank <= k).

    Only the k distinct values travel to one place; they are broadcast back, so
    no window holds the whole input.
    """
    top = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.desc(value)).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(F.desc(value))))
    return df.join(F.broadcast(top), value, "inner")


def films_per_category(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Films per category name, largest first; films without a category form the NULL group."""
    links = film_category.select("film_id", "name")
    return (film.select("film_id")
            .join(links, "film_id", "left")
            .groupBy("name").agg(F.count(F.lit(1)).alias("film_count"))
            .orderBy(F.desc("film_count"), F.asc_nulls_last("name")))


FILMS_PER_CATEGORY_SQL = """
SELECT fc.name, count(*)::BIGINT AS film_count
FROM film f LEFT JOIN film_category fc ON f.film_id = fc.film_id
GROUP BY fc.name
"""


def top_actors_by_loan_days(actor: DataFrame, film_actor: DataFrame, film: DataFrame, n: int = 10) -> DataFrame:
    """Actor names ranked by the summed allowed loan days of their films; namesakes merge.

    Sums per actor_id first, then per name, so the name grouping sees one row per actor.
    """
    per_actor = (film_actor.select("actor_id", "film_id")
                 .join(film.select("film_id", "rental_duration"), "film_id", "left")
                 .groupBy("actor_id").agg(F.sum("rental_duration").alias("days")))
    return (actor.select("actor_id", "first_name", "last_name")
            .join(per_actor, "actor_id", "left")
            .groupBy("first_name", "last_name")
            .agg(F.sum("days").cast("bigint").alias("sum_rental_duration"))
            .orderBy(F.desc_nulls_last("sum_rental_duration"), "first_name", "last_name")
            .limit(n))



def top_category_by_distinct_amounts(film_category: DataFrame, inventory: DataFrame, rental: DataFrame,
                                     payment: DataFrame) -> DataFrame:
    """The category whose distinct (amount, link) set sums highest, over three rental-to-payment links.

    The links are: same rental, same customer, and the rental's staff id taken as a
    payment customer id. Amounts paid for the rental itself join its current version,
    which lies by rental_id already, so only (name, amount) is left of that link once
    copies have their category. The other two links both ask for the amounts that one
    customer id paid and share one join. Both of its sides are distinct, which keeps
    the many-to-many customer link from fanning out.
    """
    names = film_category.select("name").distinct()
    rentals = (current_rentals(rental).select("rental_id", "inventory_id", "customer_id", "staff_id")
               .join(payment.select("rental_id", "amount").distinct(), "rental_id", "left"))
    links = F.explode(F.array(
        F.struct(F.lit("rental").alias("link"), F.lit(None).alias("payer"), F.col("amount")),
        F.struct(F.lit("customer").alias("link"), F.col("customer_id").alias("payer"), F.lit(None).alias("amount")),
        F.struct(F.lit("staff").alias("link"), F.col("staff_id").alias("payer"), F.lit(None).alias("amount"))))
    reach = (film_category.select("film_id", "name")
             .join(inventory.select("film_id", "inventory_id"), "film_id")
             .join(rentals, "inventory_id")
             .select("name", links.alias("x")).select("name", "x.link", "x.payer", "x.amount").distinct())
    paid = payment.select(F.col("customer_id").alias("payer"), F.col("amount").alias("paid")).distinct()
    triples = (reach.join(paid, "payer", "left")
               .select("name", F.coalesce("amount", "paid").alias("amount"), "link").distinct())
    sums = triples.groupBy("name").agg(F.sum("amount").alias("sum_amount"))
    return (names.join(sums, "name", "left")
            .orderBy(F.desc_nulls_last("sum_amount"), F.asc_nulls_last("name"))
            .limit(1))



def films_without_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no copy in any store (equal titles each give a row)."""
    return (film.select("film_id", "title")
            .join(inventory.select("film_id"), "film_id", "left_anti")
            .select("title").orderBy("title"))


FILMS_WITHOUT_INVENTORY_SQL = """
SELECT f.title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                           category: str = "Children", ranks: int = 3) -> DataFrame:
    """Actor names with one of the ``ranks`` highest appearance counts in ``category``; ties kept."""
    films = film_category.where(F.col("name") == category).select("film_id")
    counts = (film_actor.select("actor_id", "film_id")
              .join(films, "film_id", "left_semi")
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("c"))
              .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
              .groupBy("first_name", "last_name").agg(F.sum("c").alias("total_count")))
    return (top_values_with_ties(counts, "total_count", ranks, rank_col="rk")
            .select("first_name", "last_name", F.col("rk").cast("int").alias("rk"))
            .orderBy("rk", "first_name", "last_name"))



def customer_activity_by_city(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Per city name, renters flagged active (1) and inactive (0); other flags count in neither."""
    return (renter.select("address_id", "active")
            .join(address.select("address_id", "city"), "address_id", "left")
            .groupBy("city")
            .agg(F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("non_active_customers"))
            .orderBy(F.desc("non_active_customers"), F.desc("active_customers"), F.asc_nulls_last("city")))


CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT a.city, count(*) FILTER (WHERE c.active = 1)::BIGINT AS active_customers,
       count(*) FILTER (WHERE c.active = 0)::BIGINT AS non_active_customers
FROM renter c LEFT JOIN address a ON c.address_id = a.address_id
GROUP BY a.city
"""

# City groups of the city reports: names starting with "a" in either case, and names holding a dash.
CITY_PATTERNS = {"a": ("ilike", "a%"), "-": ("like", "%-%")}


def _city_matches(city, how: str, pattern: str):
    return city.ilike(pattern) if how == "ilike" else city.like(pattern)


def top_category_by_city_pattern(inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                                 renter: DataFrame, address: DataFrame) -> DataFrame:
    """Per city pattern, the (category, city) pairs with the largest loan days over copies times store customers.

    Every copy pairs with every renter of its store. The pairs are never formed:
    with D(category, store) = summed loan days of the store's copies and
    N(store, city) = renters of the store living in the city, the total of a
    (category, city) is the sum over stores of D * N. Each city is tagged with
    the pattern groups it falls in, so D meets N in one join for both groups.
    """
    d = (inventory.select("film_id", "store_id")
         .join(film.select("film_id", "rental_duration"), "film_id")
         .groupBy("film_id", "store_id").agg(F.sum("rental_duration").alias("days"))
         .join(film_category.select("film_id", "name"), "film_id", "left")
         .groupBy(F.col("name").alias("category"), "store_id").agg(F.sum("days").alias("d")))
    tags = F.filter(F.array(*[F.when(_city_matches(F.col("city"), how, pattern), F.lit(group))
                              for group, (how, pattern) in CITY_PATTERNS.items()]), lambda t: t.isNotNull())
    cities = (renter.select("store_id", "address_id")
              .join(address.select("address_id", "city"), "address_id", "left")
              .groupBy("store_id", "city").agg(F.count(F.lit(1)).alias("n"))
              .select("store_id", "city", "n", F.explode(tags).alias("pattern")))
    totals = (d.join(cities, "store_id")
              .groupBy("pattern", "category", "city")
              .agg(F.sum(F.col("d") * F.col("n")).cast("bigint").alias("total_duration")))
    best = totals.groupBy("pattern").agg(F.max("total_duration").alias("total_duration"))
    return (totals.join(F.broadcast(best), ["pattern", "total_duration"])
            .select("category", "city", "total_duration").distinct()
            .orderBy(F.desc("total_duration"), "category", "city"))



def top_actors_by_rentals(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame, rental: DataFrame,
                          n: int = 10) -> DataFrame:
    """The ``n`` actors whose films were rented most often (rentals counted per film, then spread to the cast)."""
    per_film = (current_rentals(rental).select("inventory_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("c")))
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("c").alias("rentals")))
    return (per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id", "left")
            .orderBy(F.desc("rentals"), "actor_id").limit(n)
            .select("actor_id", "first_name", "last_name", "rentals"))


TOP_ACTORS_BY_RENTALS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT fa.actor_id, a.first_name, a.last_name, count(*)::BIGINT AS rentals
FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_actor fa ON fa.film_id = i.film_id
LEFT JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY 1, 2, 3 ORDER BY rentals DESC, actor_id LIMIT 10
"""


def revenue_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct payments credited to the film of their current rental's copy: ``film_id, revenue``."""
    return (distinct_payments(payment, "rental_id").select("rental_id", "amount")
            .join(current_rentals(rental).select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("revenue")))


def sales_by_film_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film_category: DataFrame) -> DataFrame:
    """Total payments per film category, largest first; a film in two categories credits both.

    Revenue is summed per film before the fan-out to categories.
    """
    return (revenue_per_film(payment, rental, inventory)
            .join(film_category.select("film_id", "name"), "film_id")
            .groupBy(F.col("name").alias("category"))
            .agg(F.sum("revenue").cast("decimal(15,2)").alias("total_sales"))
            .orderBy(F.desc("total_sales"), "category"))


SALES_BY_FILM_CATEGORY_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
p AS (SELECT DISTINCT * FROM payment)
SELECT fc.name AS category, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM p JOIN cur r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
GROUP BY fc.name
"""


def top_category_by_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                            film_category: DataFrame) -> DataFrame:
    """The category on which most money was spent (ties by name)."""
    return (sales_by_film_category(payment, rental, inventory, film_category)
            .orderBy(F.desc("total_sales"), "category").limit(1))


TOP_CATEGORY_BY_REVENUE_SQL = SALES_BY_FILM_CATEGORY_SQL + "ORDER BY total_sales DESC, category LIMIT 1\n"


def city_groups(renter: DataFrame, address: DataFrame) -> DataFrame:
    """``customer_id, city_group`` for renters living in a city of a pattern group (a renter may be in both)."""
    homes = renter.select("customer_id", "address_id").join(address.select("address_id", "city"), "address_id")
    groups = [homes.where(_city_matches(F.col("city"), how, pattern)).select("customer_id", F.lit(group).alias("city_group"))
              for group, (how, pattern) in CITY_PATTERNS.items()]
    return groups[0].unionByName(groups[1])


def top_category_by_rental_hours(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                                 renter: DataFrame, address: DataFrame) -> DataFrame:
    """Per city group, the categories with most hours rented by customers living there (returned rentals only).

    Rental time is summed exactly in microseconds per (customer, film) first, so the
    hot counter customer is reduced map-side before any join.
    """
    micros = F.unix_micros("return_date") - F.unix_micros("rental_date")
    per_customer_film = (current_rentals(rental)
                         .where(F.col("return_date") >= F.col("rental_date"))
                         .select("inventory_id", "customer_id", micros.alias("us"))
                         .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                         .groupBy("customer_id", "film_id").agg(F.sum("us").alias("us")))
    per_group = (per_customer_film.join(city_groups(renter, address), "customer_id")
                 .groupBy("city_group", "film_id").agg(F.sum("us").alias("us"))
                 .join(film_category.select("film_id", "name"), "film_id")
                 .groupBy("city_group", F.col("name").alias("category")).agg(F.sum("us").alias("us")))
    best = per_group.groupBy("city_group").agg(F.max("us").alias("us"))
    return (per_group.join(F.broadcast(best), ["city_group", "us"])
            .select("city_group", "category", (F.col("us") / F.lit(3.6e9)).alias("hours"))
            .orderBy("city_group", "category"))


TOP_CATEGORY_BY_RENTAL_HOURS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
g AS (
  SELECT c.customer_id, 'a' AS city_group FROM renter c JOIN address a ON c.address_id = a.address_id WHERE a.city ILIKE 'a%'
  UNION ALL
  SELECT c.customer_id, '-' FROM renter c JOIN address a ON c.address_id = a.address_id WHERE a.city LIKE '%-%'),
h AS (
  SELECT g.city_group, fc.name AS category,
         sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) AS us
  FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film_category fc ON fc.film_id = i.film_id
  JOIN g ON g.customer_id = r.customer_id
  WHERE r.return_date >= r.rental_date
  GROUP BY 1, 2)
SELECT city_group, category, us / 3.6e9 AS hours FROM h
WHERE us = (SELECT max(us) FROM h h2 WHERE h2.city_group = h.city_group)
"""
