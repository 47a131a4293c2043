"""The schema's stored views (directories, film lists, sales) and the text-building functions they use.

Concatenated lists are built per group with sorted ``collect_list``; every group
here is bounded by a natural unit (a film's cast, an actor's films, an address's
renters) and aggregated before it meets a wider join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.text import capitalize_first, concat_non_null, group_concat
from reelstat.operators.history import current_rentals, distinct_payments


def actor_info(actor: DataFrame, film_actor: DataFrame, film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Per actor, ``Category: title, title`` entries for each category of their films, joined by ", "."""
    films = (film_actor.select("actor_id", "film_id")
             .join(film.select("film_id", "title"), "film_id")
             .join(film_category.select("film_id", "name"), "film_id")
             .dropDuplicates(["actor_id", "name", "film_id"]))
    entries = (films.groupBy("actor_id", "name")
               .agg(group_concat(F.col("title")).alias("titles"))
               .select("actor_id", F.concat(F.col("name"), F.lit(": "), F.col("titles")).alias("entry")))
    info = entries.groupBy("actor_id").agg(F.array_join(F.array_sort(F.collect_set("entry")), ", ").alias("film_info"))
    return actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


ACTOR_INFO_SQL = """
WITH f AS (
  SELECT DISTINCT fa.actor_id, fc.name, f.film_id, f.title
  FROM film_actor fa JOIN film f ON fa.film_id = f.film_id JOIN film_category fc ON fc.film_id = f.film_id),
e AS (SELECT actor_id, name || ': ' || string_agg(title, ', ' ORDER BY title) AS entry FROM f GROUP BY actor_id, name),
d AS (SELECT actor_id, string_agg(entry, ', ' ORDER BY entry) AS film_info FROM (SELECT DISTINCT * FROM e) GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, d.film_info FROM actor a LEFT JOIN d ON a.actor_id = d.actor_id
"""


def customer_list(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Customer directory; renters whose address is missing drop out."""
    return (renter.join(address, "address_id")
            .select(F.col("customer_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("sid")))


CUSTOMER_LIST_SQL = """
SELECT c.customer_id AS id, c.first_name || ' ' || c.last_name AS name, a.address, a.postal_code AS zip_code,
       a.phone, a.city, a.country, CASE WHEN c.activebool THEN 'active' ELSE '' END AS notes, c.store_id AS sid
FROM renter c JOIN address a ON c.address_id = a.address_id
"""


def _film_list(film: DataFrame, film_category: DataFrame, film_actor: DataFrame, actor: DataFrame,
               actor_name) -> DataFrame:
    cast = (film_actor.select("actor_id", "film_id")
            .join(actor.select("actor_id", actor_name.alias("actor_name")), "actor_id")
            .groupBy("film_id").agg(group_concat(F.col("actor_name")).alias("actors")))
    categories = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (film.select(F.col("film_id"), "title", "description", F.col("rental_rate").alias("price"),
                        "length", "rating")
            .join(categories, "film_id")
            .join(cast, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category", "price", "length", "rating",
                    "actors"))


def film_list(film: DataFrame, film_category: DataFrame, film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """One row per film and category name with price, length, rating and the cast's full names."""
    return _film_list(film, film_category, film_actor, actor,
                      F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))


FILM_LIST_SQL = """
WITH c AS (
  SELECT fa.film_id, string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.first_name || ' ' || a.last_name) AS actors
  FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id GROUP BY fa.film_id)
SELECT f.film_id AS fid, f.title, f.description, fc.name AS category, f.rental_rate AS price, f.length, f.rating, c.actors
FROM film f JOIN (SELECT DISTINCT film_id, name FROM film_category) fc ON f.film_id = fc.film_id
JOIN c ON c.film_id = f.film_id
"""


def film_list_capitalized(film: DataFrame, film_category: DataFrame, film_actor: DataFrame,
                          actor: DataFrame) -> DataFrame:
    """``film_list`` with each actor written as capitalized first and last name, without a space."""
    return _film_list(film, film_category, film_actor, actor,
                      F.concat(capitalize_first(F.col("first_name")), capitalize_first(F.col("last_name"))))


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame, store: DataFrame,
                   address: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments credited to the store owning the rented copy, with ``city,country`` and the manager's name.

    Sums per store first; the store's address and manager join the 12-row result.
    """
    totals = (distinct_payments(payment, "rental_id").select("rental_id", "amount")
              .join(current_rentals(rental).select("rental_id", "inventory_id"), "rental_id")
              .join(inventory.select("inventory_id", "store_id"), "inventory_id")
              .groupBy("store_id").agg(F.sum("amount").cast("decimal(15,2)").alias("total_sales")))
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"),
                            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"))
    return (totals.join(store.select("store_id", "manager_staff_id", "address_id"), "store_id")
            .join(address.select("address_id", "city", "country"), "address_id")
            .join(managers, "manager_staff_id")
            .orderBy("country", "city")
            .select("store_id", F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"), "manager",
                    "total_sales"))


SALES_BY_STORE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
p AS (SELECT DISTINCT * FROM payment),
t AS (SELECT i.store_id, sum(p.amount) AS total_sales
      FROM p JOIN cur r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT s.store_id, a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(t.total_sales AS DECIMAL(15,2)) AS total_sales
FROM t JOIN store s ON t.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
JOIN staff m ON m.staff_id = s.manager_staff_id
"""


def staff_list(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Staff directory with address, postal code, phone, city, country and store."""
    return (staff.join(address, "address_id")
            .select(F.col("staff_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
                    F.col("store_id").alias("sid")))


STAFF_LIST_SQL = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code AS zip_code,
       a.phone, a.city, a.country, s.store_id AS sid
FROM staff s JOIN address a ON s.address_id = a.address_id
"""


def address_lines(address: DataFrame) -> DataFrame:
    """An address's two lines joined by ", "; a missing line yields the other, two missing give NULL."""
    return address.select("address_id", concat_non_null(F.col("address"), F.col("address2")).alias("line"))


ADDRESS_LINES_SQL = """
SELECT address_id, coalesce(address || ', ' || address2, address, address2) AS line FROM address
"""


def emails_per_address(renter: DataFrame) -> DataFrame:
    """Per address, the renters' emails sorted and joined by ", "; NULLs skipped, NULL when none remain."""
    return renter.groupBy("address_id").agg(group_concat(F.col("email")).alias("emails"))


EMAILS_PER_ADDRESS_SQL = """
SELECT address_id, string_agg(email, ', ' ORDER BY email) AS emails FROM renter GROUP BY address_id
"""


def payment_month_end(payment: DataFrame) -> DataFrame:
    """For each payment, the last day of its UTC calendar month."""
    return (payment.select("payment_id", "payment_date").dropDuplicates()
            .withColumn("month_end", F.last_day(F.col("payment_date"))))


PAYMENT_MONTH_END_SQL = """
SELECT DISTINCT payment_id, payment_date, last_day(payment_date) AS month_end FROM payment
"""


FILM_LIST_CAPITALIZED_SQL = """
WITH n AS (
  SELECT fa.film_id, upper(left(a.first_name, 1)) || lower(substr(a.first_name, 2))
                     || upper(left(a.last_name, 1)) || lower(substr(a.last_name, 2)) AS actor
  FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id),
c AS (SELECT film_id, string_agg(actor, ', ' ORDER BY actor) AS actors FROM n GROUP BY film_id)
SELECT f.film_id AS fid, f.title, f.description, fc.name AS category, f.rental_rate AS price, f.length, f.rating, c.actors
FROM film f JOIN (SELECT DISTINCT film_id, name FROM film_category) fc ON f.film_id = fc.film_id
JOIN c ON c.film_id = f.film_id
"""
