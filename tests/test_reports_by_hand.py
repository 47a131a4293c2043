"""Reports over small hand-made tables with their expected rows written out."""

from datetime import datetime
from decimal import Decimal

from reelstat.operators import reports
from reelstat.operators.history import current_rentals

DAY = datetime(2024, 5, 1)
ACTORS = [(1, "Ada", "Ray"), (2, "Ada", "Ray"), (3, "Bo", "Lin"), (4, "Cy", "Moe")]
CAST = [(1, 10), (2, 11), (3, 10), (3, 11), (3, 12)]
FILMS = [(10, 3), (11, 5), (12, 7)]
CATEGORIES = [(10, "Children"), (11, "Children"), (12, "Drama")]


def rows(df):
    return [tuple(r) for r in df.collect()]


def tables(spark):
    return (spark.createDataFrame(ACTORS, "actor_id long, first_name string, last_name string"),
            spark.createDataFrame(CAST, "actor_id long, film_id long"),
            spark.createDataFrame(FILMS, "film_id long, rental_duration smallint"),
            spark.createDataFrame(CATEGORIES, "film_id long, name string"))


def test_loan_days_merge_namesakes_and_keep_actors_without_films(spark):
    actor, cast, film, _ = tables(spark)
    assert rows(reports.top_actors_by_loan_days(actor, cast, film)) == [("Bo", "Lin", 15), ("Ada", "Ray", 8), ("Cy", "Moe", None)]


def test_category_ranks_keep_ties(spark):
    actor, cast, _, category = tables(spark)
    assert rows(reports.top_actors_in_category(actor, cast, category)) == [("Ada", "Ray", 1), ("Bo", "Lin", 1)]


def test_distinct_amounts_count_once_per_link(spark):
    _, _, _, category = tables(spark)
    inventory = spark.createDataFrame([(100, 10), (101, 12)], "inventory_id long, film_id long")
    rental = spark.createDataFrame([(1, DAY, 100, 7, None, 9, DAY), (2, DAY, 101, 8, None, 9, DAY)],
                                   "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long, last_update timestamp")
    payment = spark.createDataFrame([(1, 7, 9, 1, Decimal("2.00"), DAY), (2, 7, 9, 99, Decimal("2.00"), DAY), (3, 8, 9, 2, Decimal("1.50"), DAY)],
                                    "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp")
    assert rows(reports.top_category_by_distinct_amounts(category, inventory, rental, payment)) == [("Children", Decimal("4.00"))]


RENTAL = ("rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long, "
          "last_update timestamp")
PAYMENT = "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp"


def test_distinct_amounts_with_repeats_and_missing_values(spark):
    category = spark.createDataFrame([(10, "Children"), (12, "Drama"), (13, None)], "film_id long, name string")
    inventory = spark.createDataFrame([(100, 10), (101, 12), (102, 13)], "inventory_id long, film_id long")
    later = datetime(2024, 5, 2)
    # Rows made up for the test: rental 1 moved from copy 100 to copy 101, rental 2 has no customer, rental 3 no category.
    rental = spark.createDataFrame([(1, DAY, 100, 7, None, 9, DAY), (1, DAY, 101, 7, None, 9, later), (1, DAY, 101, 7, None, 9, later),
                                    (2, DAY, 100, None, None, None, DAY), (3, DAY, 102, 8, None, 9, DAY)], RENTAL)
    payment = spark.createDataFrame([(1, 7, 9, 1, Decimal("2.00"), DAY), (1, 7, 9, 1, Decimal("2.00"), DAY), (2, 7, 9, 1, Decimal("-0.50"), DAY),
                                     (3, 9, 9, 77, Decimal("4.00"), DAY), (4, None, 9, 2, Decimal("5.00"), DAY), (5, None, 9, None, None, DAY),
                                     (6, 8, 9, 3, Decimal("90.00"), DAY)], PAYMENT)
    # Drama: 2.00 - 0.50 by rental, the same by customer 7, and 4.00 by staff id 9. Children: 5.00 by rental 2 alone.
    assert rows(reports.top_category_by_distinct_amounts(category, inventory, rental, payment)) == [("Drama", Decimal("7.00"))]


def test_distinct_amounts_do_not_copy_payments_for_each_link(spark):
    _, _, _, category = tables(spark)
    inventory = spark.createDataFrame([], "inventory_id long, film_id long")
    found = reports.top_category_by_distinct_amounts(category, inventory, spark.createDataFrame([], RENTAL), spark.createDataFrame([], PAYMENT))
    assert rows(found) == [("Children", None)]
    assert found._jdf.queryExecution().analyzed().toString().count("Generate explode") == 1


def test_city_patterns_weigh_copies_by_customers(spark):
    _, _, film, category = tables(spark)
    inventory = spark.createDataFrame([(100, 10, 1), (101, 12, 1), (102, 11, 2)], "inventory_id long, film_id long, store_id long")
    renter = spark.createDataFrame([(1, 1, 50), (2, 1, 50), (3, 2, 51)], "customer_id long, store_id long, address_id long")
    address = spark.createDataFrame([(50, "aba"), (51, "X-Y")], "address_id long, city string")
    found = rows(reports.top_category_by_city_pattern(inventory, film, category, renter, address))
    assert found == [("Drama", "aba", 14), ("Children", "X-Y", 5)]


def test_unused_rental_columns_are_not_read(spark, workdir):
    spark.createDataFrame([(1, DAY, 100, 7, None, 9, DAY)], "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long, last_update timestamp").write.parquet(f"{workdir}/r")
    plan = current_rentals(spark.read.parquet(f"{workdir}/r")).select("rental_id", "inventory_id")._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):]
    assert "inventory_id" in schema and "customer_id" not in schema and "rental_date" not in schema
