"""Runnable jobs for the reports, views, stock and billing functions.

Each job takes a session and the folder holding the tables, binds the tables it
reads and returns the operator's DataFrame with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import billing, reports, stock, views
from reelstat.sources.tables import Tables


def films_per_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.films_per_category(t["film"], t["film_category"])


def top_actors_by_loan_days(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_actors_by_loan_days(t["actor"], t["film_actor"], t["film"])


def top_category_by_distinct_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_category_by_distinct_amounts(t["film_category"], t["inventory"], t["rental"], t["payment"])


def films_without_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.films_without_inventory(t["film"], t["inventory"])


def top_actors_in_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"])


def customer_activity_by_city(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.customer_activity_by_city(t["renter"], t["address"])


def top_category_by_city_pattern(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_category_by_city_pattern(t["inventory"], t["film"], t["film_category"], t["renter"],
                                                t["address"])


def top_actors_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_actors_by_rentals(t["actor"], t["film_actor"], t["inventory"], t["rental"])


def top_category_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_category_by_revenue(t["payment"], t["rental"], t["inventory"], t["film_category"])


def top_category_by_rental_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_category_by_rental_hours(t["rental"], t["inventory"], t["film_category"], t["renter"],
                                                t["address"])


def sales_by_film_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sales_by_film_category(t["payment"], t["rental"], t["inventory"], t["film_category"])


def actor_info(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.actor_info(t["actor"], t["film_actor"], t["film"], t["film_category"])


def customer_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.customer_list(t["renter"], t["address"])


def film_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.film_list(t["film"], t["film_category"], t["film_actor"], t["actor"])


def film_list_capitalized(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.film_list_capitalized(t["film"], t["film_category"], t["film_actor"], t["actor"])


def sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.sales_by_store(t["payment"], t["rental"], t["inventory"], t["store"], t["address"], t["staff"])


def staff_list(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.staff_list(t["staff"], t["address"])


def address_lines(spark: SparkSession, root: str) -> DataFrame:
    return views.address_lines(Tables(spark, root)["address"])


def emails_per_address(spark: SparkSession, root: str) -> DataFrame:
    return views.emails_per_address(Tables(spark, root)["renter"])


def payment_month_end(spark: SparkSession, root: str) -> DataFrame:
    return views.payment_month_end(Tables(spark, root)["payment"])


def inventory_in_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.inventory_in_stock(t["inventory"], t["rental"])


def inventory_held_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.inventory_held_by_customer(t["inventory"], t["rental"])


def film_in_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.film_in_stock(t["inventory"], t["rental"])


def film_not_in_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.film_not_in_stock(t["inventory"], t["rental"])


def customer_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.customer_balance(t["renter"], t["rental"], t["inventory"], t["film"], t["payment"])


def rewards_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.rewards_report(t["renter"], t["payment"])


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.overdue_rentals(t["rental"], t["inventory"], t["film"])


def payment_rental_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing.payment_rental_reconciliation(t["rental"], t["payment"], t["inventory"], t["film"])


def late_fee_aging(spark: SparkSession, root: str, as_of=billing.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return billing.late_fee_aging(t["rental"], t["inventory"], t["film"], t["payment"], as_of)


def film_shortage_periods(spark: SparkSession, root: str, period_from=stock.SHORTAGE_FROM, period_to=stock.SHORTAGE_TO) -> DataFrame:
    t = Tables(spark, root)
    return stock.film_shortages(t["inventory"], t["rental"], period_from, period_to)
