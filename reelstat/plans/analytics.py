"""Runnable jobs for the revenue, activity and time-series analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import analytics, pairs
from reelstat.sources.tables import Tables


def monthly_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.monthly_revenue_rollup(t["payment"], t["rental"], t["inventory"])


def category_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.category_revenue_by_quarter(t["payment"], t["rental"], t["inventory"], t["film_category"])


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.customer_lifetime_value(t["renter"], t["rental"], t["payment"])


def film_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.film_rank_in_category(t["film_category"], t["inventory"], t["rental"])


def rental_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rental_gap_days(Tables(spark, root)["rental"])


def running_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.running_store_revenue(t["payment"], t["rental"], t["inventory"])


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(Tables(spark, root)["rental"])


def monthly_active_renters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_active_renters(Tables(spark, root)["rental"])


def concurrent_rentals_peak(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.concurrent_rentals_peak(t["rental"], t["inventory"])


def inventory_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.inventory_utilization(t["inventory"], t["rental"])


def customer_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_visit_sessions(Tables(spark, root)["rental"])


def distinct_renters_per_film_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.distinct_renters_per_film_approx(t["rental"], t["inventory"])


def rental_hours_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.rental_hours_quantiles_approx(t["rental"], t["inventory"], t["film_category"])


def co_rented_film_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pairs.co_rented_film_pairs(t["rental"], t["inventory"])


def store_monthly_late_returns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.store_monthly_late_returns(t["rental"], t["inventory"], t["film"])


def film_revenue_per_copy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.film_revenue_per_copy(t["film"], t["inventory"], t["rental"], t["payment"])
