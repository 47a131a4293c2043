"""Each job against an independent SQL statement of its result, run by DuckDB over the same files."""

import pytest

from reelstat.operators import analytics, billing, reports, stock, views
from reelstat.plans import analytics as analytic_jobs
from reelstat.plans import reports as jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "films_per_category": (jobs.films_per_category, reports.FILMS_PER_CATEGORY_SQL),
    "films_without_inventory": (jobs.films_without_inventory, reports.FILMS_WITHOUT_INVENTORY_SQL),
    "customer_activity_by_city": (jobs.customer_activity_by_city, reports.CUSTOMER_ACTIVITY_BY_CITY_SQL),
    "top_actors_by_rentals": (jobs.top_actors_by_rentals, reports.TOP_ACTORS_BY_RENTALS_SQL),
    "top_category_by_revenue": (jobs.top_category_by_revenue, reports.TOP_CATEGORY_BY_REVENUE_SQL),
    "top_category_by_rental_hours": (jobs.top_category_by_rental_hours, reports.TOP_CATEGORY_BY_RENTAL_HOURS_SQL),
    "sales_by_film_category": (jobs.sales_by_film_category, reports.SALES_BY_FILM_CATEGORY_SQL),
    "actor_info": (jobs.actor_info, views.ACTOR_INFO_SQL),
    "customer_list": (jobs.customer_list, views.CUSTOMER_LIST_SQL),
    "film_list": (jobs.film_list, views.FILM_LIST_SQL),
    "film_list_capitalized": (jobs.film_list_capitalized, views.FILM_LIST_CAPITALIZED_SQL),
    "sales_by_store": (jobs.sales_by_store, views.SALES_BY_STORE_SQL),
    "staff_list": (jobs.staff_list, views.STAFF_LIST_SQL),
    "address_lines": (jobs.address_lines, views.ADDRESS_LINES_SQL),
    "emails_per_address": (jobs.emails_per_address, views.EMAILS_PER_ADDRESS_SQL),
    "payment_month_end": (jobs.payment_month_end, views.PAYMENT_MONTH_END_SQL),
    "inventory_in_stock": (jobs.inventory_in_stock, stock.INVENTORY_IN_STOCK_SQL),
    "inventory_held_by_customer": (jobs.inventory_held_by_customer, stock.INVENTORY_HELD_BY_CUSTOMER_SQL),
    "film_in_stock": (jobs.film_in_stock, stock.FILM_IN_STOCK_SQL),
    "film_not_in_stock": (jobs.film_not_in_stock, stock.FILM_NOT_IN_STOCK_SQL),
    "customer_balance": (jobs.customer_balance, billing.CUSTOMER_BALANCE_SQL),
    "rewards_report": (jobs.rewards_report, billing.REWARDS_REPORT_SQL),
    "overdue_rentals": (jobs.overdue_rentals, billing.OVERDUE_RENTALS_SQL),
    "payment_rental_reconciliation": (jobs.payment_rental_reconciliation, billing.PAYMENT_RENTAL_RECONCILIATION_SQL),
    "monthly_revenue_rollup": (analytic_jobs.monthly_revenue_rollup, analytics.MONTHLY_REVENUE_ROLLUP_SQL),
    "category_revenue_by_quarter": (analytic_jobs.category_revenue_by_quarter, analytics.CATEGORY_REVENUE_BY_QUARTER_SQL),
    "customer_lifetime_value": (analytic_jobs.customer_lifetime_value, analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    "film_rank_in_category": (analytic_jobs.film_rank_in_category, analytics.FILM_RANK_IN_CATEGORY_SQL),
    "rental_gap_days": (analytic_jobs.rental_gap_days, analytics.RENTAL_GAP_DAYS_SQL),
    "running_store_revenue": (analytic_jobs.running_store_revenue, analytics.RUNNING_STORE_REVENUE_SQL),
    "cohort_retention": (analytic_jobs.cohort_retention, analytics.COHORT_RETENTION_SQL),
    "monthly_active_renters": (analytic_jobs.monthly_active_renters, analytics.MONTHLY_ACTIVE_RENTERS_SQL),
    "concurrent_rentals_peak": (analytic_jobs.concurrent_rentals_peak, analytics.CONCURRENT_RENTALS_PEAK_SQL),
    "inventory_utilization": (analytic_jobs.inventory_utilization, analytics.INVENTORY_UTILIZATION_SQL),
    "customer_visit_sessions": (analytic_jobs.customer_visit_sessions, analytics.CUSTOMER_VISIT_SESSIONS_SQL),
    "store_monthly_late_returns": (analytic_jobs.store_monthly_late_returns, analytics.STORE_MONTHLY_LATE_RETURNS_SQL),
    "film_revenue_per_copy": (analytic_jobs.film_revenue_per_copy, analytics.FILM_REVENUE_PER_COPY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
