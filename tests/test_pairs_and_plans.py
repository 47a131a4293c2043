"""Co-rented pairs against a plain self-join, and physical-plan properties of the reports."""

import datetime as dt

import pytest

from reelstat.operators import pairs
from reelstat.plans import analytics, reports
from reelstat.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_self_join(spark, scale):
    root = data_root(scale)
    assert_same(analytics.co_rented_film_pairs(spark, root), duck(root), pairs.CO_RENTED_FILM_PAIRS_SQL)


def test_pairs_count_set_apart_customers(spark):
    # Rentals made up for the test: customer 1 rents films 10 and 20 with many others on one day;
    # customers 2 and 3 rent 10 and 20 together too, so the pair has three customers.
    rows = [(i, 1, 100 + i) for i in range(6)] + [(10, 2, 100), (11, 2, 101), (12, 3, 100), (13, 3, 101),
                                                   (14, 4, 102), (15, 4, 103)]
    ts = dt.datetime(2024, 1, 1, 10)
    rental = spark.createDataFrame(
        [(rid, ts, inv, cust, None, 1, ts) for rid, cust, inv in rows],
        "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, "
        "staff_id bigint, last_update timestamp")
    inventory = spark.createDataFrame([(100 + i, 10 * (i + 1)) for i in range(6)], "inventory_id bigint, film_id bigint")
    got = {(r.film_a, r.film_b): r.customers for r in pairs.co_rented_film_pairs(rental, inventory).collect()}
    assert got == {(10, 20): 3}


RENTAL = ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, staff_id bigint, "
          "last_update timestamp")


def test_pairs_with_repeats_and_missing_values(spark):
    ts, later = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    # Rentals made up for the test: customers 1 to 4 rent copies 100 and 101 on one day, 4 on another date than the rest.
    rows = [(10 * c + k, later if c == 4 else ts, 100 + k, c, None, 1, ts) for c in (1, 2, 3, 4) for k in (0, 1)]
    rows += rows[:3]                                                            # repeated rows
    rows += [(50, ts, 102, 1, None, 1, ts), (50, ts, 999, 1, None, 1, later)]   # moved to a copy that doesn't exist
    rows += [(60 + k, ts, 100 + k, None, None, 1, ts) for k in (0, 1)]          # no customer
    rows += [(70 + k, None, 100 + k, 7, None, 1, ts) for k in (0, 1)]           # no date
    rows += [(80, ts, 100, 8, None, 1, ts), (81, later, 101, 8, None, 1, ts)]   # one film on each of two days
    inventory = spark.createDataFrame([(100, 10), (101, 20), (102, 30), (103, 10)], "inventory_id bigint, film_id bigint")
    rental = spark.createDataFrame(rows, RENTAL)
    for least, found in ((1, [(10, 20, 4)]), (3, [(10, 20, 4)]), (4, [(10, 20, 4)]), (5, [])):
        assert [tuple(r) for r in pairs.co_rented_film_pairs(rental, inventory, least).collect()] == found
    assert pairs.co_rented_film_pairs(rental.limit(0), inventory).isEmpty()


def test_pairs_read_rentals_once(spark, workdir):
    ts = dt.datetime(2024, 1, 1, 10)
    spark.createDataFrame([(1, ts, 100, 1, None, 1, ts)], RENTAL).write.parquet(f"{workdir}/rental")
    inventory = spark.createDataFrame([(100, 10)], "inventory_id bigint, film_id bigint")
    found = pairs.co_rented_film_pairs(spark.read.parquet(f"{workdir}/rental"), inventory)
    assert not [f for f in found.inputFiles() if f"{workdir}/rental" in f]


def test_pairs_are_looked_up_from_their_rarer_film(spark):
    rows = spark.createDataFrame([(10,), (10,), (20,), (30,), (30,), (30,), (40,)], "film_id bigint")
    found = pairs.with_rarer_film(spark.createDataFrame([(10, 20), (10, 30), (20, 40), (20, 99)], "film_a bigint, film_b bigint"), rows)
    assert sorted(map(tuple, found.collect())) == [(10, 20, 20, 10), (10, 30, 10, 30), (20, 40, 20, 40)]


REPORT_JOBS = [reports.films_per_category, reports.top_actors_by_loan_days, reports.top_category_by_distinct_amounts,
               reports.top_category_by_city_pattern, reports.top_category_by_rental_hours, reports.sales_by_store,
               reports.customer_balance, reports.payment_rental_reconciliation, analytics.customer_lifetime_value, analytics.concurrent_rentals_peak,
               analytics.customer_visit_sessions, analytics.co_rented_film_pairs]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_in_plan(spark, job):
    df = job(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_month_filter_reaches_scan(spark):
    df = reports.rewards_report(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date," in plan


def test_scans_read_only_needed_columns(spark):
    df = reports.films_per_category(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<film_id:bigint>" in plan and "ReadSchema: struct<film_id:bigint,name:string>" in plan
