"""Current-rental merges, clean payment loads and streaming jobs against batch statements of their results."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstat import schema
from reelstat.operators.history import current_rentals
from reelstat.plans import streams
from reelstat.sources.tables import Tables
from reelstat.streaming import rentals
from tests.compare import assert_same, duck
from tests.conftest import data_root


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_into_files(df, folder, parts):
    """Write ``df`` as several Parquet files, in table order, into one flat folder."""
    staged = folder + "_staged"
    df.repartitionByRange(parts, "__order").drop("__order").write.parquet(staged)
    os.makedirs(folder)
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    for i, n in enumerate(names):
        os.link(os.path.join(staged, n), os.path.join(folder, f"f{i:03d}.parquet"))


def test_upsert_is_order_free_and_idempotent(spark, workdir):
    rental = Tables(spark, data_root("odd"))["rental"]
    target = os.path.join(workdir, "t")
    for part in rental.randomSplit([1.0, 1.0, 1.0], seed=7)[::-1]:
        streams.upsert_current_rentals(spark, part, target)
    got = streams.upsert_current_rentals(spark, rental, target)
    assert same_multiset(got, current_rentals(rental).select(*rental.columns))


def test_payment_dedup_counts_repeats(spark, workdir):
    payment = Tables(spark, data_root("odd"))["payment"]
    removed = streams.load_clean_payments(payment, os.path.join(workdir, "p"))
    assert removed == payment.count() - payment.distinct().count()


@pytest.fixture()
def rental_files(spark, workdir):
    rental = Tables(spark, data_root("sf0.001"))["rental"]
    folder = os.path.join(workdir, "rental_src")
    split_into_files(rental.withColumn("__order", F.monotonically_increasing_id()), folder, 4)
    return folder


def test_stream_merge_matches_batch(spark, workdir, rental_files):
    rental = Tables(spark, data_root("sf0.001"))["rental"]
    args = (spark, rental_files, "*.parquet", os.path.join(workdir, "state"), os.path.join(workdir, "ckpt"))
    got = rentals.rental_current_stream_merge(*args)
    assert same_multiset(got, current_rentals(rental).select(*rental.columns))
    assert same_multiset(rentals.rental_current_stream_merge(*args), got)


def test_open_rentals_and_daily_counts(spark, workdir, rental_files):
    root = data_root("sf0.001")
    inventory = Tables(spark, root)["inventory"]
    got = rentals.open_rentals_stream_state(spark, rental_files, "*.parquet", inventory,
                                            os.path.join(workdir, "s1"), os.path.join(workdir, "c1"))
    assert_same(got, duck(root), rentals.OPEN_RENTALS_PER_STORE_SQL)
    daily = rentals.rental_stream_daily_counts(spark, rental_files, "*.parquet", inventory,
                                               os.path.join(workdir, "s2"), os.path.join(workdir, "c2"))
    assert_same(daily, duck(root), rentals.DAILY_RENTAL_COUNTS_SQL)


def test_hourly_revenue_stream(spark, workdir):
    root = data_root("sf0.001")
    payment = Tables(spark, root)["payment"]
    folder = os.path.join(workdir, "pay_src")
    split_into_files(payment.withColumn("__order", F.monotonically_increasing_id()), folder, 3)
    args = (spark, folder, "*.parquet", Tables(spark, root)["staff"], os.path.join(workdir, "t"),
            os.path.join(workdir, "c"))
    assert_same(rentals.store_revenue_stream_hourly(*args), duck(root), rentals.HOURLY_STORE_REVENUE_SQL)


def test_hourly_revenue_goes_on_after_a_restart(spark, workdir):
    """Repeats in a later file, missing dates and unknown staff; the state holds plain hours."""
    at = dt.datetime(2024, 5, 1, 10, 59, 59, 999999)
    # Payments made up for the test.
    first = [(1, 7, 1, 1, Decimal("2.00"), at), (1, 7, 1, 1, Decimal("2.00"), at), (2, 7, 1, 2, Decimal("1.00"), None),
             (3, 7, 99, 3, Decimal("4.00"), at), (4, 7, None, 4, Decimal("4.00"), at), (5, 7, 1, 5, None, at)]
    second = [first[0], (6, 7, 2, 6, Decimal("-0.50"), at), (7, 7, 1, 7, Decimal("3.00"), dt.datetime(2024, 5, 1, 11)),
              (8, 7, 3, 8, Decimal("9.00"), dt.datetime(1969, 12, 31, 23, 30))]
    staff = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "staff_id bigint, store_id bigint")
    args = (spark, f"{workdir}/p", "*.parquet", staff, f"{workdir}/t", f"{workdir}/c")
    for rows in (first, second, []):
        spark.createDataFrame(rows, schema.struct_type("payment")).coalesce(1).write.mode("append").parquet(f"{workdir}/p")
        found = rentals.store_revenue_stream_hourly(*args)
    assert sorted(map(tuple, found.collect())) == [
        (1, dt.datetime(2024, 5, 1, 10), Decimal("1.50"), 3), (1, dt.datetime(2024, 5, 1, 11), Decimal("3.00"), 1),
        (2, dt.datetime(1969, 12, 31, 23), Decimal("9.00"), 1)]
    keys = spark.read.format("statestore").load(f"{workdir}/c").select("key.*")
    assert [kind for _, kind in keys.dtypes] == ["bigint", "timestamp"]


def test_month_partitioned_merge(spark, workdir):
    from reelstat.sources.keyed import KeyedTable
    rental = Tables(spark, data_root("odd"))["rental"]
    table = KeyedTable(spark, os.path.join(workdir, "m"), ["rental_id"], "last_update", schema.column_names("rental"),
                       partition_by=["month"], buckets=4)
    with_month = rental.withColumn("month", F.date_format("rental_date", "yyyy-MM"))
    for part in with_month.randomSplit([1.0, 1.0], seed=11):
        table.merge(part)
    table.merge(with_month)
    assert same_multiset(table.read(), current_rentals(rental).select(*rental.columns))
    months = {r.month for r in spark.read.parquet(os.path.join(workdir, "m")).select("month").distinct().collect()}
    assert len(months) > 1
