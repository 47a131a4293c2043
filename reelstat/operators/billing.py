"""Balances, fees, rewards and payment reconciliation.

Each function answers for all customers (or rentals) at once; a single
customer is a filter on the result. Money stays decimal throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.history import current_rentals, distinct_payments

DAY_MICROS = 86_400_000_000

# Cut-off used when none is given: the end of the data's rental period.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (floored, negative when end precedes start)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)).cast("bigint")


def timestamp_literal(value) -> Column:
    """A timestamp literal from a datetime or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def rental_charges(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Current rentals with their film's rate and late days: rate + 1.00 per whole day kept beyond the loan period.

    Open rentals carry no late fee. Rentals whose copy or film is missing drop out.
    """
    late = F.greatest(whole_days(F.col("rental_date"), F.col("return_date")) - F.col("rental_duration"), F.lit(0))
    return (current_rentals(rental)
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
            .withColumn("late_days", F.when(F.col("return_date").isNull(), F.lit(0)).otherwise(late))
            .withColumn("charge", (F.col("rental_rate") + F.col("late_days").cast("decimal(10,2)")).cast("decimal(15,2)")))


def customer_balance(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                     payment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Balance of every renter at ``as_of``: rental and late fees of rentals begun by then, less payments made by then."""
    cut = timestamp_literal(as_of)
    charges = (rental_charges(rental, inventory, film).where(F.col("rental_date") <= cut)
               .groupBy("customer_id").agg(F.sum("charge").alias("charges")))
    paid = (distinct_payments(payment).where(F.col("payment_date") <= cut)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    return (renter.select("customer_id").join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id",
                    (F.coalesce("charges", F.lit(0)) - F.coalesce("paid", F.lit(0))).cast("decimal(18,2)").alias("balance")))


CUSTOMER_BALANCE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
ch AS (
  SELECT r.customer_id, sum(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0
         ELSE greatest(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000) - f.rental_duration, 0) END) AS charges
  FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1),
pa AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
       WHERE payment_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(ch.charges, 0) - coalesce(pa.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN ch ON c.customer_id = ch.customer_id LEFT JOIN pa ON c.customer_id = pa.customer_id
"""


AGES = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}
"""Whole days since the return, by column."""


def late_fee_aging(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer with any, late fees of returned rentals that are still unpaid at ``as_of``, by the days since the return.

    What was paid for a rental covers its rate first and then its fee; what is
    left over doesn't go to another rental.
    """
    cut = timestamp_literal(as_of)
    paid = (distinct_payments(payment.where(F.col("payment_date") <= cut), joined_on="rental_id")
            .groupBy("rental_id").agg(F.sum("amount").alias("paid")))
    owed = F.col("charge") - F.coalesce("paid", F.lit(0))
    unpaid = F.greatest(F.least(owed, F.col("late_days").cast("decimal(15,2)")), F.lit(0).cast("decimal(15,2)"))
    fees = (rental_charges(rental, inventory, film).where((F.col("return_date") <= cut) & (F.col("late_days") > 0))
            .join(paid, "rental_id", "left")
            .select("customer_id", unpaid.alias("unpaid"), whole_days(F.col("return_date"), cut).alias("age")).where("unpaid > 0"))
    sums = [F.sum(F.when((F.col("age") >= low) & (F.col("age") <= (high if high is not None else F.col("age"))), F.col("unpaid")).otherwise(0))
            .cast("decimal(15,2)").alias(name) for name, (low, high) in AGES.items()]
    return fees.groupBy("customer_id").agg(*sums, F.sum("unpaid").cast("decimal(15,2)").alias("total"))


LATE_FEE_AGING_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
paid AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
         WHERE payment_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY 1),
fees AS (
  SELECT r.customer_id, f.rental_rate, coalesce(p.paid, 0) AS paid,
         greatest(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000) - f.rental_duration, 0)::DECIMAL(15,2) AS fee,
         floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(r.return_date)) / 86400000000) AS age
  FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id LEFT JOIN paid p ON p.rental_id = r.rental_id
  WHERE r.return_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
unpaid AS (SELECT customer_id, age, least(greatest(rental_rate + fee - paid, 0), fee) AS u FROM fees)
SELECT customer_id, coalesce(sum(u) FILTER (age <= 30), 0)::DECIMAL(15,2) AS days_0_30,
       coalesce(sum(u) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(15,2) AS days_31_60,
       coalesce(sum(u) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(15,2) AS days_61_90,
       coalesce(sum(u) FILTER (age > 90), 0)::DECIMAL(15,2) AS days_over_90, sum(u)::DECIMAL(15,2) AS total
FROM unpaid GROUP BY customer_id HAVING sum(u) > 0
"""


def month_three_back(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds of the calendar month three months before ``as_of``'s month."""
    index = as_of.year * 12 + as_of.month - 1 - 3
    start = dt.datetime(index // 12, index % 12 + 1, 1, tzinfo=dt.timezone.utc)
    index += 1
    end = dt.datetime(index // 12, index % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def rewards_report(renter: DataFrame, payment: DataFrame, min_purchases: int = 2, min_amount=20,
                   as_of: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    """Renters whose payment count and total both strictly exceed the thresholds in the month three months back."""
    if min_purchases is None or min_purchases <= 0:
        raise ValueError("min_purchases must be > 0")
    if min_amount is None or float(min_amount) <= 0:
        raise ValueError("min_amount must be > 0")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    start, end = month_three_back(as_of)
    if "payment_month" in payment.columns:
        # Payments laid out by month: the partition filter lets Spark read only that month's folder.
        payment = payment.where(F.col("payment_month") == F.lit(start.strftime("%Y-%m"))).drop("payment_month")
    qualified = (distinct_payments(payment)
                 .where((F.col("payment_date") >= F.lit(start)) & (F.col("payment_date") < F.lit(end)))
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                 .where((F.col("n") > F.lit(min_purchases)) & (F.col("total") > F.lit(str(min_amount)).cast("decimal(18,2)"))))
    return renter.join(qualified.select("customer_id"), "customer_id", "left_semi")


REWARDS_REPORT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
q AS (SELECT customer_id FROM p
      WHERE payment_date >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND payment_date < TIMESTAMPTZ '2025-04-01 00:00:00+00'
      GROUP BY customer_id HAVING count(*) > 2 AND sum(amount) > 20.00)
SELECT * FROM renter WHERE customer_id IN (SELECT customer_id FROM q)
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rentals begun by ``as_of`` and kept at least one whole day past their due time (returned or still out)."""
    cut = timestamp_literal(as_of)
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration").cast("int"))
    end = F.coalesce(F.col("return_date"), cut)
    return (current_rentals(rental).where(F.col("rental_date") <= cut)
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id")
            .withColumn("due", due)
            .withColumn("days_late", whole_days(F.col("due"), end).cast("int"))
            .where(F.col("days_late") >= 1)
            .select("rental_id", "customer_id", "inventory_id", "film_id", "due", "days_late",
                    F.col("return_date").isNull().alias("still_out")))


OVERDUE_RENTALS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
t AS (
  SELECT r.rental_id, r.customer_id, r.inventory_id, i.film_id,
         r.rental_date + to_days(f.rental_duration::INTEGER) AS due, r.return_date
  FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
d AS (SELECT *, floor((epoch_us(coalesce(return_date, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(due)) / 86400000000)::INTEGER AS days_late FROM t)
SELECT rental_id, customer_id, inventory_id, film_id, due, days_late, return_date IS NULL AS still_out FROM d WHERE days_late >= 1
"""


def payment_rental_reconciliation(rental: DataFrame, payment: DataFrame, inventory: DataFrame,
                                  film: DataFrame) -> DataFrame:
    """Per rental id seen in rentals or payments: payments, amount paid, expected charge and a status."""
    expected = (current_rentals(rental).select("rental_id", "inventory_id", "rental_date", "return_date")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
                .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id", "left")
                .select("rental_id", F.lit(True).alias("has_rental"),
                        (F.col("rental_rate") + F.when(F.col("return_date").isNull(), F.lit(0)).otherwise(
                            F.greatest(whole_days(F.col("rental_date"), F.col("return_date")) - F.col("rental_duration"),
                                       F.lit(0))).cast("decimal(10,2)")).cast("decimal(15,2)").alias("expected")))
    paid = (distinct_payments(payment).groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    status = (F.when(F.col("has_rental").isNull(), "no_rental")
              .when(F.col("expected").isNull(), "unknown_film")
              .when(F.col("payments") == 0, "unpaid")
              .when(F.col("paid") < F.col("expected"), "underpaid")
              .when(F.col("paid") > F.col("expected"), "overpaid")
              .otherwise("ok"))
    return (expected.join(paid, "rental_id", "full")
            .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))
            .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(15,2)"))
            .select("rental_id", "payments", "paid", "expected", status.alias("status")))


PAYMENT_RENTAL_RECONCILIATION_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
e AS (
  SELECT r.rental_id, CAST(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE
         greatest(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000) - f.rental_duration, 0) END AS DECIMAL(15,2)) AS expected
  FROM cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON f.film_id = i.film_id),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT coalesce(e.rental_id, p.rental_id) AS rental_id, coalesce(p.payments, 0)::BIGINT AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid, e.expected,
       CASE WHEN e.rental_id IS NULL THEN 'no_rental' WHEN e.expected IS NULL THEN 'unknown_film'
            WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid' WHEN p.paid < e.expected THEN 'underpaid'
            WHEN p.paid > e.expected THEN 'overpaid' ELSE 'ok' END AS status
FROM e FULL JOIN p ON e.rental_id = p.rental_id
"""
