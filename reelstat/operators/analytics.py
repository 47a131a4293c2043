"""Revenue, activity and time-series analytics over rentals and payments.

Money is summed per store or film before any widening join, per-customer
sequences go through the bucketed scans of ``sequence`` so the counter account
never lands in one task, and interval questions (peaks, utilization) are
answered with +1/-1 event sweeps rather than interval self-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.operators.billing import DEFAULT_AS_OF, timestamp_literal, whole_days
from reelstat.operators.history import current_rentals, distinct_payments
from reelstat.operators.sequence import with_neighbour, with_running_total

UTC = dt.timezone.utc
PERIOD_START = dt.datetime(2024, 1, 1, tzinfo=UTC)
PERIOD_END = dt.datetime(2025, 7, 1, tzinfo=UTC)


def credited_payments(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct payments with the store and film of their current rental's copy; unmatched ones drop out."""
    return (distinct_payments(payment, "rental_id").select("rental_id", "amount", "payment_date")
            .join(current_rentals(rental).select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id"))


def monthly_revenue_rollup(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue per store and UTC month, with store subtotals and a grand total (one rollup aggregation)."""
    rows = credited_payments(payment, rental, inventory).select(
        "store_id", F.date_format("payment_date", "yyyy-MM").alias("month"), "amount")
    level = (F.when(F.grouping_id("store_id", "month") == 0, "store_month")
             .when(F.grouping_id("store_id", "month") == 1, "store").otherwise("all"))
    return (rows.rollup("store_id", "month")
            .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"), F.count(F.lit(1)).alias("payments"),
                 level.alias("level"))
            .select("level", "store_id", "month", "revenue", "payments"))


MONTHLY_REVENUE_ROLLUP_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
t AS (SELECT i.store_id, strftime(p.payment_date, '%Y-%m') AS month, p.amount
      FROM (SELECT DISTINCT * FROM payment) p JOIN cur r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT CASE grouping(store_id, month) WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' ELSE 'all' END AS level,
       store_id, month, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(*)::BIGINT AS payments
FROM t GROUP BY ROLLUP (store_id, month)
"""


def quarter_labels(start: dt.datetime, end: dt.datetime) -> list[str]:
    """``yYYYYqN`` labels of the calendar quarters meeting [start, end)."""
    labels, y, q = [], start.year, (start.month - 1) // 3 + 1
    while dt.datetime(y, 3 * q - 2, 1, tzinfo=UTC) < end:
        labels.append(f"y{y}q{q}")
        y, q = (y + 1, 1) if q == 4 else (y, q + 1)
    return labels


def category_revenue_by_quarter(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                                film_category: DataFrame, start: dt.datetime = PERIOD_START,
                                end: dt.datetime = PERIOD_END) -> DataFrame:
    """Revenue per category name pivoted to one column per calendar quarter of [start, end); 0.00 when none."""
    labels = quarter_labels(start, end)
    quarter = F.concat(F.lit("y"), F.year("payment_date").cast("string"), F.lit("q"),
                       F.quarter("payment_date").cast("string"))
    per_film = (credited_payments(payment, rental, inventory)
                .where((F.col("payment_date") >= F.lit(start)) & (F.col("payment_date") < F.lit(end)))
                .groupBy("film_id", quarter.alias("quarter")).agg(F.sum("amount").alias("amount")))
    pivoted = (per_film.join(film_category.select("film_id", "name"), "film_id")
               .groupBy(F.col("name").alias("category")).pivot("quarter", labels).agg(F.sum("amount")))
    return pivoted.select("category", *[F.coalesce(F.col(q), F.lit(0)).cast("decimal(15,2)").alias(q) for q in labels])


CATEGORY_REVENUE_BY_QUARTER_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
t AS (SELECT fc.name AS category, 'y' || year(p.payment_date) || 'q' || quarter(p.payment_date) AS q, p.amount
      FROM (SELECT DISTINCT * FROM payment) p JOIN cur r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film_category fc ON fc.film_id = i.film_id
      WHERE p.payment_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND p.payment_date < TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT category,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2024q1'), 0) AS DECIMAL(15,2)) AS y2024q1,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2024q2'), 0) AS DECIMAL(15,2)) AS y2024q2,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2024q3'), 0) AS DECIMAL(15,2)) AS y2024q3,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2024q4'), 0) AS DECIMAL(15,2)) AS y2024q4,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2025q1'), 0) AS DECIMAL(15,2)) AS y2025q1,
  CAST(coalesce(sum(amount) FILTER (WHERE q = 'y2025q2'), 0) AS DECIMAL(15,2)) AS y2025q2
FROM t GROUP BY category
"""


def customer_lifetime_value(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: current rentals, first and last rental time, and total paid (refunds included)."""
    rentals = (current_rentals(rental).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental")))
    paid = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    return (renter.select("customer_id").join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    "first_rental", "last_rental",
                    F.coalesce("total_paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid")))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
r AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental
      FROM cur GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS total_paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT c.customer_id, coalesce(r.rentals, 0)::BIGINT AS rentals, r.first_rental, r.last_rental,
       CAST(coalesce(p.total_paid, 0) AS DECIMAL(15,2)) AS total_paid
FROM renter c LEFT JOIN r ON c.customer_id = r.customer_id LEFT JOIN p ON c.customer_id = p.customer_id
"""


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals per film through the rented copy: ``film_id, rentals``."""
    return (current_rentals(rental).select("inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))


def film_rank_in_category(film_category: DataFrame, inventory: DataFrame, rental: DataFrame,
                          top: int = 5) -> DataFrame:
    """Within each category, films ranked by rentals (ranks with gaps), keeping ranks up to ``top`` with ties.

    The rank filter lets Spark cut each category to its top rows before the
    window shuffle (a window group limit).
    """
    films = film_category.select(F.col("name").alias("category"), "film_id").distinct()
    counted = (films.join(rentals_per_film(rental, inventory), "film_id", "left")
               .withColumn("rentals", F.coalesce("rentals", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("category").orderBy(F.desc("rentals"))
    return (counted.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= top)
            .select("category", "film_id", "rentals", F.col("rnk").cast("int").alias("rnk")))


FILM_RANK_IN_CATEGORY_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
n AS (SELECT i.film_id, count(*) AS rentals FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
c AS (SELECT DISTINCT fc.name AS category, fc.film_id FROM film_category fc),
k AS (SELECT c.category, c.film_id, coalesce(n.rentals, 0)::BIGINT AS rentals FROM c LEFT JOIN n ON c.film_id = n.film_id),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY rentals DESC)::INTEGER AS rnk FROM k)
SELECT * FROM r WHERE rnk <= 5
"""


def rental_gap_days(rental: DataFrame) -> DataFrame:
    """For each current rental, the previous rental of the same customer and the days between them."""
    rows = current_rentals(rental).select("rental_id", "customer_id", "rental_date")
    linked = with_neighbour(rows, ["customer_id"], ["rental_date", "rental_id"], ["rental_id", "rental_date"],
                            bucket=F.to_date("rental_date"))
    gap = (F.unix_micros("rental_date") - F.unix_micros("prev_rental_date")) / F.lit(86_400_000_000.0)
    return linked.select("rental_id", "customer_id", "prev_rental_id", gap.alias("gap_days"))


RENTAL_GAP_DAYS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
l AS (SELECT rental_id, customer_id, rental_date,
             lag(rental_id) OVER w AS prev_rental_id, lag(rental_date) OVER w AS prev_date
      FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id))
SELECT rental_id, customer_id, prev_rental_id, (epoch_us(rental_date) - epoch_us(prev_date)) / 86400000000.0 AS gap_days FROM l
"""


def running_store_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily revenue per store with its running total; days are summed first, so the window sees one row per day."""
    daily = (credited_payments(payment, rental, inventory)
             .groupBy("store_id", F.to_date("payment_date").alias("day"))
             .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue")))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("revenue").over(w).cast("decimal(25,2)"))


RUNNING_STORE_REVENUE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
d AS (SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, sum(p.amount) AS revenue
      FROM (SELECT DISTINCT * FROM payment) p JOIN cur r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2)
SELECT store_id, day, CAST(revenue AS DECIMAL(15,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY day) AS DECIMAL(25,2)) AS cumulative FROM d
"""


def cohort_retention(rental: DataFrame) -> DataFrame:
    """Share of each first-rental-month cohort renting again k months later (k >= 0)."""
    month_index = F.year("rental_date") * 12 + F.month("rental_date") - 1
    active = current_rentals(rental).select("customer_id", month_index.alias("m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), F.col("c") % 12 + 1)
    return (active.join(cohorts, "customer_id")
            .groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "c")
            .select(label.alias("cohort_month"), F.col("month_offset").cast("int"), "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("share")))


COHORT_RETENTION_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
a AS (SELECT DISTINCT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS m FROM cur),
c AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY 1),
k AS (SELECT c.c, a.m - c.c AS month_offset, count(*) AS customers FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', k.c // 12, k.c % 12 + 1) AS cohort_month, month_offset::INTEGER AS month_offset,
       customers::BIGINT AS customers, cohort_size::BIGINT AS cohort_size, customers / cohort_size AS share
FROM k JOIN s USING (c)
"""


def monthly_active_renters(rental: DataFrame) -> DataFrame:
    """Per UTC month: distinct renting customers and rentals."""
    return (current_rentals(rental)
            .groupBy(F.date_format("rental_date", "yyyy-MM").alias("month"))
            .agg(F.countDistinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("rentals")))


MONTHLY_ACTIVE_RENTERS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT strftime(rental_date, '%Y-%m') AS month, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(*)::BIGINT AS rentals FROM cur GROUP BY 1
"""


def _loan_events(intervals: DataFrame, key: str) -> DataFrame:
    """Net +1/-1 change of loans out per (key, instant); equal instants are merged so a return and a rental cancel."""
    starts = intervals.select(key, F.col("start").alias("t"), F.lit(1).alias("delta"))
    ends = intervals.select(key, F.col("end").alias("t"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends).groupBy(key, "t").agg(F.sum("delta").alias("delta"))


def concurrent_rentals_peak(rental: DataFrame, inventory: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store, the most rentals out at one instant and the first instant it is reached (half-open loans)."""
    cut = timestamp_literal(as_of)
    loans = (current_rentals(rental).where(F.col("rental_date") < cut)
             .join(inventory.select("inventory_id", "store_id"), "inventory_id")
             .select("store_id", F.col("rental_date").alias("start"),
                     F.least(F.coalesce(F.col("return_date"), cut), cut).alias("end"))
             .where(F.col("end") > F.col("start")))
    level = with_running_total(_loan_events(loans, "store_id"), ["store_id"], ["t"], "delta", "out",
                               bucket=F.to_date("t"))
    highest = F.max(F.struct("out", (-F.unix_micros("t")).alias("earlier"), "t")).alias("top")
    return (level.groupBy("store_id").agg(highest)
            .select("store_id", F.col("top.out").cast("bigint").alias("peak"), F.col("top.t").alias("peak_at")))


CONCURRENT_RENTALS_PEAK_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
l AS (SELECT i.store_id, r.rental_date AS s,
             least(coalesce(r.return_date, TIMESTAMPTZ '2025-07-01 00:00:00+00'), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS e
      FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
      WHERE r.rental_date < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
v AS (SELECT store_id, s AS t, 1 AS d FROM l WHERE e > s UNION ALL SELECT store_id, e, -1 FROM l WHERE e > s),
g AS (SELECT store_id, t, sum(d) AS d FROM v GROUP BY 1, 2),
c AS (SELECT store_id, t, sum(d) OVER (PARTITION BY store_id ORDER BY t) AS out FROM g),
m AS (SELECT store_id, max(out) AS peak FROM c GROUP BY 1)
SELECT c.store_id, m.peak::BIGINT AS peak, min(c.t) AS peak_at FROM c JOIN m ON c.store_id = m.store_id AND c.out = m.peak
GROUP BY c.store_id, m.peak
"""


def inventory_utilization(inventory: DataFrame, rental: DataFrame, start: dt.datetime = PERIOD_START,
                          end: dt.datetime = PERIOD_END) -> DataFrame:
    """Per copy, the share of [start, end) during which it was out; overlapping loans count once.

    A sweep over +1/-1 events: each stretch between consecutive events of a copy
    counts when at least one loan covers it.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    loans = (current_rentals(rental)
             .where(F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date")))
             .select("inventory_id", F.greatest(F.col("rental_date"), lo).alias("start"),
                     F.least(F.coalesce(F.col("return_date"), hi), hi).alias("end"))
             .where(F.col("end") > F.col("start")))
    bucket = F.date_trunc("month", "t")
    level = with_running_total(_loan_events(loans, "inventory_id"), ["inventory_id"], ["t"], "delta", "out", bucket)
    stretches = with_neighbour(level, ["inventory_id"], ["t"], ["t"], bucket, direction="next")
    covered_us = F.when(F.col("out") > 0, F.unix_micros("next_t") - F.unix_micros("t")).otherwise(F.lit(0))
    days_out = stretches.groupBy("inventory_id").agg((F.sum(covered_us) / F.lit(86_400_000_000.0)).alias("days_out"))
    period_days = (end - start).total_seconds() / 86400.0
    return (inventory.select("inventory_id").join(days_out, "inventory_id", "left")
            .select("inventory_id", F.coalesce("days_out", F.lit(0.0)).alias("days_out"))
            .withColumn("utilization", F.col("days_out") / F.lit(period_days)))


INVENTORY_UTILIZATION_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
l AS (SELECT inventory_id, greatest(rental_date, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS s,
             least(coalesce(return_date, TIMESTAMPTZ '2025-07-01 00:00:00+00'), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS e
      FROM cur WHERE return_date IS NULL OR return_date >= rental_date),
o AS (SELECT inventory_id, s, e, max(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM l WHERE e > s),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM o),
m AS (SELECT inventory_id, grp, min(s) AS s, max(e) AS e FROM g GROUP BY 1, 2),
d AS (SELECT inventory_id, sum(epoch_us(e) - epoch_us(s)) / 86400000000.0 AS days_out FROM m GROUP BY 1)
SELECT i.inventory_id, coalesce(d.days_out, 0.0) AS days_out, coalesce(d.days_out, 0.0) / 547.0 AS utilization
FROM inventory i LEFT JOIN d ON i.inventory_id = d.inventory_id
"""


def customer_visit_sessions(rental: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a customer's rentals less than ``gap_minutes`` apart, as (start, end, rentals)."""
    rows = current_rentals(rental).select("rental_id", "customer_id", "rental_date")
    bucket = F.to_date("rental_date")
    linked = with_neighbour(rows, ["customer_id"], ["rental_date", "rental_id"], ["rental_date"], bucket)
    gap_us = F.unix_micros("rental_date") - F.unix_micros("prev_rental_date")
    flagged = linked.withColumn(
        "starts", F.when(F.col("prev_rental_date").isNull() | (gap_us >= F.lit(gap_minutes * 60_000_000)), 1).otherwise(0))
    numbered = with_running_total(flagged, ["customer_id"], ["rental_date", "rental_id"], "starts", "visit", bucket)
    return (numbered.groupBy("customer_id", "visit")
            .agg(F.min("rental_date").alias("visit_start"), F.max("rental_date").alias("visit_end"),
                 F.count(F.lit(1)).alias("rentals"))
            .select("customer_id", "visit_start", "visit_end", "rentals"))


CUSTOMER_VISIT_SESSIONS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
l AS (SELECT customer_id, rental_id, rental_date,
             lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS p FROM cur),
f AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(rental_date) - epoch_us(p) >= 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id ROWS UNBOUNDED PRECEDING) AS v FROM l)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*)::BIGINT AS rentals
FROM f GROUP BY customer_id, v
"""


def distinct_renters_per_film_approx(rental: DataFrame, inventory: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct renters per film, from one sketch each: exact for small counts, within about 1% for large ones."""
    return (current_rentals(rental).select("inventory_id", "customer_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).alias("renters")))


def rental_hours_quantiles_approx(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours rented, per category (rank error about 1/accuracy)."""
    hours = (F.unix_micros("return_date") - F.unix_micros("rental_date")) / F.lit(3.6e9)
    rows = (current_rentals(rental).where(F.col("return_date") >= F.col("rental_date"))
            .select("inventory_id", hours.alias("hours"))
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film_category.select("film_id", "name"), "film_id"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("name").alias("category")).agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def store_monthly_late_returns(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per store and UTC month of rental: returned rentals, those back a whole day or more late, and the late share."""
    returned = (current_rentals(rental).where(F.col("return_date").isNotNull())
                .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
                .join(film.select("film_id", "rental_duration"), "film_id")
                .withColumn("late", whole_days(F.col("rental_date"), F.col("return_date")) - F.col("rental_duration") >= 1))
    return (returned.groupBy("store_id", F.date_format("rental_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("returned"), F.count_if("late").alias("late"))
            .withColumn("late_share", F.col("late") / F.col("returned")))


STORE_MONTHLY_LATE_RETURNS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
t AS (SELECT i.store_id, strftime(r.rental_date, '%Y-%m') AS month,
             floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000) - f.rental_duration >= 1 AS late
      FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.return_date IS NOT NULL)
SELECT store_id, month, count(*)::BIGINT AS returned, count(*) FILTER (WHERE late)::BIGINT AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM t GROUP BY 1, 2
"""


def film_revenue_per_copy(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per film with copies: copies, current rentals, revenue credited through its copies, and revenue per copy."""
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented = (current_rentals(rental).select("inventory_id")
              .join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))
    revenue = (distinct_payments(payment, "rental_id").select("rental_id", "amount")
               .join(current_rentals(rental).select("rental_id", "inventory_id"), "rental_id")
               .join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .groupBy("film_id").agg(F.sum("amount").alias("revenue")))
    return (film.select("film_id", "title").join(copies, "film_id")
            .join(rented, "film_id", "left").join(revenue, "film_id", "left")
            .select("film_id", "title", "copies", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(15,2)").alias("revenue"))
            .withColumn("revenue_per_copy", F.col("revenue").cast("double") / F.col("copies")))


FILM_REVENUE_PER_COPY_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
c AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1),
n AS (SELECT i.film_id, count(*) AS rentals FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
v AS (SELECT i.film_id, sum(p.amount) AS revenue FROM (SELECT DISTINCT * FROM payment) p
      JOIN cur r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT f.film_id, f.title, c.copies::BIGINT AS copies, coalesce(n.rentals, 0)::BIGINT AS rentals,
       CAST(coalesce(v.revenue, 0) AS DECIMAL(15,2)) AS revenue,
       CAST(coalesce(v.revenue, 0) AS DOUBLE) / c.copies AS revenue_per_copy
FROM film f JOIN c ON f.film_id = c.film_id LEFT JOIN n ON f.film_id = n.film_id LEFT JOIN v ON f.film_id = v.film_id
"""
