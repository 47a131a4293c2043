"""Weekly rentals per store, forecast from their recent average."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.operators.billing import timestamp_literal
from reelstat.operators.history import current_rentals

CUTOFF = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
WEEKS_AHEAD = 4
LENGTHS = (1, 2, 4, 8, 13, 26, 52)
"""How many past weeks an average may take in; the first repeats the last week."""

WEEK_MICROS = 7 * 86_400_000_000


def weekly_rentals(rental: DataFrame, inventory: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Rentals per store and 7-day ``week`` counted from the cutoff (0 begins there), each rental once."""
    week = F.floor((F.unix_micros("rental_date") - F.unix_micros(timestamp_literal(cutoff))) / F.lit(WEEK_MICROS)).cast("int")
    return (current_rentals(rental).select("inventory_id", week.alias("week")).groupBy("inventory_id", "week").agg(F.count(F.lit(1)).alias("n"))
            .join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "week").agg(F.sum("n").alias("rentals")))


def forecast_rentals(weekly: DataFrame, store: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Forecast and actual rentals of every store for the four weeks from the cutoff on, and those of its ``last_week``.

    The forecast is the mean of a store's last weeks. Their number is the one
    that would have forecast past weeks best, over all stores; nothing dated from
    the cutoff on enters it. Stores without rentals are forecast to have none.
    One row per store and week is all that is kept, so a store's window is short.
    """
    stores = store.select("store_id").distinct()
    past = weekly.where("week < 0")
    begun = past.agg(F.min("week").alias("begun"))
    weeks = (stores.crossJoin(F.broadcast(begun)).where("begun IS NOT NULL")
             .select("store_id", F.explode(F.sequence(F.when(F.col("begun") < -1, F.col("begun") + 1).otherwise(-1), F.lit(-1))).alias("week"))
             .join(past, ["store_id", "week"], "left").na.fill(0, ["rentals"]))
    by_week = Window.partitionBy("store_id").orderBy("week")
    averages = F.array(*(F.struct(F.lit(n).alias("length"), F.avg("rentals").over(by_week.rowsBetween(1 - n, 0)).alias("mean")) for n in LENGTHS))
    means = (weeks.select("store_id", "week", F.row_number().over(by_week).alias("seen"), averages.alias("averages"),
                          *(F.lead("rentals", h).over(by_week).alias(f"next_{h}") for h in range(1, WEEKS_AHEAD + 1)))
             .select("*", F.inline("averages")))
    missed = sum((F.pow(F.col(f"next_{h}") - F.col("mean"), 2) for h in range(1, WEEKS_AHEAD + 1)), F.lit(0.0))
    longest = means.agg(F.max("seen").alias("weeks"))
    # Every length is judged on the same past weeks: those after the first half of the history.
    errors = (means.crossJoin(F.broadcast(longest)).where((F.col("seen") * 2 > F.col("weeks")) & F.col(f"next_{WEEKS_AHEAD}").isNotNull())
              .groupBy("length").agg(F.sum(missed).alias("error")))
    best = errors.agg(F.min_by("length", F.struct("error", "length")).alias("best"))
    level = (means.where("week = -1").crossJoin(F.broadcast(best)).groupBy("store_id")
             .agg(F.max(F.when(F.col("length") == F.coalesce("best", F.lit(LENGTHS[2])), F.col("mean"))).alias("forecast"),
                  F.max(F.when(F.col("length") == 1, F.col("mean"))).alias("last_week")))
    start = F.to_date(timestamp_literal(cutoff))
    return (store.select("store_id", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD - 1))).alias("week"))
            .join(level, "store_id", "left").join(weekly, ["store_id", "week"], "left")
            .select("store_id", F.date_add(start, F.col("week") * 7).alias("week_start"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("actual"), F.coalesce("last_week", F.lit(0.0)).alias("last_week")))
