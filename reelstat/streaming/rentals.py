"""Streaming jobs over the rental and payment change streams.

Sources are folders of Parquet files read as file streams. Stateful results
are kept either in Spark's own checkpointed state (windowed revenue) or in a log
of the micro-batches (current rentals, first versions), so replaying a batch
after a failure never counts anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schema
from reelstat.sources.change_log import ChangeLog
from reelstat.sources.keyed import KeyedTable

LATE_AFTER_DAYS = 7


def file_stream(spark: SparkSession, table: str, source_dir: str, file_glob: str, max_files_per_trigger: int = 64):
    return (spark.readStream.schema(schema.struct_type(table)).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", file_glob).parquet(source_dir))


def log_stream(stream: DataFrame, log: ChangeLog, checkpoint: str) -> None:
    """Add every micro-batch to ``log`` until the source has no new files. A replayed batch changes nothing."""
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        log.add(batch, f"{stream_id}-{batch_id}")

    (stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def rental_log(spark: SparkSession, path: str, keep: str = "latest") -> ChangeLog:
    """All changes to rentals; reading them gives each rental's latest (or earliest) version."""
    return ChangeLog(spark, path, schema.struct_type("rental"), ["rental_id"], "last_update", keep)


def current_rental_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current rental table: one row per rental_id, the greatest last_update winning."""
    return KeyedTable(spark, path, ["rental_id"], "last_update", schema.column_names("rental"), keep="latest")


def rental_current_stream_merge(spark: SparkSession, source_dir: str, file_glob: str, target: str,
                                checkpoint: str) -> DataFrame:
    table = rental_log(spark, target)
    log_stream(file_stream(spark, "rental", source_dir, file_glob), table, checkpoint)
    return table.read()


def open_rentals_per_store(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store having copies, current open rentals of its copies (0 if none)."""
    open_by_copy = (current.where(F.col("return_date").isNull()).groupBy("inventory_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (inventory.select("inventory_id", "store_id").join(open_by_copy, "inventory_id", "left")
            .groupBy("store_id").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("open_rentals")))


def open_rentals_stream_state(spark: SparkSession, source_dir: str, file_glob: str, inventory: DataFrame,
                              state: str, checkpoint: str) -> DataFrame:
    table = rental_log(spark, state)
    log_stream(file_stream(spark, "rental", source_dir, file_glob), table, checkpoint)
    return open_rentals_per_store(table.read(), inventory)


def rental_stream_daily_counts(spark: SparkSession, source_dir: str, file_glob: str, inventory: DataFrame,
                               state: str, checkpoint: str) -> DataFrame:
    """Rentals per store and UTC day of rental, each rental once; late ones (first seen over 7 days after) apart."""
    first_versions = rental_log(spark, state, keep="earliest")
    log_stream(file_stream(spark, "rental", source_dir, file_glob), first_versions, checkpoint)
    late = F.col("last_update") > F.col("rental_date") + F.make_dt_interval(days=F.lit(LATE_AFTER_DAYS))
    return (first_versions.read().join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", F.to_date("rental_date").alias("day"))
            .agg(F.count_if(~late).alias("rentals"), F.count_if(late).alias("late_dropped")))


def store_revenue_stream_hourly(spark: SparkSession, source_dir: str, file_glob: str, staff: DataFrame,
                                target: str, checkpoint: str) -> DataFrame:
    """Payments per store (of the staff member) in tumbling UTC hours; repeats once, nothing dropped as late.

    Deduplication and hourly sums live in Spark's checkpointed state; each batch's
    updated hours are merged into a keyed table, later batches winning. Payments are
    cut to their hour before they are shuffled, so only the hour travels and is kept.
    """
    seconds = F.unix_seconds("payment_date")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    payments = (file_stream(spark, "payment", source_dir, file_glob)
                .select("payment_id", "staff_id", "amount", hour.alias("window_start"))
                .dropDuplicates(["payment_id"]).where(F.col("window_start").isNotNull()))
    hours = (payments.join(F.broadcast(staff.select("staff_id", "store_id")), "staff_id")
             .groupBy("store_id", "window_start")
             .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    table = KeyedTable(spark, target, ["store_id", "window_start"], "batch", ["store_id", "window_start", "revenue",
                                                                             "payments", "batch"], buckets=8)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id).cast("bigint")))

    (hours.writeStream.outputMode("update").foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return table.read().select("store_id", "window_start", F.col("revenue").cast("decimal(15,2)").alias("revenue"),
                               "payments")


OPEN_RENTALS_PER_STORE_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT inventory_id, count(*) AS n FROM cur WHERE return_date IS NULL GROUP BY 1)
SELECT i.store_id, coalesce(sum(o.n), 0)::BIGINT AS open_rentals FROM inventory i LEFT JOIN o USING (inventory_id) GROUP BY 1
"""

DAILY_RENTAL_COUNTS_SQL = """
WITH f AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update) = 1)
SELECT i.store_id, CAST(f.rental_date AS DATE) AS day,
       count(*) FILTER (WHERE NOT f.last_update > f.rental_date + INTERVAL 7 DAY)::BIGINT AS rentals,
       count(*) FILTER (WHERE f.last_update > f.rental_date + INTERVAL 7 DAY)::BIGINT AS late_dropped
FROM f JOIN inventory i ON f.inventory_id = i.inventory_id GROUP BY 1, 2
"""

HOURLY_STORE_REVENUE_SQL = """
SELECT s.store_id, time_bucket(INTERVAL 1 HOUR, p.payment_date) AS window_start,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*)::BIGINT AS payments
FROM (SELECT DISTINCT * FROM payment) p JOIN staff s ON p.staff_id = s.staff_id GROUP BY 1, 2
"""
