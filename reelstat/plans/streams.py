"""Runnable jobs for the current-rental table, clean payment loads and the streaming jobs.

Streaming jobs read the table's files as a file stream and run until all input
is consumed; state, checkpoints and targets live below the shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelstat import schema
from reelstat.operators.history import distinct_payments
from reelstat.plans.figures import record_figures
from reelstat.session import scratch_path
from reelstat.sources.tables import Tables, stream_files
from reelstat.streaming import rentals

log = logging.getLogger(__name__)


def upsert_current_rentals(spark: SparkSession, extract: DataFrame, target: str) -> DataFrame:
    """Merge a rental change extract into the current rental table at ``target``."""
    table = rentals.current_rental_table(spark, target)
    table.merge(extract.select(*schema.column_names("rental")))
    return table.read()


def rental_current_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return upsert_current_rentals(spark, Tables(spark, root)["rental"], target or scratch_path(spark, "rental-current"))


def load_clean_payments(payment: DataFrame, target: str) -> int:
    """Write payments without exact repeats to ``target``; returns how many repeats were removed."""
    clean = distinct_payments(payment)
    clean.write.mode("errorifexists").parquet(target)
    written = clean.sparkSession.read.parquet(target).count()
    removed = payment.count() - written
    log.info("payment load: %d rows written, %d exact repeats removed", written, removed)
    return removed


def payment_dedup_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "payment-clean")
    removed = load_clean_payments(Tables(spark, root)["payment"], target)
    record_figures(spark, "payment-dedup-load", {"repeats_removed": removed})
    return spark.read.parquet(target).select(*schema.column_names("payment"))


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def rental_current_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "rental-stream-merge")
    return rentals.rental_current_stream_merge(spark, *stream_files(spark, root, "rental"), state, ckpt)


def open_rentals_stream_state(spark: SparkSession, root: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "open-rentals-stream")
    return rentals.open_rentals_stream_state(spark, *stream_files(spark, root, "rental"), Tables(spark, root)["inventory"], state, ckpt)


def rental_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "rental-daily-stream")
    return rentals.rental_stream_daily_counts(spark, *stream_files(spark, root, "rental"), Tables(spark, root)["inventory"], state,
                                              ckpt)


def store_revenue_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    state, ckpt = _stream_dirs(spark, "store-revenue-stream")
    return rentals.store_revenue_stream_hourly(spark, *stream_files(spark, root, "payment"), Tables(spark, root)["staff"], state, ckpt)
