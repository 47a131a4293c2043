"""Export, snapshot, partitioning and record-exchange jobs over the rental database."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schema
from reelstat.plans import reports as report_jobs
from reelstat.session import scratch_path
from reelstat.sources import files
from reelstat.sources.jdbc import read_in_slices
from reelstat.sources.tables import Tables, find_tables, read_table

log = logging.getLogger(__name__)


def _counts(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def export_all_tables(spark: SparkSession, tables, out_root: str, fmt: str = "csv",
                      names: list[str] = schema.DATABASE_TABLES, replace: bool = True) -> DataFrame:
    """Write every table to ``<out_root>/<table>``; rows per table.

    With ``replace`` (the daily export's behaviour) each table's previous export
    folder, written by this job, is replaced; otherwise an existing folder is refused.
    """
    writer = {"csv": files.write_csv, "copy": files.write_copy_text}[fmt]
    rows = []
    for name in names:
        df = tables[name]
        writer(df, f"{out_root.rstrip('/')}/{name}", mode="overwrite" if replace else "errorifexists")
        rows.append((name, df.count()))
    return _counts(spark, rows, "table_name string, rows bigint")


def database_export_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return export_all_tables(spark, Tables(spark, root), out_root or scratch_path(spark, "export-csv"), "csv")


def database_export_tab_text(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return export_all_tables(spark, Tables(spark, root), out_root or scratch_path(spark, "export-copy"), "copy")


def export_and_describe(table: DataFrame, path: str) -> list[tuple[str, int, int, int]]:
    """Write a table of any schema to ``path``, in place of its previous export, and count rows and NULLs in what was written.

    Returns (column, position from 1, rows, NULLs) for each column.
    """
    table.write.mode("overwrite").parquet(path)
    places = [f"_{i}" for i in range(len(table.columns))]
    written = table.sparkSession.read.schema(table.schema).parquet(path).toDF(*places)
    rows, *nulls = written.agg(F.count(F.lit(1)), *(F.count_if(F.col(c).isNull()) for c in places)).first()
    return [(name, i + 1, rows, nulls[i]) for i, name in enumerate(table.columns)]


def database_catalog_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export every table found at the source and list all columns with their row and NULL counts.

    No table is named in advance: one that was added since the last run is exported and listed too.
    """
    out_root = (out_root or scratch_path(spark, "database-export")).rstrip("/")
    rows = [(name, *column) for name in find_tables(spark, root)
            for column in export_and_describe(read_table(spark, root, name), f"{out_root}/{name}.parquet")]
    return _counts(spark, rows, "table_name string, column_name string, position int, rows bigint, nulls bigint")


def snapshot_tables(spark: SparkSession, tables, out_root: str, run_date: dt.date,
                    names: list[str] = schema.DATABASE_TABLES) -> DataFrame:
    """Each table written whole under ``snapshot_date=<run_date>``; a rerun replaces only that date."""
    rows = []
    for name in names:
        df = tables[name]
        (df.withColumn("snapshot_date", F.lit(run_date).cast("date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date")
         .parquet(f"{out_root.rstrip('/')}/{name}"))
        rows.append((name, run_date, df.count()))
    return _counts(spark, rows, "table_name string, snapshot_date date, rows bigint")


def database_snapshot_daily(spark: SparkSession, root: str, run_date: dt.date = dt.date(2025, 7, 1),
                            out_root: str | None = None) -> DataFrame:
    return snapshot_tables(spark, Tables(spark, root), out_root or scratch_path(spark, "bronze-snapshots"), run_date)


def route_by_month(df: DataFrame, ts_col: str, first: str, last: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose UTC month of ``ts_col`` lies in [first, last] ('YYYY-MM') and the rejects."""
    month = F.date_format(ts_col, "yyyy-MM")
    tagged = df.withColumn("payment_month", month)
    inside = (F.col("payment_month") >= F.lit(first)) & (F.col("payment_month") <= F.lit(last))
    return tagged.where(inside), tagged.where(~inside).drop("payment_month")


def payment_month_partitions(spark: SparkSession, root: str, first: str = "2024-01", last: str = "2025-06",
                             out: str | None = None) -> DataFrame:
    """Payments written partitioned by UTC month; rows outside the declared months are rejected.

    A rerun into the same folder replaces the months that it has payments of, and the rejects.
    """
    out = out or scratch_path(spark, "payment-by-month")
    inside, rejects = route_by_month(Tables(spark, root)["payment"], "payment_date", first, last)
    inside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("payment_month").parquet(
        f"{out}/payment")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    read_schema = T.StructType(schema.struct_type("payment").fields + [T.StructField("payment_month", T.StringType())])
    return spark.read.schema(read_schema).parquet(f"{out}/payment")


def payment_avro_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "payment-avro")
    payment = Tables(spark, root)["payment"].select(*schema.column_names("payment"))
    files.write_avro(payment, out, files.avro_schema("payment", schema.struct_type("payment")))
    return files.read_avro(spark, out)


def renter_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "renter-json")
    files.write_json_records(Tables(spark, root)["renter"], out)
    return files.read_json_records(spark, out, schema.struct_type("renter"))


def film_query_export(spark: SparkSession, root: str, min_film_id: int = 0, out: str | None = None) -> DataFrame:
    """Films with ``film_id > min_film_id`` (filter pushed into the scan), exported to CSV with a header."""
    out = out or scratch_path(spark, "film-query")
    film = Tables(spark, root)["film"].where(F.col("film_id") > F.lit(min_film_id))
    result = film.withColumn("special_features", F.array_join("special_features", ","))
    files.write_csv(result, out)
    return files.read_csv(spark, out, result.schema)


def source_table_parallel_read(spark: SparkSession, root: str, table: str = "rental", split_column: str | None = None,
                               slices: int = 8) -> DataFrame:
    df = Tables(spark, root)[table]
    return read_in_slices(df, split_column or df.columns[0], slices)


CODED_REPORTS: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("films_per_category", report_jobs.films_per_category),
    ("top_actors_by_loan_days", report_jobs.top_actors_by_loan_days),
    ("top_category_by_distinct_amounts", report_jobs.top_category_by_distinct_amounts),
    ("films_without_inventory", report_jobs.films_without_inventory),
    ("top_actors_in_category", report_jobs.top_actors_in_category),
    ("customer_activity_by_city", report_jobs.customer_activity_by_city),
    ("top_category_by_city_pattern", report_jobs.top_category_by_city_pattern),
]


def report_suite_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the seven coded reports in order, each to its own folder; a failure leaves the others' results."""
    out_root = out_root or scratch_path(spark, "reports")
    rows = []
    for name, job in CODED_REPORTS:
        try:
            path = f"{out_root.rstrip('/')}/{name}"
            job(spark, root).write.mode("errorifexists").parquet(path)
            rows.append((name, spark.read.parquet(path).count()))
        except Exception:
            log.exception("report %s failed", name)
            rows.append((name, None))
    return _counts(spark, rows, "report string, rows bigint")


PAYMENT_MONTH_PARTITIONS_SQL = """
SELECT *, strftime(payment_date, '%Y-%m') AS payment_month FROM payment
WHERE strftime(payment_date, '%Y-%m') BETWEEN '2024-01' AND '2025-06'
"""


EXPORTED_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in schema.DATABASE_TABLES)

SNAPSHOT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, DATE '2025-07-01' AS snapshot_date, count(*)::BIGINT AS rows FROM {name}"
    for name in schema.DATABASE_TABLES)

FILM_QUERY_EXPORT_SQL = """
SELECT film_id, title, description, release_year, language_id, original_language_id, rental_duration, rental_rate,
       length, replacement_cost, rating, array_to_string(special_features, ',') AS special_features, last_update
FROM film WHERE film_id > 0
"""
