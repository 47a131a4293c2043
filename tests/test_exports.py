"""Round trips of every export format, reruns of dated writes, and slice-independent reads."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from reelstat import schema
from reelstat.plans import exports
from reelstat.sources import files
from reelstat.sources.jdbc import key_range_predicates
from reelstat.sources.tables import Tables
from tests.conftest import data_root

UTC = dt.timezone.utc
TRICKY = "id bigint, s string, tags array<string>, pic binary, ok boolean, ts timestamp, amount decimal(5,2)"


def tricky(spark):
    rows = [
        (1, None, None, None, None, None, None),
        (2, "", [], b"", True, dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=UTC), Decimal("0.00")),
        (3, 'comma, "quote"', ["a", None, ""], bytes([0, 255, 10]), False,
         dt.datetime(2024, 4, 1, tzinfo=UTC), Decimal("-12.50")),
        (4, "tab\there\nnew line\r\\ back \\N", ["x\ty"], b"\\N", True, None, Decimal("999.99")),
        (5, "  padded  ", None, None, None, None, None),
        (6, "\\N", ["é"], None, None, None, None),
        (7, "Ünïcode – ✓", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, TRICKY)


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_of_tricky_values(spark, workdir):
    df = tricky(spark)
    files.write_csv(df, os.path.join(workdir, "t"))
    assert same_multiset(files.read_csv(spark, os.path.join(workdir, "t"), df.schema), df)
    first = sorted(os.listdir(os.path.join(workdir, "t")))
    part = [f for f in first if f.startswith("part-")][0]
    assert open(os.path.join(workdir, "t", part), encoding="utf-8").readline().rstrip("\n") == "id,s,tags,pic,ok,ts,amount"


def test_copy_text_round_trip_and_raw_form(spark, workdir):
    df = tricky(spark)
    path = os.path.join(workdir, "c")
    files.write_copy_text(df, path)
    assert same_multiset(files.read_copy_text(spark, path, df.schema), df)
    lines = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    assert "1\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N" in lines
    assert "6\t\\\\N\t" in lines
    assert "tab\\there\\nnew line\\r\\\\ back \\\\N" in lines


@pytest.mark.parametrize("fmt", ["csv", "copy"])
def test_whole_database_round_trip(spark, workdir, fmt):
    root = data_root("sf0.01")
    tables = Tables(spark, root)
    counts = {r.table_name: r.rows for r in exports.export_all_tables(spark, tables, workdir, fmt).collect()}
    reader = files.read_csv if fmt == "csv" else files.read_copy_text
    for name in schema.DATABASE_TABLES:
        original = tables[name]
        back = reader(spark, os.path.join(workdir, name), original.schema)
        assert counts[name] == original.count()
        assert same_multiset(back, original), name


def test_snapshot_rerun_replaces_only_its_date(spark, workdir):
    tables = Tables(spark, data_root("sf0.001"))
    exports.snapshot_tables(spark, tables, workdir, dt.date(2025, 1, 1), ["store"])
    exports.snapshot_tables(spark, tables, workdir, dt.date(2025, 1, 2), ["store"])
    exports.snapshot_tables(spark, tables, workdir, dt.date(2025, 1, 2), ["store"])
    snap = spark.read.parquet(os.path.join(workdir, "store"))
    got = {r.snapshot_date: r["count"] for r in snap.groupBy("snapshot_date").count().collect()}
    assert got == {dt.date(2025, 1, 1): 12, dt.date(2025, 1, 2): 12}


def test_month_routing_boundaries(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)),
                                (2, dt.datetime(2024, 4, 1, tzinfo=UTC)), (3, dt.datetime(2000, 1, 1, tzinfo=UTC))],
                               "id bigint, payment_date timestamp")
    inside, rejects = exports.route_by_month(df, "payment_date", "2024-01", "2025-06")
    assert {(r.id, r.payment_month) for r in inside.collect()} == {(1, "2024-03"), (2, "2024-04")}
    assert [r.id for r in rejects.collect()] == [3]


def test_avro_and_json_round_trips(spark, workdir):
    root = data_root("sf0.01")
    tables = Tables(spark, root)
    assert same_multiset(exports.payment_avro_export(spark, root, out=os.path.join(workdir, "a")), tables["payment"])
    target = os.path.join(workdir, "j")
    back = exports.renter_json_export(spark, root, out=target)
    assert same_multiset(back, tables["renter"])
    with pytest.raises(Exception):
        files.write_json_records(tables["renter"], target)
    raw = open(os.path.join(target, [f for f in os.listdir(target) if f.startswith("part-")][0]), encoding="utf-8").read()
    assert "null" not in raw


def test_film_query_export_filters_at_scan(spark, workdir):
    root = data_root("sf0.01")
    out = exports.film_query_export(spark, root, min_film_id=100, out=os.path.join(workdir, "f"))
    film = Tables(spark, root)["film"]
    expected = film.where("film_id > 100").withColumn("special_features", F.array_join("special_features", ","))
    assert same_multiset(out, expected)
    plan = film.where(F.col("film_id") > 100)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(film_id), GreaterThan(film_id,100)]" in plan


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_parallel_read_is_whole(spark, slices):
    root = data_root("odd")
    got = exports.source_table_parallel_read(spark, root, slices=slices)
    assert same_multiset(got, Tables(spark, root)["rental"])


def test_predicates_cover_nulls_once():
    preds = key_range_predicates("k", 0, 100, 4)
    assert len(preds) == 4 and "IS NULL" in preds[0]


def test_report_suite(spark, workdir):
    got = {r.report: r.rows for r in exports.report_suite_run(spark, data_root("sf0.001"), workdir).collect()}
    assert list(got) == [name for name, _ in exports.CODED_REPORTS]
    assert got["top_actors_by_loan_days"] <= 10 and got["top_category_by_distinct_amounts"] == 1
    assert got == {name: job(spark, data_root("sf0.001")).count() for name, job in exports.CODED_REPORTS}


def test_rewards_prune_month_partitions(spark, workdir):
    from reelstat.operators import billing
    root = data_root("sf0.01")
    routed = exports.payment_month_partitions(spark, root, out=os.path.join(workdir, "pm"))
    tables = Tables(spark, root)
    by_month = billing.rewards_report(tables["renter"], routed)
    plain = billing.rewards_report(tables["renter"], tables["payment"])
    assert same_multiset(by_month, plain)
    plan = by_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_month" in plan and "2025-03" in plan


def test_json_array_file_with_declared_schema(spark, workdir):
    from pyspark.sql import types as T
    # Sparse records made up for the test: one lacks a make, one lacks a year, one has a five-digit year.
    path = os.path.join(workdir, "cars.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('[{"model": "A", "make": "X", "year": 2001}, {"model": "B", "year": 1999}, '
                '{"model": "C", "make": "Y"}, {"model": "D", "make": "Z", "year": 20001}]')
    schema_ = T.StructType([T.StructField("model", T.StringType()), T.StructField("make", T.StringType()),
                            T.StructField("year", T.IntegerType())])
    rows = sorted(tuple(r) for r in files.read_json_records(spark, path, schema_, multi_line=True).collect())
    assert rows == [("A", "X", 2001), ("B", None, 1999), ("C", "Y", None), ("D", "Z", 20001)]


def test_catalog_finds_new_tables_and_columns(spark, workdir):
    source, target = f"{workdir}/source", f"{workdir}/export"
    first = spark.createDataFrame([(1, None, []), (1, None, [None]), (2, "", None)], "`a.b` long, `Odd name` string, tags array<string>")
    first.write.parquet(f"{source}/first.parquet")
    expected = {("first", "a.b", 1, 3, 0), ("first", "Odd name", 2, 3, 2), ("first", "tags", 3, 3, 1)}
    assert {tuple(r) for r in exports.database_catalog_export(spark, source, target).collect()} == expected
    first.limit(0).withColumn("more", F.lit(1.5)).write.parquet(f"{source}/second.parquet")
    first.where("`a.b` = 2").write.mode("overwrite").parquet(f"{source}/first.parquet")
    rows = {tuple(r) for r in exports.database_catalog_export(spark, source, target).collect()}
    assert rows == {("first", "a.b", 1, 1, 0), ("first", "Odd name", 2, 1, 0), ("first", "tags", 3, 1, 1), ("second", "a.b", 1, 0, 0),
                    ("second", "Odd name", 2, 0, 0), ("second", "tags", 3, 0, 0), ("second", "more", 4, 0, 0)}
    assert [tuple(r) for r in spark.read.parquet(f"{target}/first.parquet").collect()] == [(2, "", None)]


def test_catalog_of_all_tables(spark, workdir):
    root = data_root("odd")
    rows = exports.database_catalog_export(spark, root, workdir).collect()
    assert {r.table_name for r in rows} == {name.removesuffix(".parquet") for name in os.listdir(root) if name.endswith(".parquet")}
    with duckdb.connect() as db:
        for name in ("rental", "documents", "staff", "embeddings"):
            held = db.sql(f"SELECT * FROM '{root}/{name}.parquet'")
            counts = db.execute("SELECT count(*), " + ", ".join(f'count(*) - count("{c}")' for c in held.columns) + " FROM held").fetchall()[0]
            found = sorted((r.position, r.column_name, r.rows, r.nulls) for r in rows if r.table_name == name)
            assert found == [(i + 1, c, counts[0], counts[i + 1]) for i, c in enumerate(held.columns)]


def test_months_can_be_written_again(spark, workdir):
    first = exports.payment_month_partitions(spark, data_root("odd"), out=workdir).count()
    assert exports.payment_month_partitions(spark, data_root("odd"), out=workdir).count() == first
