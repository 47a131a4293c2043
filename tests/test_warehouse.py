"""Star schema, clean load, merged accounts, privacy, histories, shortages, fees and forecasts."""

import datetime as dt
import hashlib
import hmac
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from reelstat import schema
from reelstat.operators import accounts, billing, privacy, stock, warehouse
from reelstat.operators.history import RENTAL_HISTORY_SQL, current_rentals
from reelstat.plans import exports, reports
from reelstat.plans import privacy as privacy_jobs
from reelstat.plans import warehouse as jobs
from reelstat.sources.change_log import ChangeLog
from reelstat.sources.tables import Tables, read_table
from tests.compare import assert_same, duck
from tests.conftest import data_root

UTC = dt.timezone.utc
CASES = {
    "star_schema": (jobs.sales_star_schema_load, warehouse.PAYMENT_FACTS_SQL),
    "late_fees": (reports.late_fee_aging, billing.LATE_FEE_AGING_SQL),
    "history": (jobs.rental_version_history, RENTAL_HISTORY_SQL),
    "shortages": (reports.film_shortage_periods, stock.FILM_SHORTAGES_SQL),
    "accounts": (jobs.renter_account_merge, accounts.ACCOUNT_MERGE_SQL),
    "erasure": (privacy_jobs.renter_data_erasure, privacy.ERASED_DIRECTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same(job(spark, data_root(scale)), duck(data_root(scale)), sql)


def test_star_schema_resolves_and_adds_up(spark, workdir):
    root, out = data_root("odd"), f"{workdir}/star"
    fact = jobs.sales_star_schema_load(spark, root, out)
    payments = Tables(spark, root)["payment"].distinct()
    assert fact.agg(F.count("*"), F.sum("amount")).first() == payments.agg(F.count("*"), F.sum("amount")).first()
    dims = {name: read_table(spark, out, name) for name in warehouse.DIMENSIONS}
    assert dims["dim_customer"].count() == Tables(spark, root)["renter"].count() + 1
    broken = dims | {"dim_film": dims["dim_film"].where("film_key <> -1"), "dim_store": dims["dim_store"].unionByName(dims["dim_store"])}
    assert {r.dimension for r in warehouse.unresolved_keys(fact, broken).collect()} == {"dim_film", "dim_store"}


def test_clean_load_keeps_every_rule(spark, workdir):
    root, out = data_root("odd"), f"{workdir}/clean"
    found = jobs.database_clean_load(spark, root, out)
    bad = {(r.table_name, r.row_key): r.reason for r in found.collect()}
    assert len(bad) == found.count() and set(bad.values()) == {"value", "reference", "unique"} or bad
    again = jobs.database_clean_load(spark, out, f"{workdir}/again")
    assert again.count() == 0
    with duckdb.connect() as db:
        for name in schema.LOAD_ORDER:
            db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{out}/{name}.parquet/*.parquet'")
            db.sql(f"CREATE VIEW raw_{name} AS SELECT DISTINCT * FROM '{root}/{name}.parquet'")
        for child, column, parent, key in schema.FOREIGN_KEYS:
            assert db.execute(f"SELECT count(*) FROM {child} WHERE {column} NOT IN (SELECT {key} FROM {parent})").fetchall() == [(0,)]
        for table, columns in schema.UNIQUE_RULES:
            assert db.sql(f"SELECT {', '.join(columns)} FROM {table} GROUP BY ALL HAVING count(*) > 1").fetchall() == []
        films = {key for (table, key) in bad if table == "film"}
        odd = db.sql("SELECT film_id::VARCHAR FROM raw_film WHERE rating NOT IN ('G','PG','PG-13','R','NC-17') OR release_year NOT BETWEEN 1901 AND 2155")
        assert films == {r[0] for r in odd.fetchall()}
        lost = db.sql("SELECT inventory_id::VARCHAR FROM raw_inventory WHERE film_id NOT IN (SELECT film_id FROM film) OR store_id NOT IN (SELECT store_id FROM store)")
        assert {key for (table, key) in bad if table == "inventory"} == {r[0] for r in lost.fetchall()}
        assert db.execute("SELECT count(*) FROM payment").fetchall()[0][0] + sum(t == "payment" for t, _ in bad) == db.execute("SELECT count(*) FROM raw_payment").fetchall()[0][0]


def test_clean_load_gives_the_first_reason(spark, workdir):
    root = f"{workdir}/source"
    for name in schema.LOAD_ORDER:
        Tables(spark, data_root("sf0.001"))[name].limit(0).write.parquet(f"{root}/{name}.parquet")
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = {"address": [(1, "a", None, "d", 1, "c", 1, "x", None, "1", at)], "store": [(1, 5, 1, at), (2, 5, 9, at), (3, 5, 1, at), (4, 6, 1, at)],
            "inventory": [(1, 1, 1, at)]}
    for name, values in rows.items():
        spark.createDataFrame(values, schema.struct_type(name)).write.mode("append").parquet(f"{root}/{name}.parquet")
    found = {(r.table_name, r.row_key, r.reason) for r in jobs.database_clean_load(spark, root, f"{workdir}/out").collect()}
    assert found == {("store", "2", "reference"), ("store", "3", "unique"), ("inventory", "1", "reference")}


def test_merged_accounts(spark, workdir):
    # People made up for the test.
    people = [(1, 1, "Ann", "Lee", "a@x", 1), (2, 1, " ANN", "lee\t", " A@X ", 2), (3, 1, "ann", "Lee", None, 2), (4, 1, "Ann", "Léé", "a@x", 1),
              (5, 1, "Bo", "Li", " ", 3), (6, 1, "Bo", "Li", "", 4), (7, 1, "Bo", "Li", None, 5)]
    renter = spark.createDataFrame(people, "customer_id long, store_id long, first_name string, last_name string, email string, address_id long")
    found = accounts.same_person(renter)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)}
    rentals = spark.createDataFrame([(10, 3), (11, 99), (11, 99), (12, None)], "rental_id long, customer_id long")
    assert sorted(map(tuple, accounts.under_survivors(rentals, found).collect())) == [(10, 1), (11, 99), (11, 99), (12, None)]
    root = data_root("odd")
    jobs.renter_account_merge(spark, root, f"{workdir}/merged")
    merged = read_table(spark, f"{workdir}/merged", "renter")
    assert accounts.same_person(merged).where("accounts > 1").isEmpty()
    assert read_table(spark, f"{workdir}/merged", "rental").count() == Tables(spark, root)["rental"].count()


def test_tokens_are_keyed_and_keep_equality(spark, workdir):
    root, texts = data_root("odd"), []
    for name, columns in privacy.TOKENS.items():
        privacy_jobs.pseudonymized_database_copy(spark, root, "a secret", f"{workdir}/{name}")
        table, key = Tables(spark, root)[name], f"{name.replace('renter', 'customer')}_id"
        both = table.alias("a").join(read_table(spark, f"{workdir}/{name}", name).alias("b"), key)
        for column in columns:
            texts += [(r[0], r[1]) for r in both.select(f"a.{column}", f"b.{column}").collect()]
    assert all((value is None) == (token is None) for value, token in texts)
    pairs = {p for p in texts if p[0] is not None}
    assert len(pairs) == len({v for v, _ in pairs}) == len({t for _, t in pairs}) and not {v for v, _ in pairs} & {t for _, t in pairs}
    key = hashlib.sha256(b"a secret").digest()
    assert all(token == hmac.new(key, value.encode(), "sha256").hexdigest() for value, token in pairs)
    staff = read_table(spark, f"{workdir}/staff", "staff")
    assert staff.where("password IS NOT NULL OR picture IS NOT NULL").isEmpty() and staff.count() == Tables(spark, root)["staff"].count()
    other = privacy_jobs.pseudonymized_database_copy(spark, root)
    assert other.join(read_table(spark, f"{workdir}/renter", "renter"), "last_name").isEmpty()


def test_erasure_reaches_snapshots_and_spares_housemates(spark, workdir):
    root, snapshots = data_root("odd"), f"{workdir}/snapshots"
    tables = Tables(spark, root)
    for day in (1, 2):
        exports.snapshot_tables(spark, tables, snapshots, dt.date(2025, 7, day), ["renter", "address", "staff", "store"])
    first = privacy_jobs.renter_data_erasure(spark, root, snapshots=snapshots, out=f"{workdir}/once")
    for day in (1, 2):
        held = {name: spark.read.parquet(f"{snapshots}/{name}").where(F.col("snapshot_date") == dt.date(2025, 7, day)) for name in ("renter", "address")}
        assert privacy.directory(**held).exceptAll(first).isEmpty() and held["renter"].count() == tables["renter"].count()
    for name in ("staff", "store"):
        tables[name].write.parquet(f"{workdir}/once/{name}.parquet")
    again = privacy_jobs.renter_data_erasure(spark, f"{workdir}/once", out=f"{workdir}/twice")
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_history_restores_any_state_from_any_batches(spark, workdir):
    rental = Tables(spark, data_root("odd"))["rental"]
    for i, part in enumerate(rental.randomSplit([1.0, 1.0, 1.0], seed=5)):
        jobs.add_rental_versions(spark, part, f"{workdir}/h", f"b{i}")
    history = jobs.add_rental_versions(spark, rental, f"{workdir}/h", "all").cache()
    assert history.count() == rental.distinct().count()
    at = F.lit(dt.datetime(2024, 9, 1, tzinfo=UTC))
    state = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    known = current_rentals(rental.where(F.col("last_update") <= at))
    assert state.select("rental_id", "return_date").exceptAll(known.select("rental_id", "return_date")).isEmpty() and state.count() == known.count()


def test_change_log_adds_without_touching_and_compacts(spark, workdir):
    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(workdir) for f in names}

    def rows(*values):
        return spark.createDataFrame(values, "id long, version long, text string")

    log = ChangeLog(spark, workdir, "id long, version long, text string", ["id"], "version")
    assert log.read().count() == 0
    log.add(rows((1, 1, "a"), (2, 5, "b")), "first")
    before = files()
    log.add(rows((1, 2, "c"), (2, 4, "late")), "second")
    log.add(rows((9, 9, "replayed")), "first")
    assert before.items() <= files().items()
    expected = [(1, 2, "c"), (2, 5, "b")]
    assert sorted(map(tuple, log.read().collect())) == expected
    log.compact()
    os.makedirs(f"{workdir}/compacted/version=2/rows")
    assert sorted(map(tuple, log.read().collect())) == expected
    log.add(rows((3, 1, "d")), "third")
    log.compact()
    assert sorted(map(tuple, log.read().collect())) == [*expected, (3, 1, "d")]
