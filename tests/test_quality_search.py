"""Integrity checks, maintenance jobs and text search: SQL comparisons and small hand-built cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.operators import maintenance, quality

UTC = dt.timezone.utc


def test_year_and_rating_rules(spark):
    film = spark.createDataFrame(
        [(1, 1900, "G"), (2, 1901, "pg-13"), (3, 2155, " R"), (4, 2156, "NR"), (5, None, None)],
        "film_id bigint, release_year int, rating string")
    db = {"film": film.select("film_id", "release_year", "rating")}
    rules = quality.column_rules("film")
    preds = dict(rules)
    counts = db["film"].agg(F.count_if(preds["film.release_year range"]).alias("y"),
                            F.count_if(preds["film.rating enum"]).alias("r")).first()
    assert (counts.y, counts.r) == (2, 3)


def test_assign_keys_gap_free_in_order(spark):
    rows = [(i, dt.datetime(2024, 1, 1 + i % 5, tzinfo=UTC)) for i in range(40, 0, -1)]
    df = spark.createDataFrame(rows, "film_id bigint, last_update timestamp").repartition(4)
    out = maintenance.assign_keys(df, ["last_update", "film_id"], base=100).collect()
    ordered = sorted(out, key=lambda r: (r.last_update, r.film_id))
    assert [r.new_id for r in ordered] == list(range(101, 141))


def test_apply_updates_stamps_every_matched_row(spark):
    now = dt.datetime(2030, 1, 1, tzinfo=UTC)
    old = dt.datetime(2024, 1, 1, tzinfo=UTC)
    target = spark.createDataFrame([(1, "a", old), (2, "b", old)], "id bigint, v string, last_update timestamp")
    changes = spark.createDataFrame([(1, "a", old), (3, "z", old)], "id bigint, v string, last_update timestamp")
    out = {r.id: r for r in maintenance.apply_updates(target, changes, "id", now).collect()}
    assert set(out) == {1, 2}
    assert out[1].v == "a" and out[1].last_update.replace(tzinfo=UTC) == now
    assert out[2].last_update.replace(tzinfo=UTC) == old


def test_apply_defaults_keeps_explicit_null(spark):
    now = dt.datetime(2030, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(1, None)], "film_id bigint, rating string")
    row = maintenance.apply_defaults(df, now).first()
    assert row.rating is None and row.rental_duration == 3 and str(row.rental_rate) == "4.99"
    assert str(row.replacement_cost) == "19.99"


def test_cascade_and_restrict(spark):
    film = spark.createDataFrame([(1,), (2,), (3,)], "film_id bigint")
    inventory = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "inventory_id bigint, film_id bigint")
    empty = spark.createDataFrame([], "film_id bigint")
    db = {"film": film, "inventory": inventory, "film_actor": empty, "film_category": empty}
    mapping = spark.createDataFrame([(1, 101)], "old_id bigint, new_id bigint")
    tables, report = maintenance.cascade_key_update(db, mapping)
    assert sorted(r.film_id for r in tables["inventory"].collect()) == [2, 101, 101]
    rep = {r.table_name: (r.rows, r.rows_changed, r.blocked) for r in report.collect()}
    assert rep["inventory"] == (3, 2, False) and rep["film"] == (3, 1, False)
    decisions, remaining = maintenance.restrict_delete(db, spark.createDataFrame([(1,), (3,)], "film_id bigint"))
    got = {r.film_id: (r.references, r.deleted) for r in decisions.collect()}
    assert got == {1: (2, False), 3: (0, True)}
    assert sorted(r.film_id for r in remaining.collect()) == [1, 2]


def test_changed_keys_follow_or_stay(spark):
    db = {"store": spark.createDataFrame([(1, 7), (2, 8)], "store_id long, manager_staff_id long"),
          "renter": spark.createDataFrame([(5, 1), (6, 2), (6, 2)], "customer_id long, store_id long"),
          "inventory": spark.createDataFrame([(9, 1), (10, 2), (11, 3), (12, None)], "inventory_id long, store_id long"),
          "staff": spark.createDataFrame([(7, 2)], "staff_id long, store_id long"),
          "rental": spark.createDataFrame([(20, 5, 7), (21, 6, 7), (22, 6, 7)], "rental_id long, customer_id long, staff_id long"),
          "payment": spark.createDataFrame([(5, 7, 21)], "customer_id long, staff_id long, rental_id long")}
    requests = {name: db[name].selectExpr(f"{db[name].columns[0]} AS old_key").distinct().selectExpr("old_key", "old_key + 100 AS new_key")
                for name in ("store", "renter")}
    tables, report = maintenance.change_keys(db, requests)
    assert {tuple(r) for r in report.collect()} == {("store", 1, 101, 2, 0, True), ("store", 2, 102, 3, 1, False),
                                                    ("renter", 5, 105, 1, 1, False), ("renter", 6, 106, 2, 0, True)}
    found = {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}
    assert found == {"store": [(101, 7), (2, 8)], "renter": [(106, 2), (106, 2), (5, 101)],
                     "inventory": [(10, 2), (11, 3), (12, None), (9, 101)], "rental": [(20, 5, 7), (21, 106, 7), (22, 106, 7)]}
