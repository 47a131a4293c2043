"""Jobs that load the extracts into other databases: a star schema, a clean copy, merged accounts, a history of rentals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schema
from reelstat.operators import accounts, cleaning, warehouse
from reelstat.operators.history import version_history
from reelstat.session import cut_lineage, scratch_path
from reelstat.sources.change_log import ChangeLog
from reelstat.sources.tables import Tables, read_table


def sales_star_schema_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write ``fact_payment`` and its dimensions, check that every key leads to one row, and return the facts."""
    t, out = Tables(spark, root), out or scratch_path(spark, "sales-star")
    facts = warehouse.payment_facts(t["payment"], t["rental"], t["inventory"], t["film"], t["renter"], t["store"])
    facts.write.parquet(f"{out}/fact_payment.parquet")
    facts = read_table(spark, out, "fact_payment")
    dimensions = {"dim_customer": warehouse.dimension(t["renter"], "customer_id", "customer_key"), "dim_film": warehouse.dimension(t["film"], "film_id", "film_key"),
                  "dim_store": warehouse.dimension(t["store"], "store_id", "store_key"), "dim_date": warehouse.date_dimension(facts)}
    for name, rows in dimensions.items():
        rows.write.parquet(f"{out}/{name}.parquet")
    lost = warehouse.unresolved_keys(facts, {name: read_table(spark, out, name) for name in dimensions}).take(5)
    if lost:
        raise ValueError(f"fact keys without exactly one row in their dimension: {lost}")
    return facts


def database_clean_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every table without the rows that break a rule, those rows apart, and list them with the reason.

    Parents are loaded before their children, so a row falls with its parent.
    """
    out = out or scratch_path(spark, "clean-database")
    found, loaded = [], {}
    for name in schema.LOAD_ORDER:
        rows = cut_lineage(cleaning.with_reason(name, cleaning.rows_to_load(name, read_table(spark, root, name)), loaded))
        rows.where("reason IS NULL").drop("reason").write.parquet(f"{out}/{name}.parquet")
        bad = rows.where("reason IS NOT NULL")
        bad.write.parquet(f"{out}/quarantine/{name}.parquet")
        loaded[name] = read_table(spark, out, name)
        found.append(bad.select(F.lit(name).alias("table_name"), F.concat_ws("|", *(F.col(c).cast("string") for c in cleaning.ROW_KEYS[name])).alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, found)


def renter_account_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write renters, rentals and payments with each person under one account, and say which account survives for whom."""
    t, out = Tables(spark, root), out or scratch_path(spark, "merged-accounts")
    people = cut_lineage(accounts.same_person(t["renter"]))
    for name in ("rental", "payment"):
        accounts.under_survivors(t[name], people).write.parquet(f"{out}/{name}.parquet")
    t["renter"].join(people.where("customer_id = survivor_id"), "customer_id", "left_semi").write.parquet(f"{out}/renter.parquet")
    return t["renter"].select("customer_id").join(people, "customer_id").select("customer_id", "survivor_id", "accounts")


def add_rental_versions(spark: SparkSession, extract: DataFrame, history: str, batch: str) -> DataFrame:
    """Add an extract to the stored history of rentals, unless ``batch`` is in it already, and return the whole history."""
    log = ChangeLog(spark, history, schema.struct_type("rental"), ["rental_id", "last_update"], "last_update")
    log.add(extract, batch)
    return version_history(log.read(), "rental_id", "last_update")


def rental_version_history(spark: SparkSession, root: str, history: str | None = None, batch: str = "extract") -> DataFrame:
    return add_rental_versions(spark, Tables(spark, root)["rental"], history or scratch_path(spark, "rental-history"), batch)
