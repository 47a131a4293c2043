"""Jobs that take personal data out of copies of the database."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import privacy
from reelstat.session import cut_lineage, scratch_path
from reelstat.sources.tables import Tables, path_exists, read_table

SNAPSHOT = "snapshot_date"


def pseudonymized_database_copy(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write renters, addresses and staff with tokens in place of personal data; returns the renters.

    The same secret gives the same tokens. Without one, a new secret is made and
    forgotten: no one can then match the tokens with those of another run.
    """
    out, secret = out or scratch_path(spark, "pseudonymized"), secret or secrets.token_hex(32)
    for name in privacy.TOKENS:
        privacy.pseudonymize(Tables(spark, root)[name], name, secret).write.parquet(f"{out}/{name}.parquet")
    return read_table(spark, out, "renter")


def erase_from_snapshots(spark: SparkSession, snapshots: str, customers: DataFrame) -> None:
    """Erase people from all daily snapshots (``<table>/snapshot_date=<day>``); days without a change stay as they are."""
    stored = {name: spark.read.parquet(f"{snapshots}/{name}") for name in ("renter", "address", "staff", "store")}
    erased = privacy.erase_people(*stored.values(), customers, within=[SNAPSHOT])
    new = {}
    for name, rows in zip(("renter", "address"), erased, strict=True):
        changed = rows.exceptAll(stored[name]).select(SNAPSHOT).distinct()
        new[name] = cut_lineage(rows.join(changed, SNAPSHOT, "left_semi").select(*stored[name].columns))
    for name, rows in new.items():
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT).parquet(f"{snapshots}/{name}"))


def renter_data_erasure(spark: SparkSession, root: str, customer_ids: list[int] | None = None, snapshots: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Write renters and addresses without the personal data of the given or, by default, all closed accounts.

    The same accounts are erased from the daily snapshots below ``snapshots``.
    Returns the directory of all renters after the erasure.
    """
    t, out = Tables(spark, root), out or scratch_path(spark, "erased")
    chosen = ~F.col("activebool") if customer_ids is None else F.col("customer_id").isin(customer_ids)
    customers = cut_lineage(t["renter"].where(chosen).select("customer_id"))
    for name, rows in zip(("renter", "address"), privacy.erase_people(t["renter"], t["address"], t["staff"], t["store"], customers), strict=True):
        rows.write.parquet(f"{out}/{name}.parquet")
    if snapshots and path_exists(spark, snapshots):
        erase_from_snapshots(spark, snapshots, customers)
    return privacy.directory(read_table(spark, out, "renter"), read_table(spark, out, "address"))
