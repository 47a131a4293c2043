"""Table maintenance as bulk DataFrame jobs: defaults, key assignment, updates, key cascades and guarded deletes.

Parquet tables are immutable, so each job returns the new version of a table
(to be written to a new path) together with a small report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat import schema
from reelstat.session import cut_lineage


def apply_defaults(df: DataFrame, now, defaults=schema.FILM_DEFAULTS, stamp: str = "last_update") -> DataFrame:
    """Fill columns absent from inserted rows with their defaults; a present column keeps its value, even NULL."""
    missing = {name: F.lit(value).cast(dtype) for name, (value, dtype) in defaults.items() if name not in df.columns}
    if stamp not in df.columns:
        missing[stamp] = F.lit(now).cast("timestamp")
    return df.withColumns(missing) if missing else df


def assign_keys(df: DataFrame, order: list[str], base: int = 0, out: str = "new_id") -> DataFrame:
    """Give rows gap-free ascending keys ``base + 1, base + 2, ...`` in ``order``, with no single-partition window.

    The rows are range-partitioned and sorted, then materialised so partition
    membership is fixed; each row's key is its position within its partition plus
    the row count of all earlier partitions (one small row per partition).
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_rows = cut_lineage(sorted_rows)
    per_part = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = per_part.select("__pid", "__first",
                              F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0)).alias("__offset"))
    return (sorted_rows.join(F.broadcast(offsets), "__pid")
            .withColumn(out, F.lit(base).cast("bigint") + F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1)
            .drop("__pid", "__mid", "__first", "__offset"))


def apply_updates(target: DataFrame, changes: DataFrame, key: str, now, stamp: str = "last_update") -> DataFrame:
    """Rows of ``target`` replaced by their change when one exists, stamped ``now`` even if nothing else differs."""
    cols = target.columns
    incoming = changes.select(*[F.col(c).alias(f"__new_{c}") for c in cols]).withColumnRenamed(f"__new_{key}", key)
    joined = target.join(incoming, key, "left")
    matched = F.col(f"__new_{stamp}").isNotNull()
    picked = []
    for c in cols:
        if c == key:
            picked.append(F.col(key))
        elif c == stamp:
            picked.append(F.when(matched, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            picked.append(F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*picked)


def cascade_key_update(db: Mapping[str, DataFrame], mapping: DataFrame, parent: str = "film", key: str = "film_id",
                       children: list[str] = schema.FILM_CHILDREN) -> tuple[dict[str, DataFrame], DataFrame]:
    """Carry ``mapping(old_id, new_id)`` from the parent to every cascading child table.

    Returns the new tables and a report of rows and changed rows per table.
    """
    new_tables, reports = {}, []
    for table in [parent, *children]:
        df = db[table]
        joined = df.join(mapping.withColumnRenamed("old_id", key), key, "left")
        changed = F.col("new_id").isNotNull()
        new_tables[table] = joined.select(*[F.coalesce(F.col("new_id"), F.col(key)).alias(key) if c == key else F.col(c)
                                            for c in df.columns])
        reports.append(joined.agg(F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("rows_changed"))
                       .select(F.lit(table).alias("table_name"), "rows", "rows_changed", F.lit(False).alias("blocked")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return new_tables, report


def _reference_counts(db: Mapping[str, DataFrame], parent: str, references: list[tuple[str, str, str]], name: str) -> DataFrame | None:
    """Rows per key of ``parent`` that refer to it; each table is reduced to one row per key before they are added up."""
    counts = None
    for child, column, to in references:
        if to == parent:
            part = db[child].groupBy(F.col(column).alias("old_key")).agg(F.count(F.lit(1)).alias(name))
            counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("old_key").agg(F.sum(name).alias(name)) if counts is not None else None


def change_keys(db: Mapping[str, DataFrame], requests: Mapping[str, DataFrame], following=schema.FOLLOWING_REFERENCES,
                blocking=schema.BLOCKING_REFERENCES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Give rows new keys where no blocking reference uses the old one, and carry them to the references that follow.

    ``requests`` holds, for each table to renumber, its distinct ``old_key`` with
    a ``new_key``; the key is the table's first column. A key is changed in all
    rows of its table and in all following rows, or nowhere. Returns every table
    with a changeable column, and one row per request: ``table_name``,
    ``old_key``, ``new_key``, ``following_rows``, ``blocking_rows``, ``applied``.
    The decisions are written once, so the tables and the report agree.
    """
    decided = {}
    for parent, asked in requests.items():
        found = asked.select("old_key", "new_key")
        for name, references in (("following_rows", following), ("blocking_rows", blocking)):
            counts = _reference_counts(db, parent, references, name)
            found = found.join(counts, "old_key", "left") if counts is not None else found.withColumn(name, F.lit(None).cast("bigint"))
        decided[parent] = cut_lineage(found.na.fill(0, ["following_rows", "blocking_rows"]).withColumn("applied", F.col("blocking_rows") == 0))
    changing = [(parent, db[parent].columns[0], parent) for parent in decided] + [r for r in following if r[2] in decided]
    tables = {}
    for table, column, parent in changing:
        new = decided[parent].where("applied").select(F.col("old_key").alias(column), "new_key")
        df = tables.get(table, db[table])
        tables[table] = (df.join(new, column, "left").withColumn(column, F.coalesce("new_key", column)).select(*df.columns))
    reports = [df.select(F.lit(parent).alias("table_name"), "old_key", "new_key", "following_rows", "blocking_rows", "applied")
               for parent, df in decided.items()]
    return tables, reduce(DataFrame.unionByName, reports)


def restrict_delete(db: Mapping[str, DataFrame], requested: DataFrame, parent: str = "film", key: str = "film_id",
                    children: list[str] = schema.FILM_CHILDREN) -> tuple[DataFrame, DataFrame]:
    """Delete requested parent rows that nothing references; return (decisions, parent table after the delete)."""
    ids = requested.select(key).distinct()
    refs = None
    for child in children:
        part = db[child].select(key).join(ids, key, "left_semi")
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy(key).agg(F.count(F.lit(1)).alias("references"))
    decisions = (ids.join(counts, key, "left")
                 .select(key, F.coalesce("references", F.lit(0)).cast("bigint").alias("references"))
                 .withColumn("deleted", F.col("references") == 0))
    remaining = db[parent].join(decisions.where("deleted").select(key), key, "left_anti")
    return decisions, remaining.select(*db[parent].columns)
