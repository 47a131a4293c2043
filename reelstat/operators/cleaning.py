"""Rows that break the schema's rules, told apart from those fit for a clean database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat import schema
from reelstat.operators.history import current_rentals, distinct_payments

ROW_KEYS = {"payment": ["payment_id"]} | {table: columns for table, columns in reversed(schema.UNIQUE_RULES)}
"""Each table's key: the first of its unique rules, if it has any."""


def rows_to_load(name: str, table: DataFrame) -> DataFrame:
    """The rows of an extract that stand for the table: latest versions of rentals, distinct payments, and all other rows."""
    steps = {"rental": current_rentals, "payment": distinct_payments}
    return steps.get(name, lambda rows: rows)(table).select(*table.columns)


def bad_value(name: str) -> Column:
    """Whether a row holds a value outside its column's range."""
    if name != "film":
        return F.lit(False)
    return F.coalesce(~F.col("rating").isin(schema.RATINGS), F.lit(False)) | F.coalesce(
        ~F.col("release_year").between(schema.YEAR_MIN, schema.YEAR_MAX), F.lit(False))


def with_reason(name: str, rows: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``reason`` to each row: 'value', 'reference' or 'unique' for the first rule that it breaks, else NULL.

    ``loaded`` holds the clean parent tables. Of rows that share unique values,
    the one with the smallest key stays.
    """
    checked, orphan = rows, F.lit(False)
    for i, (_, column, parent, key) in enumerate(r for r in schema.FOREIGN_KEYS if r[0] == name):
        known = loaded[parent].select(F.col(key).alias(column)).distinct().withColumn(f"__known{i}", F.lit(True))
        checked = checked.join(known, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"__known{i}").isNull())
    checked = checked.select(*rows.columns, F.when(bad_value(name), "value").when(orphan, "reference").alias("reason"))
    for columns in (c for table, c in schema.UNIQUE_RULES if table == name and c != ROW_KEYS[name]):
        key = rows.columns[0]
        first = F.min(F.when(F.col("reason").isNull(), F.col(key))).over(Window.partitionBy(*columns))
        checked = checked.withColumn("reason", F.when(F.col("reason").isNull() & (F.col(key) > first), "unique").otherwise(F.col("reason")))
    return checked
