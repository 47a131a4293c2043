"""Reading source tables over JDBC, split into parallel key-range slices.

A plain ``spark.read.jdbc(url, table)`` is one partition and one connection;
for a large table the read is split on a numeric key so each task fetches one
range. Filters and column choices given as a query run at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """``slices`` predicates covering every value exactly once; the first also takes NULLs and values below ``lower``."""
    if slices < 1:
        raise ValueError("slices must be >= 1")
    if slices == 1 or upper <= lower:
        return ["1 = 1"]
    step = (upper - lower) / slices
    bounds = [int(lower + step * i) for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_column: str | None = None, slices: int = 1) -> DataFrame:
    """A whole source table, read in ``slices`` parallel key ranges of ``split_column``."""
    properties = properties or {}
    if not split_column or slices <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = scan_jdbc_query(spark, url, f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}",
                             properties).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    preds = key_range_predicates(split_column, int(bounds["lo"]), int(bounds["hi"]) + 1, slices)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties)


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query run at the source."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def list_tables(spark: SparkSession, url: str, catalog_query: str, properties: dict[str, str] | None = None) -> list[str]:
    """Names of the tables to export, from a catalog query of the source (its dialect decides the query)."""
    return [r[0] for r in scan_jdbc_query(spark, url, catalog_query, properties).collect()]


def read_in_slices(df: DataFrame, column: str, slices: int) -> DataFrame:
    """Any table in ``slices`` key ranges of a column of any type, from one scan; the rows do not depend on ``slices``."""
    return df.repartitionByRange(slices, column)
