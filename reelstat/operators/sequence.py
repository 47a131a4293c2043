"""Ordered scans (previous row, next row, running total) per key without one task per key.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task, so a
key holding a third of the rows (the shop's counter account, say) becomes one
giant task. Here every key is cut further by a bucket that increases with the
order (a day or a month of the timestamp). The window runs per (key, bucket);
only the first row of each bucket needs the tail of the previous bucket, which
comes from a table of one row per (key, bucket). That table's groups hold at
most the number of buckets in the data's span, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = "__bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   bucket: Column, direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><c>`` for each carried column: its value on the previous (or next) row of the key.

    ``order`` must be ascending with ``bucket``: rows of a later bucket come later
    in the order. The first (last) row of a key gets NULLs.
    """
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keys, order, carry = list(keys), list(order), list(carry)
    staged = df.withColumn(BUCKET, bucket)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
    shift = F.lag if direction == "previous" else F.lead
    for c in carry:
        staged = staged.withColumn(prefix + c, shift(c, 1).over(in_bucket))
    ordered_row = F.struct(*_cols(order), *[F.col(c).alias(f"__c_{c}") for c in carry])
    edge = F.max(ordered_row) if direction == "previous" else F.min(ordered_row)
    edges = staged.groupBy(*keys, BUCKET).agg(edge.alias("__edge"))
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    edges = edges.select(*keys, BUCKET, shift("__edge", 1).over(across).alias("__other"))
    joined = staged.join(edges, [*keys, BUCKET], "left")
    for c in carry:
        joined = joined.withColumn(prefix + c, F.coalesce(F.col(prefix + c), F.col(f"__other.__c_{c}")))
    return joined.drop(BUCKET, "__other")


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                       bucket: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one, in ``order``."""
    keys, order = list(keys), list(order)
    staged = df.withColumn(BUCKET, bucket)
    in_bucket = (Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn(out, F.sum(value).over(in_bucket))
    totals = staged.groupBy(*keys, BUCKET).agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, F.sum("__t").over(before).alias("__offset"))
    return (staged.join(offsets, [*keys, BUCKET], "left")
            .withColumn(out, F.col(out) + F.coalesce(F.col("__offset"), F.lit(0)))
            .drop(BUCKET, "__offset"))
