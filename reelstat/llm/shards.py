"""Contiguous shards of near-equal byte size, cut on global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelstat.session import scratch_path


def byte_size(text: str = "text"):
    """UTF-8 bytes of a text plus one for its end; NULL counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 8, order_by: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents, in the order of their ids, into ``shards`` contiguous runs of near-equal bytes.

    Returns per row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot`` (the row's place in its shard, without gaps). A document goes to
    the shard in which the middle of its bytes falls, so a shard misses the
    equal share by less than its largest document. Repeated ids are placed by
    size and checksum; NULL ids come first. An empty table has no shards.

    The text is read once, for its size and checksum. These narrow rows are
    dealt by ranges of the id; each range adds its total to the prefix sums, so
    no task sees more than one range.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(order_by).alias("doc_id"), byte_size(text).alias("size"),
                         F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"))
    ranged_path = scratch_path(spark, "shard-ranges")
    keys = ["doc_id", "size", "text_crc32", "tie"]
    narrow.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()).write.parquet(ranged_path)
    ranged = spark.read.parquet(ranged_path)

    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(W.partitionBy()).alias("all_bytes"))
    so_far = W.partitionBy("range").orderBy(*keys)
    placed = (ranged.withColumns({"end": F.sum("size").over(so_far.rowsBetween(W.unboundedPreceding, 0)), "row": F.row_number().over(so_far)})
              .join(starts, "range"))
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = placed.select("doc_id", "size", "text_crc32", F.floor(middle * shards / F.col("all_bytes")).cast("int").alias("shard"),
                           (F.col("rows_before") + F.col("row") - 1).alias("place"))
    placed_path = scratch_path(spark, "shard-places")
    placed.write.parquet(placed_path)
    placed = spark.read.parquet(placed_path)
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
