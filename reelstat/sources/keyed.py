"""A Parquet table kept current by key: merges where the latest (or earliest) version of a key wins.

Rows are spread over hash buckets of the key (``bucket=<n>`` folders). A merge
reads only the buckets its changes touch, keeps one row per key and rewrites
those buckets with dynamic partition overwrite; other buckets are untouched.
Merging is idempotent and order-free: any batches in any order, applied any
number of times, give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import cut_lineage

BUCKET = "bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], version: str, columns: Sequence[str],
                 keep: str = "latest", buckets: int = 64, partition_by: Sequence[str] = ()):
        """``partition_by`` names extra folder columns that never differ between versions of one key (a
        rental's month, say); merges then rewrite only the (partition, bucket) folders their changes touch."""
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.spark, self.path, self.keys, self.version = spark, path.rstrip("/"), list(keys), version
        self.columns, self.keep, self.buckets = list(columns), keep, buckets
        self.partition_by = list(partition_by)
        self.folders = [*self.partition_by, BUCKET]

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def _stored(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self._exists() else None

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        others = [c for c in self.columns if c not in self.keys] + [f for f in self.folders if f not in self.columns]
        row = F.struct(F.col(self.version).alias("__v"), *[F.col(c) for c in others if c != self.version])
        pick = F.max(row) if self.keep == "latest" else F.min(row)
        return (df.groupBy(*self.keys).agg(pick.alias("__r"))
                .select(*self.keys, F.col("__r.__v").alias(self.version),
                        *[F.col(f"__r.{c}").alias(c) for c in others if c != self.version]))

    def merge(self, changes: DataFrame) -> None:
        incoming = changes.select(*self.columns, *[c for c in self.partition_by if c not in self.columns])
        incoming = incoming.withColumn(BUCKET, self._bucket())
        stored = self._stored()
        if stored is not None:
            touched = incoming.select(*self.folders).distinct()
            incoming = incoming.unionByName(stored.join(touched, self.folders, "left_semi").select(*incoming.columns))
        extra = [c for c in self.partition_by if c not in self.columns]
        merged = cut_lineage(self._one_per_key(incoming).select(*self.columns, *extra, BUCKET))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.folders)
         .parquet(self.path))

    def read(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(self.path)
        return stored.select(*self.columns)
