"""A table kept as a log of change batches, each written once; reading it picks one version per key.

A batch lands in a folder of its own (``changes/batch=<name>``) and no other file
is touched, so adding a batch costs what the batch holds, however large the
table is. A batch that is already there is left as it is. ``compact`` writes the
table as it stands to a new folder, with the names of the batches in it; from
then on readers skip those. Older folders stay, for readers that are under way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import list_names, path_exists


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str, schema, keys: Sequence[str], version: str, keep: str = "latest"):
        """``schema`` declares the table's columns; per ``keys`` the greatest (or with ``keep="earliest"`` the least) ``version`` counts."""
        if keep not in ("latest", "earliest"):
            raise ValueError("keep must be 'latest' or 'earliest'")
        self.spark, self.path, self.keys, self.version, self.keep = spark, path.rstrip("/"), list(keys), version, keep
        self.empty = spark.createDataFrame([], schema)

    def _complete(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/_SUCCESS")

    def add(self, changes: DataFrame, batch: str) -> None:
        """Write one batch, unless a batch of that name was written before."""
        folder = f"{self.path}/changes/batch={batch}"
        if not self._complete(folder):
            changes.select(*self.empty.columns).write.mode("overwrite").parquet(folder)

    def _compacted(self) -> tuple[int, DataFrame, set[str]]:
        """Number, rows and batch names of the newest complete compaction."""
        names = list_names(self.spark, f"{self.path}/compacted")
        for number in sorted((int(n.removeprefix("version=")) for n in names), reverse=True):
            folder = f"{self.path}/compacted/version={number}"
            if self._complete(f"{folder}/rows"):
                batches = {r["batch"] for r in self.spark.read.schema("batch string").parquet(f"{folder}/batches").collect()}
                return number, self.spark.read.schema(self.empty.schema).parquet(f"{folder}/rows"), batches
        return 0, self.empty, set()

    def _contents(self) -> tuple[int, DataFrame, set[str]]:
        """The newest compaction's number, all rows to choose from, and the names of all batches in them."""
        number, rows, done = self._compacted()
        names = {n.removeprefix("batch=") for n in list_names(self.spark, f"{self.path}/changes")} - done
        new = sorted(n for n in names if self._complete(f"{self.path}/changes/batch={n}"))
        if new:
            added = self.spark.read.schema(self.empty.schema).parquet(*(f"{self.path}/changes/batch={n}" for n in new))
            rows = rows.unionByName(added) if number else added
        return number, rows, done | set(new)

    def read(self) -> DataFrame:
        """One row per key."""
        return self._one_per_key(self._contents()[1])

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys and c != self.version]
        if self.version in self.keys:
            return rows.groupBy(*self.keys).agg(*(F.max(c).alias(c) for c in others)).select(*rows.columns)
        pick = (F.max if self.keep == "latest" else F.min)(F.struct(self.version, *others))
        return rows.groupBy(*self.keys).agg(pick.alias("__row")).select(*self.keys, "__row.*").select(*rows.columns)

    def compact(self) -> None:
        """Write the table as it stands now, so that readers need not go through all batches again."""
        number, rows, batches = self._contents()
        folder = f"{self.path}/compacted/version={number + 1}"
        self.spark.createDataFrame([(b,) for b in sorted(batches)], "batch string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batches")
        self._one_per_key(rows).write.mode("overwrite").parquet(f"{folder}/rows")
