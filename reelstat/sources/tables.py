"""Bind the rental tables from a folder of Parquet files (``<root>/<table>.parquet``)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelstat.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, read lazily; filters and column choices later reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _place(spark: SparkSession, path: str):
    """A path and the file system that it belongs to, in any store that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    place, store = _place(spark, path)
    return store.exists(place)


def full_uri(spark: SparkSession, path: str) -> str:
    """A path with its store, as tasks need it outside Spark's own writers."""
    place, store = _place(spark, path)
    return store.makeQualified(place).toString()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it. Hadoop's names for S3 are understood."""
    path = re.sub(r"^file:/(?!/)", "file:///", re.sub(r"^s3[an]://", "s3://", path))
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's entries in order, without hidden ones; none if there is no such folder."""
    place, store = _place(spark, path)
    names = [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []
    return sorted(name for name in names if name[0] not in "._")


def find_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of all tables that the folder holds now: its entries named ``<table>.parquet``, in order.

    A missing folder raises an error.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(root)
    return [name.removesuffix(".parquet") for name in list_names(spark, root) if name.endswith(".parquet")]


def stream_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a table's files can be streamed, whether it is one file or a folder of many.

    A missing or empty table raises an error.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    return (root, f"{name}.parquet") if single else (path, "*")


class Tables(Mapping):
    """Lazy mapping from table name to DataFrame over one folder; each table is bound once."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._cache)

    def __len__(self) -> int:
        return len(self._cache)

    def register_views(self, names: list[str]) -> None:
        """Expose tables as temp views for SQL users."""
        for name in names:
            self[name].createOrReplaceTempView(name)
