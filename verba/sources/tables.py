"""Tables that streaming and incremental jobs update in place.

Spark's Parquet sink only appends or replaces whole folders. Two helpers give
the updates these jobs need, both safe to repeat after a restart:

* ``BucketedTables``: tables that change together, such as running sums and
  the report drawn from them. A batch rewrites only the buckets that hold
  its keys, and all tables switch to the new state at once.
* ``BucketedKeyedTable``: an append-only table that stores each key once.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
LIST_SCHEMA = "table string, bucket int, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder, or of a single table file.

    A single file is streamed through a one-file pattern with its folder
    as base path, since the file source watches folders. Give at most one
    of the two limits; a file larger than the limit is a batch of its own.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if path.endswith(".parquet") and not list_dirs(spark, path) and path_exists(spark, path):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


def _bucket(keys: list[str] | list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _bucket_numbers(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that rows fall into: never more numbers than there are buckets."""
    return sorted(r[0] for r in rows.select(bucket).distinct().collect())


def without_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key columns do not occur in ``keys``; a null equals a null."""
    taken = keys.select(*[F.col(c).alias(f"taken {c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"taken {c}")) for c in columns])
    return rows.join(taken, same, "left_anti")


class BucketedTables:
    """Parquet tables below one folder that change together, each split into hash buckets of its key.

    ``tables`` gives each table's schema and key columns. Changed buckets are
    written to new folders, which this object reads from then on. ``commit``
    publishes them by writing a list of the current folder of every bucket;
    a stop before the list is complete leaves all tables as they were, so the
    batch can simply be run again. One job at a time may write.

    Choose ``buckets`` so that one holds a few hundred MB. Folders that this
    object wrote and later replaced are removed one commit after their
    replacement, so a DataFrame read from the tables stays usable until the
    second commit after it. Replaced folders of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType, list[str]]], buckets: int = 64):
        self.spark, self.root, self.tables, self.buckets = spark, root, tables, buckets
        self._written: set[str] = set()
        self._replaced: list[str] = []
        self._expired: list[str] = []
        lists = self._lists()
        complete = [n for n in lists if path_exists(spark, os.path.join(self._list(n), "_SUCCESS"))]
        self._next = max(lists, default=-1) + 1
        self._folders: dict[tuple[str, int], str] = {}
        if complete:
            current = spark.read.schema(LIST_SCHEMA).parquet(self._list(max(complete)))
            self._folders = {(r["table"], r["bucket"]): r["folder"] for r in current.collect()}

    def _lists(self) -> list[int]:
        return [int(name) for name in list_dirs(self.spark, os.path.join(self.root, "lists")) if name.isdigit()]

    def _list(self, number: int) -> str:
        return os.path.join(self.root, "lists", f"{number:012d}")

    def touched(self, name: str, keys: DataFrame) -> list[int]:
        """The buckets of a table that hold the keys of ``keys``."""
        return _bucket_numbers(keys, _bucket(self.tables[name][1], self.buckets))

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets."""
        wanted = range(self.buckets) if buckets is None else buckets
        folders = [os.path.join(self.root, self._folders[name, b]) for b in wanted if (name, b) in self._folders]
        schema = self.tables[name][0]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows that have one of ``keys``.

        The keys of ``rows`` must be among ``keys``. Doing it twice changes nothing.
        """
        schema, key = self.tables[name]
        buckets = self.touched(name, keys)
        if not buckets:
            return
        merged = without_keys(self.read(name, buckets), keys, key).unionByName(rows.select(*schema.fieldNames()))
        folder = os.path.join(name, uuid.uuid4().hex)
        path = os.path.join(self.root, folder)
        merged.withColumn(BUCKET, _bucket(key, self.buckets)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        filled = set(list_dirs(self.spark, path))
        for b in buckets:
            old = self._folders.pop((name, b), None)
            if old in self._written:
                self._replaced.append(old)
            if f"{BUCKET}={b}" in filled:
                self._folders[name, b] = os.path.join(folder, f"{BUCKET}={b}")
                self._written.add(self._folders[name, b])

    def commit(self) -> None:
        """Make all changes since the last commit permanent, at once."""
        rows = [(name, b, folder) for (name, b), folder in self._folders.items()]
        self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.parquet(self._list(self._next))
        self._next += 1
        for folder in self._expired:
            fs, p = _fs(self.spark, os.path.join(self.root, folder))
            fs.delete(p, True)
        self._written.difference_update(self._expired)
        self._expired, self._replaced = self._replaced, []


class BucketedKeyedTable:
    """Append-only table storing each key once.

    Rows are spread over hash buckets of ``bucket_by`` (the key itself, if
    not given); rows that share a key must share its values too.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: list[str],
        buckets: int = 64,
        bucket_by: list[Column] | None = None,
    ):
        self.spark, self.root, self.schema, self.key = spark, root, schema, key
        self._bucket = _bucket(bucket_by or key, buckets)

    def exists(self) -> bool:
        """True once a bucket folder was written (appending leaves no other marker)."""
        return any(name.startswith(f"{BUCKET}=") for name in list_dirs(self.spark, self.root))

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.root).select(*self.schema.fieldNames())

    def append_new(self, batch: DataFrame) -> None:
        """Append rows whose key is not stored yet (rows sharing a key are copies)."""
        fresh = batch.select(*self.schema.fieldNames(), self._bucket.alias(BUCKET)).dropDuplicates(self.key)
        if self.exists():
            touched = _bucket_numbers(batch, self._bucket)
            stored = self.spark.read.parquet(self.root).where(F.col(BUCKET).isin(touched))
            fresh = without_keys(fresh, stored, self.key)
        fresh.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(self.root)
