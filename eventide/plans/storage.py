"""Published tables and the append-only logs behind the keyed tables.

Plain Parquet has no MERGE and no atomic replace, and overwriting a folder
that a plan still reads deletes its input. So nothing here is overwritten:

* ``TableStore.publish`` writes each version of a table to a new folder
  and then appends a row to the store's manifest; readers take the newest
  version listed there. A failed write leaves no manifest row, so readers
  never see a half-written version.
* ``ChangeLog`` keeps a keyed table as appended batches. The current table
  is the latest row per key in batch order, resolved on read with a
  ``max_by`` aggregate. Appending the same batch twice (a replay) changes
  nothing, which is what makes loads and stream batches idempotent. A batch
  counts once Spark has marked its folder as complete, so a write that
  stopped half-way is never read.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


# Keys that every task may hold at once, some tens of megabytes.
SHORT_LIST = 1_000_000


def new_version() -> str:
    """A version label that sorts in time order: nanoseconds, then a random tail."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern; none if the folder is not there yet.

    Any other storage error is raised, never taken for an empty table.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was committed."""
    return [p.rsplit("/", 1)[0] for p in _matching(spark, f"{pattern}/_SUCCESS")]


@dataclass(frozen=True)
class StagedTable:
    """A written but not yet published version of a table."""

    name: str
    version: str
    path: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.path, self.schema)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its columns in order; an empty partitioned one has no file to take them from.

    A field's ``stored_as`` metadata gives its name in the files, if that is another one.
    """
    names = {f.name: f.metadata.get("stored_as", f.name) for f in schema.fields}
    stored = T.StructType([T.StructField(names[f.name], f.dataType) for f in schema.fields])
    return spark.read.schema(stored).parquet(path).select(*[F.col(old).alias(new) for new, old in names.items()])


class TableStore:
    """Versioned tables under one root folder, with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> StagedTable:
        """Write ``df`` as a new version of ``name`` without publishing it."""
        version = new_version()
        path = f"{self.root}/{name}/version={version}"
        if partition_by:
            # Else every task would write a file into every partition.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return StagedTable(name, version, path, df.schema)

    def commit(self, staged: list[StagedTable]) -> None:
        """Publish staged versions together: one manifest append."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(t.name, t.version, t.path, t.schema.json(), now) for t in staged]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> StagedTable:
        """Write ``df`` and publish it as the newest version of ``name``."""
        staged = self.stage(name, df, partition_by)
        self.commit([staged])
        return staged

    def publish_shared(self, name: str, rows: DataFrame, tables: dict[str, T.StructType]) -> list[DataFrame]:
        """Write ``rows`` once and publish ``tables`` together, each with its own columns of them."""
        written = self.stage(name, rows)
        staged = [StagedTable(table, written.version, written.path, schema) for table, schema in tables.items()]
        self.commit(staged)
        return [t.read(self.spark) for t in staged]

    def _latest(self, name: str):
        rows = (
            self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            .where(F.col("table_name") == name)
            .orderBy(F.col("version").desc()).limit(1).collect()
        )
        if not rows:
            raise KeyError(f"table {name!r} was never published under {self.root}")
        return rows[0]

    def has(self, name: str) -> bool:
        if not _matching(self.spark, self.manifest_path):
            return False
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        return not manifest.where(F.col("table_name") == name).isEmpty()

    def read(self, name: str) -> DataFrame:
        """The newest published version of ``name``, columns in published order."""
        latest = self._latest(name)
        return _read(self.spark, latest["path"], T.StructType.fromJson(json.loads(latest["schema"])))

    def register(self, name: str, view: str | None = None) -> DataFrame:
        """Make the newest version of ``name`` queryable from SQL as a temporary view."""
        df = self.read(name)
        df.createOrReplaceTempView(view or name)
        return df


def _label(folder: str) -> str:
    """The batch label in a folder's name."""
    return folder.rsplit("/batch=", 1)[1].split(".", 1)[0]


class ChangeLog:
    """A keyed table kept as appended batches under ``root/batch=<label>.<write>``.

    ``key`` is a column or a list of columns. ``order`` names the columns that
    rank rows of one key inside a batch; later batches win over earlier ones.
    Labels must sort in write order.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], order: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else key
        self.order = order
        self.schema = schema

    def append(self, rows: DataFrame, batch: str) -> None:
        """Write one batch; it becomes visible as a whole or not at all."""
        path = f"{self.root}/batch={batch}.{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(path)

    def adopt(self, folder: str, batch: str) -> None:
        """Make a folder of rows that the caller has written one batch, without writing them again.

        The folder moves into the log. It counts once it is marked as complete, after the move.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(folder), hadoop.Path(f"{self.root}/batch={batch}.{uuid.uuid4().hex}")
        fs = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"cannot move {folder} into the log {self.root}")
        fs.create(hadoop.Path(target, "_SUCCESS")).close()

    def batches(self) -> list[str]:
        """The folders of the committed batches, without those that a compaction replaced."""
        folders = complete_folders(self.spark, f"{self.root}/batch=*")
        lists = complete_folders(self.spark, f"{self.root}/_replaced/*")
        if not lists:
            return folders
        replaced = {row.value for row in self.spark.read.text(lists).collect()}
        return [f for f in folders if f.rsplit("/", 1)[1] not in replaced]

    def labels(self) -> list[str]:
        """The labels of the committed batches."""
        return [_label(folder) for folder in self.batches()]

    def rows(self, since: str = "") -> DataFrame:
        """Every logged row with its ``batch`` label, from the label ``since`` on.

        A compacted batch keeps the label under which each of its rows was written.
        """
        stored = T.StructType([*self.schema.fields, T.StructField("written_in", T.StringType()), T.StructField("batch", T.StringType())])
        folders = [f for f in self.batches() if _label(f) >= since]
        if not folders:
            return self.spark.createDataFrame([], stored).drop("written_in")
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*folders)
        rows = rows.withColumn("batch", F.coalesce("written_in", F.substring_index("batch", ".", 1))).drop("written_in")
        return rows.where(F.col("batch") >= since) if since else rows

    def compact(self, keep=None) -> None:
        """Replace all batches by one with the latest row per key.

        ``keep`` is a condition for keyless rows to carry over. The replaced
        batches are listed by name once the new one is complete. Readers then
        switch to it, and batches written meanwhile or later stay. Until then
        the new rows repeat old ones, which changes nothing. The old folders stay, unread.
        """
        replaced = self.batches()
        rows = self.rows()
        whole = self.resolve_rewritten(rows, "batch")
        if keep is not None:
            whole = whole.unionByName(rows.where(keep))
        label = max(map(_label, replaced))
        whole.select(*self.schema.fieldNames(), F.col("batch").alias("written_in")).write.parquet(
            f"{self.root}/batch={label}.{uuid.uuid4().hex}")
        names = [(folder.rsplit("/", 1)[1],) for folder in replaced]
        self.spark.createDataFrame(names, "value string").coalesce(1).write.text(f"{self.root}/_replaced/{uuid.uuid4().hex}")

    def current(self) -> DataFrame:
        """The latest row per key (NULL keys are not part of the table)."""
        return self.resolve(self.rows())

    def current_text(self) -> DataFrame:
        """The same rows as :meth:`current`, for logs of long rows that are seldom written again."""
        return self.resolve_rewritten(self.rows())

    def resolve_rewritten(self, rows: DataFrame, *carry: str) -> DataFrame:
        """The same rows as :meth:`resolve`, with only the keys of several rows sorted by key.

        The keys of several rows are listed under the log first. A short list
        goes to every task, and all other rows stay where they are.
        """
        path = f"{self.root}/_rewritten/{uuid.uuid4().hex}"
        rows = rows.dropna(subset=self.key)
        keys = rows.groupBy(*self.key).agg(F.count("*").alias("_writes")).where("_writes > 1").select(*self.key)
        keys.write.parquet(path)
        listed = self.spark.read.schema(keys.schema).parquet(path)
        if listed.count() > SHORT_LIST:
            return self.resolve(rows, *carry)
        again = self.resolve(rows.join(F.broadcast(listed), self.key, "left_semi"), *carry)
        return rows.join(F.broadcast(listed), self.key, "left_anti").select(*again.columns).unionByName(again)

    def rank(self) -> Column:
        """What orders the writes of one key."""
        return F.struct(F.col("batch"), *[F.col(c) for c in self.order])

    def resolve(self, rows: DataFrame, *carry: str) -> DataFrame:
        """The latest of the given logged rows per key; ``carry`` names further columns to keep."""
        values = [c for c in self.schema.fieldNames() if c not in self.key] + list(carry)
        return (
            rows.dropna(subset=self.key)
            .groupBy(*self.key)
            .agg(F.max_by(F.struct(*values), self.rank()).alias("_v"))
            .select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])
        )
