"""Landed input tables and warehouse Parquet tables.

Warehouse tables are folders of Parquet files, optionally partitioned on a derived day or
month column and sorted within files on a clustering column so that Parquet row-group
statistics let filters on it skip data. They are always read back with their declared
schema, so an empty or freshly created table still has its columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions import month_start, utc_day
from reelhouse.session import shared_dir
from reelhouse.sources import files


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the landed or current tables stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Folder label of the rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """How a table is stored: a derived partition column and a clustering column."""

    partition_name: str | None = None
    partition_expr: Callable[[], Column] | None = None
    cluster_by: tuple[str, ...] = ()

    def prepare(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the partition column and arrange rows for the write.

        Rows are rebalanced on the partition column before writing, so each partition
        folder gets few files; adaptive execution splits a partition holding a large
        share of the rows and merges small ones.
        """
        parts: list[str] = []
        if self.partition_name is not None:
            df = df.withColumn(self.partition_name, self.partition_expr())
            parts.append(self.partition_name)
            df = df.hint("rebalance", self.partition_name)
        order = parts + list(self.cluster_by)
        if order:
            df = df.sortWithinPartitions(*order)
        return df, parts


def by_day(column: str, cluster_by: tuple[str, ...] = ()) -> Layout:
    """Partition on the UTC day of a timestamp (or on a date) column."""
    return Layout(f"{column}_day", lambda: utc_day(column), cluster_by)


def by_month(column: str, cluster_by: tuple[str, ...] = ()) -> Layout:
    """Partition on the first day of the month of a date column."""
    return Layout(f"{column}_month", lambda: month_start(column), cluster_by)


UNPARTITIONED = Layout()


def read_table(spark: SparkSession, path: str, schema: T.StructType, keep_partition: str | None = None) -> DataFrame:
    """Read a warehouse table with its declared columns; a missing table reads as empty.

    ``keep_partition`` keeps the table's partition column so filters on it prune folders.
    """
    if not files.exists(spark, path):
        return empty(spark, schema)
    table = spark.read.schema(schema).parquet(path)
    if keep_partition is None:
        return table.select(*schema.fieldNames())
    if keep_partition not in table.columns:  # a table without rows has no partitions yet
        table = table.withColumn(keep_partition, F.lit(None).cast("date"))
    return table.select(*schema.fieldNames(), keep_partition)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A zero-row frame with the given columns."""
    return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, layout: Layout = UNPARTITIONED) -> None:
    """Create an empty table if none exists at ``path``; an existing one is left alone."""
    if files.exists(spark, path):
        return
    df, parts = layout.prepare(empty(spark, schema))
    df.write.mode("ignore").partitionBy(*parts).parquet(path)


def append_table(df: DataFrame, path: str, layout: Layout = UNPARTITIONED) -> None:
    """Append rows to a table."""
    out, parts = layout.prepare(df)
    out.write.mode("append").partitionBy(*parts).parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  layout: Layout = UNPARTITIONED) -> DataFrame:
    """Replace a table with ``df`` (which may read the table itself) and return the new table.

    The new version is fully written before the old one is moved aside, so a failure at
    any point leaves a readable table.
    """
    staged = files.staging_path(path)
    out, parts = layout.prepare(df.select(*schema.fieldNames()))
    out.write.mode("error").partitionBy(*parts).parquet(staged)
    files.swap_in(spark, staged, path)
    return read_table(spark, path, schema)


def replace_partition(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                      layout: Layout, value: str) -> DataFrame:
    """Replace one partition folder (``<partition_name>=<value>``) with the rows of ``df``.

    ``df`` must hold exactly the new contents of that partition; other partitions are not
    touched. Returns the whole table.
    """
    target = f"{path.rstrip('/')}/{layout.partition_name}={value}"
    staged = files.staging_path(target)
    rows = df.select(*schema.fieldNames())
    if layout.cluster_by:
        rows = rows.sortWithinPartitions(*layout.cluster_by)
    rows.write.mode("error").parquet(staged)
    files.swap_in(spark, staged, target)
    return read_table(spark, path, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder to cut a long lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rewrite_partitions(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                       layout: Layout, values: list) -> DataFrame:
    """Replace only the given partitions of a table with ``rows`` (their full new contents).

    ``rows`` may read the table itself: all of it is written to a staging folder before
    any partition is swapped. A listed partition with no rows left is moved aside.
    Returns the whole table.
    """
    staged = files.staging_path(path)
    out, parts = layout.prepare(rows.select(*schema.fieldNames()))
    out.write.mode("error").partitionBy(*parts).parquet(staged)
    for value in values:
        label = NULL_PARTITION if value is None else value.isoformat() if hasattr(value, "isoformat") else value
        name = f"{layout.partition_name}={label}"
        source, target = f"{staged}/{name}", f"{path.rstrip('/')}/{name}"
        if files.exists(spark, source):
            files.swap_in(spark, source, target)
        elif files.exists(spark, target):
            files.move_aside(spark, target)
    return read_table(spark, path, schema)


def land(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate result once and read it back, so later steps reuse it."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
