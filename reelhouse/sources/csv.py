"""Semicolon CSV snapshots and state files.

Daily list snapshots are stored as one folder per list and day (``list_name=<name>/
day=<yyyyMMdd>``), each a set of semicolon-separated CSV files with a header and
``yyyy-MM-dd`` dates. Free text keeps semicolons, quotes, newlines, accents and edge
spaces: values are quoted with ``"`` (doubled inside), whitespace is not trimmed, and
files are read in multi-line mode. Empty text reads back as NULL. A UTF-8 byte-order mark
in front of the header is harmless because the header line is skipped and the declared
schema is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import files
from reelhouse.sources.tables import empty

_WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as semicolon CSV into a new folder (fails if it exists)."""
    df.write.mode("error").options(**_WRITE_OPTIONS).partitionBy(*(partition_by or [])).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read semicolon CSV with the declared schema, failing on malformed rows."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)


def day_label(day_col: str) -> F.Column:
    """The ``yyyyMMdd`` folder label of a date column."""
    return F.date_format(F.col(day_col), "yyyyMMdd")


def write_snapshots(spark: SparkSession, df: DataFrame, root: str, list_col: str = "list_name",
                    day_col: str = "job_date", replaces: tuple[str, dt.date] | None = None) -> None:
    """Write snapshot rows as one CSV folder per list and day under ``root``.

    All groups are written by one distributed job into a staging folder, then each
    ``list_name=<l>/day=<yyyyMMdd>`` folder is moved into place; a rerun for a day replaces
    only that day's folder. The list and day live in the folder names, not in the files.
    ``replaces`` names the list and day that ``df`` stands for, so that a snapshot without
    rows replaces an earlier one too.
    """
    staged = files.staging_path(f"{root.rstrip('/')}/batch")
    out = df.withColumn("day", day_label(day_col)).drop(day_col)
    write_csv(out, staged, partition_by=[list_col, "day"])
    written = [f"{a}/{b}" for a in files.list_dirs(spark, staged) for b in files.list_dirs(spark, f"{staged}/{a}")]
    if replaces is not None:
        folder = f"{list_col}={replaces[0]}/day={replaces[1]:%Y%m%d}"
        if folder not in written:
            write_csv(df.drop(list_col, day_col).where("false"), f"{staged}/{folder}")
            written.append(folder)
    for folder in written:
        files.swap_in(spark, f"{staged}/{folder}", f"{root.rstrip('/')}/{folder}")


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType, list_col: str = "list_name",
                   day_col: str = "job_date", list_name: str = "*", days: list[dt.date] | None = None) -> DataFrame:
    """Read every stored day of every list (or of one) as one table; list and day come from the folders.

    With ``days``, only the folders of these days are read.

    ``schema`` lists the snapshot columns including ``day_col``; the result has them in
    that order followed by ``list_col``.
    """
    names = schema.fieldNames()
    if not files.exists(spark, root):
        return empty(spark, T.StructType(schema.fields + [T.StructField(list_col, T.StringType())]))
    in_files = [f for f in schema.fields if f.name != day_col]
    full = T.StructType(in_files + [T.StructField(list_col, T.StringType()), T.StructField("day", T.StringType())])
    rows = (
        spark.read.options(**_READ_OPTIONS).option("basePath", root).schema(full)
        .csv(f"{root.rstrip('/')}/{list_col}={list_name}/day=*")
    )
    if days is not None:
        rows = rows.where(F.col("day").isin([f"{d:%Y%m%d}" for d in days]))
    rows = rows.withColumn(day_col, F.to_date(F.col("day"), "yyyyMMdd"))
    return rows.select(*names, list_col)


def write_state(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace a CSV state folder (such as the registry) safely and return it re-read."""
    staged = files.staging_path(path)
    write_csv(df, staged)
    files.swap_in(spark, staged, path)
    return read_csv(spark, path, df.schema)


def read_state_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV state folder; only a path that does not exist reads as empty.

    A folder that exists but holds malformed rows fails when read (FAILFAST).
    """
    if not files.exists(spark, path):
        return empty(spark, schema)
    return read_csv(spark, path, schema)
