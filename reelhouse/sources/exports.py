"""The daily id export: a dated, gzipped JSON-lines file, and its staging CSV.

The export is named by its day (``movie_ids_MM_dd_yyyy.json.gz``). It is read with a
declared schema in fail-fast mode, so a missing file or a malformed line fails the run
instead of silently loading a partial export. Gzip files are not splittable, so each file
is read by one task; a day's export is one file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import files

# One export line: only the id is used downstream; other fields are ignored.
EXPORT_LINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("video", T.BooleanType()),
])


def export_name(day: dt.date) -> str:
    """File name of a day's export (``movie_ids_MM_dd_yyyy.json.gz``)."""
    return f"movie_ids_{day:%m_%d_%Y}.json.gz"


class MissingExportFile(FileNotFoundError):
    """Raised when the export of a day has not landed."""


def read_export(spark: SparkSession, folder: str, day: dt.date, schema: T.StructType = EXPORT_LINE) -> DataFrame:
    """Read a day's export lines with ``export_date`` added; missing file or bad line fails."""
    path = f"{folder.rstrip('/')}/{export_name(day)}"
    if not files.exists(spark, path):
        raise MissingExportFile(path)
    lines = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return lines.withColumn("export_date", F.lit(day))


def write_staging_csv(df: DataFrame, path: str) -> None:
    """Write comma CSV with a header and full timestamps into a new folder."""
    (df.write.mode("error").option("header", "true").option("sep", ",")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read CSV with a header, detecting column types (for loose staging files)."""
    return spark.read.option("header", "true").option("sep", sep).option("inferSchema", "true").csv(path)
