"""Daily id exports: day-over-day changes, vanished ids and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.relational import scalar
from reelhouse.plans.catalogue import Catalogue

# Relative standard deviation of the distinct-count sketch (well inside a 3% bound).
DISTINCT_RSD = 0.005


def daily_delta(exports: DataFrame) -> DataFrame:
    """Per export day: distinct ids, lines, repeats, and ids added or removed since the
    previous present export day (missing days are skipped, not treated as empty).

    Each id is counted under a day and the id's own day before. An id is carried over from one
    export to the next if its own day before is the export before; all else follows from these
    counts, one for each pair of days, so the export is read once.
    """
    daily = exports.groupBy("id", "export_date").agg(F.count(F.lit(1)).alias("lines"))
    before = F.lag("export_date").over(Window.partitionBy("id").orderBy("export_date"))
    pairs = daily.withColumn("before", before).groupBy("export_date", "before").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("lines").alias("lines")
    )
    days = pairs.groupBy("export_date").agg(
        F.sum("ids").alias("ids"), F.sum("lines").alias("lines"), F.collect_list(F.struct("before", "ids")).alias("pairs")
    )
    # One row per export day.
    order = Window.orderBy("export_date")
    known = days.select("*", F.lag("export_date").over(order).alias("last_day"), F.lag("ids", 1, 0).over(order).alias("last_ids"))
    from_last = F.filter("pairs", lambda p: p["before"] == F.col("last_day"))
    carried = F.aggregate(from_last, F.lit(0).cast("long"), lambda total, p: total + p["ids"])
    return known.select(
        "export_date", "ids", "lines", (F.col("lines") - F.col("ids")).alias("repeated"),
        (F.col("ids") - carried).alias("added"), (F.col("last_ids") - carried).alias("removed"),
    )


def export_daily_delta(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of the id export."""
    return daily_delta(Catalogue(spark, root).read("id_exports"))


def vanished_ids(exports: DataFrame) -> DataFrame:
    """Ids seen in an earlier export but missing from the latest, with their last export day."""
    latest = scalar(exports, F.max("export_date"))
    last = exports.groupBy("id").agg(F.max("export_date").alias("last_export"))
    return last.where(F.col("last_export") < F.lit(latest))


def export_vanished_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from the latest export."""
    return vanished_ids(Catalogue(spark, root).read("id_exports"))


def export_distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ids per export day (HyperLogLog++ sketch; repeats never inflate it)."""
    exports = Catalogue(spark, root).read("id_exports")
    return exports.groupBy(F.col("export_date").alias("day")).agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("long").alias("ids")
    )
