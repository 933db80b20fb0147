"""Running a stream to completion and keeping its current state as a changelog table.

Each micro-batch's changed rows are written to ``<table>/batch_id=<n>``. Writing a batch
replaces only that batch's own folder, so a batch replayed after a failure leaves one
copy; the checkpoint folder holds source offsets and aggregation state, so a restart
resumes where the last committed batch ended. The current table is, per key, the row of
the newest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import files


#: Batch id of the first folded changelog; later ones count up from it, stream batches from 0.
FOLDED = -(10**12)


def file_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in folder ``root``.

    The table may be one file, several files ``<name>*.parquet``, or a folder of that name;
    new files are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_to_completion(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "update") -> None:
    """Process everything available now (resuming from the checkpoint) and stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__n", F.row_number().over(w)).where("__n = 1").select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Fold a changelog into one batch holding the current row per key.

    The current rows are written under a negative id, which no stream batch can have: a batch
    replayed after a failure is then added to them and doesn't replace them. The folded batch
    moves in before the others are moved into the hidden ``_replaced`` folder (kept, not
    deleted). It counts as newer than earlier folded ones and older than any stream batch, so a
    stop at any point leaves every current row. Run it between stream runs, not during one.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = [name for name in files.list_dirs(spark, path) if name.startswith("batch_id=")]
    if len(batches) <= 1:
        return current(spark, path, schema, keys)
    snapshot = current(spark, path, schema, keys)
    folded = max([FOLDED, *[int(name.removeprefix("batch_id=")) + 1 for name in batches if name.startswith("batch_id=-")]])
    staged = files.staging_path(f"{path}/batch_id={folded}")
    snapshot.write.mode("error").parquet(staged)
    files.swap_in(spark, staged, f"{path}/batch_id={folded}")
    for name in batches:
        files.move_aside(spark, f"{path}/{name}")
    return current(spark, path, schema, keys)
