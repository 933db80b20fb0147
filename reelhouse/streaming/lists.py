"""Silver list tables kept current from a stream of landed list pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import lenient_double, whole_number
from reelhouse.operators import paging
from reelhouse.operators.history import first_and_last, replace_days
from reelhouse.operators.paging import item_field
from reelhouse.plans.lists import LIST_STATE, LISTS, MEMBER, RUN_KEY, one_list_view, silver_lists
from reelhouse.session import apply_settings, new_run_dir
from reelhouse.sources import files, tables
from reelhouse.streaming.sink import file_stream, run_to_completion

#: Lists that silver tables are made of, by endpoint.
SILVER_LISTS = {LISTS[name].endpoint: name for name in ("favorites", "now_playing", "rated", "watchlist")}
SILVER_VIEW = schemas.ddl(
    "list_name STRING, account_id BIGINT, id BIGINT, title STRING, rating DOUBLE, first_date DATE, last_date DATE"
)


def list_name() -> Column:
    """The list of a row's endpoint."""
    return F.create_map(*[F.lit(x) for pair in SILVER_LISTS.items() for x in pair])[F.col("endpoint")]


def snapshots(read: paging.PagedRead) -> DataFrame:
    """The items of all good runs, in the columns of the membership history."""
    rating = F.when(F.col("list_name") == "rated", lenient_double(item_field("rating")))
    return read.items.withColumn("list_name", list_name()).select(
        "account_id", "list_name", F.col("run_date").alias("job_date"), whole_number(item_field("id")).alias("id"),
        item_field("original_title").alias("original_title"), item_field("title").alias("title"), rating.alias("rating"),
    )


def lists_stream_silver(spark: SparkSession, root: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed list pages as a stream, keeping the rows of the four silver list tables current.

    A run counts once all its pages are good, and a page that lands later can complete, change or
    spoil it. Each micro-batch therefore stores its pages, reads the run days it touches anew, and
    replaces these days in each member's set of days; the silver rows follow from the sets.
    Neither other days nor the history are read. A batch that is repeated starts from the sets
    before it, so order, batches and restarts don't change the result.
    """
    apply_settings(spark)
    base = state_dir.rstrip("/") if state_dir else new_run_dir(spark, "lists_stream_silver")
    landed, states, silver = f"{base}/responses", f"{base}/members", f"{base}/silver"
    stream = file_stream(spark, root, "page_responses", schemas.PAGE_RESPONSES, max_files_per_trigger)
    made: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{landed}/batch_id={batch_id}")
        # The run days of one batch: a short list, used to prune the stored responses.
        days = [r.run_date for r in batch.select("run_date").distinct().collect()]
        stored = spark.read.schema(schemas.PAGE_RESPONSES).option("basePath", landed).parquet(landed).where(
            F.col("run_date").isin(days) & (F.col("batch_id") <= batch_id)
        ).dropDuplicates(["response_id"])
        read = paging.read_counted(stored, list(SILVER_LISTS))
        stated = read.runs.select(list_name().alias("list_name"), "account_id", F.col("run_date").alias("job_date"))
        earlier = [n for n in (int(d.removeprefix("batch_id=")) for d in files.list_dirs(spark, states)) if n < batch_id]
        before = f"{states}/batch_id={max(earlier)}" if earlier else None
        state = spark.read.schema(LIST_STATE).parquet(before) if before else tables.empty(spark, LIST_STATE)
        path = f"{states}/batch_id={batch_id}"
        replace_days(state, snapshots(read), stated, MEMBER, RUN_KEY[:2], "job_date").write.mode("overwrite").parquet(path)
        now = first_and_last(spark.read.schema(LIST_STATE).parquet(path), MEMBER, "job_date")
        tables.replace_table(spark, one_list_view(silver_lists(now)), silver, SILVER_VIEW)
        made.append(path)
        if len(made) > 2:  # a repeated batch needs the state before it
            files.delete_own(spark, made.pop(0))

    run_to_completion(stream.where(F.col("endpoint").isin(*SILVER_LISTS)), process, f"{base}/checkpoint", "append")
    return tables.read_table(spark, silver, SILVER_VIEW)
