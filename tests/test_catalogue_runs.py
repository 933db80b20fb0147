"""The catalogue's entry points, from the landed inputs alone and day after day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import details, runs
from reelhouse.plans.catalogue import Catalogue, max_time
from tests.compare import data_dir, normalise

INPUTS = ("id_exports", "page_responses", "detail_responses")


def linked(scratch, names):
    """A folder with some of the landed tables."""
    for name in names:
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_first_run_then_daily_run(spark, scratch):
    root, warehouse = linked(scratch, INPUTS), f"{scratch}/warehouse"
    first = runs.catalogue_first_run(spark, root, warehouse=warehouse)
    rows = first.collect()
    cat = Catalogue(spark, root, warehouse)
    run_time = max_time(cat.read("detail_responses"), "requested_at")
    ids = sorted(r.id for r in rows)
    assert ids and len(ids) == len(set(ids))
    for name in ("details_silver", "movie_dim", "movie_facts"):
        assert sorted(r.id for r in cat.read(name).select("id").collect()) == ids
    assert first.where(F.unix_micros("updated_date") != F.unix_micros(F.lit(run_time))).isEmpty()
    before = {name: normalise(cat.read(name).collect()) for name in runs.KEPT}
    runs.catalogue_daily_run(spark, root, warehouse=warehouse)
    after = {name: normalise(cat.read(name).collect()) for name in runs.KEPT}
    assert before == after
    with pytest.raises(ValueError):
        runs.catalogue_first_run(spark, root, warehouse=warehouse)


def test_first_run_needs_every_input(spark, scratch):
    with pytest.raises(Exception, match="page_responses"):
        runs.catalogue_first_run(spark, linked(scratch, ("id_exports", "detail_responses")), warehouse=f"{scratch}/warehouse")


def test_an_answer_with_another_document_is_loaded_once(spark, scratch):
    """Movie 1 was answered with a made-up document of movie 2."""
    body = '{"id": 2, "title": "made up"}'
    spark.sql(f"SELECT 5L request_id, 1L movie_id, timestamp'2026-12-01' requested_at, 1 attempt, 200 status, '{body}' body"
              ).write.parquet(f"{scratch}/detail_responses.parquet")
    spark.createDataFrame([(1, "daily_dump", None)], schemas.ID_HISTORY).write.parquet(f"{scratch}/id_history.parquet")
    loaded = [details.details_new_load(spark, scratch, warehouse=f"{scratch}/w").count() for _ in range(3)]
    assert loaded == [1, 0, 0]
