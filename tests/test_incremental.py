"""Incremental merges rewrite only touched partitions and give the same tables as a full merge."""

from __future__ import annotations

import os

import pytest

from reelhouse import schemas
from reelhouse.plans import details, refine
from reelhouse.plans.catalogue import Catalogue
from reelhouse.plans.reference_sql import all_queries
from reelhouse.sources import tables
from tests.compare import data_dir, diff, duckdb_rows


def publish(spark, folder, warehouse, name, schema, layout):
    cat = Catalogue(spark, folder, warehouse)
    tables.replace_table(spark, cat.read(name), cat.path(name), schema, layout)
    return cat.path(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_merge_on_published_bronze(spark, scratch, scale):
    folder = data_dir(scale)
    path = publish(spark, folder, scratch, "movie_details", schemas.MOVIE_DETAILS, details.DETAILS_LAYOUT)
    days_before = set(os.listdir(path))
    got = details.details_changed_merge(spark, folder, warehouse=scratch).collect()
    want = duckdb_rows(folder, all_queries()["details_changed_merge"])
    assert not diff(got, want), diff(got, want)
    replaced = os.listdir(os.path.join(path, "_replaced")) if os.path.isdir(os.path.join(path, "_replaced")) else []
    assert len(replaced) < len(days_before) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_refresh_on_published_silver(spark, scratch, scale):
    folder = data_dir(scale)
    publish(spark, folder, scratch, "details_silver", schemas.DETAILS_SILVER, refine.SILVER_LAYOUT)
    got = refine.details_silver_refresh(spark, folder, warehouse=scratch).collect()
    want = duckdb_rows(folder, all_queries()["details_silver_refresh"])
    assert not diff(got, want), diff(got, want)
    again = refine.details_silver_refresh(spark, folder, warehouse=scratch).collect()
    assert not diff(again, got)
