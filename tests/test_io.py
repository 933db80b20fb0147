"""Round trips of the CSV snapshot and state formats, and table replacement."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.sources import csv, tables

SNAPSHOT = T.StructType([f for f in schemas.LIST_SNAPSHOTS.fields if f.name != "list_name"])


def test_snapshot_text_survives(spark, scratch):
    # Titles made up for the test: separators, quotes, newlines, accents, scripts, spaces.
    titles = ['a;b', 'say "hi"', "line1\nline2", "Ação", "風の谷", " edge ", "", None, "back\\slash"]
    rows = [(1, "favorites", dt.date(2026, 1, 1), i, t, t, 1.5) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, schemas.LIST_SNAPSHOTS)
    root = f"{scratch}/snapshots"
    csv.write_snapshots(spark, df, root)
    back = {r.id: r.title for r in csv.read_snapshots(spark, root, SNAPSHOT).collect()}
    expected = {i: (t if t != "" else None) for i, t in enumerate(titles)}
    assert back == expected
    assert os.path.isdir(f"{root}/list_name=favorites/day=20260101")


def test_same_day_rewrite_replaces_only_that_day(spark, scratch):
    root = f"{scratch}/snapshots"
    day1 = spark.createDataFrame([(1, "watchlist", dt.date(2026, 1, 1), 1, "a", "a", None)], schemas.LIST_SNAPSHOTS)
    day2 = spark.createDataFrame([(1, "watchlist", dt.date(2026, 1, 2), 2, "b", "b", None)], schemas.LIST_SNAPSHOTS)
    rerun = spark.createDataFrame([(1, "watchlist", dt.date(2026, 1, 2), 3, "c", "c", None)], schemas.LIST_SNAPSHOTS)
    for df in (day1, day2, rerun):
        csv.write_snapshots(spark, df, root)
    assert sorted(r.id for r in csv.read_snapshots(spark, root, SNAPSHOT).collect()) == [1, 3]


def test_byte_order_mark_is_harmless(spark, scratch):
    folder = f"{scratch}/bom/list_name=rated/day=20260101"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8-sig") as out:
        out.write('account_id;id;original_title;title;rating\n1;2;"Ação";"x;y";7.5\n')
    back = csv.read_snapshots(spark, f"{scratch}/bom", SNAPSHOT).collect()
    assert [(r.id, r.original_title, r.title, r.rating, r.job_date) for r in back] == [
        (2, "Ação", "x;y", 7.5, dt.date(2026, 1, 1))
    ]


def test_state_missing_is_empty_and_corrupt_fails(spark, scratch):
    assert csv.read_state_or_empty(spark, f"{scratch}/absent", schemas.SOURCE_REGISTRY).count() == 0
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w") as out:
        out.write("kind;id;insertion_date;source_types\nmovie;notanumber;2026-01-01;rated\n")
    with pytest.raises(Exception):
        csv.read_state_or_empty(spark, f"{scratch}/bad", schemas.SOURCE_REGISTRY).collect()


def test_replace_table_reading_itself(spark, scratch):
    path = f"{scratch}/t"
    schema = T.StructType([T.StructField("id", T.LongType())])
    tables.replace_table(spark, spark.createDataFrame([(1,), (2,)], schema), path, schema)
    current = tables.read_table(spark, path, schema)
    doubled = current.selectExpr("id * 10 AS id").unionByName(current)
    out = tables.replace_table(spark, doubled, path, schema)
    assert sorted(r.id for r in out.collect()) == [1, 2, 10, 20]


def test_export_read_fails_on_missing_day_and_bad_line(spark, scratch):
    import gzip
    import json

    from reelhouse.sources import exports

    day = dt.date(2026, 12, 1)
    # Export lines made up for the test, one repeated.
    lines = [{"id": 1, "original_title": "A", "popularity": 1.5, "adult": False, "video": False},
             {"id": 2, "original_title": "B", "popularity": 0.5, "adult": True, "video": False},
             {"id": 2, "original_title": "B", "popularity": 0.5, "adult": True, "video": False}]
    with gzip.open(f"{scratch}/{exports.export_name(day)}", "wt") as out:
        out.write("\n".join(json.dumps(x) for x in lines) + "\n")
    got = exports.read_export(spark, scratch, day)
    assert sorted(r.id for r in got.collect()) == [1, 2, 2]
    assert {r.export_date for r in got.collect()} == {day}
    with pytest.raises(exports.MissingExportFile):
        exports.read_export(spark, scratch, dt.date(2026, 12, 2))
    bad_day = dt.date(2026, 12, 3)
    with gzip.open(f"{scratch}/{exports.export_name(bad_day)}", "wt") as out:
        out.write('{"id": 3}\n{"id": 4, "original_title": \n')
    with pytest.raises(Exception):
        exports.read_export(spark, scratch, bad_day).collect()


def test_staging_csv_round_trip(spark, scratch):
    from pyspark.sql import functions as F

    from reelhouse.functions import wall_clock
    from reelhouse.sources import exports

    stamp = dt.datetime(2026, 12, 1, 9, 30, 15, 123456)
    df = spark.createDataFrame([(1, "daily_dump", stamp)], schemas.ID_HISTORY)
    exports.write_staging_csv(df, f"{scratch}/staging")
    back = exports.read_csv_inferred(spark, f"{scratch}/staging").collect()
    assert back[0]["id"] == 1 and back[0]["source_type"] == "daily_dump"
    naive = df.select(wall_clock("data_processamento").alias("t"), F.to_date(wall_clock("data_processamento")).alias("d")).first()
    assert naive.t == stamp and naive.d == stamp.date()
