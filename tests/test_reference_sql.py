"""Every job with reference SQL returns the same rows as the SQL, on two scales of data."""

from __future__ import annotations

import pytest

from reelhouse.plans import accounts, details, exports, lists, lookups, paged, popular, refine, repair, reports
from reelhouse.plans.reference_sql import all_queries
from reelhouse.streaming import jobs as streaming
from reelhouse.streaming import lists as streamed_lists
from tests.compare import data_dir, diff, duckdb_rows

MODULES = (details, exports, lists, lookups, paged, popular, refine, reports, streaming, streamed_lists, accounts, repair)
# Jobs that must refuse the odd tables: silver there holds a repeated id, and the
# dimension upsert fails rather than pick one of the rows.
REFUSES_ODD = {"movie_dim_upsert"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    got = job(name)(spark, folder).collect()
    want = duckdb_rows(folder, all_queries()[name])
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(set(all_queries()) - REFUSES_ODD))
def test_matches_reference_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    got = job(name)(spark, folder).collect()
    want = duckdb_rows(folder, all_queries()[name])
    assert not diff(got, want), diff(got, want)


def test_dimension_upsert_refuses_repeated_source_ids(spark):
    from reelhouse.operators.merge import DuplicateSourceKeys

    with pytest.raises(DuplicateSourceKeys):
        refine.movie_dim_upsert(spark, data_dir("odd")).collect()


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_reference_sql_names_the_same_columns(spark, name):
    import duckdb

    from tests.compare import CATALOGUE_TABLES

    folder = data_dir("sf0.001")
    con = duckdb.connect()
    for table in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in con.execute(all_queries()[name]).description]
    assert names == job(name)(spark, folder).columns
