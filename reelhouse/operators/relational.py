"""Keyed selections, anti joins, audits and rankings.

All operators take keys and orderings as arguments. Top-1-per-key uses ``row_number``
over a key window so Spark plans a partial group limit before the shuffle; aggregates are
written as built-in aggregations so partial (map-side) aggregation absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (give descending, NULLs-last orders)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def newest_first(*columns: str) -> list[Column]:
    """Descending orderings with NULL lowest, for ``latest_per_key``."""
    return [F.col(c).desc_nulls_last() for c in columns]


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "qtd") -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def missing_keys(universe: DataFrame, loaded: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Distinct non-null keys of ``universe`` with no row in ``loaded``.

    With ``null_aware`` the result follows SQL ``NOT IN``: a single NULL key in ``loaded``
    empties it. The NULL test is a pushed-down ``IS NULL`` scan that stops at the first
    hit; the anti join itself is a shuffle join that scales with both sides.
    """
    result = universe.select(key).where(F.col(key).isNotNull()).distinct().join(
        loaded.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )
    if null_aware and not loaded.select(key).where(F.col(key).isNull()).limit(1).isEmpty():
        return result.limit(0)
    return result


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of k rows per
    partition, so only k rows ever reach the final ranking.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group numbered 1..k (partial group limit before shuffle)."""
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def scalar(df: DataFrame, expr: Column):
    """Evaluate a one-row aggregate and return its value to the caller.

    Used for run parameters such as a high-water mark so that they reach the scans as
    literals (enabling filter pushdown and row-group skipping).
    """
    return df.agg(expr.alias("v")).first()["v"]


def count_rows(**frames: DataFrame) -> list[tuple[str, int]]:
    """Row counts of named frames, for run reports."""
    return [(name, frame.count()) for name, frame in frames.items()]
