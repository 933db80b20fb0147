"""Snapshot-history reductions: first and last seen, newest value, spells and change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.relational import latest_per_key


def seen_range(df: DataFrame, keys: Sequence[str], day: str, first: str, last: str) -> DataFrame:
    """Earliest and latest day per key (NULL keys group together)."""
    return df.groupBy(*keys).agg(F.min(day).alias(first), F.max(day).alias(last))


def latest_new_value(df: DataFrame, keys: Sequence[str], values: Sequence[str], day: str,
                     first_seen: str, tiebreak: Sequence[Column]) -> DataFrame:
    """Per key, the value combination whose first appearance is newest.

    Rows are grouped by key and value; each group's first-seen day is its earliest day, so
    a value that returns after a change keeps its old first-seen day. The group with the
    latest first-seen day wins, ties broken by ``tiebreak``.
    """
    groups = df.groupBy(*keys, *values).agg(F.min(day).alias(first_seen))
    return latest_per_key(groups, keys, [F.col(first_seen).desc_nulls_last(), *tiebreak])


def membership_spells(members: DataFrame, list_keys: Sequence[str], member: str, day: str) -> DataFrame:
    """Maximal runs of consecutive snapshot days on which a member is present.

    A list's day sequence is its own distinct snapshot days, so a day with no snapshot at
    all neither breaks nor extends a run. The day index is computed on the distinct
    (list, day) pairs, joined back, and runs are found as gaps-and-islands per member.
    """
    present = members.select(*list_keys, member, day).distinct()
    days = present.select(*list_keys, day).distinct()
    day_index = days.withColumn(
        "__day_no", F.row_number().over(Window.partitionBy(*list_keys).orderBy(day))
    )
    indexed = present.join(day_index, [*list_keys, day])
    per_member = Window.partitionBy(*list_keys, member).orderBy("__day_no")
    islands = indexed.withColumn("__island", F.col("__day_no") - F.row_number().over(per_member))
    return islands.groupBy(*list_keys, member, "__island").agg(
        F.min(day).alias("spell_start"), F.max(day).alias("spell_end"), F.count(F.lit(1)).alias("snapshots")
    ).drop("__island")


def value_changes(daily: DataFrame, keys: Sequence[str], day: str, value: str,
                  old: str, new: str) -> DataFrame:
    """One row for each key's first day and for each day its value differs from the last.

    ``daily`` holds one value per key and day. NULL is a value of its own: NULL to NULL is
    no change.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    ordered = daily.withColumn("__prev", F.lag(value).over(w)).withColumn("__no", F.row_number().over(w))
    changed = ordered.where((F.col("__no") == 1) | ~F.col(value).eqNullSafe(F.col("__prev")))
    return changed.select(*keys, day, F.col("__prev").alias(old), F.col(value).alias(new))


def joined_runs(rows: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], count: str,
                within: Sequence[str] = ()) -> DataFrame:
    """Join neighbouring rows of a key that agree in ``values``: first time, and sum of ``count``.

    NULL equals only NULL. With ``within``, rows are joined only inside those groups; joining
    by day first keeps a key with very many rows from meeting in one task.
    """
    groups = [*keys, *within]
    w = Window.partitionBy(*groups).orderBy(time)
    state = F.struct(*values)
    started = rows.withColumn("__new", (~state.eqNullSafe(F.lag(state).over(w))).cast("long"))
    runs = started.withColumn("__run", F.sum("__new").over(w)).groupBy(*groups, "__run").agg(
        F.first(state).alias("__state"), F.min(time).alias(time), F.sum(count).alias(count)
    )
    return runs.select(*groups, "__state.*", time, count)


def day_sets(rows: DataFrame, values: Sequence[str], day: str) -> DataFrame:
    """Each distinct combination of ``values`` with the set of its days (``days``)."""
    return rows.groupBy(*values).agg(F.collect_set(day).alias("days"))


def replace_days(state: DataFrame, rows: DataFrame, stated: DataFrame, values: Sequence[str], owner: Sequence[str],
                 day: str) -> DataFrame:
    """Bring day sets up to date with new snapshots, whatever order their days arrive in.

    ``stated`` (``owner`` columns and ``day``) names the snapshots that ``rows`` give in full;
    what the state held of them is dropped. Only the state and the new rows are read, never the
    history, and the result equals ``day_sets`` over the whole history.
    """
    gone = stated.groupBy(*owner).agg(F.collect_set(day).alias("__gone"))
    left = state.join(gone, list(owner), "left").withColumn(
        "days", F.when(F.col("__gone").isNull(), F.col("days")).otherwise(F.array_except("days", "__gone"))
    )
    parts = left.select(*values, "days").unionByName(day_sets(rows, values, day))
    merged = parts.groupBy(*values).agg(F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"))
    return merged.where(F.size("days") > 0)


def first_and_last(state: DataFrame, values: Sequence[str], day: str) -> DataFrame:
    """The first and the last row of each combination; they decide every first, last and latest value."""
    ends = F.array_distinct(F.array(F.array_min("days"), F.array_max("days")))
    return state.select(*values, F.explode(ends).alias(day))
