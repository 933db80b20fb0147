"""Merges expressed as joins (plain Parquet has no MERGE statement).

Every merge returns the new table contents. Matching uses an equi-join on the keys, so
NULL keys never match. A full outer join with presence flags lets a NULL in the source
overwrite the target, which ``coalesce(source, target)`` would not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import add_tags, earliest_date
from reelhouse.operators.relational import duplicate_keys


class DuplicateSourceKeys(ValueError):
    """Raised when an upsert source holds a key more than once."""


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus the source rows whose keys the target lacks."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows)


def require_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key occurs twice in a merge source."""
    dup = duplicate_keys(source, keys, "n").limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"merge source holds key {dup[0].asDict()} {dup[0]['n']} times")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           keep: Sequence[str] = (), on_update: Mapping[str, Column] | None = None,
           on_insert: Mapping[str, Column] | None = None, check_unique: bool = True) -> DataFrame:
    """Update matching target rows from the source and insert the unmatched source rows.

    * Each target row whose key matches takes every column from the source row, NULLs
      included, except the ``keep`` columns, which keep the target value.
    * ``on_update`` gives expressions (over ``s.``/``t.`` columns) for matched rows.
    * Source rows with no target row are inserted; ``on_insert`` gives expressions for
      columns that need other values on insert.
    * Target rows with no source row are unchanged. Repeated target keys are each updated.

    The source must hold each key once (checked unless ``check_unique`` is false).
    """
    if check_unique:
        require_unique(source, keys)
    on_update = dict(on_update or {})
    on_insert = dict(on_insert or {})
    columns = target.columns
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t.__in_t").isNotNull()
    in_s = F.col("s.__in_s").isNotNull()
    out = []
    for c in columns:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}") if c in source.columns else F.lit(None)
        matched = on_update.get(c, tc if c in keep else sc)
        inserted = on_insert.get(c, sc)
        out.append(F.when(in_t & in_s, matched).when(in_t, tc).otherwise(inserted).cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def replace_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key is in the source by that source row; insert the rest."""
    return upsert(target, source.select(*target.columns), keys)


def tag_registry(registry: DataFrame, seen: DataFrame, day: Column) -> DataFrame:
    """Add list tags and a first-seen day to a provenance registry.

    ``registry`` has ``kind, id, insertion_date, source_types``; ``seen`` has ``kind, id,
    tag`` (any number of tags per id, repeats allowed). For a seen id with a row of its
    kind the tags are added to its tag set and its date becomes the earlier of the stored
    date and ``day`` (a stored NULL stays NULL). Unseen registry rows are unchanged; seen
    ids without a row are inserted with ``day`` and their sorted tags. All tags of a day
    are applied in one join, which equals applying them one list at a time.
    """
    tags = seen.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(
        F.array_sort(F.collect_set("tag")).alias("tags")
    )
    r = registry.withColumn("__in_r", F.lit(True)).alias("r")
    s = tags.alias("s")
    joined = r.join(s, (F.col("r.kind") == F.col("s.kind")) & (F.col("r.id") == F.col("s.id")), "full_outer")
    in_r = F.col("r.__in_r").isNotNull()
    in_s = F.col("s.tags").isNotNull()
    return joined.select(
        F.when(in_r, F.col("r.kind")).otherwise(F.col("s.kind")).alias("kind"),
        F.when(in_r, F.col("r.id")).otherwise(F.col("s.id")).alias("id"),
        F.when(in_r & in_s, earliest_date(F.col("r.insertion_date"), day))
        .when(in_r, F.col("r.insertion_date"))
        .otherwise(day)
        .cast("date")
        .alias("insertion_date"),
        F.when(in_r & in_s, add_tags(F.col("r.source_types"), F.col("s.tags")))
        .when(in_r, F.col("r.source_types"))
        .otherwise(F.array_join(F.col("s.tags"), ","))
        .alias("source_types"),
    )


def merge_partitions(target: DataFrame, source: DataFrame, keys: Sequence[str], partition: Column,
                     merge, columns: Sequence[str], stored_partition: Column | None = None) -> tuple[DataFrame, list]:
    """New contents of only the partitions a merge touches, and those partition values.

    ``merge(hit, source)`` returns the new versions of ``hit`` (target rows whose keys are
    in the source) plus inserted rows; ``partition`` computes a row's partition value
    from its columns. The touched partitions are those of the changed rows before and
    after the merge; every other partition keeps its files. ``stored_partition`` (the
    table's partition column, when ``target`` carries it) lets the re-read of touched
    partitions prune the others. Only the touched partition values reach the driver, at
    most one per partition of the table.
    """
    cols = list(columns)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    source_keys = source.select(*keys).where(not_null).distinct()
    base = target.select(*cols)
    hit = base.join(source_keys, list(keys), "left_semi")
    merged = merge(hit, source).select(*cols)
    touched = hit.select(partition.alias("p")).union(merged.select(partition.alias("p"))).distinct()
    values = [r.p for r in touched.collect()]
    pick = stored_partition if stored_partition is not None else partition
    held = pick.isin([v for v in values if v is not None])
    untouched = target.where(held | pick.isNull() if None in values else held).select(*cols).join(source_keys, list(keys), "left_anti")
    return untouched.unionByName(merged), values
