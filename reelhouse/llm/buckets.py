"""Candidate buckets: rows that share a key meet in one task, however common the key is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one key that a task compares with each other; larger groups are dealt in tiles.
TILE = 2048


def deal(rows: DataFrame, member: str, tile: int = TILE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the rows whose ``key`` has company and give each the ``cell`` it is compared in.

    ``rows`` holds ``key``, ``members`` (the number of rows with that key) and ``member``. A key
    with up to ``tile`` members is one cell. The members of a larger one are split into parts,
    and every pair of parts is a cell, so each pair of members still meets somewhere and no
    task holds more than about two parts. ``keep`` may name ``key``, ``own`` (a member's part) and
    ``other`` (the part it meets in the cell), which are dropped otherwise.
    """
    dealt = (
        rows.where("members > 1")
        .withColumn("parts", F.ceil(F.col("members") / tile).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    )
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    cell = F.when(F.col("parts") == 1, F.col("key")).otherwise(cell)
    return dealt.withColumn("cell", cell).drop(*[c for c in ("key", "parts", "own", "other", "members") if c not in keep])


def spanning_links(members: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect the clusters among ``members`` without listing all their pairs.

    ``near(at, others)`` says which of the others are linked to ``at``. A member is compared
    only with those that no cluster has reached yet.
    """
    left: list[int] = []
    right: list[int] = []
    waiting = members
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            hit = near(at, waiting)
            found, waiting = waiting[hit].tolist(), waiting[~hit]
            left.extend([at] * len(found))
            right.extend(found)
            reached.extend(found)
    return left, right


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that the rows of one key are never divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[held[-1].num_rows - 1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        first_of_last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if first_of_last:
            yield pa.Table.from_batches([*held, batch.slice(0, first_of_last)])
            held = []
        held.append(batch.slice(first_of_last))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.r_[starts[1:], len(keys)]
