"""Documents packed into training sequences of a fixed length, by cutting-stock patterns.

A document gives as many full sequences as it fills; its rest is packed with other rests. How
the rests combine is a cutting-stock problem over the histogram of their lengths: a linear
program chooses how often each pattern of lengths is used, and a knapsack over the program's
prices finds the next pattern worth adding. The rounded patterns are then given to documents
by their rank among those of equal length. The few rests without a pattern are laid end to end
and cut, the last of them at powers of two, so that they need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, land, shuffle_width

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Rests that are laid end to end in one stream before they are cut.
STREAM = 1000


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the room: its value and counts."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        value[space] = value[space - 1]
        fits = sizes <= space
        if fits.any():
            worth = np.where(fits, value[space - np.minimum(sizes, space)] + prices, -1.0)
            best = int(worth.argmax())
            if worth[best] > value[space] + 1e-12:
                value[space], last[space] = worth[best], best
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            counts[last[space]] += 1
            space -= int(sizes[last[space]])
    return float(value[room]), counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often each is used, rounded down.

    Starts from patterns of one size each and exchanges them for those the knapsack finds,
    until no plan can need fewer sequences by more than the share ``gap``. Prices are held
    near those that gave the best bound so far, since they swing widely otherwise.
    """
    basis = np.diag(room // sizes).astype(float)
    ones, bound, centre = np.ones(len(sizes)), 0.0, None
    used = np.linalg.solve(basis, demand.astype(float))
    for _ in range(50 * len(sizes) + 50):
        prices = np.linalg.solve(basis.T, ones)
        for held in (0.8, 0.0):
            tried = prices if centre is None else held * centre + (1 - held) * prices
            value, column = best_pattern(sizes, tried, room)
            if (least := float(demand @ np.maximum(tried, 0)) / max(value, 1e-9)) > bound:
                bound, centre = least, np.maximum(tried, 0) / max(value, 1e-9)
            if column @ prices > 1 + 1e-9:
                break
        if column @ prices <= 1 + 1e-9 or used.sum() <= bound * (1 + gap):
            break
        change = np.linalg.solve(basis, column)
        steps = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(steps.argmin())] = column
        used = np.linalg.solve(basis, demand.astype(float))
    times = np.floor(np.maximum(used, 0) + 1e-6).astype(np.int64)
    patterns = basis.T.round().astype(np.int64)
    while ((over := times @ patterns - demand) > 0).any():  # by rounding errors only
        times[np.flatnonzero((patterns[:, over.argmax()] > 0) & (times > 0))[0]] -= 1
    return patterns, times


@dataclass
class Plan:
    """Where the rests of each size class go, by their rank in the class."""

    length: int
    grain: int
    sequences: int = 0
    #: For each class: ranks at which a pattern's documents end, copies in it, first sequence and slot.
    uses: dict[int, np.ndarray] = field(default_factory=dict)
    #: For each class: rests that have a pattern.
    placed: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, demand: dict[int, int], length: int, grain: int, min_fill: float) -> Plan:
        plan, sizes = cls(length, grain), np.array(sorted(demand), np.int64)
        if not len(sizes):
            return plan
        count, room = np.array([demand[int(s)] for s in sizes], np.int64), length // grain
        patterns, times = cutting_patterns(sizes, count, room)
        found: dict[int, list] = {int(s): [] for s in sizes}
        for pattern, n in zip(patterns, times):
            if n and pattern @ sizes >= min_fill * room:
                slot = 0
                for size, copies in zip(sizes.tolist(), pattern.tolist()):
                    if copies:
                        found[size].append((n * copies, copies, plan.sequences, slot))
                        slot += copies
                plan.sequences += int(n)
        for size, rows in found.items():
            table = np.array(rows, np.int64).reshape(-1, 4)
            table[:, 0] = np.cumsum(table[:, 0])
            plan.uses[size], plan.placed[size] = table, int(table[-1, 0]) if len(table) else 0
        return plan

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and slot of each rest; sequence -1 if it is to be cut."""
        sequence, slot = np.full(len(size), -1, np.int64), np.zeros(len(size), np.int64)
        for s in np.unique(size):
            at = np.flatnonzero((size == s) & (rank < self.placed.get(int(s), 0)))
            if len(at):
                table = self.uses[int(s)]
                row = np.searchsorted(table[:, 0], rank[at], side="right")
                within = rank[at] - np.r_[0, table[:, 0]][row]
                sequence[at] = table[row, 2] + within // table[row, 1]
                slot[at] = table[row, 3] + within % table[row, 1]
        return sequence, slot


def cut_points(start: int, end: int, total: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Cut a part of a stream of ``total`` ids: ``(sequence, offset, ids)`` of each piece.

    The stream is cut every ``length`` ids; what is left at its end is cut at powers of two.
    """
    sequence = min(start, total - total % length) // length
    base = sequence * length
    while start < end:
        room = length if base + length <= total else 1 << ((total - base).bit_length() - 1)
        if start < base + room:
            ids = min(end, base + room) - start
            yield sequence, start - base, ids
            start += ids
        base, sequence = base + room, sequence + 1


def pack(
    docs: DataFrame, encoder: Callable[[], Callable[[str], list[int]]], id_col: str = "doc_id", text_col: str = "text",
    length: int = 1024, end_id: int = 0, grain: int = 8, min_fill: float = 0.98,
) -> DataFrame:
    """Encode every document, add ``end_id`` and pack all ids into sequences of ``length``.

    ``encoder`` is called in each task and gives the function from a text to its ids. Returns a
    row for each piece: ``doc_id, start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens, sequence_id,
    offset``. Each id lies in one piece and a sequence has no gap. Rests are sorted into
    classes ``grain`` ids wide; patterns that fill less than ``min_fill`` aren't used. A null
    text is an empty one: a single end id. Repeated rows are packed as often as they occur, a
    null id is kept, and other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = encoder()
        for batch in batches:
            ids = [np.array([*run(t.as_py() or ""), end_id], "<u4") for t in batch.column(1)]
            # Two bytes hold the ids of most vocabularies; a wider id keeps four for its document.
            wide = [int(x.max()) > 0xFFFF for x in ids]
            data = [(x if w else x.astype("<u2")).tobytes() for x, w in zip(ids, wide)]
            columns = [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(wide), pa.array(data, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "wide", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encoded = texts.mapInArrow(encode, "doc_id long, doc_tokens long, wide boolean, ids binary")
    encoded = land(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    places = _places(encoded.select("row", "doc_id", "doc_tokens"), length, grain, min_fill)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u4" if row["wide"] else "<u2").astype("<u4")
                full = len(ids) // length
                parts = [(row["full_sequence"] + i, 0, length) for i in range(full)]
                if row["stream_ids"] is None:
                    parts += [(row["sequence"], row["at"], len(ids) % length)] * (len(ids) % length > 0)
                else:
                    points = cut_points(row["at"], row["at"] + len(ids) % length, row["stream_ids"], length)
                    parts += [(row["sequence"] + k, offset, n) for k, offset, n in points]
                start = 0
                for sequence, offset, n in parts:
                    out.append((row["doc_id"], start, n, zlib.crc32(ids[start : start + n].tobytes()), len(ids), sequence, offset))
                    start += n
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], names)

    return encoded.drop("doc_tokens").join(places, "row").mapInArrow(cut, PIECES)


def _places(rows: DataFrame, length: int, grain: int, min_fill: float) -> DataFrame:
    """Where each encoded document goes.

    Returns ``row, full_sequence`` (its first full sequence), ``sequence, at`` (sequence and
    offset of its rest) and ``stream_ids``, which is null unless the rest is to be cut: then
    ``at`` is its place in a stream of that many ids, whose first sequence is ``sequence``.
    """
    rest, width = F.col("doc_tokens") % length, shuffle_width(rows.sparkSession)
    rows = rows.select(
        "row", "doc_id", rest.alias("rest"), F.ceil(rest / grain).cast("int").alias("size"),
        F.floor(F.col("doc_tokens") / length).alias("full"), F.pmod(F.xxhash64("row"), F.lit(width)).alias("part"),
    )
    # Ranks are counted in parts, so that no task holds all documents of a common length.
    parts = rows.groupBy("size", "part").agg(F.count("*").alias("n"), F.sum("full").alias("full"), F.sum("rest").alias("rest"))
    parts = land(parts, "length-counts")
    classes = parts.groupBy("size").agg(*[F.sum(c).alias(c) for c in ("n", "full", "rest")]).orderBy("size").collect()
    plan = Plan.of({r["size"]: r["n"] for r in classes if r["size"]}, length, grain, min_fill)
    loose = sum(r["n"] - plan.placed.get(r["size"], 0) for r in classes if r["size"])
    streams, longest = loose // STREAM + 1, sum(r["rest"] for r in classes) // length + length.bit_length() + 1
    full_base = np.cumsum([plan.sequences, *[r["full"] for r in classes]])
    base = {r["size"]: int(b) for r, b in zip(classes, full_base)}

    def earlier(*keys: str, order: str) -> Window:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    bases = parts.select("size", "part", *[so_far(c, earlier("size", order="part")).alias(f"{c}_base") for c in ("n", "full")])
    inside = earlier("size", "part", order="row")
    ranked = rows.select("*", F.count("row").over(inside).alias("rank"), so_far("full", inside).alias("full_rank")).join(
        bases, ["size", "part"]
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rest, size, rank, full = [c.to_numpy() for c in batch.columns]
            sequence, slot = plan.place(size, rank)
            full = full + np.array([base[int(s)] for s in size], np.int64)
            sequence = np.where(size == 0, -2 - row, sequence)
            yield pa.record_batch([pa.array(x) for x in (row, rest, full, sequence, slot)], ["row", "rest", "full_sequence", "sequence", "slot"])

    assigned = land(
        ranked.select("row", "rest", "size", F.expr("rank + n_base"), F.expr("full_rank + full_base"))
        .mapInArrow(assign, "row long, rest long, full_sequence long, sequence long, slot long"), "assigned",
    )
    whole = assigned.where("sequence != -1").select(
        "row", "full_sequence", "sequence", so_far("rest", earlier("sequence", order="slot")).alias("at"),
        F.lit(None).cast("long").alias("stream_ids"),
    )
    loose_rows = assigned.where("sequence = -1").withColumn("stream", F.pmod(F.xxhash64("row"), F.lit(streams)))
    first = F.lit(int(full_base[-1])) + F.col("stream") * F.lit(int(longest))
    return whole.union(loose_rows.select(
        "row", "full_sequence", first, so_far("rest", earlier("stream", order="row")), F.sum("rest").over(Window.partitionBy("stream")),
    ))
