"""SimHash near-duplicates, found with tables of distances to reference fingerprints.

A text's fingerprint has a bit for each of 64 votes of its hashed word shingles; texts whose
fingerprints differ in few bits are near-duplicates. Fingerprints are first gathered by parts
that must be equal: with ``max_bits`` differing bits spread over ``max_bits + 2`` parts, at
least two parts have none, so every link shares a pair of parts. Within such a bucket each
fingerprint has a row of precomputed distances to the reference fingerprints. By the triangle
inequality two fingerprints can't be nearer than the largest difference between their rows,
which discards most pairs; the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.buckets import deal, group_bounds, spanning_links, whole_groups
from reelhouse.llm.components import connected_components
from reelhouse.llm.storage import bound_batches, land

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
#: Fixed fingerprints from which all distances are measured.
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Buckets up to this size are compared all at once rather than one by one.
SMALL = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, width = ends - lengths, min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    votes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(votes), 65536):
        part = votes[at : at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(votes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row, in the order of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def link_groups(cells: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other in each cell.

    Large cells get a spanning tree of each cluster instead of all its pairs.
    """
    table = np.bitwise_count(marks[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    starts, ends = group_bounds(cells)
    small = np.repeat(ends - starts <= SMALL, ends - starts)
    left, right = [], []
    for step in range(1, SMALL):
        i = np.flatnonzero((cells[step:] == cells[:-step]) & small[step:])
        i = i[_near(table, marks, i, i + step, max_bits)]
        left.append(i), right.append(i + step)
    for a, b in zip(starts, ends):
        if b - a > SMALL:
            i, j = spanning_links(np.arange(a, b), lambda at, others: _near(table, marks, others, at, max_bits))
            left.append(np.array(i, np.int64)), right.append(np.array(j, np.int64))
    return np.concatenate(left), np.concatenate(right)


def _near(table: np.ndarray, marks: np.ndarray, i: np.ndarray, j: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Mask of the pairs within ``max_bits``: the distance tables discard, the bits decide."""
    at, j = np.arange(len(i)), np.broadcast_to(j, len(i))
    for k in range(table.shape[1]):
        at = at[np.abs(table[i[at], k] - table[j[at], k]) <= max_bits]
    out = np.zeros(len(i), bool)
    out[at] = np.bitwise_count(marks[i[at]] ^ marks[j[at]]) <= max_bits
    return out


def fingerprint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to connect every cluster."""
    parts = max_bits + 2
    bounds = [round(64 * i / parts) for i in range(parts + 1)]
    piece = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(bounds, bounds[1:])
    ]
    keys = F.array(*[F.xxhash64(F.lit(i), F.lit(j), piece[i], piece[j]) for i, j in combinations(range(parts), 2)])
    rows = marks.select("fingerprint", F.explode(keys).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            mark = table.column("fingerprint").to_numpy()
            i, j = link_groups(table.column("cell").to_numpy(), mark.view(np.uint64), max_bits)
            yield pa.record_batch([pa.array(mark[i]), pa.array(mark[j])], ["a", "b"])

    sizes = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    cells = deal(rows.join(sizes, "key"), "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row; ``component_id`` is the
    smallest id that can be reached. A null or empty text has fingerprint 0 and is linked like
    any other. Repeated rows stay repeated. A row without id belongs to its group but never
    names it, unless the group has no other (then the component is null). An empty table gives
    an empty result; other columns are ignored.
    """
    marked = land(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = land(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "first-ids")
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits), "a", "b")
    grouped = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
