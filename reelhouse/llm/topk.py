"""Exact top-k search by inner product, with vectors grouped by length.

Vectors are sorted by length and stored in blocks. A query first meets the block of the longest
vectors, which gives a score that its k-th best result reaches at least. Against every other
block this score becomes a local cosine threshold. If no vector of the block is long enough to
reach it, the block is skipped. At a high threshold only vectors whose value on the query's
strongest coordinate allows such a cosine are left; at a low one length alone decides. What is
left is verified by full products, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import land, shuffle_width

BLOCK = 2048
#: From this local cosine threshold on, a coordinate prunes more than length does.
STEEP = 0.3
BLOCKS = "block long, dims int, longest double, ids binary, data binary"


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of one dimension, each sorted from the longest vector down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            size = np.diff(batch.column(1).offsets.to_numpy())
            every = batch.column(1).flatten().to_numpy().astype("<i8")
            start = np.r_[0, np.cumsum(size)[:-1]]
            for dims in np.unique(size):
                chosen = np.flatnonzero(size == dims)
                for at in range(0, len(chosen), BLOCK):
                    rows = chosen[at : at + BLOCK]
                    data = every[start[rows, None] + np.arange(dims)]
                    length = np.sqrt((data.astype(float) ** 2).sum(1))
                    order = np.argsort(-length, kind="stable")
                    row = [[int(ids[rows].min())], [int(dims)], [float(length.max(initial=0))]]
                    columns = [pa.array(r, t) for r, t in zip(row, (pa.int64(), pa.int32(), pa.float64()))]
                    columns += [pa.array([ids[rows][order].tobytes()]), pa.array([data[order].tobytes()])]
                    yield pa.record_batch(columns, ["block", "dims", "longest", "ids", "data"])

    return vectors.mapInArrow(run, BLOCKS)


def _read(ids: bytes, data: bytes, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(data, "<i8").reshape(-1, dims) if dims else np.zeros((len(ids) // 8, 0), np.int64)
    return np.frombuffer(ids, "<i8"), vectors, np.sqrt((vectors.astype(float) ** 2).sum(1))


def search_block(query: np.ndarray, length: float, least: float, vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the vectors, longest first, that may score ``least`` or more."""
    most, slack = len(vectors), 1e-9 * (1 + abs(least))
    if least > 0:
        most = int(np.searchsorted(-(lengths * length), -(least - slack), side="right"))
    at = np.arange(most)
    if most and least > 0 and length and (least / (length * lengths[0])) > STEEP:
        strong = int(np.abs(query).argmax())
        own = query[strong] / length
        part = vectors[:most, strong] / np.maximum(lengths[:most], 1e-300)
        reach = own * part + np.sqrt(max(0.0, 1 - own**2)) * np.sqrt(np.maximum(0.0, 1 - part**2))
        at = np.flatnonzero(reach * length * lengths[:most] >= least - slack - 1e-9 * length * lengths[:most])
    chosen = vectors if len(at) == len(vectors) else vectors[at]
    if length * lengths.max(initial=0) < 2**52:  # whole numbers stay exact in floating point
        return at, (chosen.astype(float) @ query.astype(float)).astype(np.int64)
    return at, chosen @ query


def _compare(pairs: DataFrame, k: int) -> DataFrame:
    """The up to ``k`` best vectors of a block for each query of a block, if they can matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for row in batch.to_pylist():
                ids, vectors, lengths = _read(row["ids"], row["data"], row["dims"])
                names, queries, sizes = _read(row["query_ids"], row["query_data"], row["dims"])
                least = np.frombuffer(row["least"], "<f8") if row["least"] else np.full(len(names), -np.inf)
                for name, query, size, bound in zip(names, queries, sizes, least):
                    if size * row["longest"] < bound * (1 - 1e-9):
                        continue
                    at, score = search_block(query, size, bound, vectors, lengths)
                    other = (ids[at] != name) & (score >= bound)
                    at, score = at[other], score[other]
                    best = np.lexsort((ids[at], -score))[:k]
                    out.append((np.full(len(best), name), ids[at][best], score[best]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vector_col`` holds arrays of whole numbers. Returns ``query_id, rank, vec_id, score``; ties
    go to the smaller id, and a query with fewer partners gets them all. Rows whose id or vector
    is null, or whose vector holds a null, take no part; vectors are compared with those of the
    same dimension. Rows with the query's own id are never its results; other repeated ids are
    results as often as they occur.
    """
    width = shuffle_width(vectors.sparkSession)
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    chosen = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("asks")
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    ordered = chosen.withColumn("norm", norm).repartitionByRange(width, F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    blocks = land(_blocks(ordered.select("id", "vector")), "vector-blocks")
    queries = _blocks(chosen.where("asks").select("id", "vector")).select(
        "dims", F.col("ids").alias("query_ids"), F.col("data").alias("query_data")
    )
    queries = land(queries, "query-blocks")

    # The block of the longest vectors of each dimension gives every query its first bound.
    first = blocks.groupBy("dims").agg(F.max_by(F.struct("longest", "ids", "data"), "longest").alias("b")).select("dims", "b.*")
    seeds = _compare(queries.join(first, "dims").withColumn("least", F.lit(None).cast("binary")), k)
    bounds = seeds.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)

    def with_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = {b["query_id"]: b["least"] for b in row["bounds"]}
                least = np.array([known.get(i, -np.inf) for i in np.frombuffer(row["query_ids"], "<i8").tolist()], "<f8")
                yield pa.record_batch(
                    [pa.array([row["dims"]], pa.int32()), *[pa.array([x]) for x in (row["query_ids"], row["query_data"], least.tobytes())]],
                    ["dims", "query_ids", "query_data", "least"],
                )

    # A query block is small, so its bounds are gathered beside it.
    named = queries.withColumn("head", F.xxhash64("dims", "query_ids"))
    members = seeds_of(named).join(bounds, "query_id").groupBy("head").agg(F.collect_list(F.struct("query_id", "least")).alias("bounds"))
    ready = named.join(members, "head", "left").withColumn("bounds", F.coalesce("bounds", F.array()))
    ready = ready.select("dims", "query_ids", "query_data", "bounds").mapInArrow(
        with_bounds, "dims int, query_ids binary, query_data binary, least binary"
    )
    spread = ready.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    pairs = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(width)).cast("int")).join(spread, ["part", "dims"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = _compare(pairs, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def seeds_of(named: DataFrame) -> DataFrame:
    """``head, query_id`` of every query in the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for head, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(ids, "<i8")
                yield pa.record_batch([pa.array(np.full(len(found), head)), pa.array(found)], ["head", "query_id"])

    return named.select("head", "query_ids").mapInArrow(run, "head long, query_id long")
