"""Hard negatives from a forest of cover trees.

Vectors of one label that lie near each other form a cover tree. Every vector gets one more
coordinate, which makes all of them equally long; the nearest vectors are then those with the
highest inner products. A node covers its vectors by a radius, shorter on every level, so the
product of an anchor with its centre bounds the products with all of them. A search descends
into the most promising node first and leaves out nodes whose bounds lie outside the wanted
window of scores; what it reaches is verified by exact products.

The roots of all trees are compared with the anchors before any vectors are sent, so a tree only
meets the anchors that may find something in it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import land, shuffle_width

#: Vectors of one tree, and of a node that isn't divided further.
TREE, LEAF = 4096, 32
#: How much shorter the covering radius gets on each level.
SHRINK = 0.75
#: Vectors that near neighbours are gathered around before trees are built.
PIVOTS = 64
#: Roots that anchors are compared with at a time, and anchors that meet a tree in one task.
ROOTS, ANCHORS = 1024, 4096
FOREST = "tree long, label long, dims int, top double, root binary, radius double, ids binary, data binary, nodes binary"
NODE = np.dtype([("centre", "<i4"), ("first", "<i4"), ("end", "<i4"), ("child", "<i4"), ("children", "<i4"), ("radius", "<f8")])


@dataclass
class CoverTree:
    """Nodes in level order over vectors sorted so that each node's own lie together."""

    vectors: np.ndarray
    ids: np.ndarray
    nodes: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, ids: np.ndarray) -> CoverTree:
        flat = vectors.astype(float)
        norm = (flat**2).sum(1)
        level = np.column_stack([flat, np.sqrt(norm.max() - norm)])

        def away(centre: int, others: np.ndarray) -> np.ndarray:
            return np.sqrt(((level[others] - level[centre]) ** 2).sum(1))

        order, nodes = np.arange(len(ids)), []
        waiting = [(0, 0, len(ids), float(away(0, order).max()))]
        while waiting:
            below: list[tuple[int, int, int, float]] = []
            next_level = len(nodes) + len(waiting)
            for centre, first, end, radius in waiting:
                child, rest, at = next_level + len(below), order[first:end].copy(), first
                while end - first > LEAF and radius > 0 and len(rest):
                    far = away(rest[0], rest)
                    near = far <= radius * SHRINK
                    order[at : at + near.sum()] = rest[near]
                    below.append((rest[0], at, at + int(near.sum()), float(far[near].max())))
                    at, rest = at + int(near.sum()), rest[~near]
                nodes.append((centre, first, end, child, next_level + len(below) - child, radius))
            waiting = below
        table, place = np.array(nodes, NODE), np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        table["centre"] = place[table["centre"]]
        return cls(vectors[order], ids[order], table)

    def search(self, query: np.ndarray, length: float, own: int, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``, the ids and scores of the ``k`` best vectors but ``own``.

        Equal scores rank by ascending id.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        floor, nodes = low.astype(float), self.nodes
        slack = 1e-9 * (1 + length * np.sqrt(float((self.vectors[0].astype(float) ** 2).sum()) + nodes["radius"][0] ** 2))

        def reachable(most: np.ndarray, least: np.ndarray) -> np.ndarray:
            return ((most[:, None] + slack >= floor) & (least[:, None] - slack <= high)).any(1)

        root = float(self.vectors[nodes["centre"][0]] @ query)
        heap = [(-(root + length * nodes["radius"][0]), 0)]
        while heap:
            bound, n = heapq.heappop(heap)
            if -bound + slack < floor.min():
                break  # the most promising node has nothing to offer, nor have the others
            _, first, end, child, children, _ = nodes[n]
            if children:
                below = nodes[child : child + children]
                middle = (self.vectors[below["centre"]] @ query).astype(float)
                reach = length * below["radius"]
                chosen = np.flatnonzero(reachable(middle + reach, middle - reach))
                single = chosen[below["end"][chosen] - below["first"][chosen] == 1]
                for c in chosen[below["end"][chosen] - below["first"][chosen] > 1].tolist():
                    heapq.heappush(heap, (-(middle[c] + reach[c]), child + c))
                at = below["first"][single]
            else:
                at = np.arange(first, end)
            scores, ids = self.vectors[at] @ query, self.ids[at]
            for w in range(len(best)):
                new = (scores >= floor[w]) & (scores <= high[w]) & (ids != own)
                if new.any():
                    names, values = np.r_[best[w][0], ids[new]], np.r_[best[w][1], scores[new]]
                    order = np.lexsort((names, -values))[:k]
                    best[w] = names[order], values[order]
                    if len(order) == k:
                        floor[w] = max(floor[w], values[order][-1])
        return best


def plant(vectors: DataFrame) -> DataFrame:
    """Cover trees over ``id, label, vector``, one row each; a tree holds one label."""
    width = shuffle_width(vectors.sparkSession)
    pivots = [np.array(r.vector, float) for r in vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for vector in batch.column(2):
                own = np.array(vector.as_py(), float)
                far = [((own - p) ** 2).sum() if len(p) == len(own) else np.inf for p in pivots]
                near.append(int(np.argmin(far)))
            yield pa.record_batch([*batch.columns, pa.array(near, pa.int32())], ["id", "label", "vector", "near"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def tree() -> pa.RecordBatch:
            ids, data = np.array([r[0] for r in held], np.int64), np.array([r[2] for r in held], np.int64).reshape(len(held), -1)
            made = CoverTree.over(data, ids)
            top = float(np.sqrt((data.astype(float) ** 2).sum(1).max()))
            centre = made.vectors[made.nodes["centre"][0]].tobytes()
            values = [int(ids.min()), held[0][1], data.shape[1], top, centre, float(made.nodes["radius"][0])]
            values += [made.ids.tobytes(), made.vectors.tobytes(), made.nodes.tobytes()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, FOREST_TYPES)], FOREST_NAMES)

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if held and (len(held) == TREE or row[1] != held[0][1] or len(row[2]) != len(held[0][2])):
                    yield tree()
                    held = []
                held.append(row)
        if held:
            yield tree()

    keys = ["label", F.size("vector"), "near", "id"]
    near = vectors.select("id", "label", "vector").mapInArrow(gather, "id long, label long, vector array<long>, near int")
    rows = near.repartitionByRange(width, *keys).sortWithinPartitions(*keys)
    forest = rows.select("id", "label", "vector").mapInArrow(grow, FOREST)
    return land(forest.withColumn("tree", F.monotonically_increasing_id()), "cover-trees")


FOREST_NAMES = [c.split()[0] for c in FOREST.split(", ")]
FOREST_TYPES = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}[c.split()[1]] for c in FOREST.split(", ")]

#: What an anchor looks for: the windows of scores, and whether in its own label or in the others.
WANTED = "anchor long, label long, vector array<long>, low array<long>, high array<long>"


def meetings(forest: DataFrame, wanted: DataFrame, same_label: bool, nearest: bool) -> DataFrame:
    """``tree, anchor`` wherever a tree's bounds reach one of the anchor's windows.

    With ``nearest``, only the tree with the most promising root. Roots are compared in blocks,
    each of which meets a share of the anchors.
    """
    width = shuffle_width(forest.sparkSession)

    def compare(asked: pa.Table, roots: pa.Table) -> pa.Table:
        out: list[tuple] = []
        tree, label, dims = (roots.column(c).to_numpy() for c in ("tree", "label", "dims"))
        radius = roots.column("radius").to_numpy()
        centres = {d: np.stack([np.frombuffer(x, "<i8") for x, n in zip(roots.column("root").to_pylist(), dims) if n == d]).astype(float) for d in set(dims.tolist())}
        for anchor, own, vector, low, high in zip(*[asked.column(c).to_pylist() for c in ("anchor", "label", "vector", "low", "high")]):
            if len(vector) not in centres or not low:
                continue
            at = np.flatnonzero(dims == len(vector))
            query = np.array(vector, float)
            reach, middle = np.sqrt((query**2).sum()) * radius[at], centres[len(vector)] @ query
            slack = 1e-9 * (1 + np.abs(middle) + reach)
            fits = (middle + reach + slack >= min(low)) & (middle - reach - slack <= max(high))
            chosen = np.flatnonzero(fits & ((label[at] == own) == same_label))
            if nearest and len(chosen):
                chosen = chosen[[np.argmax(middle[chosen])]]
            out += [(int(t), anchor, float(m)) for t, m in zip(tree[at[chosen]], middle[chosen])]
        columns = zip(*out) if out else [[], [], []]
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["tree", "anchor", "middle"])

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    n_blocks = max(1, -(-forest.count() // ROOTS))
    blocks = forest.select("tree", "label", "dims", "root", "radius", F.pmod(F.xxhash64("tree"), F.lit(n_blocks)).cast("int").alias("block"))
    asked = wanted.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(width)).cast("int")).withColumn("block", each(n_blocks))
    blocks = blocks.withColumn("part", each(width))
    found = asked.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInArrow(
        compare, "tree long, anchor long, middle double"
    )
    if nearest:
        found = found.groupBy("anchor").agg(F.max_by("tree", F.struct("middle", "tree")).alias("tree"))
    return found.select("tree", "anchor")


def visit(forest: DataFrame, wanted: DataFrame, met: DataFrame, k: int) -> DataFrame:
    """``anchor, window, id, score``: up to ``k`` results of each window from each tree that was met.

    A tree that many anchors meet is sent to several tasks, each with a part of them.
    """
    met = land(met, "meetings")
    parts = met.groupBy("tree").agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("parts"))
    asked = met.join(parts, "tree").withColumn("part", F.pmod(F.xxhash64("anchor"), "parts").cast("int")).drop("parts").join(wanted, "anchor")
    trees = forest.join(parts, "tree").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))

    def search(asked: pa.Table, trees: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if asked.num_rows and trees.num_rows:
            row = trees.to_pylist()[0]
            ids, dims = np.frombuffer(row["ids"], "<i8"), row["dims"]
            tree = CoverTree(np.frombuffer(row["data"], "<i8").reshape(len(ids), dims), ids, np.frombuffer(row["nodes"], NODE))
            for anchor, vector, low, high in zip(*[asked.column(c).to_pylist() for c in ("anchor", "vector", "low", "high")]):
                query = np.array(vector, np.int64)
                length = float(np.sqrt((query.astype(float) ** 2).sum()))
                if length * row["top"] < 2**52:  # whole numbers stay exact in floating point, which is faster
                    tree.vectors, query = tree.vectors.astype(float, copy=False), query.astype(float)
                found = tree.search(query, length, anchor, np.array(low, np.int64), np.array(high, np.int64), k)
                for window, (names, scores) in enumerate(found):
                    for column, values in zip(out, (np.full(len(names), anchor), np.full(len(names), window), names, scores)):
                        column.append(values.astype(np.int64))
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["anchor", "window", "id", "score"])

    columns = ["tree", "part", "dims", "top", "ids", "data", "nodes"]
    return asked.groupBy("tree", "part").cogroup(trees.select(*columns).groupBy("tree", "part")).applyInArrow(
        search, "anchor long, window long, id long, score long"
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, id_col: str = "vec_id",
         label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score a little less than the positive.

    A positive is one of the anchor's ``positives`` best other rows of its label. Its negatives are
    the ``negatives`` best rows of other labels whose score is at most the positive's and at least
    ``least_percent`` of it. Scores are inner products of the whole numbers in ``vector_col``; equal
    ones rank by ascending id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label or vector, or a null in the vector, take no part.
    Vectors of different lengths never meet. Rows that share an anchor's id are neither its
    positives nor its negatives; an id should occur once. Other columns are ignored.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    chosen = rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"),
        is_anchor.alias("asks"),
    )
    chosen = land(chosen, "vectors")
    forest = plant(chosen)
    anchors = land(chosen.where("asks").select(F.col("id").alias("anchor"), "label", "vector"), "anchors")
    least, most = F.lit(-(2**62)), F.lit(2**62)
    wanted = anchors.select("*", F.array(least).alias("low"), F.array(most).alias("high"))
    # The nearest tree gives each anchor a score that its last positive reaches at least.
    seeds = visit(forest, wanted, meetings(forest, wanted, True, True), positives)
    known = seeds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= positives)
    wanted = land(anchors.join(known, "anchor", "left").select(
        "anchor", "label", "vector", F.array(F.coalesce("least", least)).alias("low"), F.array(most).alias("high")
    ), "wanted")
    best = land(_ranked(visit(forest, wanted, meetings(forest, wanted, True, False), positives), positives), "positives")

    window = F.struct("rank", F.expr(f"cast(ceil({least_percent} * score / 100.0bd) as long)").alias("low"), F.col("score").alias("high"))
    windows = best.where("score >= 0").groupBy("anchor").agg(F.array_sort(F.collect_list(window)).alias("w"))
    wanted = land(anchors.join(windows, "anchor").select("anchor", "label", "vector", "w.low", "w.high", "w.rank"), "windows")
    asked = wanted.drop("rank")
    found = _ranked(visit(forest, asked, meetings(forest, asked, False, False), negatives), negatives)
    named = found.join(wanted.select("anchor", F.posexplode("rank").alias("window", "place")), ["anchor", "window"])
    pairs = best.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
