"""Near-duplicate lines: every line that repeats an earlier one, up to a few edits, is removed.

Lines within ``max_edits`` edits are found by a segment-partition join. Cut a line into
``max_edits + 1`` segments: whatever the edits are, one segment stays whole, and it lies in the
other line at nearly the same place. So each line is listed under its segments, with its
length, and looked up under those substrings of its own that could be a segment of a line as
long or a little shorter. Lines that meet are compared by a bit-parallel edit distance that
looks only at a band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm.buckets import deal, group_bounds, whole_groups
from reelhouse.llm.components import connected_components
from reelhouse.llm.storage import bound_batches, land

#: Lines that a task remembers so as not to list their copies again.
REMEMBERED = 200_000
#: Lines of one segment that a task compares with each other.
TILE = 512
#: A short line may have one edit for so many of its characters.
CHARS_PER_EDIT = 10


def edit_distance(a: str, b: str, most: int) -> int:
    """Edits (insert, delete, replace a character) between two texts, or ``most + 1`` if more."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    same, end = 0, len(b)
    while same < end:  # length of the common start, by halving
        half = (same + end + 1) // 2
        same, end = (half, end) if a.startswith(b[:half]) else (same, half - 1)
    a, b = a[same:], b[same:]
    same, end = 0, len(b)
    while same < end:
        half = (same + end + 1) // 2
        same, end = (half, end) if a.endswith(b[len(b) - half :]) else (same, half - 1)
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not b:
        return min(len(a), most + 1)

    # Bit r of a column stands for row j - most + r of the distance table.
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + most)
    full, corner = (1 << (2 * most + 1)) - 1, 1 << (most + len(a) - len(b))
    up, down, distance = full & -(1 << (most + 1)), 0, len(a) - len(b)
    for j, c in enumerate(b):
        if j:
            up, down = up >> 1 | 1 << (2 * most), down >> 1
        else:
            up, down = up >> 1 | 1 << (2 * most), 0
        equal = places.get(c, 0) >> j & full
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        right, left = down | full & ~(diagonal | up), diagonal & up
        if not diagonal & corner:
            distance += 1
            if distance > most:
                return most + 1
        right = right << 1 & full | 1
        up, down = left << 1 & full | full & ~(diagonal | right), diagonal & right
    return distance


@lru_cache(1 << 12)
def segment_places(n: int, max_edits: int) -> list[tuple[slice, int, bool]]:
    """Where the segments (True) and lookups (False) of a line of ``n`` characters lie in its UTF-32 bytes.

    The number in between tells apart the lengths of lines and their segments.
    """
    parts, found = max_edits + 1, []
    for gap in range(max_edits + 1):
        short = n - gap  # the length of the line that is looked for
        for part in range(parts):
            start, end = short * part // parts, short * (part + 1) // parts
            rest = max_edits - part
            first = max(-part, gap - rest)
            for shift in range(first, min(part, gap + rest) + 1):
                at = start + shift
                if at >= 0 and at + end - start <= n:
                    found.append((slice(4 * at, 4 * (at + end - start)), short << 16 | part, not gap and not shift))
    return found


def segment_keys(line: str, max_edits: int) -> list[tuple[int, bool]]:
    """Hashes of a line's segments (True) and of the substrings it is looked up by (False)."""
    data = line.encode("utf-32-le", "replace")
    return [(xxh64_intdigest(data[place], seed), own) for place, seed, own in segment_places(len(line), max_edits)]


def line_keys(line: str, max_edits: int) -> list[tuple[int, bool]]:
    """``segment_keys`` for the edits that a line's length allows.

    The longer line of a pair decides, so a line that is a little too short for one more edit is
    also listed for the lines that may have it.
    """
    edits = min(max_edits, len(line) // CHARS_PER_EDIT)
    found = segment_keys(line, edits) if edits else []
    if edits < max_edits and (len(line) + edits + 1) // CHARS_PER_EDIT > edits:
        found += [key for key in segment_keys(line, edits + 1) if key[1]]
    return found


def _line_table(docs: DataFrame, doc_code: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, doc_code, at, line`` for every line with a word."""
    lines = F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("at", "line")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(doc_code).alias("doc_code"), lines)
    return rows.where(F.col("line").rlike("[^ \\x09-\\x0D]"))


def line_links(lines: DataFrame, max_edits: int) -> DataFrame:
    """Links ``a, b`` between the codes of different lines, enough to connect every class.

    Rows with ``a = b`` say in ``links`` how many other lines that line is alike to. Two lines may
    meet under several segments; the pair counts under the one with the lowest hash.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found: list[tuple[int, bool]] = []
            codes: list[int] = []
            sizes: list[int] = []
            for code, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if code not in seen:
                    seen.add(code)
                    new = line_keys(line.as_py(), max_edits)
                    found += new
                    codes.append(code)
                    sizes.append(len(new))
            if len(seen) > REMEMBERED:
                seen.clear()
            key, own = (np.fromiter(map(itemgetter(i), found), kind, len(found)) for i, kind in enumerate((np.uint64, np.int8)))
            code = np.repeat(np.array(codes, np.int64), sizes)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(code), pa.array(own)], ["key", "code", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            texts = table.column("line").to_pylist()
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            marks = np.zeros((len(texts), 32), np.int32)
            for i, text in enumerate(texts):
                marks[i] = np.bincount(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) & 31, minlength=32)

            code, key, own, other = (table.column(c).to_numpy() for c in ("code", "key", "own", "other"))
            home, links, left, right = own == other, np.zeros(len(texts), np.int64), [], []
            known: dict[int, tuple[set[int], set[int]]] = {}

            def segments(at: int) -> tuple[set[int], set[int]]:
                if code[at] not in known:
                    found = line_keys(texts[at], max_edits)
                    known[code[at]] = {k for k, _ in found}, {k for k, listed in found if listed}
                return known[code[at]]

            def counts_here(i: int, j: int) -> bool:
                (all_i, listed_i), (all_j, listed_j) = segments(i), segments(j)
                return min(all_i & listed_j | listed_i & all_j) == int(key[i]) % 2**64

            def near(at: int, others: np.ndarray) -> np.ndarray:
                # An edit changes at most two of the letter counts, and the length by one.
                most = np.minimum(np.maximum(size[others], size[at]) // CHARS_PER_EDIT, max_edits)
                maybe = (np.abs(size[others] - size[at]) <= most) & (home[at] | (own[others] != own[at]))
                others, most = others[maybe], most[maybe]
                maybe = np.abs(marks[others] - marks[at]).sum(1) <= 2 * most
                pairs = zip(others[maybe].tolist(), most[maybe].tolist())
                return np.array([i for i, m in pairs if edit_distance(texts[at], texts[i], m) <= m and counts_here(at, i)], np.int64)

            for start, end in zip(*group_bounds(table.column("cell").to_numpy())):
                cluster = np.arange(end - start)
                for at in range(start, end - 1):
                    hits = near(at, np.arange(at + 1, end))
                    links[at] += len(hits)
                    links[hits] += 1
                    for hit in hits[cluster[hits - start] != cluster[at - start]].tolist():
                        if cluster[hit - start] != cluster[at - start]:
                            left.append(at)
                            right.append(hit)
                            cluster[cluster == cluster[hit - start]] = cluster[at - start]
            linked = np.flatnonzero(links)
            ends = [pa.array(np.r_[code[np.array(x, np.int64)], code[linked]]) for x in (left, right)]
            yield pa.record_batch([*ends, pa.array(np.r_[np.zeros(len(left), np.int64), links[linked]])], ["a", "b", "links"])

    long = lines.where(F.char_length("line") >= CHARS_PER_EDIT - 1).select("code", "line")
    alike = Window.partitionBy("key")
    rows = long.mapInArrow(keys, "key long, code long, own byte").select(
        "key", "code", F.count("*").over(alike).alias("members"), F.max("own").over(alike).alias("listed")
    )
    dealt = deal(rows.where("listed = 1").drop("listed"), "code", TILE, keep=("key", "own", "other"))
    cells = land(dealt.distinct(), "line-cells")
    texts = long.join(cells.select("code").distinct(), "code", "left_semi").dropDuplicates(["code"])
    met = cells.join(texts, "code").repartition("cell").sortWithinPartitions("cell")
    return met.mapInArrow(compare, "a long, b long, links long")


def dedupe_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2
) -> DataFrame:
    """Remove every line that repeats an earlier one, and tell how a document's lines are alike.

    Lines are the parts between line feeds; those without a word stay and aren't counted.
    Two lines are alike if they are equal or within ``max_edits`` edits, but no more than one for
    ten characters of the longer line; lines that are alike by steps form a class. Of each class the first
    line stays: that with the smallest document id, then the earliest in the text. A null text
    stays null; a document may end up empty but is never dropped. Rows that repeat in id and
    text are treated alike, and a null id counts as the smallest. Lines are told apart by 64-bit
    hashes.

    All columns are kept, and these are added or replaced: ``n_lines`` and ``n_removed``;
    ``class_ids``, the class of each counted line in the order of the text; ``n_links``, the number
    of different lines that each of them is alike to, added up.
    """
    bound_batches(docs.sparkSession)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = row.withColumn("doc_code", F.xxhash64(f"row.{id_col}", f"row.{text_col}"))
    lines = _line_table(row, "doc_code", f"row.{id_col}", f"row.{text_col}").withColumn("code", F.xxhash64("line"))
    places = land(lines.select("code", F.struct("doc_id", "doc_code", "at").alias("place")), "line-places")
    links = land(line_links(lines, max_edits), "line-links")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "code")
    linked = links.where("a = b").groupBy(F.col("a").alias("code")).agg(F.sum("links").alias("links")).join(roots, "code", "left")
    firsts = places.groupBy("code").agg(F.min("place").alias("first")).join(linked, "code", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "code")).fillna(0, ["links"])
    leads = firsts.groupBy("root").agg(F.min("first").alias("first"))
    leads = firsts.select("code", "root", "links").join(leads, "root")
    line = F.struct("place.at", "root", "links", (F.col("place") != F.col("first")).alias("gone"))
    judged = places.join(leads, "code").groupBy("place.doc_code").agg(F.array_sort(F.collect_set(line)).alias("lines")).select(
        "doc_code",
        F.transform(F.filter("lines", lambda x: x["gone"]), lambda x: x["at"]).alias("gone"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("lines.root").alias("class_ids"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["links"]).alias("n_links"),
    )

    @F.pandas_udf("string")
    def keep(text: pd.Series, gone: pd.Series) -> pd.Series:
        def cut(text: str | None, gone: np.ndarray | None) -> str | None:
            if text is None or gone is None or not len(gone):
                return text
            drop = set(gone.tolist())
            return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)

        return pd.Series([cut(t, g) for t, g in zip(text, gone)], dtype=object)

    joined = row.join(judged, "doc_code", "left")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed", "class_ids", "n_links")]
    return joined.select(
        *[keep(f"row.{text_col}", "gone").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in kept],
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("class_ids", F.array().cast("array<long>")).alias("class_ids"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
