"""Repeated passages: words covered by a window that starts earlier elsewhere are removed.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A task first settles the
repeats among its own documents and passes on only the first place of each hash, so a passage
that many documents share stays cheap. The first places meet by hash; all but the earliest are
repeats. Repeated windows of a document merge into maximal spans, which are cut from its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, shuffle_width

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that each factor of a hash can be undone
WORD = re.compile("[^ \t\n\x0b\x0c\r]+")
#: Words whose hashes a task remembers.
REMEMBERED = 500_000
#: Bytes of text whose windows are hashed at once.
SLICE = 4 << 20
FIRST, REPEAT = 0, 1
ROWS = "bucket int, kind int, docs binary, counts binary, starts binary, hashes binary"


class WordHashes(dict):
    """Hashes of words, computed once per task while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, 7)
        return value


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Polynomial hash of each run of ``window`` word hashes, modulo 2**64, by doubling."""
    done, width, power, out = 0, 1, BASE, None
    part = words
    while True:
        if window & width:
            tail = part[: len(words) - window + 1] if out is None else part[done : done + len(words) - window + 1]
            out = tail.copy() if out is None else out * power + tail
            done += width
        width *= 2
        if width > window:
            return out
        part = part[: -(width // 2)] * power + part[width // 2 :]
        power = np.uint64(int(power) ** 2 % 2**64)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    read = zstandard.ZstdDecompressor()
    return [np.frombuffer(read.decompress(x), kind) for x in column.to_pylist()]


def _rows(buckets: np.ndarray, kind: int, docs: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """A row for each bucket with its windows; ``doc`` is ascending in each and points into ``docs``."""
    order = np.argsort(buckets, kind="stable")
    found, at = np.unique(buckets[order], return_index=True)
    columns: list[list] = [[] for _ in range(4)]
    for chosen in np.split(order, at[1:]) if len(found) else []:
        which, counts = np.unique(doc[chosen], return_counts=True)
        step = np.diff(start[chosen].astype(np.uint32), prepend=np.uint32(0))
        columns[0].append(_pack(docs[which].T))
        columns[1].append(_pack(counts.astype(np.uint32)))
        columns[2].append(_pack(step))
        columns[3].append(b"" if hashes is None else hashes[chosen].tobytes())
    arrays = [pa.array(found.astype(np.int32)), pa.array(np.full(len(found), kind, np.int32))]
    return pa.record_batch(arrays + [pa.array(c, pa.binary()) for c in columns], ["bucket", "kind", "docs", "counts", "starts", "hashes"])


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``docs`` (id and code of each), and the document and start of every window in the rows."""
    docs, counts = _unpack(table.column("docs"), np.int64), _unpack(table.column("counts"), np.uint32)
    starts = [np.cumsum(x, dtype=np.uint32) for x in _unpack(table.column("starts"), np.uint32)]
    if not docs:
        return np.zeros((0, 2), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    every = np.concatenate([x.reshape(2, -1).T for x in docs])
    return every, np.repeat(np.arange(len(every)), np.concatenate(counts)), np.concatenate(starts)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[pa.Scalar]]]:
    """Names and texts of the documents, in order of their ids, about ``SLICE`` bytes at a time."""
    for batch in batches:
        names = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)], axis=1)
        order = np.lexsort((names[:, 1], names[:, 0]))
        reach = np.cumsum(pa.compute.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)[order].astype(np.int64))
        for part in np.split(order, np.flatnonzero(np.diff(reach // SLICE)) + 1):
            yield names[part], [batch.column(2)[int(i)] for i in part]


def repeated_spans(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """``doc_code, spans`` for documents (``doc_id, doc_code, text``) with repeated windows.

    ``spans`` alternates the first word of a span and the first one after it.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordHashes()

        def hashed(words: list[bytes]) -> np.ndarray:
            return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))

        for names, texts in slices(batches):
            # Only one text's words are held at a time: as objects they take far more room than as hashes.
            words = [hashed(text.as_py().encode("utf-8", "replace").split()) for text in texts]
            size = np.fromiter(map(len, words), np.int64, len(words))
            if size.max(initial=0) < window:
                continue
            hashes = window_hashes(np.concatenate(words), window)
            doc = np.repeat(np.arange(len(size), dtype=np.int32), size)
            start = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
            whole = np.flatnonzero((start + window <= size[doc])[: len(hashes)])
            hashes, doc, start = hashes[whole], doc[whole], start[whole]
            first = np.zeros(len(hashes), bool)
            first[np.unique(hashes, return_index=True)[1]] = True
            yield _rows(hashes[first] % np.uint64(buckets), FIRST, names, doc[first], start[first], hashes[first])
            yield _rows(names[doc[~first], 1] % buckets, REPEAT, names, doc[~first], start[~first], None)

    def meet(table: pa.Table) -> pa.Table:
        out = [table.filter(pa.compute.equal(table.column("kind"), REPEAT))]
        table = table.filter(pa.compute.equal(table.column("kind"), FIRST))
        docs, doc, start = _windows(table)
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        rank = np.empty(len(docs), np.int64)
        rank[np.lexsort((docs[:, 1], docs[:, 0]))] = np.arange(len(docs))
        order = order[np.lexsort((start[order], rank[doc[order]], hashes[order]))]
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        later = later[np.lexsort((start[later], doc[later]))]
        out.append(pa.Table.from_batches([_rows(docs[doc[later], 1] % buckets, REPEAT, docs, doc[later], start[later], None)]))
        return pa.concat_tables([t.cast(out[1].schema) for t in out])

    def merge(table: pa.Table) -> pa.Table:
        docs, doc, start = _windows(table)
        code = docs[doc, 1]
        order = np.lexsort((start, code))
        code, start = code[order], start[order].astype(np.int64)
        opens = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (start[1:] > start[:-1] + window)])
        ends = start[np.r_[opens[1:], len(start)] - 1] + window
        found, at = np.unique(code[opens], return_index=True)
        spans = np.split(np.stack([start[opens], ends], axis=1), at[1:])
        return pa.table({"doc_code": found, "spans": pa.array([s.ravel() for s in spans], pa.list_(pa.int64()))})

    rows = docs.mapInArrow(local, ROWS).groupBy("bucket").applyInArrow(meet, ROWS)
    return rows.groupBy("bucket").applyInArrow(merge, "doc_code long, spans array<long>")


def cut_words(text: str, spans: list[int]) -> str:
    """The text without the words of the spans and the white space after them."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        out.append(text[at : words[first]])
        at = words[end]
    return "".join([*out, text[at:]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Cut every word covered by a repeated window; add ``n_words`` and ``n_removed``.

    Words are runs without ASCII white space. A window is repeated if the same words also start
    earlier: in a document with a smaller id, or earlier in the same one. Windows are judged on
    the given texts, not on what is left of them. White space between kept words stays. A null
    text stays null and has no words; texts shorter than a window stay whole. A null id counts
    as the smallest; rows with the same id are ordered by a hash, and rows that repeat in both
    id and text are cut alike, as one document. All columns are kept; columns named ``n_words``
    and ``n_removed`` are replaced. Windows are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = row.withColumn("doc_code", F.xxhash64(f"row.{id_col}", f"row.{text_col}"))
    known = row.select(
        F.coalesce(F.col(f"row.{id_col}").cast("long"), F.lit(-(2**63))).alias("doc_id"), "doc_code",
        F.coalesce(F.col(f"row.{text_col}").cast("string"), F.lit("")).alias("text"),
    )
    spans = repeated_spans(known, window, shuffle_width(spark))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        words = [0 if t is None else len(t.encode("utf-8", "replace").split()) for t in text]
        gone = [0 if s is None else int(np.sum(s[1::2]) - np.sum(s[::2])) for s in spans]
        left = [t if s is None else cut_words(t, s.tolist()) for t, s in zip(text, spans)]
        return pd.DataFrame({"text": pd.Series(left, dtype=object), "n_words": words, "n_removed": gone})

    done = row.join(spans, "doc_code", "left").select("row", cut(f"row.{text_col}", "spans").alias("cut"))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(
        *[F.col("cut.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in kept], "cut.n_words", "cut.n_removed"
    )
