"""Ranked lexical search by dense blocked matrix multiplication.

The search terms of the queries form a compact vocabulary. Each document becomes a column of term
impacts over it, each query a row of term weights, and blocks of both are multiplied in double
precision. Weights and impacts are whole numbers, and the vocabulary is cut into tiles whose
partial sums stay below 2**53, so every score is exact. Each block of scores gives up only what
reaches the best results so far, equal scores included.

Scores follow BM25 in whole numbers: a document of n terms has the length measure
m = 100 - b + (b * n * N) // L, with N documents of L terms in all, and a term that occurs tf times
in it the impact (10**9 * tf) // (1000 * tf + k * m). Its weight is floor(1000 * ln((2N+2)/(2df+1))).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, land

#: Terms, and cells of the table of queries and terms, that one pass over the documents searches for.
TERMS, CELLS = 50_000, 1 << 22
#: Width of a vocabulary tile and number of documents in a block.
TILE, BLOCK = 1024, 512
#: Bytes of text whose terms are counted in one go.
SLICE = 1 << 20
EXACT = 2**53
#: Separators become spaces and A-Z lower case; all bytes of other letters stay.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII in a text, A-Z lower-cased."""
    return text.translate(LETTERS).split()


@dataclass
class Queries:
    """Some queries with their vocabulary: how often each uses each term."""

    ids: list
    texts: list[list[bytes]]
    vocabulary: dict[bytes, int]

    @classmethod
    def batches(cls, rows: Iterator, most: int = TERMS, cells: int = CELLS) -> Iterator[Queries]:
        """Group queries (rows of id and text); only a group of a single query exceeds the bounds."""
        now = cls([], [], {})
        for query_id, text in rows:
            terms = terms_of(bytes(text or b""))
            width = len(now.vocabulary.keys() | set(terms))
            if now.ids and (width > most or width * (len(now.ids) + 1) > cells):
                yield now
                now = cls([], [], {})
            now.ids.append(query_id)
            now.texts.append(terms)
            for term in terms:
                now.vocabulary.setdefault(term, len(now.vocabulary))
        if now.ids:
            yield now

    def counts(self) -> np.ndarray:
        """A row for each query with its number of occurrences of each term."""
        out = np.zeros((len(self.ids), len(self.vocabulary)))
        for row, terms in zip(out, self.texts):
            np.add.at(row, [self.vocabulary[t] for t in terms], 1)
        return out


COUNTED = "doc_id long, n_terms long, terms binary, counts binary"


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` and the occurrences of the vocabulary's terms in each document with a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, width = vocabulary.get, max(1, len(vocabulary))
        for batch in batches:
            doc_ids, texts, at = batch.column(0).to_pylist(), batch.column(1), 0
            while at < len(doc_ids):
                rows, held = [], 0
                first = at
                while at < len(doc_ids) and held < SLICE:
                    text = texts[at].as_py() or b""
                    words = terms_of(text)
                    rows.append((len(words), np.fromiter(map(find, words, repeat(-1)), np.int64, len(words))))
                    held, at = held + len(text), at + 1
                sizes = np.array([n for n, _ in rows], np.int64)
                known = np.concatenate([x for _, x in rows])
                owner = np.repeat(np.arange(len(rows)), sizes)[known >= 0]
                cells, counts = np.unique(owner * width + known[known >= 0], return_counts=True)
                ends = np.searchsorted(cells, (np.arange(len(rows)) + 1) * width)
                terms, counts = (cells % width).astype("<i4"), counts.astype("<i4")
                starts, kept = np.r_[0, ends[:-1]], np.flatnonzero(sizes)
                columns = [
                    pa.array([doc_ids[first + i] for i in kept], pa.int64()), pa.array(sizes[kept]),
                    pa.array([terms[starts[i] : ends[i]].tobytes() for i in kept], pa.binary()),
                    pa.array([counts[starts[i] : ends[i]].tobytes() for i in kept], pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, COUNTED)


def document_frequencies(counted: DataFrame, width: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=width)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    rows = counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect()
    out = np.zeros(width, np.int64)
    for term, df in rows:  # no more than the vocabulary has terms
        out[term] = df
    return out


def exact_tiles(weights: np.ndarray, largest: int, width: int = TILE) -> list[slice]:
    """Ranges of terms whose weighted sums of impacts up to ``largest`` stay below 2**53 for every query."""
    tiles, first, total = [], 0, np.zeros(len(weights))
    for term in range(weights.shape[1]):
        total = total + weights[:, term]
        if term - first == width or total.max() * largest >= EXACT:
            tiles.append(slice(first, term))
            first, total = term, weights[:, term]
    return [t for t in [*tiles, slice(first, weights.shape[1])] if t.stop > t.start]


def best_of(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, equal ones by ascending id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.lexsort((doc_ids[at], -scores[at]))][:k]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", b: int = 25, length_share: int = 12, max_terms: int = TERMS) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. Scores
    are whole numbers above 0, equal ones rank by ascending document id. A null or empty text has no
    terms: such a document doesn't count, such a query has no results. Documents without an id
    take no part. Repeated documents and repeated queries each have results of their own. Queries
    reach the tasks in groups of up to ``max_terms`` terms; each group takes one pass over the documents.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text).cast("string").cast("binary"))
    asked = queries.select(F.col(query_id), F.col(query_text).cast("string").cast("binary")).toLocalIterator()
    kind = queries.schema[query_id].dataType.simpleString()
    found = [_search_group(texts, group, k, b, length_share, kind) for group in Queries.batches(asked, max_terms)]
    empty = spark.createDataFrame([], f"query_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else empty


def _search_group(texts: DataFrame, group: Queries, k: int, b: int, length_share: int, kind: str) -> DataFrame:
    width = len(group.vocabulary)
    counted = land(count_terms(texts, group.vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = document_frequencies(counted, width)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])

    def impacts(rows: pa.RecordBatch) -> np.ndarray:
        """The block's documents as columns of impacts over the vocabulary."""
        terms, counts = rows.column(2).to_pylist(), rows.column(3).to_pylist()
        tf = np.frombuffer(b"".join(counts), "<i4").astype(np.int64)
        owner = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
        measure = 100 - b + (b * rows.column(1).to_numpy() * n_docs) // n_terms
        out = np.zeros((width, len(terms)))
        out[np.frombuffer(b"".join(terms), "<i4"), owner] = (10**9 * tf) // (1000 * tf + length_share * measure[owner])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, weights = len(group.ids), group.counts() * weight
        tiles = exact_tiles(weights, 10**6)  # an impact is at most 10**9 * tf / (1000 * tf)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(size)]
        least = np.zeros(size, np.int64)  # a score below this is none of the k best
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                doc_ids, columns = rows.column(0).to_numpy(), impacts(rows)
                scores = np.zeros((size, len(doc_ids)), np.int64)
                for tile in tiles:
                    scores += (weights[:, tile] @ columns[tile]).astype(np.int64)
                for q in np.flatnonzero((scores > 0).any(1) & (scores.max(1, initial=0) >= least)):
                    new = np.flatnonzero(scores[q] >= max(1, least[q]))
                    ids, values = np.r_[best[q][0], doc_ids[new]], np.r_[best[q][1], scores[q][new]]
                    kept = best_of(values, ids, k)
                    best[q] = ids[kept], values[kept]
                    least[q] = values[kept][-1] if len(kept) == k else 0
        number = np.repeat(np.arange(size), [len(x) for x, _ in best])
        yield pa.record_batch(
            [pa.array(x) for x in (number, *[np.concatenate([y[i] for y in best]) for i in (0, 1)])], ["query", "doc_id", "score"]
        )

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    scored = counted.mapInArrow(run, "query long, doc_id long, score long")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame(list(enumerate(group.ids)), f"query long, query_id {kind}")
    return ranked.join(names, "query").select("query_id", "rank", "doc_id", "score")
