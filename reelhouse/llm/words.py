"""Work on each distinct word once, wherever it occurs.

``index_words`` turns texts into chunks: a list of distinct words and, for each document, the
places of its words in that list. Only the distinct words of a chunk are shuffled; what is
found out about them returns to the chunk by ``bring_back``. The places wait in the shared folder
meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import BLOB, BLOB_ARROW, Blobs, bound_batches, land, read_blob
from reelhouse.session import new_run_dir

CHUNK = f"doc_ids array<long>, flags array<boolean>, sizes array<int>, places {BLOB}, words array<binary>, uses array<long>"


def squeeze(values: np.ndarray) -> bytes:
    """Compressed whole numbers; bytes of equal weight lie together, which suits small values."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def expand(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def read_places(place: dict) -> np.ndarray:
    """The stored numbers of a chunk's words in order."""
    return expand(read_blob(place), np.uint32)


def index_words(texts: DataFrame, splitter: Callable[[], Callable[[pa.Array], tuple[np.ndarray, pa.DictionaryArray]]], name: str) -> DataFrame:
    """Chunks of the rows of ``texts`` (``doc_id, text, flag``), stored.

    ``splitter`` gives, in each task, a function from texts to the number of words in each and
    the words of all, encoded by a dictionary. ``uses`` counts each word's occurrences in flagged
    documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        with Blobs(folder) as blobs:
            for batch in batches:
                size, words = split(batch.column(1))
                flags = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                places, words = words.indices.to_numpy().astype(np.uint32), words.dictionary
                uses = np.bincount(places[np.repeat(flags, size)], minlength=len(words))
                columns = [
                    pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([flags.tolist()], pa.list_(pa.bool_())),
                    pa.array([size.astype(np.int32)], pa.list_(pa.int32())), pa.array([blobs.add(squeeze(places))], BLOB_ARROW),
                    pa.ListArray.from_arrays([0, len(words)], words), pa.array([uses], pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_ids", "flags", "sizes", "places", "words", "uses"])

    folder = new_run_dir(texts.sparkSession, f"{name}-places")
    bound_batches(texts.sparkSession)
    chunks = texts.select("doc_id", "text", "flag").mapInArrow(run, CHUNK)
    return land(chunks.withColumn("chunk", F.monotonically_increasing_id()), name)


def distinct_words(chunks: DataFrame) -> DataFrame:
    """``chunk, place, word, uses`` for each distinct word of each chunk."""
    rows = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "uses")).alias("place", "w"))
    return rows.select("chunk", "place", F.col("w.words").alias("word"), F.col("w.uses").alias("uses"))


def bring_back(chunks: DataFrame, found: DataFrame, columns: str) -> DataFrame:
    """Chunks without their words but with what was found about them, in the order of the words.

    ``found`` has ``chunk, place`` and, for every word, the values that ``columns`` names with
    their arrays' types.
    """
    names = [c.strip().split(" ")[0] for c in columns.split(",")]

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        for name in names:
            chunk = chunk.append_column(name, pa.array([found.column(name).to_numpy()]))
        return chunk

    docs = chunks.select("chunk", "doc_ids", "flags", "sizes", "places")
    schema = f"chunk long, doc_ids array<long>, flags array<boolean>, sizes array<int>, places {BLOB}, {columns}"
    return docs.groupBy("chunk").cogroup(found.withColumnRenamed("chunk", "home").groupBy("home")).applyInArrow(run, schema)
