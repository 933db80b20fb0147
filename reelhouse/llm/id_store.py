"""Documents as raw token ids in shards, with a minimal perfect hash index.

``write_store`` encodes documents in the order of their ids and lays the ids end to end in shard
files: nothing but little-endian numbers, of two bytes if all fit and of four otherwise. The index
maps a document's key to its place. Its keys are dealt into parts by hash; in each part, bit
arrays give every key a slot of its own without storing keys, and the slot holds a fingerprint,
the shard, and where the document lies in it. A lookup thus takes the same few steps however many
documents there are, and reads just the document's bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches, land, shared_file, shuffle_width
from reelhouse.session import new_run_dir

#: Keys in one part of the index.
PART = 32768
#: Bits per key that a level of the hash function starts with; more bits, fewer levels.
SPARE = 2
#: Stands for a missing id, which counts as the smallest.
NO_ID = -(2**63)
ENTRY = "doc_id long, copy int, copies int, shard int, file string, at long, size long"
SLOT = np.dtype([("print", "<u8"), ("shard", "<u4"), ("copies", "<u4"), ("at", "<u8"), ("size", "<u8")])


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def key_hash(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """The hash of each document's key: its id, and which of the rows with that id it is."""
    return mixed(mixed(doc_id.view(np.uint64) if doc_id.dtype == np.int64 else doc_id, 1) + copy.astype(np.uint64), 2)


@dataclass
class PerfectHash:
    """Gives each of n known keys a number of its own from 0 to n-1.

    On each level a key hits one bit. Bits hit by a single key are set and settle it; the other
    keys go on to the next level. A key's number is the count of set bits before its own.
    """

    levels: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) > 60:
                raise ValueError("two keys have the same hash")
            size = max(64, SPARE * len(keys))
            spot = (mixed(keys, 10 + len(levels)) % np.uint64(size)).astype(np.int64)
            once = np.bincount(spot, minlength=size) == 1
            levels.append(once)
            keys = keys[~once[spot]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for a key that isn't known."""
        out, waiting, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for n, once in enumerate(self.levels):
            spot = (mixed(keys[waiting], 10 + n) % np.uint64(len(once))).astype(np.int64)
            hit = once[spot]
            out[waiting[hit]] = before + np.cumsum(once)[spot[hit]] - 1
            before, waiting = before + int(once.sum()), waiting[~hit]
        return out

    def pack(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(x).tobytes() for x in self.levels), [len(x) for x in self.levels]

    @classmethod
    def unpack(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels)


@dataclass
class IdStore:
    """A written store: its index (a DataFrame of parts), shard files and their first ids' places."""

    index: DataFrame
    files: list[str]
    starts: list[int]
    width: int
    parts: int


def _write_shards(docs: DataFrame, encoder: Callable[[], Callable[[str], list[int]]], end_id: int, width: int, folder: str) -> DataFrame:
    """Write one shard for each range of document ids; return where each document lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, shard = encoder(), TaskContext.get().partitionId()
        name = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.ids"  # a repeated task writes another file
        at, last, copy = 0, None, 0
        files, path = shared_file(name)
        files.create_dir(path.rpartition("/")[0])
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.array([*run(text.as_py() or ""), end_id], np.int64)
                    if width < 4 and ids.max() >= 2 ** (8 * width):
                        raise ValueError(f"id {ids.max()} does not fit {width} bytes")
                    out.write(ids.astype(f"<u{width}").tobytes())
                    copy = copy + 1 if last == (doc_id,) else 0
                    last = (doc_id,)
                    rows.append((doc_id, copy, 1, shard, name, at, len(ids)))
                    at += len(ids)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), ENTRY_TYPES)], ENTRY_NAMES)

    return docs.mapInArrow(write, ENTRY)


ENTRY_NAMES = [c.split()[0] for c in ENTRY.split(", ")]
ENTRY_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]] for c in ENTRY.split(", ")]


def write_store(docs: DataFrame, encoder: Callable[[], Callable[[str], list[int]]], end_id: int, largest_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> IdStore:
    """Encode all documents, add ``end_id`` to each, and store the ids by ascending document id.

    ``encoder`` is called in each task and gives the function from a text to its ids, of which
    ``largest_id`` is the largest. A null text is an empty one. A null id counts as the smallest;
    rows with the same id are all stored, in one shard, as copies 0, 1 and so on. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder, width = new_run_dir(spark, "token-ids"), 2 if max(largest_id, end_id) < 2**16 else 4
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
    entries = land(_write_shards(ordered, encoder, end_id, width, folder), "places")
    # One row for each shard, however many documents it holds.
    shards = entries.groupBy("shard").agg(F.max("file").alias("file"), F.sum("size").alias("ids"), F.count("*").alias("n")).orderBy("shard").collect()
    files, starts = [""] * (shards[-1]["shard"] + 1 if shards else 0), [0] * (shards[-1]["shard"] + 1 if shards else 0)
    total = 0
    for row in shards:
        files[row["shard"]], starts[row["shard"]] = row["file"], total
        total += row["ids"]
    parts = max(1, -(-sum(r["n"] for r in shards) // PART))
    return IdStore(land(_index(entries, parts), "perfect-hash"), files, starts, width, parts)


def _parted(rows: DataFrame, parts: int) -> DataFrame:
    """Add the ``part`` of the index that a document's id belongs to; all copies of an id share it."""
    return rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))


INDEX = "part int, bits binary, level_sizes array<int>, slots binary"


def _index(entries: DataFrame, parts: int) -> DataFrame:
    """The parts of the index: hash function and filled slots of each."""

    def build(table: pa.Table) -> pa.Table:
        doc_id, copy = table.column("doc_id").fill_null(NO_ID).to_numpy(), table.column("copy").to_numpy()
        keys = key_hash(doc_id, copy)
        known = PerfectHash.of(keys)
        slots = np.zeros(len(keys), SLOT)
        at = known.slots(keys)
        _, group, count = np.unique(doc_id, return_inverse=True, return_counts=True)
        slots["print"][at], slots["copies"][at] = mixed(keys, 3), count[group]
        for name in ("shard", "at", "size"):
            slots[name][at] = table.column(name).to_numpy()
        bits, sizes = known.pack()
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()], pa.int32()), "bits": pa.array([bits]),
            "level_sizes": pa.array([sizes], pa.list_(pa.int32())), "slots": pa.array([slots.tobytes()]),
        })

    return _parted(entries.select("doc_id", "copy", "shard", "at", "size"), parts).groupBy("part").applyInArrow(build, INDEX)


def find(doc_ids: np.ndarray, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Which of the (distinct) ids a part of the index knows, and the slots of their documents."""
    known, slots = PerfectHash.unpack(part["bits"], part["level_sizes"]), np.frombuffer(part["slots"], SLOT)
    found, rows = [], []
    which, copy = np.arange(len(doc_ids)), 0
    while len(which):
        keys = key_hash(doc_ids[which], np.full(len(which), copy))
        at = known.slots(keys)
        hit = (at >= 0) & (slots["print"][at] == mixed(keys, 3)) if len(slots) else np.zeros(len(which), bool)
        which, at, copy = which[hit], at[hit], copy + 1
        found.append(which)
        rows.append(slots[at])
        which = which[slots["copies"][at] > copy]
    return (np.concatenate(found), np.concatenate(rows)) if found else (np.zeros(0, np.int64), slots[:0])


def read_documents(store: IdStore, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The ids of the documents with the given ids: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the store; ``ids`` holds little-endian
    32-bit numbers. Each id is asked for once, however often it is given, and returns all its
    documents; ids that the store doesn't hold give no rows.
    """

    def look_up(asked: pa.Table, parts: pa.Table) -> pa.Table:
        out = [pa.array([], pa.int64())] * 3 + [pa.array([], pa.int32())]
        if asked.num_rows and parts.num_rows:
            doc_id = asked.column("doc_id").fill_null(NO_ID).to_numpy()
            which, slots = find(doc_id, parts.to_pylist()[0])
            out = [asked.column("doc_id").combine_chunks().take(pa.array(which))]
            out += [pa.array(slots[c].astype(np.int64)) for c in ("at", "size")] + [pa.array(slots["shard"].astype(np.int32))]
        return pa.table(out, ["doc_id", "at", "size", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, source = None, None
        for batch in batches:
            doc_id, at, size, shards = batch.columns
            data = []
            for where, n, own in zip(at.to_pylist(), size.to_pylist(), shards.to_pylist()):
                if own != shard:
                    shard = own
                    files, path = shared_file(store_files[own])
                    source = files.open_input_file(path)
                data.append(np.frombuffer(source.read_at(n * width, where * width), f"<u{width}").astype("<u4").tobytes())
            start = at.to_numpy() + np.array(starts, np.int64)[shards.to_numpy()]
            yield pa.record_batch([doc_id, pa.array(start), size, pa.array(data, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    store_files, starts, width = store.files, store.starts, store.width
    asked = _parted(keys.select(F.col(id_col).cast("long").alias("doc_id")).distinct(), store.parts)
    places = asked.groupBy("part").cogroup(store.index.groupBy("part")).applyInArrow(look_up, "doc_id long, at long, size long, shard int")
    # Neighbours in a shard are read one after the other.
    near = places.repartitionByRange(shuffle_width(keys.sparkSession), "shard", "at").sortWithinPartitions("shard", "at")
    return near.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
