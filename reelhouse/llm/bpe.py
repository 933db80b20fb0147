"""Byte-level BPE in which every distinct word of the corpus is encoded once.

Texts are split into pre-tokens, whose places wait in the shared folder. The distinct pre-tokens
of each chunk of texts are shuffled by their hash in packed lists, so that every one of them is
merged into ids by one task only, and the ids return to the places. Decoding looks every id up
in the table of token bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import BLOB, BLOB_ARROW, Blobs, bound_batches, land, read_blob, shuffle_width
from reelhouse.llm.tokens import PATTERN, encoding_of_ranks
from reelhouse.llm.words import expand, squeeze
from reelhouse.session import new_run_dir

#: A space between white space, or before the end: there a split at spaces could part a pre-token.
UNSAFE = re.compile(r"\s \s|\s \Z")
#: White space as the Unicode property, which leaves out some control characters of ``\s``.
SPLIT = PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")


def pre_tokenizer() -> Callable[[str, dict], list[int]]:
    """A function that numbers the pre-tokens of a text; it splits each spaced word once."""
    find = regex.compile(SPLIT).findall
    spaced: dict[str, list[int]] = {}

    def numbers(text: str, known: dict[str, int]) -> list[int]:
        return [known.setdefault(t, len(known)) for t in find(text)]

    def split(text: str, known: dict[str, int]) -> list[int]:
        if UNSAFE.search(text):
            return numbers(text, known)
        first, *parts = text.split(" ")
        out = numbers(first, known)
        for part in parts:
            found = spaced.get(part)
            if found is None:
                found = spaced[part] = numbers(f" {part}", known)
            out += found
        return out

    return split


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row; ``ids`` holds little-endian 32-bit numbers.

    ``ranks`` is the path of a file of token ranks. No special token is recognised. A null text
    is encoded as an empty one, without ids; repeated rows and null ids stay; other columns are
    ignored.
    """

    spark = docs.sparkSession
    width, folder = shuffle_width(spark), new_run_dir(spark, "pre-token-places")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        with Blobs(folder) as blobs:
            for n, batch in enumerate(batches):
                known: dict[str, int] = {}
                run = pre_tokenizer()
                rows = [np.array(run(t.as_py() or "", known), np.uint32) for t in batch.column(1)]
                words = [w.encode("utf-8", "replace") for w in known]
                part = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % width
                order = np.argsort(part, kind="stable").astype(np.uint32)
                home = {"doc_ids": batch.column(0).to_pylist(), "sizes": [len(r) for r in rows]}
                home |= {"places": blobs.add(squeeze(np.concatenate([order, *rows]))), "words": len(words)}
                found, at = np.unique(part[order], return_index=True)
                lists = [pack_words([words[i] for i in members]) for members in np.split(order, at[1:])] if len(found) else []
                chunk = np.full(len(found) + 1, task * 2**32 + n)
                yield pa.record_batch([
                    pa.array(chunk), pa.array([-1, *found.tolist()], pa.int32()), pa.array([None, *lists], pa.binary()),
                    pa.array([home, *[None] * len(found)], HOME),
                ], ["chunk", "part", "data", "home"])

    def merge(table: pa.Table) -> pa.Table:
        run, lists = encoding_of_ranks(ranks).encode_ordinary, [unpack_words(x) for x in table.column("data").to_pylist()]
        ids = {w: np.array(run(w.decode("utf-8")), "<u4").tobytes() for w in set().union(*lists)}
        data = pa.array([pack_words([ids[w] for w in words]) for words in lists], pa.binary())
        return table.set_column(table.schema.get_field_index("data"), "data", data)

    def build(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        home, listed = rows[0]["home"], [x for r in rows[1:] for x in unpack_words(r["data"])]
        places = expand(read_blob(home["places"]), np.uint32)
        order, places = places[: home["words"]], places[home["words"] :]
        ids: list[bytes] = [b""] * len(order)
        for place, found in zip(order.tolist(), listed):
            ids[place] = found
        ends = np.cumsum(home["sizes"])
        texts = [b"".join([ids[p] for p in places[e - n : e].tolist()]) for e, n in zip(ends, home["sizes"])]
        return pa.table({"doc_id": pa.array(home["doc_ids"], pa.int64()), "ids": pa.array(texts, pa.binary())})

    bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    lists = land(texts.mapInArrow(split, f"chunk long, part int, data binary, home {HOME_TYPE}"), "pre-tokens")
    merged = lists.where("part >= 0").groupBy("part").applyInArrow(merge, lists.schema)
    return lists.where("part < 0").unionByName(merged).groupBy("chunk").applyInArrow(build, "doc_id long, ids binary")


#: What puts a chunk's documents together again.
HOME_TYPE = f"struct<doc_ids:array<long>,sizes:array<int>,places:{BLOB},words:int>"
HOME = pa.struct([
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
    ("places", BLOB_ARROW), ("words", pa.int32()),
])


def pack_words(words: list[bytes]) -> bytes:
    """A list of byte strings as one: their number, their lengths and their bytes, compressed."""
    sizes = np.fromiter(map(len, words), "<u4", len(words))
    data = len(words).to_bytes(4, "little") + sizes.view(np.uint8).reshape(-1, 4).T.tobytes() + b"".join(words)
    return zstandard.ZstdCompressor(level=3).compress(data)


def unpack_words(data: bytes) -> list[bytes]:
    """The list that ``pack_words`` was given."""
    data = zstandard.ZstdDecompressor().decompress(data)
    n = int.from_bytes(data[:4], "little")
    sizes = np.ascontiguousarray(np.frombuffer(data, np.uint8, 4 * n, 4).reshape(4, n).T).view("<u4").ravel()
    ends = (np.cumsum(sizes, dtype=np.int64) + 4 + 4 * n).tolist()
    return [data[end - size : end] for end, size in zip(ends, sizes.tolist())]


def decode(ids: np.ndarray, table: list[bytes]) -> bytes:
    """The bytes of a document from its ids and the token-byte table."""
    return b"".join([table[i] for i in ids.tolist()])


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        table[i] = token
    return table
