"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from types import TracebackType

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import new_run_dir

#: Upper bound for the text that one Arrow batch carries into a Python task.
BATCH_BYTES = 16 * 1024 * 1024


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, whichever executor
    wrote them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for texts of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its owner sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_file(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path in the shared folder, and the path in it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class Blobs:
    """A file in the shared folder to which one task appends binary values that needn't be shuffled.

    Each attempt of a task writes a file of its own; whoever stores the places of the values
    thereby keeps those of one attempt.
    """

    def __init__(self, folder: str):
        self.name, self.at = f"{folder}/{uuid.uuid4().hex}.bin", 0

    def __enter__(self) -> Blobs:
        files, path = shared_file(self.name)
        files.create_dir(path.rpartition("/")[0])
        self.out = files.open_output_stream(path, compression=None)
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.out.close()

    def add(self, data: bytes) -> dict:
        """Append a value; returns its place (see ``BLOB``)."""
        self.out.write(data)
        self.at += len(data)
        return {"file": self.name, "start": self.at - len(data), "size": len(data)}


#: Type of a value's place, in Spark and in Arrow.
BLOB = "struct<file:string,start:long,size:long>"
BLOB_ARROW = pa.struct([("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])


def read_blob(place: dict) -> bytes:
    files, path = shared_file(place["file"])
    with files.open_input_file(path) as source:
        return source.read_at(place["size"], place["start"])
