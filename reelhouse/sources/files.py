"""Folder operations on the cluster file system (HDFS, object stores or local).

Replacing a table never deletes the old data: the new version is written to a staging
sibling first, the old folder is moved aside into a hidden ``_replaced`` folder, and the
staged folder is moved into place. A failed write therefore leaves the old state intact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of a folder (hidden ``_``/``.`` names skipped)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def staging_path(path: str) -> str:
    """A fresh hidden sibling folder to write a new version of ``path`` into."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"


def move_aside(spark: SparkSession, path: str):
    """Move an existing folder into the hidden ``_replaced`` folder beside it (kept, not deleted).

    Returns where it went, or None if there was none.
    """
    fs, target = _fs_path(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark.sparkContext._jvm
    aside_root = jvm.org.apache.hadoop.fs.Path(target.getParent(), "_replaced")
    fs.mkdirs(aside_root)
    aside = jvm.org.apache.hadoop.fs.Path(aside_root, f"{target.getName()}-{uuid.uuid4().hex[:12]}")
    if not fs.rename(target, aside):
        raise OSError(f"could not move {path} aside")
    return aside


def swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Move a staged folder to ``path``, moving any existing folder aside first.

    If the staged folder can't be moved, the old one is put back.
    """
    fs, target = _fs_path(spark, path)
    _, source = _fs_path(spark, staged)
    parent = target.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    old = move_aside(spark, path)
    moved = False
    try:
        moved = fs.rename(source, target)
    finally:
        if not moved and old is not None:
            fs.rename(old, target)
    if not moved:
        raise OSError(f"could not move {staged} to {path}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself earlier in the same run (staging data)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
