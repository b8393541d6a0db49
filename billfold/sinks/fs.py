"""Hadoop file system access from the session (works for any Hadoop path)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class TargetExistsError(FileExistsError):
    """The output target already exists; nothing was written."""


class SourceError(FileNotFoundError):
    """A merge source is missing or is not a folder."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def refuse_existing(spark: SparkSession, target: str) -> None:
    if exists(spark, target):
        raise TargetExistsError(f"target {target} already exists")


def staging_for(target: str) -> str:
    """A fresh sibling path of ``target``: same file system, so a rename publishes it."""
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging: str, target: str) -> None:
    """Move a finished staging path to ``target``; the target appears whole or not at all."""
    refuse_existing(spark, target)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path this run created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Plain files directly inside ``folder``, sorted by name (byte order).

    A missing folder, or one that is a plain file, is an error.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        raise SourceError(f"merge source {folder} does not exist")
    if not fs.getFileStatus(p).isDirectory():
        raise SourceError(f"merge source {folder} is a file, not a folder")
    names = [
        (st.getPath().getName(), st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isFile()
    ]
    return [path for _, path in sorted(names, key=lambda n: n[0].encode("utf-8"))]


def single_part_file(spark: SparkSession, folder: str) -> str:
    """The one data file Spark wrote into ``folder``."""
    fs, p = _fs(spark, folder)
    parts = [
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    ]
    if len(parts) != 1:
        raise OSError(f"expected one data file in {folder}, found {len(parts)}")
    return parts[0]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it is not in a local or mounted file system."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that readers would take as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)
