"""Small file-system operations on the cluster's storage, through Hadoop.

Publishing a table or extract means renaming a finished staging directory
into place. Hadoop's ``FileSystem`` does that on whatever storage the path
names (HDFS, object stores, local disk), the same way Spark's own writers do.
"""

from __future__ import annotations

import os
import shutil
from itertools import accumulate

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def can_join(spark: SparkSession, path: str) -> bool:
    """Whether ``join_files`` works on the storage of ``path``: on shared folders and HDFS, not on object stores."""
    fs, p = _path(spark, path)
    return fs.getUri().getScheme() == "file" or bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def join_files(spark: SparkSession, folder: str, target: str) -> None:
    """Make ``target`` the only data file of a new folder: all part files that Spark wrote to ``folder``, in order.

    In a shared folder each part is copied to its place in the file by a task of
    its own. HDFS joins the parts without copying them. ``folder`` is used up.
    """
    def place(name: str) -> tuple[int, str]:
        return int(name.split("-")[1]), name

    parts = sorted(data_files(spark, folder), key=lambda part: place(part[0]))
    fs, to = _path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.getUri().getScheme() == "file":
        ends = list(accumulate(size for _, size in parts))
        source, whole = _path(spark, folder)[1].toUri().getPath(), to.toUri().getPath()
        copies = [(f"{source}/{name}", end - size) for (name, size), end in zip(parts, ends)]

        def copy(part: tuple[str, int]) -> None:
            path, start = part
            with open(path, "rb") as data, os.fdopen(os.open(whole, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
                out.seek(start)
                shutil.copyfileobj(data, out, 1 << 20)

        spark.sparkContext.parallelize(copies, len(copies)).foreach(copy)
        written = int(fs.getFileStatus(to).getLen())
        if written != ends[-1]:
            raise OSError(f"{target} has {written} bytes, not {ends[-1]}")
    else:
        concat(spark, [f"{folder}/{name}" for name, size in parts if size], f"{folder}/joined")
        rename(spark, f"{folder}/joined", target)


def concat(spark: SparkSession, sources: list[str], target: str) -> None:
    """Move the contents of files to a new one in the same folder, on storage that can do so."""
    fs, to = _path(spark, target)
    fs.create(to, False).close()
    if sources:
        paths = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(sources))
        for i, source in enumerate(sources):
            paths[i] = _path(spark, source)[1]
        fs.concat(to, paths)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in the same run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and size of each data file directly in ``path``.

    Marker and hidden files (names starting with ``_`` or ``.``) are left out.
    """
    fs, p = _path(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(status.getLen())))
    return sorted(out)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in ``path``, sorted; none if it does not exist."""
    fs, p = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails if it exists."""
    fs, p = _path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
