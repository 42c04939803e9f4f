"""File-system calls the jobs need for markers and versions, through Hadoop's FileSystem.

These touch only metadata (a marker file, a folder listing, a rename); data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    if text:
        out.write(bytearray(text.encode("utf-8")))
    out.close()


def touch_all(spark: SparkSession, paths, threads: int = 8) -> None:
    """Create many marker files; each is one file-system round trip, so a few threads overlap them."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(lambda path: touch(spark, path), paths))


def read_small(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it is absent."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are missing."""
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    p, fs = _path(spark, src)
    q, _ = _path(spark, dst)
    return bool(fs.rename(p, q))
