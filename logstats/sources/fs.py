"""Small file-system helpers on the Hadoop FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a finished folder: it holds ``_SUCCESS``, which is written last."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (atomic on HDFS-like stores); the parent of ``dst`` must exist."""
    fs, s = _fs_and_path(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file holding ``text``; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_unmarked(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet without the ``_SUCCESS`` marker, for a folder that is still to be published."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def publish(spark: SparkSession, attempt: str, final: str) -> None:
    """Move a written folder to its place and mark it finished once all its files are there.

    Some stores move a folder file by file, so only the marker tells that
    nothing is missing.  An unmarked folder found in the place is what a
    stopped run left; it is moved aside into ``_incomplete``, never deleted.
    """
    parent, _, name = final.rpartition("/")
    if exists(spark, final):
        mkdirs(spark, f"{parent}/_incomplete")
        rename(spark, final, f"{parent}/_incomplete/{name}-{uuid.uuid4().hex[:12]}")
    mkdirs(spark, parent)
    if not rename(spark, attempt, final):
        raise OSError(f"could not move {attempt} to {final}")
    write_text_file(spark, f"{final}/_SUCCESS", "")
