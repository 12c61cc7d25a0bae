"""Small file-system helpers through the Hadoop FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a single metadata operation on HDFS-like stores)."""
    fs, p = _fs_path(spark, src)
    _, q = _fs_path(spark, dst)
    if fs.exists(q):
        fs.delete(q, True)
    if not fs.rename(p, q):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile() and not st.getPath().getName().startswith("."))


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a complete file with ``text``, or return False when ``path`` exists.

    Of two writers only one succeeds where the store refuses to move a file onto another, as HDFS does.
    """
    ready = f"{path}.{uuid.uuid4().hex}.new"
    write_marker(spark, ready, text)
    fs, p = _fs_path(spark, ready)
    _, q = _fs_path(spark, path)
    if not fs.exists(q) and fs.rename(p, q):
        return True
    fs.delete(p, False)
    return False


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (overwriting), used to record finished work."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
