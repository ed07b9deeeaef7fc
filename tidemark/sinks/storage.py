"""Small file operations on any Hadoop-compatible path, through the session's Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_count(spark: SparkSession, path: str) -> int:
    """Files in a folder and its sub-folders, or those that a glob matches; 0 where there is nothing."""
    fs, p = _fs(spark, path)
    return sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(p) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting an earlier version of it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
