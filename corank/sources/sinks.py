"""Writing results as tab-separated text lines.

Lines are written with Spark's text writer, never the CSV writer, so words
that hold quotes, vertical tabs or no-break spaces are written unquoted and
unescaped. Writing refuses an existing output path, so a job never
overwrites an earlier result by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "line", compression: str = "none") -> None:
    """Write one text line per row of ``df[column]``; fails if ``path`` exists.

    The files keep the order of ``df``'s partitions, so an ordered frame
    is written in order (part files are numbered in partition order).
    Spark reads files of any ``compression`` back as they were.
    """
    df.select(column).write.mode("errorifexists").text(path, compression=compression)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` on any file system Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def complete_path(spark: SparkSession, path: str) -> str | None:
    """Where the output meant for ``path`` lies whole; None if no attempt wrote it to the end."""
    while path_exists(spark, path):
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
        path += "-again"
    return None


def free_path(spark: SparkSession, path: str) -> str:
    """``path``, or one beside it if earlier attempts have taken it."""
    while path_exists(spark, path):
        path += "-again"
    return path


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any output path exists, before a job does its work."""
    for path in paths:
        if path is not None and path_exists(spark, path):
            raise FileExistsError(f"output path {path} already exists")


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by ``write_lines`` as ``value``, in the order in which they were written.

    A plain read hands out large files first; part files are numbered in order.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
    )
    return lines.orderBy("_file", "_start", "_line").select("value")
