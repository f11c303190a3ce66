"""Numbered text lines, read in parallel.

``spark.read.text`` gives lines without their position in the file. Within one
file split, lines arrive in order and ``monotonically_increasing_id`` rises by
one per line, so a line's offset inside its split is ``id - min(id)``. The
number of lines before a split is a running sum over the (small) table of
per-split line counts, taken per file in split order. Both branches come from
one scan, so they see the same splits, and the result is the same for any
split size. The per-split table has one row for every 128 MB of text or so, and is
broadcast: the lines themselves are neither moved nor sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines_by_split(spark: SparkSession, path: str | list[str], name_glob: str | None) -> DataFrame:
    """Lines with the file split they come from; ``seq`` rises by one per line inside a split."""
    reader = spark.read.option("lineSep", "\n")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.text([path] if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str], name_glob: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` with their 1-based line number.

    Lines end at '\\n' only; a carriage return before it stays in the line, so
    callers decide what a CRLF ending means. Output: ``file_path``,
    ``file_name``, ``line_no`` and ``line``.
    """
    raw = _lines_by_split(spark, path, name_glob)
    splits = raw.groupBy("file_path", "split_start").agg(
        F.count("*").alias("split_lines"), F.min("seq").alias("first_seq")
    )
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "split_start",
        "first_seq",
        F.coalesce(F.sum("split_lines").over(before), F.lit(0)).alias("lines_before"),
    )
    return raw.join(F.broadcast(offsets), ["file_path", "split_start"]).select(
        "file_path",
        "file_name",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def read_headed_lines(
    spark: SparkSession, path: str | list[str], name_glob: str | None = None, of_header: Callable[[Column], Column] = lambda line: line
) -> DataFrame:
    """Lines of every file after its first one, each with ``header``: what ``of_header`` makes of that first line.

    A file's first line is the first one of its first split, so nothing is numbered. The header
    is joined by split, not by file: a split is small, a file may be most of the input. So
    ``of_header`` is computed once a split. Output: ``file_path``, ``file_name``, ``header`` and ``line``.
    """
    raw = _lines_by_split(spark, path, name_glob)
    splits = raw.groupBy("file_path", "split_start").agg(
        F.min("seq").alias("first_seq"), F.min_by("line", "seq").alias("first_line")
    )
    in_file = Window.partitionBy("file_path").orderBy("split_start")
    headers = splits.select(
        "file_path",
        "split_start",
        F.first("first_line").over(in_file).alias("header"),
        F.when(F.row_number().over(in_file) == 1, F.col("first_seq")).alias("header_seq"),
    ).withColumn("header", of_header(F.col("header")))
    below = F.col("header_seq").isNull() | (F.col("seq") > F.col("header_seq"))
    return raw.join(F.broadcast(headers), ["file_path", "split_start"]).where(below).select("file_path", "file_name", "header", "line")
