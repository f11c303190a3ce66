"""The title CSV of the block platform (``movie_id,year,title``).

Titles carry unquoted commas, quotes and tabs, so the file is not read as CSV:
each line is cut at its first two commas and everything after the second comma
is the title, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import strip_line_end
from reelhouse.sources.text_lines import read_headed_lines


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """movie_id, year and title of each ``line``.

    year is NULL when the text is ``NULL`` or not a whole number.
    """
    parts = F.split(strip_line_end("line"), ",", 3)
    return lines.select(
        F.get(parts, 0).alias("movie_id"),
        F.get(parts, 1).try_cast("int").alias("year"),
        F.get(parts, 2).alias("title"),
    )


def read_title_csv(
    spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", header: bool = False
) -> DataFrame:
    """Rows of the title file(s) at ``path``, one per line; with ``header``, each file's first line is left out.

    ``encoding`` is one of Spark's character sets in which a line feed is a single byte, such as
    UTF-8 or ISO-8859-1.
    """
    if header:
        lines = read_headed_lines(spark, path).select("line")
    else:
        paths = [path] if isinstance(path, str) else list(path)
        lines = spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")
    if encoding.upper() != "UTF-8":
        # The text reader keeps the file's bytes as they are.
        lines = lines.select(F.decode(F.col("line").cast("binary"), encoding).alias("line"))
    return parse_title_lines(lines)
