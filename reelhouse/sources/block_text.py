"""Block-structured rating text files (``combined_data_*.txt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.text_lines import read_numbered_lines

RATING_FILE_GLOB = "*combined_data_*"


def read_block_files(spark: SparkSession, path: str | list[str], name_glob: str = RATING_FILE_GLOB) -> DataFrame:
    """Lines of the rating files under ``path``: file_name, line_no, line.

    Only files whose name matches ``name_glob`` (by default, names containing
    ``combined_data_``) are read.
    """
    return read_numbered_lines(spark, path, name_glob).select("file_name", "line_no", "line")
