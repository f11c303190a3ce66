"""Tab-separated review exports of the review platform (``*.tsv``).

Each export starts with a header line naming its columns, and exports may order
their columns differently, so columns are chosen per file by header name. There
is no quote handling: a '"' is an ordinary character, so an unbalanced quote
cannot swallow the following fields. No schema inference pass is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import empty_to_null, strip_line_end
from reelhouse.model import REVIEW_COLUMNS
from reelhouse.sources.text_lines import read_headed_lines

REVIEW_FILE_GLOB = "*.tsv"


def read_review_lines(
    spark: SparkSession, path: str | list[str], name_glob: str | None = REVIEW_FILE_GLOB, columns: tuple[str, ...] = REVIEW_COLUMNS
) -> DataFrame:
    """Data lines of the exports: file_path, file_name, ``line`` and ``places``, where each of ``columns`` stands in it."""

    def places(header: Column) -> Column:
        names = F.split(strip_line_end(header), "\t")
        # A map refuses a header that names a column twice.
        place = F.map_from_arrays(names, F.sequence(F.lit(0), F.size(names) - 1))
        return F.array(*[F.try_element_at(place, F.lit(c)) for c in columns])

    lines = read_headed_lines(spark, path, name_glob, places).withColumn("line", strip_line_end("line"))
    return lines.where(F.col("line") != "").select("file_path", "file_name", F.col("header").alias("places"), "line")


def review_columns(
    review_lines: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The fields of ``columns``, for which the lines were read; empty fields are NULL; star_rating as int.

    ``keep`` names columns of ``review_lines`` (such as file_name) to pass through. The split line
    and its fields are outputs of generators, so that further uses and filters do not split it again.
    """
    split = review_lines.select(*keep, "places", F.explode(F.array(F.split("line", "\t"))).alias("fields"))
    picked = F.struct(*[empty_to_null(F.get("fields", F.get("places", F.lit(i)))).alias(c) for i, c in enumerate(columns)])
    out = split.select(*keep, F.inline(F.array(picked)))
    if "star_rating" in columns:
        out = out.withColumn("star_rating", F.col("star_rating").try_cast("int"))
    return out


def read_review_tsv(spark: SparkSession, path: str | list[str], name_glob: str = REVIEW_FILE_GLOB) -> DataFrame:
    """The five review columns of every export under ``path``."""
    return review_columns(read_review_lines(spark, path, name_glob))
