"""Publish the warehouse tables in an order that lets readers skip files.

Dates and movies are sorted. Ratings are asked for by day, by movie and by client, and no single
order serves all three. So their rows are cut in two again and again, each time by the next of the
three columns, until there are as many parts as files. A file then covers a part of the range
of every column: of 64 files, a filter on any one value needs about a quarter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import Star
from reelhouse.session import discard, materialize

#: Rows from which the cuts are taken; each file then differs by a few percent in size.
CUT_SAMPLE = 200_000
SORTED_BY = {"dates": ("date",), "movies": ("name",), "ratings": ("rating_date", "movie_id", "client_id")}


def cell_of(sample: pd.DataFrame, files: int, first: int = 0, turn: int = 0) -> Column:
    """The number of the file for a row, from ``first`` on: cuts the sample at the value nearest to its middle."""
    if files == 1:
        return F.lit(first)
    for step in range(len(sample.columns)):
        column = sample.columns[(turn + step) % len(sample.columns)]
        shares = sample[column].value_counts(normalize=True, sort=False).sort_index()
        below = shares.cumsum() - shares
        if len(shares) > 1:
            at = (below.iloc[1:] - files // 2 / files).abs().idxmin()
            left = min(files - 1, max(1, round(files * below[at])))
            lower = sample[column] < at
            turn += step + 1
            cut = lambda rows, number, start: cell_of(rows, number, start, turn)
            return F.when(F.col(column) < F.lit(at), cut(sample[lower], left, first)).otherwise(cut(sample[~lower], files - left, first + left))
    # Only copies of one row are left.
    return F.lit(first) + F.floor(F.rand(first) * files).cast("int")


def publish_ordered_star(spark: SparkSession, star: Star, root: str, files: int = 64) -> DataFrame:
    """Write the three tables under ``root``, replacing earlier ones, and return the value range of every file and ordering column."""
    location = {table: f"{root.rstrip('/')}/{table}" for table in SORTED_BY}
    for table in ("dates", "movies"):
        column = SORTED_BY[table][0]
        getattr(star, table).repartitionByRange(column).sortWithinPartitions(column).write.mode("overwrite").parquet(location[table])
    # Read three times: to count, to sample and to write.
    ratings = materialize(star.ratings, "ratings-to-order")
    columns = list(SORTED_BY["ratings"])
    sample = ratings.select(columns).sample(min(1.0, CUT_SAMPLE / max(1, ratings.count())), seed=11).toPandas()
    ordered = ratings.withColumn("cell", cell_of(sample, files)).repartitionById(files, "cell").drop("cell").sortWithinPartitions(*columns)
    ordered.write.mode("overwrite").parquet(location["ratings"])
    discard(ratings)
    return file_ranges(spark, location)


def file_ranges(spark: SparkSession, location: dict[str, str]) -> DataFrame:
    """One row per file and ordering column: ``row_count`` and the smallest and largest value as text."""
    listed = None
    for table, folder in location.items():
        ranges = [F.struct(F.lit(c).alias("column_name"), F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value")) for c in SORTED_BY[table]]
        by_file = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count("*").alias("row_count"), F.array(*ranges).alias("ranges"))
        part = by_file.select(F.lit(table).alias("table_name"), "file_path", "row_count", F.explode("ranges").alias("r"))
        part = part.select("table_name", "file_path", "r.column_name", "row_count", "r.min_value", "r.max_value")
        listed = part if listed is None else listed.union(part)
    return listed
