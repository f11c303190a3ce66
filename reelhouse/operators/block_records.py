"""Flatten block-structured rating text into one row per record line.

A block file is a sequence of lines: ``<movie_id>:`` opens a block, and each
following ``client,rating,date`` line belongs to the nearest header above it in
the same file. Line order therefore carries meaning, and the movie of a record
is a forward fill of header ids in line order.

A plain window partitioned by file would send a whole file through one task, so
a file holding a third of all lines would stall the job. Instead lines are cut
into buckets of ``lines_per_bucket`` consecutive line numbers, and record lines are
never sorted:

1. one aggregation with map-side combining keeps the buckets and their headers,
   a table that is smaller than the lines by the length of a block;
2. over one row per bucket, in bucket order, the last header of the preceding
   buckets is the carry into a bucket;
3. carry and headers cut each bucket into stretches of lines with one id;
4. the lines are joined with the stretches of their bucket by hash. Only the
   stretches are held in memory, whatever number of lines a task reads.

The result does not depend on how the input is split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import empty_to_null, plain_decimal, strip_line_end

DEFAULT_LINES_PER_BUCKET = 1 << 12


def header_movie_id(text: Column) -> Column:
    """Movie id of a header line, NULL for any other line.

    A header is a line whose trimmed text ends with ':'; its id is that text
    with every ':' removed, trimmed.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.endswith(":"), F.trim(F.regexp_replace(trimmed, ":", "")))


def fill_movie_ids(lines: DataFrame, lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET) -> DataFrame:
    """Attach to every line the id of the nearest header at or above it in its file.

    Input: ``file_name``, ``line_no`` and ``line``; other columns pass through.
    Output adds ``text`` (the line without a trailing carriage return),
    ``is_header`` and ``movie_id`` (NULL before the first header of a file).
    """
    if lines_per_bucket < 1:
        raise ValueError("lines_per_bucket must be positive")
    text = strip_line_end("line")
    header_id = header_movie_id(text)
    marked = lines.withColumns(
        {
            "text": text,
            "header_id": header_id,
            "is_header": header_id.isNotNull(),
            "bucket": F.floor(F.col("line_no") / F.lit(lines_per_bucket)),
        }
    )
    stretches = header_stretches(marked, lines_per_bucket).hint("shuffle_hash")
    within = (
        marked["file_name"].eqNullSafe(F.col("in_file"))
        & (marked["bucket"] == F.col("in_bucket"))
        & (marked["line_no"] >= F.col("first_line"))
        & (marked["line_no"] < F.col("end_line"))
    )
    kept = [marked[c] for c in marked.columns if c not in ("header_id", "bucket")]
    return marked.join(stretches, within, "left").select(*kept, "movie_id")


def bucket_headers(marked: DataFrame) -> DataFrame:
    """The headers of every (file, bucket) that holds lines, and one row without a header for its other lines."""
    header_line = F.when(F.col("is_header"), F.col("line_no")).alias("header_line")
    return marked.select("file_name", "bucket", header_line, "header_id").distinct()


def header_stretches(marked: DataFrame, lines_per_bucket: int) -> DataFrame:
    """Per (file, bucket) the stretches of lines, from ``first_line`` to before ``end_line``, that share a ``movie_id``."""
    # Rows without a header fit no line. Left in, they let Spark use one scan here and for the carry.
    headers = bucket_headers(marked)
    bucket_start = F.col("bucket") * lines_per_bucket
    # The carry begins above the first line, as that may be a header itself.
    carried = bucket_carry(marked).where("carry_id IS NOT NULL").select("file_name", "bucket", bucket_start - 1, "carry_id")
    following = F.lead("header_line").over(Window.partitionBy("file_name", "bucket").orderBy("header_line"))
    return headers.union(carried).select(
        F.col("file_name").alias("in_file"),
        F.col("bucket").alias("in_bucket"),
        F.col("header_line").alias("first_line"),
        F.coalesce(following, bucket_start + lines_per_bucket).alias("end_line"),
        F.col("header_id").alias("movie_id"),
    )


def bucket_carry(marked: DataFrame) -> DataFrame:
    """Per (file, bucket) that holds lines: the last header id of all earlier buckets of the file.

    No record line is sorted here. The running window sees one small row per bucket, so even a
    file of a billion lines gives it 250,000 rows.
    """
    last_headers = bucket_headers(marked).groupBy("file_name", "bucket").agg(F.max_by("header_id", "header_line").alias("last_header"))
    earlier = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return last_headers.select(
        "file_name", "bucket", F.last("last_header", ignorenulls=True).over(earlier).alias("carry_id")
    )


def with_record_fields(records: DataFrame) -> DataFrame:
    """Record lines with client_id, rating and rating_date, parsed from ``text``.

    Fields one to three of the comma-split line, trimmed; empty or missing
    fields are NULL and further fields are ignored. The rating is kept only when
    it is a plain decimal number; the date stays text until it is conformed.

    The split line and its fields are outputs of generators. Plain columns would be put in the
    place of every mention, so that a line is split again for each field and each filter on one.
    """
    split = records.select("*", F.explode(F.array(F.split("text", ","))).alias("parts"))
    names = ("client_id", "rating", "rating_date")
    fields = F.struct(*[empty_to_null(F.trim(F.get("parts", F.lit(i)))).alias(name) for i, name in enumerate(names)])
    return split.select(*records.columns, F.inline(F.array(fields))).withColumn("rating", plain_decimal("rating"))


def parse_block_lines(lines: DataFrame, lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET) -> DataFrame:
    """One typed row per record line (headers dropped, blank lines kept).

    Output: ``file_name``, ``line_no``, ``text``, ``movie_id``, ``client_id``,
    ``rating`` and ``rating_date`` (text).
    """
    filled = fill_movie_ids(lines.select("file_name", "line_no", "line"), lines_per_bucket)
    return with_record_fields(filled.where(~F.col("is_header")).select("file_name", "line_no", "text", "movie_id"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Record-line fields without their movie id: a narrow projection, no shuffle.

    Enough for anything that does not need to know the block a record sits in,
    such as the date dimension.
    """
    texts = lines.select("file_name", "line_no", strip_line_end("line").alias("text"))
    return with_record_fields(texts.where(header_movie_id(F.col("text")).isNull()))


def dataset_name(file_name: Column | str) -> Column:
    """Output dataset of a rating file: no '.txt', 'combined_data_' renamed 'rating_data_'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.replace(F.regexp_replace(name, r"\.txt$", ""), F.lit("combined_data_"), F.lit("rating_data_"))


def extracted_block_ratings(lines: DataFrame, lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET) -> DataFrame:
    """Block records in the extracted layout: dataset, line_no, movie_id, client_id, rating, rating_date."""
    records = parse_block_lines(lines, lines_per_bucket)
    return records.select(
        dataset_name("file_name").alias("dataset"),
        "line_no",
        "movie_id",
        "client_id",
        "rating",
        "rating_date",
    )
