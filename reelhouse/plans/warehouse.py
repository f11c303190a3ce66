"""Write side of the warehouse: extraction checkpoints, publishing, staging and loading.

Every write is a distributed Spark write (executors write their own files);
nothing passes through the driver but metadata such as row counts. Writes that
feed a later stage are read back from storage, which also cuts the lineage, so
a lost executor recomputes from the last written table rather than from raw text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import LENGTH_LIMITS, REQUIRED_COLUMNS, TABLE_SCHEMAS, Star
from reelhouse.operators import conform, integrate
from reelhouse.operators.block_records import DEFAULT_LINES_PER_BUCKET, extracted_block_ratings
from reelhouse.operators.quality import star_constraint_report
from reelhouse.plans.star import Conformed, integrated_star, loaded_star
from reelhouse.sources.block_text import read_block_files
from reelhouse.sources.review_tsv import read_review_tsv
from reelhouse.sources.title_csv import read_title_csv

STAR_TABLES = ("movies", "dates", "ratings")

STAGE_COMMENTS = {
    "movies": "Published integrated movies of both platforms (Parquet)",
    "dates": "Published integrated rating days (Parquet)",
    "ratings": "Published integrated ratings of both platforms (Parquet)",
}


class LoadRefused(RuntimeError):
    """A load was refused because blocking constraints have violations."""


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


# Extraction: raw files to Parquet checkpoints.


def extract_block_ratings(
    spark: SparkSession,
    raw_path: str | list[str],
    out_path: str,
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET,
) -> DataFrame:
    """Flatten the rating text files under ``raw_path`` into one dataset per input file.

    Output is ``<out_path>/dataset=<name>/``, replacing earlier output, read back.
    """
    lines = read_block_files(spark, raw_path)
    # A task sorts what it writes by dataset. Rebalanced, its share has the same size for any volume.
    records = extracted_block_ratings(lines, lines_per_bucket).hint("rebalance", "dataset")
    records.write.mode("overwrite").partitionBy("dataset").parquet(out_path)
    return spark.read.parquet(out_path).select("dataset", "line_no", "movie_id", "client_id", "rating", "rating_date")


@dataclass(frozen=True)
class TitleFile:
    """A title file, or several alike, with what has to be known to read it."""

    path: str | list[str]
    encoding: str = "UTF-8"
    header: bool = False


def extract_title_catalog(spark: SparkSession, titles: str | list[str] | TitleFile, out_path: str) -> DataFrame:
    """Read the title CSV and write it as Parquet, replacing earlier output.

    A plain path means UTF-8 without a header line.
    """
    file = titles if isinstance(titles, TitleFile) else TitleFile(titles)
    return extract_title_files(spark, [file], out_path).drop("encoding")


def extract_title_files(spark: SparkSession, files: list[TitleFile], out_path: str) -> DataFrame:
    """Read title files of different encodings into one Parquet table, replacing earlier output.

    Returns encoding, movie_id, year and title, one row per data line.
    """
    parts = [
        read_title_csv(spark, f.path, f.encoding, f.header).select(F.lit(f.encoding).alias("encoding"), "*") for f in files
    ]
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def extract_video_reviews(spark: SparkSession, tsv_path: str | list[str], out_path: str) -> DataFrame:
    """Read all review exports by header name and write the five columns as Parquet."""
    read_review_tsv(spark, tsv_path).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# Per-source conformed checkpoints.


def write_conformed(spark: SparkSession, block_records: DataFrame, titles: DataFrame, reviews: DataFrame, root: str) -> Conformed:
    """Conform each source and keep its tables as Parquet checkpoints under ``root``."""
    tables = {
        "netflix/movie_dimension": conform.catalog_movie_dimension(titles),
        "netflix/time_dimension": conform.block_time_dimension(block_records),
        "netflix/fact_table": conform.block_rating_fact(block_records),
        "amazon/movie_dimension": conform.review_movie_dimension(reviews),
        "amazon/time_dimension": conform.review_time_dimension(reviews),
        "amazon/fact_table": conform.review_rating_fact(reviews),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(_join(root, name))
    read = {name: spark.read.parquet(_join(root, name)) for name in tables}
    return Conformed(
        catalog_movies=read["netflix/movie_dimension"],
        block_dates=read["netflix/time_dimension"],
        block_ratings=read["netflix/fact_table"],
        review_movies=read["amazon/movie_dimension"],
        review_dates=read["amazon/time_dimension"],
        review_ratings=read["amazon/fact_table"],
    )


# Publishing and staging.


def publish_star_tables(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Write movies, dates and ratings under ``<root>/<table>``, replacing what was there.

    Returns table_name, location and the row count read back from each location.
    """
    rows = []
    for table in STAR_TABLES:
        location = _join(root, table)
        getattr(star, table).write.mode("overwrite").parquet(location)
        rows.append((table, location, spark.read.parquet(location).count()))
    return spark.createDataFrame(rows, "table_name string, location string, row_count bigint")


def register_stage_tables(spark: SparkSession, root: str, database: str | None = None, prefix: str = "stg_") -> DataFrame:
    """Name each published folder as a stage table unless one of that name exists.

    Defining a stage copies nothing: it is an external Parquet table over the
    published folder. Returns one row per Parquet file of each stage with its
    row count, counted by the executors from the files' own metadata column.
    """
    listings = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in STAR_TABLES:
        stage = f"{database}.{prefix}{table}" if database else f"{prefix}{table}"
        location = _join(root, table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {stage} USING parquet LOCATION '{location}' "
            f"COMMENT '{STAGE_COMMENTS[table]}'"
        )
        # The folder may have been published again since this session last read it.
        spark.catalog.refreshTable(stage)
        path = F.col("_metadata.file_path").alias("file_path")
        counts = spark.table(stage).groupBy(path).agg(F.count("*").alias("row_count"))
        # A file without rows shows only in the folder. Of the files, no content is read here.
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(location).select(path)
        listings.append(
            files.join(counts, "file_path", "left").select(
                F.lit(f"{prefix}{table}").alias("stage_name"), "file_path", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
            )
        )
    out = listings[0]
    for extra in listings[1:]:
        out = out.unionByName(extra)
    return out


# Loading.


def _blocking_violations(rows: DataFrame, table: str) -> dict[str, int]:
    """NULLs in required columns and overlong values of one table, in one pass."""
    checks = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in REQUIRED_COLUMNS[table]]
    checks += [
        F.count_if(F.length(c) > n).alias(f"length:{c}") for t, c, n in LENGTH_LIMITS if t == table
    ]
    counts = rows.agg(*checks).first().asDict()
    return {k: v for k, v in counts.items() if v}


def database_of(root: str) -> str:
    """The warehouse database of a root; every root has its own."""
    return "reelhouse_" + hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]


def create_tables(spark: SparkSession, root: str, database: str = "reelhouse") -> None:
    """Create the warehouse database and its three Parquet tables if absent.

    Refuses a database whose tables lie under another root, as a load would replace those.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, schema in TABLE_SCHEMAS.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet "
            f"LOCATION '{_join(root, table)}'"
        )
        there = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{table}").where("col_name = 'Location'").first().data_type
        plain = lambda location: spark._jvm.org.apache.hadoop.fs.Path(location).toUri().getPath()
        if plain(there) != plain(_join(root, table)):
            raise LoadRefused(f"{database}.{table} lies in {there}, not under {root}")


def warehouse_table(spark: SparkSession, table: str, database: str = "reelhouse") -> DataFrame:
    """A loaded warehouse table with its columns in schema order."""
    return spark.table(f"{database}.{table}").select(*[f.name for f in TABLE_SCHEMAS[table].fields])


def load_table(
    spark: SparkSession, table: str, rows: DataFrame, database: str = "reelhouse", checked: bool = False
) -> DataFrame:
    """Replace a warehouse table's contents with ``rows`` through a typed projection.

    For movies and ratings the load is refused (the table keeps its earlier
    contents) when a required column is NULL or a value exceeds its limit;
    ``checked`` skips that pass when the caller has already made it. Loading
    the same rows twice leaves the same table. Ratings are stored in
    the order of their days, so that a filter on the day skips most row groups
    while the number of files follows the volume, not the calendar. Clients split
    a day that is much larger than the rest.
    """
    projection = {
        "movies": integrate.movies_load_projection,
        "dates": integrate.dates_load_projection,
        "ratings": integrate.ratings_load_projection,
    }[table]
    typed = projection(rows)
    if table in ("movies", "ratings") and not checked:
        violations = _blocking_violations(typed, table)
        if violations:
            raise LoadRefused(f"{table}: load refused, violations {violations}")
    if table == "ratings":
        typed = typed.repartitionByRange("rating_date", "client_id").sortWithinPartitions("rating_date")
    typed.write.insertInto(f"{database}.{table}", overwrite=True)
    spark.catalog.refreshTable(f"{database}.{table}")
    return warehouse_table(spark, table, database)


def load_star(spark: SparkSession, star: Star, root: str, database: str = "reelhouse") -> Star:
    """Create the tables if needed and load all three; movies and ratings are checked first."""
    create_tables(spark, root, database)
    for table in ("movies", "ratings"):
        projection = loaded_star(star)
        violations = _blocking_violations(getattr(projection, table), table)
        if violations:
            raise LoadRefused(f"{table}: load refused, violations {violations}")
    return Star(
        movies=load_table(spark, "movies", star.movies, database, checked=True),
        dates=load_table(spark, "dates", star.dates, database),
        ratings=load_table(spark, "ratings", star.ratings, database, checked=True),
    )


def run_warehouse_sql(spark: SparkSession, query: str, database: str = "reelhouse", args: Mapping | None = None) -> DataFrame:
    """Run caller-supplied SQL over the loaded movies, dates and ratings tables.

    The tables are visible under their plain names; named parameters are bound
    by Spark (``:name`` markers), never pasted into the text.
    """
    return run_sql(spark, query, Star(**{t: warehouse_table(spark, t, database) for t in STAR_TABLES}), args)


def run_sql(spark: SparkSession, query: str, star: Star, args: Mapping | None = None) -> DataFrame:
    """The same over any star, such as one that ``read_star`` opens."""
    for table in STAR_TABLES:
        getattr(star, table).createOrReplaceTempView(table)
    return spark.sql(query, args=dict(args) if args else None)


# The whole batch job.

#: By default a file stream skips files a week older than the newest one.
ANY_AGE = "36500d"


def build_star_schema(
    spark: SparkSession,
    block_path: str | list[str],
    titles_path: str | list[str] | TitleFile,
    reviews_path: str | list[str],
    root: str,
    database: str | None = None,
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET,
) -> DataFrame:
    """Raw rating text, title CSV and review TSVs to a validated, loaded star schema.

    Steps, each written before the next reads it:
    extracted sources (``<root>/extracted``), per-source conformed tables
    (``<root>/conformed``), the constraint report (``<root>/reports``), then
    the load into ``<root>/warehouse``. A blocking violation stops the job
    before any warehouse table is touched. Reruns replace every output.
    Returns the loaded ratings table.
    """
    extracted = _join(root, "extracted")
    records = extract_block_ratings(spark, block_path, _join(extracted, "rating_data"), lines_per_bucket)
    titles = extract_title_catalog(spark, titles_path, _join(extracted, "movie_titles"))
    reviews = extract_video_reviews(spark, reviews_path, _join(extracted, "videos_review"))

    conformed = write_conformed(spark, records, titles, reviews, _join(root, "conformed"))
    star = integrated_star(conformed)

    report_path = _join(root, "reports", "star_constraint_report")
    star_constraint_report(loaded_star(star)).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    blocking = report.where(F.col("blocking") & (F.col("violations") > 0)).collect()
    if blocking:
        raise LoadRefused("load refused: " + ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in blocking))
    location = _join(root, "warehouse")
    loaded = load_star(spark, star, location, database or database_of(location))
    return loaded.ratings


def read_star(spark: SparkSession, root: str) -> Star:
    """The three tables published or loaded under ``root``."""
    return Star(**{t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(_join(root, t)) for t in STAR_TABLES})


def append_staged_files(spark: SparkSession, table: str, stage_path: str, target_path: str, checkpoint: str) -> DataFrame:
    """Append-mode load: every staged Parquet file enters ``target_path`` exactly once.

    A file stream over the stage folder, run until the files present now are
    done, writes through Spark's file sink; the sink's log and the checkpoint
    make a repeated load add nothing and a later load add only new files. Keep
    one load mode per target: the file sink's log hides files written by
    batch jobs, so an append target is never also loaded by overwrite.
    """
    projection = {
        "movies": integrate.movies_load_projection,
        "dates": integrate.dates_load_projection,
        "ratings": integrate.ratings_load_projection,
    }[table]
    stream = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", ANY_AGE).parquet(stage_path)
    query = (
        projection(stream)
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target_path)
