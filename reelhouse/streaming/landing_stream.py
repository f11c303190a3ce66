"""One Structured Streaming job over the landing log.

The landing log (file_name, feed, landed_at) is read as a file stream, oldest
log file first, a bounded number of log files per micro-batch. Each micro-batch:

1. keeps only file names never loaded before (re-deliveries and repeated log
   rows add nothing), in landing order;
2. parses just those raw files and appends their rating rows, with the file
   each came from;
3. folds the batch into those of the running tables that the caller asks for:
   per-movie counts, each platform's latest day, the review-stream watermark and
   daily counts, and the review platform's movie and date dimensions.

``foreachBatch`` may run a batch again after a failure, so every output of
batch ``k`` goes to its own ``batch_id=k`` folder and is overwritten, never
appended, and state ``k`` is computed only from state ``k - 1`` and the batch
itself. The stream's checkpoint records which log files are done, so a
restarted job resumes where it stopped and ends with the same tables as one
uninterrupted run. Each output is a table only this job appends to.

The movies table alone is merged in place. It is partitioned by a hash of the id, and a
batch replaces only the partitions its products fall in. The merged rows are stored beside
the checkpoint's progress first, so a repeated batch repeats just the replacement.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import calendar_day, platform_of
from reelhouse.model import AMAZON
from reelhouse.operators.block_records import DEFAULT_LINES_PER_BUCKET
from reelhouse.streaming.landed import ROW_SCHEMA, block_file_rows, complete_rows, review_file_reviews, review_file_rows

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

STATE_SCHEMAS = {
    "ledger": "file_name string, feed string, first_landed_at timestamp, kept_rows bigint, late_rows bigint",
    "title_counts": "movie_id string, ratings bigint, rated bigint, rating_sum double",
    "latest_day": "platform string, day date, movie_id string, n bigint",
    "review_watermark": "max_date date",
    "review_daily": "rating_date date, reviews bigint, rated bigint, rating_sum double",
    "dates": "date date",
    "ratings": ROW_SCHEMA,
    "late_reviews": ROW_SCHEMA,
    "reviews": (
        "source_file string, customer_id string, product_id string, product_title string, "
        "star_rating int, review_date string"
    ),
}

MOVIE_SCHEMA = "id string, name string, launch_year int, hosted_at string, bucket int"
MOVIE_BUCKETS = 64

DEFAULT_LAG_DAYS = 120
FEEDS = ("ratings", "reviews")
FOLDS = ("title_counts", "latest_day", "review_watermark", "review_dimensions")


@dataclass
class LandingStream:
    """Paths and settings of the landing stream.

    log_path: folder of landing-log Parquet files (file_name, feed, landed_at)
    block_folder, review_folder: where announced rating and review files are
    out_root: where loaded rows and state tables are written
    checkpoint: the stream's checkpoint folder
    feeds, folds: which files to load and which running tables to keep; they stay the same across restarts
    """

    spark: SparkSession
    log_path: str
    block_folder: str
    review_folder: str
    out_root: str
    checkpoint: str
    lag_days: int = DEFAULT_LAG_DAYS
    max_files_per_trigger: int = 64
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET
    feeds: tuple[str, ...] = FEEDS
    folds: tuple[str, ...] = FOLDS

    # Storage of per-batch outputs.

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out_root.rstrip('/')}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = self._path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(STATE_SCHEMAS[name]).parquet(path)

    def _previous(self, name: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], STATE_SCHEMAS[name])
        return self.spark.read.schema(STATE_SCHEMAS[name]).parquet(self._path(name, batch_id - 1))

    def _all_before(self, name: str, batch_id: int) -> DataFrame:
        """Rows of every batch before ``batch_id`` of an append-only output."""
        return self._with_batches(name).where(F.col("batch_id") < batch_id).drop("batch_id")

    def _with_batches(self, name: str) -> DataFrame:
        """An output with the batch of each row; empty before the first batch that writes it."""
        schema, path = f"{STATE_SCHEMAS[name]}, batch_id bigint", self._path(name)
        return self.spark.read.schema(schema).parquet(path) if self._exists(path) else self.spark.createDataFrame([], schema)

    def _exists(self, path: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)

    # The micro-batch.

    def process_batch(self, log_rows: DataFrame, batch_id: int) -> None:
        spark = self.spark
        announced = log_rows.where(F.col("feed").isin(*self.feeds)).groupBy("file_name").agg(
            F.min("feed").alias("feed"), F.min("landed_at").alias("first_landed_at")
        )
        loaded_before = self._all_before("ledger", batch_id).select("file_name")
        # The new files of one trigger: metadata bounded by the trigger size.
        new_files = (
            announced.join(loaded_before, "file_name", "left_anti")
            .orderBy("first_landed_at", "file_name")
            .collect()
        )
        block_names = [r.file_name for r in new_files if r.feed == "ratings"]
        review_names = [r.file_name for r in new_files if r.feed == "reviews"]

        parts = []
        if block_names:
            parts.append(block_file_rows(spark, self.block_folder, block_names, self.lines_per_bucket))
        reviews = None
        if review_names:
            # Parsed once per batch; the rating rows and both dimensions read this copy.
            reviews = self._write(review_file_reviews(spark, self.review_folder, review_names), "reviews", batch_id)
            parts.append(review_file_rows(reviews))
        rows = spark.createDataFrame([], ROW_SCHEMA)
        for part in parts:
            rows = rows.unionByName(part)
        rows = self._write(complete_rows(rows), "ratings", batch_id)

        if "title_counts" in self.folds:
            self._fold_title_counts(rows, batch_id)
        if "latest_day" in self.folds:
            self._fold_latest_day(rows, batch_id)
        late_by_file = spark.createDataFrame([], "file_name string, late_rows bigint")
        if "review_watermark" in self.folds:
            late_by_file = self._fold_review_watermark(rows, new_files, batch_id)
        if "review_dimensions" in self.folds and reviews is not None:
            self._merge_movies(reviews, batch_id)
            self._add_dates(reviews, batch_id)

        order = spark.createDataFrame(
            [(r.file_name, r.feed, r.first_landed_at) for r in new_files],
            "file_name string, feed string, first_landed_at timestamp",
        )
        kept = rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("kept_rows"))
        ledger = (
            order.join(kept, "file_name", "left")
            .join(late_by_file, "file_name", "left")
            .select(
                "file_name",
                "feed",
                "first_landed_at",
                F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
                F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            )
        )
        self._write(ledger, "ledger", batch_id)

    def _fold_title_counts(self, rows: DataFrame, batch_id: int) -> None:
        batch = rows.where(F.col("feed") == "ratings").groupBy("movie_id").agg(
            F.count("*").alias("ratings"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
        )
        merged = (
            self._previous("title_counts", batch_id)
            .unionByName(batch)
            .groupBy("movie_id")
            .agg(F.sum("ratings").alias("ratings"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
        )
        self._write(merged, "title_counts", batch_id)

    def _fold_latest_day(self, rows: DataFrame, batch_id: int) -> None:
        batch = (
            rows.withColumn("platform", platform_of("client_id"))
            .where(F.col("platform").isNotNull())
            .groupBy("platform", F.col("rating_date").alias("day"), "movie_id")
            .agg(F.count("*").alias("n"))
        )
        candidates = self._previous("latest_day", batch_id).unionByName(batch)
        latest = candidates.groupBy("platform").agg(F.max("day").alias("day"))
        # At most one row per platform.
        kept = candidates.join(F.broadcast(latest), ["platform", "day"], "left_semi")
        merged = kept.groupBy("platform", "day", "movie_id").agg(F.sum("n").alias("n"))
        self._write(merged, "latest_day", batch_id)

    def _fold_review_watermark(self, rows: DataFrame, new_files, batch_id: int) -> DataFrame:
        """Accept review rows at or above the watermark in force when their file is processed.

        Files of one batch are processed in landing order; the watermark before a
        file is ``lag_days`` before the greatest accepted day of earlier files.
        A late row is below every earlier maximum, so the greatest accepted day
        equals the greatest day of all earlier rows.
        """
        spark = self.spark
        reviews = rows.where(F.col("feed") == "reviews")
        order = spark.createDataFrame(
            [(r.file_name, i) for i, r in enumerate(x for x in new_files if x.feed == "reviews")],
            "source_file string, position int",
        )
        prev_max = self._previous("review_watermark", batch_id).agg(F.max("max_date").alias("m"))
        file_max = reviews.groupBy("source_file").agg(F.max("rating_date").alias("file_max"))
        earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
        # One row per new review file of this trigger, so the window and the
        # broadcast below stay bounded by the trigger size.
        marks = (
            order.join(file_max, "source_file", "left")
            .withColumn("earlier_max", F.max("file_max").over(earlier))
            .withColumn("prev_max", F.lit(prev_max.select("m").scalar()))
        )
        marks = marks.withColumn(
            "watermark",
            F.date_sub(F.greatest("earlier_max", "prev_max"), self.lag_days),
        ).select("source_file", "watermark")
        placed_reviews = reviews.join(F.broadcast(marks), "source_file", "left")
        is_late = F.coalesce(F.col("rating_date") < F.col("watermark"), F.lit(False))
        accepted = placed_reviews.where(~is_late).drop("watermark")
        late = placed_reviews.where(is_late).drop("watermark")
        self._write(late, "late_reviews", batch_id)

        daily = accepted.groupBy("rating_date").agg(
            F.count("*").alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
        )
        merged = (
            self._previous("review_daily", batch_id)
            .unionByName(daily)
            .groupBy("rating_date")
            .agg(F.sum("reviews").alias("reviews"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
        )
        self._write(merged, "review_daily", batch_id)
        new_max = self._previous("review_watermark", batch_id).unionByName(
            reviews.agg(F.max("rating_date").alias("max_date"))
        ).agg(F.max("max_date").alias("max_date"))
        self._write(new_max, "review_watermark", batch_id)
        return late.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("late_rows"))

    def _movie_table(self) -> DataFrame:
        path = self._path("movies")
        return self.spark.read.schema(MOVIE_SCHEMA).parquet(path) if self._exists(path) else self.spark.createDataFrame([], MOVIE_SCHEMA)

    def _merge_movies(self, reviews: DataFrame, batch_id: int) -> None:
        """Upsert the batch's products by id; the smallest title wins."""
        merged = f"{self.checkpoint.rstrip('/')}/merged-movies/batch_id={batch_id}"
        if not self._exists(f"{merged}/_SUCCESS"):
            products = reviews.where(F.col("product_id").isNotNull()).select(
                F.col("product_id").alias("id"),
                F.col("product_title").alias("name"),
                F.pmod(F.xxhash64("product_id"), F.lit(MOVIE_BUCKETS)).cast("int").alias("bucket"),
            )
            # At most MOVIE_BUCKETS numbers.
            touched = [r.bucket for r in products.select("bucket").distinct().collect()]
            stored = self._movie_table().where(F.col("bucket").isin(touched)).select("id", "name", "bucket")
            rows = stored.union(products).groupBy("bucket", "id").agg(F.min("name").alias("name"))
            movies = rows.select("id", "name", F.lit(None).cast("int").alias("launch_year"), F.lit(AMAZON.name).alias("hosted_at"), "bucket")
            movies.repartition("bucket").write.mode("overwrite").parquet(merged)
        rows = self.spark.read.schema(MOVIE_SCHEMA).parquet(merged).repartition("bucket")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self._path("movies"))

    def _add_dates(self, reviews: DataFrame, batch_id: int) -> None:
        """Insert the days that no earlier batch brought."""
        known = self._all_before("dates", batch_id)
        days = reviews.select(calendar_day("review_date").alias("date")).where(F.col("date").isNotNull()).distinct()
        self._write(days.join(known, "date", "left_anti"), "dates", batch_id)

    # Running it.

    def run(self) -> None:
        """Process every log file available now, then stop; resumes from the checkpoint."""
        stream = (
            self.spark.readStream.schema(LOG_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            # By default files a week older than the newest one are skipped.
            .option("maxFileAge", "36500d")
            .parquet(self.log_path)
        )
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # Reading the results.

    def _latest(self, name: str) -> DataFrame:
        df = self._with_batches(name)
        return df.where(F.col("batch_id") == df.agg(F.max("batch_id")).scalar()).drop("batch_id")

    def _appended(self, name: str) -> DataFrame:
        return self._with_batches(name).drop("batch_id")

    def loaded_ratings(self) -> DataFrame:
        return self._appended("ratings").select("source_file", "rating_date", "client_id", "movie_id", "rating")

    def title_counts(self) -> DataFrame:
        return self._latest("title_counts").select(
            "movie_id", "ratings", "rated", F.try_divide(F.col("rating_sum"), F.col("rated")).alias("mean_rating")
        )

    def latest_day(self) -> DataFrame:
        return self._latest("latest_day").groupBy("platform").agg(
            F.max("day").alias("latest_day"),
            F.sum("n").alias("evaluations"),
            F.count_distinct("movie_id").alias("distinct_movies"),
        )

    def watermarked_daily_reviews(self) -> DataFrame:
        return self._latest("review_daily").select(
            "rating_date", "reviews", F.try_divide(F.col("rating_sum"), F.col("rated")).alias("mean_rating")
        )

    def late_review_files(self) -> DataFrame:
        return (
            self._appended("ledger")
            .where(F.col("feed") == "reviews")
            .select("file_name", "first_landed_at", "kept_rows", "late_rows")
        )

    def late_reviews(self) -> DataFrame:
        return self._appended("late_reviews")

    def movies(self) -> DataFrame:
        return self._movie_table().drop("bucket")

    def dates(self) -> DataFrame:
        return self._appended("dates")
