"""Append landed raw files to the warehouse's ratings, dates and movies.

The landing log is read as a file stream. Each of its deliveries gets one ledger row: a file is
loaded once, a later delivery of it is a repeat, and a file with an id longer than the warehouse
allows is refused as a whole. Loads never write stored rows again, and the rows that a file
brings appear in all three tables at the same moment. Only ``forget`` takes rows out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import date_parts
from reelhouse.model import AMAZON, LENGTH_LIMITS, TITLE_CUT
from reelhouse.operators.block_records import DEFAULT_LINES_PER_BUCKET
from reelhouse.plans.warehouse import database_of
from reelhouse.session import discard, materialize
from reelhouse.streaming import forgetting
from reelhouse.streaming.committed import CommittedTables
from reelhouse.streaming.landed import ROW_SCHEMA, block_file_rows, complete_rows, review_file_reviews, review_file_rows
from reelhouse.streaming.landing_stream import LOG_SCHEMA

SCHEMAS = {
    "ratings": "source_file string, rating_date date, client_id string, movie_id string, rating double",
    "dates": "source_file string, date date, day int, month int, year int",
    "movies": "source_file string, id string, name string, launch_year int, hosted_at string",
}
LEDGER_SCHEMA = "file_name string, landed_at timestamp, status string, source_rows long, ratings_added long, dates_added long, movies_added long"
LOADED, REPEAT, REFUSED = "loaded", "repeat", "refused"
LIMITS = {column: limit for table, column, limit in LENGTH_LIMITS if table == "ratings"}


@dataclass
class AppendLoad:
    """Paths and settings of the load.

    log_path: folder of landing-log Parquet files (file_name, feed, landed_at), taken oldest first
    block_folder, review_folder: where announced rating and review files are
    root: where the tables are written; only this job writes there
    checkpoint: the stream's checkpoint folder
    refuse_long_ids: refuse files with ids that the warehouse's columns cannot take
    """

    spark: SparkSession
    log_path: str
    block_folder: str
    review_folder: str
    root: str
    checkpoint: str
    max_files_per_trigger: int = 64
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET
    refuse_long_ids: bool = True
    tables: CommittedTables = field(init=False)

    def __post_init__(self) -> None:
        self.tables = CommittedTables(self.spark, self.root, SCHEMAS | forgetting.SCHEMAS, LEDGER_SCHEMA, self.database)
        for name, schema in SCHEMAS.items():
            self.tables.create_view(name, ", ".join(c.split(" ")[0] for c in schema.split(", ")[1:]))

    @property
    def database(self) -> str:
        """The database in which readers find the three tables."""
        return database_of(self.root)

    def run(self) -> DataFrame:
        """Load every delivery logged so far, then stop; returns the ledger. A later run goes on from there."""
        forgetting.finish_erasure(self.tables)
        log = self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", self.max_files_per_trigger).option("maxFileAge", "36500d")
        load = log.parquet(self.log_path).writeStream.foreachBatch(self.load_batch)
        load.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination()
        return self.tables.ledger()

    def forget(self, clients: DataFrame, requested_at: dt.datetime) -> DataFrame:
        """Erase all ratings of these clients (``client_id``) and keep them out of every later load.

        Returns the rows erased and kept out so far, per client. No load may run meanwhile.
        """
        forgetting.forget_clients(self.tables, clients, requested_at)
        return forgetting.forgotten_rows(self.tables)

    def folders_to_delete(self) -> list[str]:
        """Folders of earlier runs that may still hold forgotten clients. No reader needs them; their owner deletes them."""
        return forgetting.finish_erasure(self.tables)

    def load_batch(self, log_rows: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        seen = self.tables.before("ledger", batch_id)
        known = seen.where(F.col("status") == LOADED).select("file_name", F.col("source_rows").alias("known_rows"))
        new = log_rows.dropDuplicates(["file_name", "landed_at"]).join(seen, ["file_name", "landed_at"], "left_anti")
        # One row per delivery of a trigger.
        deliveries = new.join(known, "file_name", "left").orderBy("landed_at", "file_name").collect()

        unknown = {d.file_name: d.feed for d in deliveries if d.known_rows is None}
        rows, titles = self._parsed(unknown)
        checked = {r.source_file: r for r in self._checked(rows).collect()}
        source_rows = {d.file_name: d.known_rows for d in deliveries} | {name: r.source_rows for name, r in checked.items()}
        status, places = [], {}
        for place, delivery in enumerate(deliveries):
            name = delivery.file_name
            if name not in unknown or name in places:
                status.append(REPEAT)
            elif name in checked and checked[name].refused:
                status.append(REFUSED)
            else:
                places[name] = place
                status.append(LOADED)

        added = self._append(rows, titles, places, batch_id)
        ledger = []
        for delivery, outcome in zip(deliveries, status, strict=True):
            name = delivery.file_name
            counts = [added[table].get(name, 0) if outcome == LOADED else 0 for table in ("ratings", "dates", "movies")]
            ledger.append((name, delivery.landed_at, outcome, source_rows[name] or 0, *counts))
        self.tables.commit(ledger, batch_id)
        discard(rows, titles)

    def _parsed(self, files: dict[str, str]) -> tuple[DataFrame, DataFrame]:
        """All rating rows of these files, and the products of the review files among them."""
        spark, names = self.spark, {feed: [n for n, f in files.items() if f == feed] for feed in ("ratings", "reviews")}
        rows, titles = spark.createDataFrame([], ROW_SCHEMA), spark.createDataFrame([], "source_file string, id string, name string")
        if names["ratings"]:
            rows = rows.unionByName(block_file_rows(spark, self.block_folder, names["ratings"], self.lines_per_bucket))
        if names["reviews"]:
            reviews = review_file_reviews(spark, self.review_folder, names["reviews"])
            rows = rows.unionByName(review_file_rows(reviews))
            products = reviews.where("product_id IS NOT NULL").groupBy("source_file", F.col("product_id").alias("id"))
            titles = products.agg(F.min("product_title").alias("name"))
        return materialize(rows, "landed-rows"), materialize(titles, "landed-titles")

    def _checked(self, rows: DataFrame) -> DataFrame:
        """Per file its rows, and whether one of those that it would add holds an id that is too long."""
        kept = F.col("movie_id").isNotNull() & F.col("rating_date").isNotNull() & F.col("client_id").isNotNull()
        long_movie = (F.length("movie_id") > LIMITS["movie_id"]) & (kept | (F.col("feed") == "reviews"))
        refused = F.bool_or(F.coalesce(long_movie | (kept & (F.length("client_id") > LIMITS["client_id"])), F.lit(False))) & F.lit(self.refuse_long_ids)
        return rows.groupBy("source_file").agg(F.count("*").alias("source_rows"), refused.alias("refused"))

    def _append(self, rows: DataFrame, titles: DataFrame, places: dict[str, int], batch_id: int) -> dict[str, dict[str, int]]:
        """Write what the loaded files bring to each table; returns the rows added by table and file."""
        # A date or movie counts for the first of the batch's files that has it.
        loaded = F.broadcast(self.spark.createDataFrame([*places.items()], "source_file string, place int"))
        rows, titles = rows.join(loaded, "source_file"), titles.join(loaded, "source_file")
        first = lambda *columns: F.min(F.struct("place", "source_file", *columns)).alias("first")
        days = rows.where("rating_date IS NOT NULL").groupBy(F.col("rating_date").alias("date")).agg(first())
        days = days.join(self.tables.before("dates", batch_id), "date", "left_anti")
        movies = titles.groupBy("id").agg(first("name")).join(self.tables.before("movies", batch_id), "id", "left_anti")
        name = F.substring("first.name", 1, TITLE_CUT).alias("name")
        ratings, forgotten = forgetting.keep_out(self.tables, complete_rows(rows))
        self.tables.write("forgotten", forgotten, batch_id)
        parts = {
            "ratings": ratings.select("source_file", "rating_date", "client_id", "movie_id", "rating"),
            "dates": days.select("first.source_file", "date", *date_parts("date")),
            "movies": movies.select("first.source_file", "id", name, F.lit(None).cast("int").alias("launch_year"), F.lit(AMAZON.name).alias("hosted_at")),
        }
        added = {}
        for table, part in parts.items():
            written = self.tables.write(table, part, batch_id)
            added[table] = {r.source_file: r["count"] for r in written.groupBy("source_file").count().collect()}
        return added
