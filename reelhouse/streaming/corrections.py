"""Keep the ratings table at the newest delivery of every raw file.

A file that lands again with corrected content replaces the rows it brought earlier. Each delivery
is stored beside the older ones, and the view ``ratings`` shows the newest committed one of each
file, so readers never see a file half replaced. The table's figures after each delivery are kept
by retraction: what the file's earlier rows added is taken out before the new rows go in. No
stored row is read for that.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import database_of
from reelhouse.streaming.committed import CommittedTables
from reelhouse.streaming.landing_stream import LOG_SCHEMA

RATINGS_SCHEMA = "source_file string, landed_at timestamp, rating_date date, client_id string, movie_id string, rating double"
#: After the table's figures come those of the delivery alone, from which it can be taken out again.
LEDGER_SCHEMA = (
    "file_name string, landed_at timestamp, removed long, added long, ratings long, mean_rating double, last_day date, "
    "own_rated long, own_sum double, own_last_day date"
)
NOTHING = Row(added=0, own_rated=0, own_sum=0.0, own_last_day=None)


@dataclass
class CorrectionLoad:
    """Paths of the load, and how to read what was delivered.

    log_path: folder of landing-log Parquet files (file_name, feed, landed_at), taken oldest first
    rows_of: the rating rows of some deliveries (rows of the log), with the columns of RATINGS_SCHEMA
    root: where the table is written; only this job writes there
    checkpoint: the stream's checkpoint folder
    """

    spark: SparkSession
    log_path: str
    rows_of: Callable[[list[Row]], DataFrame]
    root: str
    checkpoint: str
    max_files_per_trigger: int = 64
    tables: CommittedTables = field(init=False)

    def __post_init__(self) -> None:
        self.tables = CommittedTables(self.spark, self.root, {"ratings": RATINGS_SCHEMA}, LEDGER_SCHEMA, self.database)
        newest = f"SELECT file_name, max(landed_at) FROM parquet.`{self.tables.root}/ledger` GROUP BY file_name"
        self.tables.create_view("ratings", "rating_date, client_id, movie_id, rating", f"(source_file, landed_at) IN ({newest})")

    @property
    def database(self) -> str:
        """The database in which readers find ``ratings``."""
        return database_of(self.root)

    def run(self) -> DataFrame:
        """Take in every delivery logged so far, then stop; returns one row per delivery."""
        log = self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", self.max_files_per_trigger).option("maxFileAge", "36500d")
        load = log.parquet(self.log_path).writeStream.foreachBatch(self.load_batch)
        load.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination()
        return self.figures()

    def figures(self) -> DataFrame:
        return self.tables.ledger().select("file_name", "landed_at", "removed", "added", "ratings", "mean_rating", "last_day")

    def load_batch(self, log_rows: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        seen = self.tables.before("ledger", batch_id)
        new = log_rows.dropDuplicates(["file_name", "landed_at"]).join(seen, ["file_name", "landed_at"], "left_anti")
        # One row per delivery of a trigger.
        deliveries = new.orderBy("landed_at", "file_name").collect()
        if not deliveries:
            self.tables.commit([], batch_id)
            return
        written = self.tables.write("ratings", self.rows_of(deliveries).select(*[c.split(" ")[0] for c in RATINGS_SCHEMA.split(", ")]), batch_id)
        own = written.groupBy("source_file", "landed_at").agg(
            F.count("*").alias("added"), F.count("rating").alias("own_rated"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("own_sum"), F.max("rating_date").alias("own_last_day")
        )
        brought = {(r.source_file, r.landed_at): r for r in own.collect()}

        live = seen.groupBy("file_name").agg(F.max_by(F.struct("added", "own_rated", "own_sum", "own_last_day"), "landed_at").alias("own")).select("file_name", "own.*")
        touched = self.spark.createDataFrame([(name,) for name in {d.file_name for d in deliveries}], "file_name string")
        current = {r.file_name: r for r in live.join(F.broadcast(touched), "file_name").collect()}
        # One row per last day of a file.
        days: Counter[dt.date] = Counter()
        ratings, rated, total = 0, 0, 0.0
        for group in live.groupBy("own_last_day").agg(F.count("*").alias("files"), F.sum("added").alias("added"), F.sum("own_rated").alias("rated"), F.sum("own_sum").alias("total")).collect():
            days[group.own_last_day] += group.files
            ratings, rated, total = ratings + group.added, rated + group.rated, total + group.total

        ledger = []
        for delivery in deliveries:
            old, row = current.get(delivery.file_name, NOTHING), brought.get((delivery.file_name, delivery.landed_at), NOTHING)
            days[old.own_last_day] -= 1
            days[row.own_last_day] += 1
            ratings, rated, total = ratings + row.added - old.added, rated + row.own_rated - old.own_rated, total + row.own_sum - old.own_sum
            last_day = max((day for day, files in days.items() if files > 0 and day), default=None)
            mean = total / rated if rated else None
            ledger.append((delivery.file_name, delivery.landed_at, old.added, row.added, ratings, mean, last_day, row.own_rated, row.own_sum, row.own_last_day))
            current[delivery.file_name] = row
        self.tables.commit(ledger, batch_id)
