"""Erase clients who ask to be forgotten, and keep them out of later loads.

A request is stored first, so every later load obeys it. Then the stored batches that hold one
of its clients are written anew without them and take the old ones' place in one step. Last, the
old ones are emptied, so that no stored file keeps an erased client. Folders that an earlier run
wrote are never emptied here: they are named for their owner to delete, and the erasure counts as
finished only once they are gone. One that stopped on the way goes on with the next load or request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import discard, materialize
from reelhouse.streaming.committed import REPLACED, CommittedTables

SCHEMAS = {
    "requests": "client_id string, requested_at timestamp",
    "forgotten": "client_id string, erased long, blocked long",
    "erasures": "rewritten_batches int, finished_at timestamp",
}


def forget_clients(tables: CommittedTables, clients: DataFrame, requested_at: dt.datetime) -> None:
    """Take a request: all ratings of ``clients`` go. Clients without ratings are kept out all the same."""
    finish_erasure(tables)
    named = clients.where("client_id IS NOT NULL").select("client_id").distinct()
    new = materialize(named.join(tables.stored("requests"), "client_id", "left_anti"), "requests")
    if not new.isEmpty():
        tables.write("requests", new.withColumn("requested_at", F.lit(requested_at)), _newest_request(tables) - 1)
        finish_erasure(tables)
    discard(new)


def _newest_request(tables: CommittedTables) -> int:
    """Requests count down from -2; -1 stands for none."""
    return tables.stored("requests").agg(F.min("batch_id")).first()[0] or -1


def finish_erasure(tables: CommittedTables) -> list[str]:
    """Do what is left of the newest request; earlier ones were carried out before it was taken.

    Returns the folders of earlier runs that no reader sees any more but that still hold rows.
    """
    request = _newest_request(tables)
    if request == -1 or tables.is_written("erasures", request):
        return []
    if not tables.is_written(REPLACED, request):
        _rewrite(tables, request)
    left = tables.clear_hidden("ratings")
    if left:
        return left
    rewritten = tables.stored(REPLACED).where(F.col("batch_id") == request).agg(F.count("*").cast("int").alias("rewritten_batches"))
    tables.write("erasures", rewritten.withColumn("finished_at", F.current_timestamp()), request)
    return []


def _rewrite(tables: CommittedTables, request: int) -> None:
    clients = tables.stored("requests").where(F.col("batch_id") == request).select("client_id")
    ratings = tables.shown("ratings")
    found = materialize(ratings.join(clients, "client_id", "left_semi").groupBy("client_id", "batch_id").count(), "erased")
    # One number per batch that holds one of the clients.
    old = [r.batch_id for r in found.select("batch_id").distinct().collect()]
    kept = ratings.where(F.col("batch_id").isin(old)).join(clients, "client_id", "left_anti")
    tables.write("ratings", kept.drop("batch_id"), request)
    erased = found.groupBy("client_id").agg(F.sum("count").alias("erased"), F.lit(0).cast("long").alias("blocked"))
    tables.write("forgotten", erased, request)
    tables.replace("ratings", old, request)
    discard(found)


def keep_out(tables: CommittedTables, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New rating rows without forgotten clients, and how many rows of each of those were kept out."""
    clients = tables.stored("requests").select("client_id")
    blocked = rows.join(clients, "client_id", "left_semi").groupBy("client_id").agg(F.lit(0).cast("long").alias("erased"), F.count("*").alias("blocked"))
    return rows.join(clients, "client_id", "left_anti"), blocked


def forgotten_rows(tables: CommittedTables) -> DataFrame:
    """Per forgotten client who had ratings: rows erased from the table, and later rows kept out."""
    return tables.shown("forgotten").groupBy("client_id").agg(F.sum("erased").alias("erased"), F.sum("blocked").alias("blocked"))
