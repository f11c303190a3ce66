"""Cross-platform title identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import empty_to_null
from reelhouse.functions.titles import title_key
from reelhouse.model import AMAZON, NETFLIX
from reelhouse.operators.components import connected_components


def keyed_movies(movies: DataFrame) -> DataFrame:
    """Movies rows with the matching key of their name."""
    return movies.withColumn("title_key", title_key("name"))


def normalized_title_overlap(movies: DataFrame) -> DataFrame:
    """Title keys found on both platforms, with the distinct ids on each."""
    keyed = keyed_movies(movies).where(F.col("title_key").isNotNull())
    per_key = keyed.groupBy("title_key").agg(
        F.count_distinct(F.when(F.col("hosted_at") == AMAZON.name, F.col("id"))).alias("amazon_ids"),
        F.count_distinct(F.when(F.col("hosted_at") == NETFLIX.name, F.col("id"))).alias("netflix_ids"),
    )
    return per_key.where((F.col("amazon_ids") > 0) & (F.col("netflix_ids") > 0))


def title_identity_groups(movies: DataFrame, video_reviews: DataFrame) -> DataFrame:
    """Group catalog entries that denote the same title.

    Two (platform, id) entries are linked when their names have the same title
    key, or when both are review-platform products sharing a product_parent.
    Groups are connected components; group_key is the smallest
    ``platform:id`` text in the group.
    """
    keyed = keyed_movies(movies).select(
        "hosted_at", "id", F.concat_ws(":", "hosted_at", "id").alias("node"), "title_key"
    )
    nodes = keyed.select("hosted_at", "id", "node").distinct()
    by_title = keyed.where(F.col("title_key").isNotNull()).select(
        "node", F.concat(F.lit("t:"), "title_key").alias("hub")
    )
    parents = (
        video_reviews.where(empty_to_null("product_id").isNotNull())
        .select(F.col("product_id").alias("id"), "product_parent")
        .distinct()
    )
    by_parent = (
        nodes.where(F.col("hosted_at") == AMAZON.name)
        .join(parents, "id")
        .select("node", F.concat(F.lit("p:"), F.col("product_parent").cast("string")).alias("hub"))
    )
    components = connected_components(nodes.select("node"), by_title.unionByName(by_parent))
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        nodes.join(components, "node")
        .join(sizes, "component")
        .select("hosted_at", "id", F.col("component").alias("group_key"), "group_size")
    )


def _segment(length: Column, number: Column) -> tuple[Column, Column]:
    """Start and end of one of the parts into which keys of this length are cut: one more than the edits that a partner may need."""
    parts = F.floor(length / 9) + 1
    return F.floor(length * number / parts).cast("int"), F.floor(length * (number + 1) / parts).cast("int")


def misspelled_title_matches(movies: DataFrame) -> DataFrame:
    """Pairs of an AMAZON and a NETFLIX title key that a few typing mistakes keep apart.

    Up to a tenth of the longer key's characters may be inserted, deleted or replaced, and both
    must hold the same digits. A key with room for n mistakes is cut into n + 1 parts, of which one
    is left whole. So keys are joined on such a part and its length, and only keys that share
    one are compared.
    """
    keys = keyed_movies(movies).where("title_key != ''").select("hosted_at", "title_key").distinct()
    keys = keys.select("hosted_at", "title_key", F.length("title_key").alias("size"), F.regexp_replace("title_key", "[^0-9]", "").alias("digits"))
    number = F.col("number")
    start, end = _segment(F.col("size"), number)
    numbers = lambda size: F.explode(F.sequence(F.lit(0), F.floor(size / 9).cast("int"))).alias("number")
    listed = keys.where(F.col("hosted_at") == NETFLIX.name).select("*", numbers(F.col("size")))
    listed = listed.select("digits", "size", "number", F.substring("title_key", start + 1, end - start).alias("part"), F.col("title_key").alias("netflix_key"))

    asked = keys.where(F.col("hosted_at") == AMAZON.name).select("digits", F.col("title_key").alias("amazon_key"), F.col("size").alias("own"))
    room = F.floor(F.greatest("own", "size") / 10).cast("int")
    reach = F.floor(F.col("own") / 9).cast("int")
    asked = asked.select("*", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)).alias("size")).withColumn("room", room)
    asked = asked.where((F.col("room") > 0) & (F.abs(F.col("own") - F.col("size")) <= F.col("room"))).select("*", numbers(F.col("size")))
    asked = asked.select("*", F.explode(F.sequence(F.greatest(start - F.col("room"), F.lit(0)), start + F.col("room"))).alias("at"), (end - start).alias("width"))
    asked = asked.where(F.col("at") + F.col("width") <= F.col("own"))
    asked = asked.select("digits", "size", "number", F.substring("amazon_key", F.col("at") + 1, F.col("width")).alias("part"), "amazon_key", "room").distinct()

    edits = F.levenshtein("amazon_key", "netflix_key")
    pairs = asked.join(listed, ["digits", "size", "number", "part"]).withColumn("edits", edits)
    return pairs.where(F.col("edits").between(1, F.col("room"))).select("amazon_key", "netflix_key", "edits").distinct()
