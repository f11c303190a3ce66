"""Analyses of the review exports and the landing log.

Review rows that share a review_id are exact copies, so deduplicating a
projection gives the projection of the deduplicated table. Each analysis
therefore deduplicates only the columns it reads, which keeps long review text
out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import calendar_day, empty_to_null
from reelhouse.functions.titles import folded
from reelhouse.model import AMAZON, NETFLIX


def dedup_reviews(video_reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id, with ``columns`` (all columns when None)."""
    if columns is not None:
        keep = ["review_id"] + [c for c in columns if c != "review_id"]
        video_reviews = video_reviews.select(*keep)
    return video_reviews.dropDuplicates(["review_id"])


def category_yearly_volume(video_reviews: DataFrame) -> DataFrame:
    """Per product category and review year: reviews, reviewers, products, mean stars."""
    reviews = dedup_reviews(
        video_reviews, ["product_category", "review_date", "customer_id", "product_id", "star_rating"]
    ).withColumn("day", calendar_day("review_date")).where(F.col("day").isNotNull())
    return reviews.groupBy("product_category", F.year("day").cast("int").alias("year")).agg(
        F.count("*").alias("reviews"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.avg("star_rating").alias("mean_stars"),
    )


def product_edition_groups(video_reviews: DataFrame) -> DataFrame:
    """Per product_parent: editions (product ids), distinct titles, first title, reviews, mean stars."""
    reviews = dedup_reviews(video_reviews, ["product_parent", "product_id", "product_title", "star_rating"])
    return reviews.groupBy("product_parent").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("product_title").alias("titles"),
        F.min("product_title").alias("first_title"),
        F.count("*").alias("reviews"),
        F.avg("star_rating").alias("mean_stars"),
    )


def review_helpfulness_by_star(video_reviews: DataFrame) -> DataFrame:
    """Per star rating (NULL included): reviews, vote sums and helpful ratio."""
    reviews = dedup_reviews(video_reviews, ["star_rating", "helpful_votes", "total_votes"])
    per_star = reviews.groupBy("star_rating").agg(
        F.count("*").alias("reviews"),
        F.sum(F.col("helpful_votes").cast("long")).alias("helpful_votes"),
        F.sum(F.col("total_votes").cast("long")).alias("total_votes"),
    )
    return per_star.withColumn(
        "helpful_ratio",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def verified_purchase_rating_gap(video_reviews: DataFrame) -> DataFrame:
    """Per product category: mean stars of verified and unverified purchases and their gap."""
    reviews = dedup_reviews(video_reviews, ["product_category", "verified_purchase", "star_rating"])
    verified = F.col("verified_purchase") == "Y"
    unverified = F.col("verified_purchase") == "N"
    rated = F.col("star_rating").isNotNull()
    per_category = reviews.groupBy("product_category").agg(
        F.count_if(verified & rated).alias("verified_reviews"),
        F.count_if(unverified & rated).alias("unverified_reviews"),
        F.avg(F.when(verified, F.col("star_rating"))).alias("verified_mean"),
        F.avg(F.when(unverified, F.col("star_rating"))).alias("unverified_mean"),
    )
    return per_category.withColumn("gap", F.col("verified_mean") - F.col("unverified_mean"))


def review_term_signals(video_reviews: DataFrame) -> DataFrame:
    """Words and pairs of successive words in review texts, with how often their reviews rate well.

    HTML tags and entities are no text. Words are runs of letters and marks, whatever their case.
    Per term: the reviews that hold it, those of them with 4 or 5 stars, and ``lift``, their share
    over that of all reviews (NULL if no review rates well). Every term is listed, however rare.
    """
    well = F.col("star_rating") >= 4
    reviews = dedup_reviews(video_reviews, ["review_body", "star_rating"]).where("review_body IS NOT NULL AND star_rating IS NOT NULL")
    text = F.regexp_replace(F.regexp_replace("review_body", "<[^<>]*>", " "), "&[A-Za-z0-9#]+;", " ")
    words = reviews.select(well.alias("well"), F.regexp_extract_all(folded(text), F.lit(r"([\p{L}\p{M}]+)")).alias("words"))
    pairs = F.zip_with(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))),
        F.slice("words", F.lit(2), F.size("words")),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    terms = words.select("well", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    # The overall share needs no texts.
    marked = video_reviews.where("review_body IS NOT NULL AND star_rating IS NOT NULL").select("review_id", "star_rating")
    share = dedup_reviews(marked).select(F.avg(well.cast("int"))).scalar()
    counts = terms.groupBy("term").agg(F.count("*").alias("reviews"), F.count_if("well").alias("well_rated"))
    return counts.withColumn("lift", F.try_divide(F.col("well_rated") / F.col("reviews"), share))


def title_id_conflicts(title_catalog: DataFrame, video_reviews: DataFrame) -> DataFrame:
    """Ids listed under several titles and titles listed under several ids, per platform."""
    pairs = title_catalog.select(
        F.lit(NETFLIX.name).alias("platform"),
        F.col("movie_id").cast("string").alias("id"),
        F.col("title"),
    ).unionByName(
        video_reviews.where(empty_to_null("product_id").isNotNull()).select(
            F.lit(AMAZON.name).alias("platform"),
            F.col("product_id").alias("id"),
            F.col("product_title").alias("title"),
        )
    ).distinct()
    ids = (
        pairs.groupBy("platform", F.col("id").alias("value"))
        .agg(F.count("title").alias("distinct_count"))
        .where(F.col("distinct_count") >= 2)
        .select("platform", F.lit("id_many_titles").alias("kind"), "value", "distinct_count")
    )
    titles = (
        pairs.where(F.col("title").isNotNull())
        .groupBy("platform", F.col("title").alias("value"))
        .agg(F.count("id").alias("distinct_count"))
        .where(F.col("distinct_count") >= 2)
        .select("platform", F.lit("title_many_ids").alias("kind"), "value", "distinct_count")
    )
    return ids.unionByName(titles)


def file_landing_summary(file_arrivals: DataFrame) -> DataFrame:
    """Per raw file: feed, deliveries (distinct landing instants), log rows, first and last landing."""
    return file_arrivals.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.count("*").alias("log_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
