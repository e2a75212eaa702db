"""Counts that the facts carry. Each aggregates first (one row per key, with
map-side partial aggregation, so hot keys are combined before the shuffle) and is
joined back afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import read_int32, token_count


def distinct_reviews(review: DataFrame, *derived: Column) -> DataFrame:
    """Distinct review rows, plus ``derived`` columns.

    A digest stands for the text, so that no shuffle carries whole texts.
    """
    others = [name for name in review.columns if name != "text"]
    return review.select(*others, F.sha2("text", 256).alias("text_sha256"), *derived).distinct()


def checkin_tokens_per_business(checkin: DataFrame, alias: str = "tokens") -> DataFrame:
    """Check-in tokens per business over all its rows, without exploding the lists.

    Repeated rows, repeated tokens and unparseable tokens all count; a NULL list
    counts 0 and an empty one 1.
    """
    return checkin.groupBy("business_id").agg(F.sum(token_count(F.col("date"))).cast("long").alias(alias))


def categories_per_business(bridge: DataFrame, alias: str = "nb_categories") -> DataFrame:
    return bridge.groupBy("business_id").agg(F.count(F.lit(1)).alias(alias))


def rows_per_user(rows: DataFrame, alias: str = "review_count") -> DataFrame:
    """Rows per non-NULL user."""
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))


def compliments_per_pair(tips: DataFrame, alias: str = "tot_compliment") -> DataFrame:
    """Tips with a readable compliment count per (business, user): a count, not a sum."""
    return (tips.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("business_id", "user_id")
            .agg(F.count(read_int32(F.col("compliment_count"))).alias(alias)))


def tips_per_user(tips: DataFrame, alias: str = "tot_tip") -> DataFrame:
    """Tips with non-NULL text per user."""
    return (tips.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("text").alias(alias)))


def reviews_per_pair(review: DataFrame, alias: str = "tot_review_business") -> DataFrame:
    """Distinct review ids per (business, user)."""
    return (review.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
            .select("business_id", "user_id", "review_id").distinct()
            .groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias(alias)))
