"""The star schema, built lazily from the five sources.

``StarSchema`` holds the sources and exposes every warehouse table as a
DataFrame. Tables used by several others (the calendar-day keys, the business
counts) are built once. The date dimension is materialised with a reliable
checkpoint: it is small, every fact looks its keys up, and cutting its lineage
keeps later plans short.

Counts that a fact carries are saved as tables before they are joined: Spark
splits the rows of a hot business or user over several tasks only when the other
side of the join comes straight from a table. For the same reason no two joins in
a row have the same key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_day,
    explode_categories,
    explode_tokens,
    normalize_city,
    read_int32,
    strict_datetime,
    tip_day,
    to_int32,
)
from starmart.functions.text import CITY_ALPHABET
from starmart.operators.keys import number_bounded
from starmart.operators.lookups import checked_broadcast
from starmart.operators.measures import (
    categories_per_business,
    checkin_tokens_per_business,
    compliments_per_pair,
    reviews_per_pair,
    rows_per_user,
    tips_per_user,
)
from starmart.session import checkpoint_root, saved
from starmart.sources import Sources, load_sources

# Batches of the date dimension, in key order.
SEED, TIPS, REVIEWS = 1, 2, 3
BATCH_NAMES = {SEED: "seed", TIPS: "tips", REVIEWS: "reviews"}

REVIEW_KEY_COLUMNS = ["review_id", "user_id", "business_id", "date", "stars"]


def signup_days(reviewer: DataFrame) -> DataFrame:
    return reviewer.select(calendar_day(F.col("member_since")).alias("day"))


def checkin_days(checkin: DataFrame) -> DataFrame:
    """Days of check-in tokens that are exact, real ``yyyy-MM-dd HH:mm:ss`` values."""
    tokens = explode_tokens(checkin.select("date").where(F.col("date").isNotNull()), "date")
    return tokens.select(calendar_day(strict_datetime(F.col("token"))).alias("day"))


def tip_days(tip: DataFrame) -> DataFrame:
    return tip.select(tip_day(F.col("date")).alias("day"))


def review_days(sources: Sources) -> DataFrame:
    dated = sources.review if sources.review_dates is None else sources.review_dates
    return dated.select(calendar_day(F.col("date")).alias("day"))


def distinct_days(days: DataFrame) -> DataFrame:
    return days.where(F.col("day").isNotNull()).distinct()


def day_parts(df: DataFrame) -> DataFrame:
    """time_id, year, month, day from a (day date, time_id) table."""
    return df.select(
        F.col("time_id").cast("int").alias("time_id"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
    )


class StarSchema:
    """All warehouse tables over one set of sources."""

    def __init__(self, sources: Sources, city_alphabet: str = CITY_ALPHABET):
        self.sources = sources
        self.city_alphabet = city_alphabet

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> StarSchema:
        return cls(load_sources(spark, source_dir))

    @property
    def spark(self) -> SparkSession:
        return self.sources.review.sparkSession

    # ---------------------------------------------------------------- dates
    @cached_property
    def day_keys(self) -> DataFrame:
        """(day, batch, time_id) for every calendar day of the sources.

        Each day belongs to the first batch that sees it: seed (sign-ups and
        check-ins), then tips, then reviews. Keys run 1..n by (batch, day), which
        is what three successive appends in ascending date order produce. The
        global numbering window sees only distinct days, a calendar-bounded set.
        """
        s = self.sources
        tagged = (distinct_days(signup_days(s.reviewer).unionByName(checkin_days(s.checkin)))
                  .withColumn("batch", F.lit(SEED))
                  .unionByName(distinct_days(tip_days(s.tip)).withColumn("batch", F.lit(TIPS)))
                  .unionByName(distinct_days(review_days(s)).withColumn("batch", F.lit(REVIEWS))))
        first = tagged.groupBy("day").agg(F.min("batch").alias("batch"))
        keyed = number_bounded(first, [F.col("batch"), F.col("day")], "time_id")
        checkpoint_root(self.spark)
        return keyed.checkpoint(eager=True)

    @cached_property
    def day_lookup(self) -> DataFrame:
        """(day, time_id), broadcast after its size check."""
        return checked_broadcast(self.day_keys.select("day", "time_id"))

    @property
    def dim_date(self) -> DataFrame:
        return day_parts(self.day_keys)

    # ----------------------------------------------------------- business
    @property
    def dim_business(self) -> DataFrame:
        b = self.sources.business
        return b.select(
            "business_id", "name", "state",
            normalize_city(F.col("city"), self.city_alphabet).alias("city"),
            "is_open",
        )

    @property
    def bridge_category(self) -> DataFrame:
        b = self.sources.business.select("business_id", "categories")
        return explode_categories(b, "categories").select("business_id", "category_business").distinct()

    @cached_property
    def checkin_tokens(self) -> DataFrame:
        """(business_id, tokens) over all check-in rows."""
        return checkin_tokens_per_business(self.sources.checkin)

    # --------------------------------------------------------------- users
    @property
    def dim_user(self) -> DataFrame:
        r = self.sources.reviewer
        users = r.select("user_id", "name", to_int32(F.col("fans")).alias("fans"),
                         calendar_day(F.col("member_since")).alias("day"))
        return (users.join(self.day_lookup, "day", "left")
                .select("user_id", "name", "fans", F.col("time_id").alias("member_since")))

    # ------------------------------------------------------------- reviews
    @property
    def dim_review_detail(self) -> DataFrame:
        r = self.sources.review
        return r.select(
            "review_id", "text",
            to_int32(F.col("useful")).alias("useful"),
            to_int32(F.col("cool")).alias("cool"),
            to_int32(F.col("funny")).alias("funny"),
        ).distinct()

    @cached_property
    def review_rows(self) -> DataFrame:
        """Distinct (review_id, user_id, business_id, date, stars), saved; NULLs compare equal."""
        return saved(self.sources.review.select(*REVIEW_KEY_COLUMNS).distinct())

    @cached_property
    def keyed_reviews(self) -> DataFrame:
        rows = self.review_rows.withColumn("day", calendar_day(F.col("date")))
        return rows.join(self.day_lookup, "day", "left")

    @property
    def review_rejects(self) -> DataFrame:
        rejected = self.keyed_reviews.where(F.col("time_id").isNull())
        return rejected.select(
            F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
            "review_id", "user_id", "business_id", "date", "stars",
            F.col("time_id").cast("int").alias("time_id"),
        )

    @cached_property
    def business_review_counts(self) -> DataFrame:
        """Businesses with both a category and a check-in token, with both counts, saved."""
        cats = categories_per_business(self.bridge_category)
        chk = self.checkin_tokens.where(F.col("tokens") > 0).withColumnRenamed("tokens", "nb_connexion")
        return saved(cats.join(chk, "business_id"))

    @property
    def accepted_reviews(self) -> DataFrame:
        """Keyed reviews with a day and a user."""
        return self.keyed_reviews.where(F.col("time_id").isNotNull() & F.col("user_id").isNotNull())

    def with_review_counts(self, reviews: DataFrame) -> DataFrame:
        """The review fact from accepted reviews: those of counted businesses, with the three counts."""
        return (reviews.join(self.business_review_counts, "business_id")
                .join(saved(rows_per_user(self.review_rows)), "user_id")
                .select("user_id", "business_id", "review_id", F.col("time_id").cast("int").alias("time_id"),
                        "stars", "nb_categories", "nb_connexion", "review_count"))

    @property
    def fact_review(self) -> DataFrame:
        return self.with_review_counts(self.accepted_reviews)

    # ---------------------------------------------------------------- tips
    @property
    def fact_tip(self) -> DataFrame:
        s = self.sources
        tips = s.tip.select("business_id", "user_id", "text", "date", "compliment_count")
        # Every tip's pair is among those with compliments, so reviews of other pairs aren't needed.
        pair = saved(compliments_per_pair(tips).join(reviews_per_pair(s.review), ["business_id", "user_id"], "left"))
        rating = s.business.select("business_id", F.col("stars").alias("avg_stars"))
        business = saved(rating.join(self.checkin_tokens, "business_id", "full"))
        typed = tips.select(
            "business_id", "user_id",
            read_int32(F.col("compliment_count")).alias("compliment_count"),
            tip_day(F.col("date")).alias("day"),
        ).join(self.day_lookup, "day", "left")
        joined = (typed.join(pair, ["business_id", "user_id"], "left")
                  .join(saved(tips_per_user(tips)), "user_id", "left")
                  .join(business, "business_id", "left"))
        zero = F.lit(0).cast("long")
        return joined.select(
            "business_id", "user_id", "compliment_count",
            F.col("time_id").cast("int").alias("time_id"),
            F.coalesce("tot_compliment", zero).alias("tot_compliment"),
            F.coalesce("tot_tip", zero).alias("tot_tip"),
            "avg_stars",
            F.coalesce("tokens", zero).alias("tot_checkin"),
            F.coalesce("tot_review_business", zero).alias("tot_review_business"),
        )
