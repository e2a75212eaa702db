"""Forecast each state's monthly reviews.

A state's level is its mean over the latest twelve months. All states together tell
how fast that grows and how the months of a year differ, since one state has too few
reviews for it. The months' differences count only as far as they exceed what chance
alone would make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import checked_broadcast
from starmart.session import saved
from starmart.sources import load_table

YEAR = 12


def monthly_counts(review: DataFrame, business: DataFrame) -> DataFrame:
    """``state, month, n``: different reviews by state and month, months counted from the year 0."""
    places = saved(business.where("business_id is not null and state is not null").select("business_id", F.upper("state").alias("state")).distinct())
    month = (F.year("date") * YEAR + F.month("date") - 1).alias("month")
    dated = review.where("date is not null").select("review_id", "business_id", month)
    return dated.join(places, "business_id").select("review_id", "state", "month").distinct().groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("n"))


def _season(totals: DataFrame, last: int) -> DataFrame:
    """``of_year, factor``: how each month of the year differs from others, by the three years up to ``last``."""
    age = last - F.col("month")
    recent = totals.where((age >= 0) & (age < 3 * YEAR)).withColumn("year", F.floor(age / YEAR))
    yearly = recent.groupBy("year").agg((F.sum("n") / YEAR).alias("usual"))
    months = recent.join(yearly, "year").groupBy((F.col("month") % YEAR).alias("of_year")).agg(
        F.avg(F.col("n") / F.col("usual")).alias("ratio"), (1 / F.sum("n")).alias("noise"))
    spread = months.agg(F.sum((F.col("ratio") - 1) ** 2), F.sum("noise")).first()
    trust = max(0.0, 1 - spread[1] / spread[0]) if spread[0] else 0.0
    return months.select("of_year", (1 + trust * (F.col("ratio") - 1)).alias("factor"))


def forecast(counts: DataFrame, last: int) -> DataFrame:
    """``state, month, forecast`` for the year after month ``last``, from the counts up to it."""
    age = last - F.col("month")
    known = counts.withColumn("n", F.when(age >= 0, F.col("n")).otherwise(0))
    totals = saved(known.groupBy("month").agg(F.sum("n").alias("n")))
    this_year, year_before = totals.agg(F.sum(F.when((age >= 0) & (age < YEAR), F.col("n"))),
                                        F.sum(F.when((age >= YEAR) & (age < 2 * YEAR), F.col("n")))).first()
    growth = min(2.0, max(0.5, this_year / year_before)) - 1 if this_year and year_before else 0.0
    levels = known.groupBy("state").agg((F.coalesce(F.sum(F.when(age < YEAR, F.col("n"))), F.lit(0)) / YEAR).alias("level"))
    ahead = levels.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + YEAR))))
    ahead = ahead.withColumn("of_year", F.col("month") % YEAR).join(checked_broadcast(saved(_season(totals, last)), YEAR), "of_year", "left")
    # The middle of the year that made the level lies 5.5 months before ``last``.
    grown = 1 + growth * (F.col("month") - last + 5.5) / YEAR
    return ahead.select("state", "month", (F.col("level") * grown * F.coalesce("factor", F.lit(1.0))).alias("forecast"))


def forecast_with_back_test(review: DataFrame, business: DataFrame) -> DataFrame:
    """The coming year of every state, and the last one as it would have been forecast before it began."""
    counts = saved(monthly_counts(review, business))
    last = counts.agg(F.max("month")).first()[0] or 0
    tested = forecast(counts, last - YEAR).join(counts, ["state", "month"], "left").withColumn("actual", F.coalesce("n", F.lit(0)))
    both = tested.unionByName(forecast(counts, last), allowMissingColumns=True)
    first_day = F.make_date(F.floor(F.col("month") / YEAR).cast("int"), (F.col("month") % YEAR + 1).cast("int"), F.lit(1))
    return both.select("state", first_day.alias("month"), "actual", "forecast")


def review_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly reviews of each state for the coming year, with a back-test on the last one."""
    return forecast_with_back_test(load_table(spark, source_dir, "review"), load_table(spark, source_dir, "business"))
