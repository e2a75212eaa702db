"""Activity queries: business and user profiles, monthly activity, cohorts,
recency and cadence, and rating gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_day
from starmart.operators.measures import checkin_tokens_per_business, distinct_reviews
from starmart.operators.topk import top_k_per_group
from starmart.session import saved
from starmart.sources import load_sources



def _zero():
    return F.lit(0).cast("long")


def business_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: distinct reviews, tips, check-in tokens and review-day span."""
    s = load_sources(spark, source_dir)
    ids = s.business.select("business_id").distinct()
    # Two-stage aggregation: per (business, review) first, so a hot business is
    # combined map-side and no distinct-aggregate expansion is needed.
    per_review = (s.review.where(F.col("business_id").isNotNull())
                  .groupBy("business_id", "review_id")
                  .agg(F.min(calendar_day(F.col("date"))).alias("lo"), F.max(calendar_day(F.col("date"))).alias("hi")))
    reviews = per_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("lo").alias("first_review_day"),
        F.max("hi").alias("last_review_day"))
    tips = s.tip.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    chk = checkin_tokens_per_business(s.checkin, "checkin_tokens")
    out = ids.join(reviews, "business_id", "left").join(tips, "business_id", "left").join(chk, "business_id", "left")
    return out.select("business_id", F.coalesce("reviews", _zero()).alias("reviews"),
                      F.coalesce("tips", _zero()).alias("tips"),
                      F.coalesce("checkin_tokens", _zero()).alias("checkin_tokens"),
                      "first_review_day", "last_review_day")


BUSINESS_ACTIVITY_PROFILE_SQL = r"""
WITH ids AS (SELECT DISTINCT business_id FROM business),
r AS (SELECT business_id, count(DISTINCT review_id) AS reviews, min(CAST(date AS DATE)) AS lo,
             max(CAST(date AS DATE)) AS hi FROM review WHERE business_id IS NOT NULL GROUP BY business_id),
t AS (SELECT business_id, count(*) AS tips FROM tip WHERE business_id IS NOT NULL GROUP BY business_id),
c AS (SELECT business_id, sum(CASE WHEN date IS NULL THEN 0 ELSE len(string_split_regex(date, ',\s*')) END) AS n
      FROM checkin GROUP BY business_id)
SELECT ids.business_id, CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, CAST(coalesce(t.tips, 0) AS BIGINT) AS tips,
       CAST(coalesce(c.n, 0) AS BIGINT) AS checkin_tokens, r.lo AS first_review_day, r.hi AS last_review_day
FROM ids LEFT JOIN r ON r.business_id = ids.business_id LEFT JOIN t ON t.business_id = ids.business_id
LEFT JOIN c ON c.business_id = ids.business_id"""


def user_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user row: distinct reviews, tips, mean rating given, review-day span and active days."""
    s = load_sources(spark, source_dir)
    rows = saved(distinct_reviews(s.review.where(F.col("user_id").isNotNull())))
    stars = rows.groupBy("user_id").agg(F.avg("stars").alias("mean_stars_given"))
    reviews = (rows.select("user_id", "review_id").distinct().groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("reviews")))
    days = (rows.select("user_id", calendar_day(F.col("date")).alias("d")).where(F.col("d").isNotNull()).distinct()
            .groupBy("user_id").agg(F.min("d").alias("first_review_day"), F.max("d").alias("last_review_day"),
                                    F.count(F.lit(1)).alias("active_days")))
    tips = s.tip.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    out = (s.reviewer.select("user_id").join(reviews, "user_id", "left").join(tips, "user_id", "left")
           .join(stars, "user_id", "left").join(days, "user_id", "left"))
    return out.select("user_id", F.coalesce("reviews", _zero()).alias("reviews"), F.coalesce("tips", _zero()).alias("tips"),
                      "mean_stars_given", "first_review_day", "last_review_day",
                      F.coalesce("active_days", _zero()).alias("active_days"))


USER_ACTIVITY_PROFILE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM review WHERE user_id IS NOT NULL),
s AS (SELECT user_id, avg(stars) AS m, count(DISTINCT review_id) AS n,
             min(CAST(date AS DATE)) AS lo, max(CAST(date AS DATE)) AS hi,
             count(DISTINCT CAST(date AS DATE)) AS days FROM rows GROUP BY user_id),
t AS (SELECT user_id, count(*) AS tips FROM tip WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(s.n, 0) AS BIGINT) AS reviews, CAST(coalesce(t.tips, 0) AS BIGINT) AS tips,
       s.m AS mean_stars_given, s.lo AS first_review_day, s.hi AS last_review_day,
       CAST(coalesce(s.days, 0) AS BIGINT) AS active_days
FROM reviewer u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN t ON t.user_id = u.user_id"""


def monthly_active_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active reviewers and distinct reviews per calendar month."""
    r = load_sources(spark, source_dir).review.where(F.col("date").isNotNull())
    r = r.select(F.year("date").alias("year"), F.month("date").alias("month"), "user_id", "review_id")
    users = (r.where(F.col("user_id").isNotNull()).select("year", "month", "user_id").distinct()
             .groupBy("year", "month").agg(F.count(F.lit(1)).alias("active_users")))
    reviews = (r.select("year", "month", "review_id").distinct()
               .groupBy("year", "month").agg(F.count(F.lit(1)).alias("reviews")))
    return (reviews.join(users, ["year", "month"], "left")
            .select("year", "month", F.coalesce("active_users", _zero()).alias("active_users"), "reviews"))


MONTHLY_ACTIVE_REVIEWERS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews
FROM review WHERE date IS NOT NULL GROUP BY 1, 2"""


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each sign-up year, distinct users active in each calendar year and their share."""
    s = load_sources(spark, source_dir)
    users = s.reviewer.where(F.col("member_since").isNotNull()).select(
        "user_id", F.year("member_since").alias("cohort_year"))
    sizes = users.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (s.review.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", F.year("date").alias("activity_year")).distinct())
    counts = (active.join(users, "user_id").groupBy("cohort_year", "activity_year")
              .agg(F.count(F.lit(1)).alias("users_active")))
    return (counts.join(sizes, "cohort_year")
            .select("cohort_year", "activity_year", "cohort_size", "users_active",
                    (F.col("users_active") / F.col("cohort_size")).alias("share")))


SIGNUP_COHORT_ACTIVITY_SQL = """
WITH u AS (SELECT user_id, CAST(year(member_since) AS INTEGER) AS cohort_year FROM reviewer
           WHERE member_since IS NOT NULL),
sz AS (SELECT cohort_year, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT u.cohort_year, CAST(year(r.date) AS INTEGER) AS activity_year, count(DISTINCT r.user_id) AS n
      FROM review r JOIN u ON u.user_id = r.user_id WHERE r.date IS NOT NULL GROUP BY 1, 2)
SELECT a.cohort_year, a.activity_year, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.n AS BIGINT) AS users_active, a.n / sz.cohort_size AS share
FROM a JOIN sz ON sz.cohort_year = a.cohort_year"""


def new_vs_returning_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: active reviewers in their first month, and those who reviewed before."""
    r = load_sources(spark, source_dir).review.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    active = r.select("user_id", (F.year("date") * 100 + F.month("date")).alias("ym")).distinct()
    first = active.groupBy("user_id").agg(F.min("ym").alias("first_ym"))
    labelled = active.join(first, "user_id")
    out = labelled.groupBy("ym").agg(
        F.sum(F.when(F.col("ym") == F.col("first_ym"), 1).otherwise(0)).cast("long").alias("new_users"),
        F.sum(F.when(F.col("ym") > F.col("first_ym"), 1).otherwise(0)).cast("long").alias("returning_users"))
    return out.select((F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month"),
                      "new_users", "returning_users")


NEW_VS_RETURNING_REVIEWERS_SQL = """
WITH a AS (SELECT DISTINCT user_id, year(date) * 100 + month(date) AS ym FROM review
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT user_id, min(ym) AS fym FROM a GROUP BY user_id)
SELECT CAST(a.ym // 100 AS INTEGER) AS year, CAST(a.ym % 100 AS INTEGER) AS month,
       CAST(sum(CASE WHEN a.ym = f.fym THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
       CAST(sum(CASE WHEN a.ym > f.fym THEN 1 ELSE 0 END) AS BIGINT) AS returning_users
FROM a JOIN f ON f.user_id = a.user_id GROUP BY a.ym"""


def latest_reviews_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most recent reviews of every business."""
    r = load_sources(spark, source_dir).review
    cands = (r.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
             .select("business_id", "review_id", "date").distinct())
    top = top_k_per_group(cands, ["business_id"], [F.col("date").desc(), F.col("review_id").asc()], 3)
    return top.select("business_id", F.col("rank").cast("int"), "review_id", "date")


LATEST_REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(rk AS INTEGER) AS rank, review_id, date FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY date DESC, review_id) AS rk
  FROM (SELECT DISTINCT business_id, review_id, date FROM review
        WHERE business_id IS NOT NULL AND date IS NOT NULL) AS c) AS x
WHERE rk <= 3"""


def business_rolling_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 30-day review count and mean rating per business and review day.

    Reviews are first reduced to one row per (business, day); the range window
    then runs over days, so a business's window input is bounded by the number
    of calendar days, not by its review volume.
    """
    r = load_sources(spark, source_dir).review
    base = distinct_reviews(r.where(F.col("business_id").isNotNull() & F.col("date").isNotNull()))
    daily = base.groupBy("business_id", calendar_day(F.col("date")).alias("review_day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("ns"))
    epoch = F.unix_date(F.col("review_day"))
    window = Window.partitionBy("business_id").orderBy(epoch).rangeBetween(-29, 0)
    return daily.select(
        "business_id", "review_day",
        F.sum("n").over(window).cast("long").alias("reviews_30d"),
        (F.sum("s").over(window) / F.sum("ns").over(window)).alias("mean_stars_30d"))


BUSINESS_ROLLING_RATING_SQL = """
WITH base AS (SELECT DISTINCT * FROM review WHERE business_id IS NOT NULL AND date IS NOT NULL),
d AS (SELECT DISTINCT business_id, CAST(date AS DATE) AS review_day FROM base)
SELECT d.business_id, d.review_day, CAST(count(*) AS BIGINT) AS reviews_30d, avg(b.stars) AS mean_stars_30d
FROM d JOIN base b ON b.business_id = d.business_id
  AND CAST(b.date AS DATE) BETWEEN d.review_day - INTERVAL 29 DAY AND d.review_day
GROUP BY d.business_id, d.review_day"""


def review_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days since the same user's previous review.

    Only the first review of a user's day can be more than 0 days after the one
    before it. So the window orders days, and a user with very many reviews has no more of them than the calendar.
    """
    r = load_sources(spark, source_dir).review
    base = (r.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
            .select("user_id", "review_id", "date").distinct().withColumn("day", calendar_day(F.col("date"))))
    place = F.struct("date", "review_id")
    days = base.groupBy("user_id", "day").agg(F.min(place).alias("first"))
    window = Window.partitionBy("user_id").orderBy("day")
    gaps = saved(days.select("user_id", "day", "first", F.datediff("day", F.lag("day").over(window)).alias("gap")))
    return base.join(gaps, ["user_id", "day"]).select(
        "user_id", "review_id", "date", F.when(place.eqNullSafe(F.col("first")), F.col("gap")).otherwise(0).cast("int")
        .alias("days_since_previous"))


REVIEW_GAP_DAYS_SQL = """
SELECT user_id, review_id, date,
       CAST(CAST(date AS DATE) - CAST(lag(date) OVER (PARTITION BY user_id ORDER BY date, review_id) AS DATE)
            AS INTEGER) AS days_since_previous
FROM (SELECT DISTINCT user_id, review_id, date FROM review WHERE user_id IS NOT NULL AND date IS NOT NULL) AS b"""


def signup_to_first_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from sign-up to first review, per user with both."""
    s = load_sources(spark, source_dir)
    first = (s.review.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("user_id").agg(F.min(calendar_day(F.col("date"))).alias("first_review_day")))
    users = s.reviewer.where(F.col("member_since").isNotNull()).select(
        "user_id", calendar_day(F.col("member_since")).alias("signup_day"))
    return users.join(first, "user_id").select(
        "user_id", "signup_day", "first_review_day",
        F.datediff("first_review_day", "signup_day").cast("int").alias("days_to_first_review"))


SIGNUP_TO_FIRST_REVIEW_SQL = """
WITH f AS (SELECT user_id, min(CAST(date AS DATE)) AS d FROM review
           WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id)
SELECT u.user_id, CAST(u.member_since AS DATE) AS signup_day, f.d AS first_review_day,
       CAST(f.d - CAST(u.member_since AS DATE) AS INTEGER) AS days_to_first_review
FROM reviewer u JOIN f ON f.user_id = u.user_id WHERE u.member_since IS NOT NULL"""


def business_rating_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rating against the mean rating of a business's reviews."""
    s = load_sources(spark, source_dir)
    listing = (s.business.distinct().groupBy("business_id").agg(F.avg("stars").alias("listing_stars"))
               .where(F.col("listing_stars").isNotNull()))
    pairs = s.review.where(F.col("business_id").isNotNull()).select("business_id", "review_id", "stars").distinct()
    reviews = (pairs.groupBy("business_id").agg(F.avg("stars").alias("review_mean"), F.count(F.lit(1)).alias("reviews"))
               .where(F.col("review_mean").isNotNull()))
    return listing.join(reviews, "business_id").select(
        "business_id", "listing_stars", "review_mean", "reviews",
        (F.col("review_mean") - F.col("listing_stars")).alias("gap"))


BUSINESS_RATING_GAP_SQL = """
WITH l AS (SELECT business_id, avg(stars) AS ls FROM (SELECT DISTINCT * FROM business) AS b
           GROUP BY business_id HAVING avg(stars) IS NOT NULL),
p AS (SELECT DISTINCT business_id, review_id, stars FROM review WHERE business_id IS NOT NULL),
r AS (SELECT business_id, avg(stars) AS m, count(*) AS n FROM p GROUP BY business_id HAVING avg(stars) IS NOT NULL)
SELECT l.business_id, l.ls AS listing_stars, r.m AS review_mean, CAST(r.n AS BIGINT) AS reviews, r.m - l.ls AS gap
FROM l JOIN r ON r.business_id = l.business_id"""
