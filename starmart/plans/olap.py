"""OLAP queries over the star schema: roll-ups, cubes, pivots, trends, and
category and city summaries.

The fact's business and user counts repeat on every row and are never summed;
these queries count fact rows and average their ratings instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import normalize_city
from starmart.operators.lookups import checked_broadcast
from starmart.operators.measures import distinct_reviews
from starmart.operators.topk import top_k_per_group
from starmart.plans.star import StarSchema
from starmart.plans.warehouse import BRIDGE_CTE, CITY_SQL, FACT_REVIEW_CTES
from starmart.session import saved
from starmart.sources import load_sources


def _fact_with_dates(star: StarSchema) -> DataFrame:
    dates = checked_broadcast(star.dim_date.select("time_id", "year", "month"))
    return star.fact_review.join(dates, "time_id")


def _fact_per_year(star: StarSchema) -> DataFrame:
    """Fact rows per business, year and rating: few rows to multiply by places, categories and grouping sets."""
    return _fact_with_dates(star).groupBy("business_id", "year", "stars").agg(F.count(F.lit(1)).alias("n"))


def _fact_per_business(star: StarSchema) -> DataFrame:
    """Fact rows, summed and counted ratings per business: one row per business
    before any join that multiplies rows."""
    return star.fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("ns"))


def review_rollup_state_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review counts and mean rating rolled up state > city > year > total."""
    star = StarSchema.from_dir(spark, source_dir)
    places = star.dim_business.select("business_id", "state", "city").distinct()
    rated = F.when(F.col("stars").isNotNull(), F.col("n"))
    agg = _fact_per_year(star).join(places, "business_id").rollup("state", "city", "year").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum(F.col("stars") * F.col("n")), F.sum(rated)).alias("mean_stars"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3))
    return agg.select(level.cast("int").alias("level"), "state", "city", "year", "reviews", "mean_stars")


REVIEW_ROLLUP_STATE_CITY_YEAR_SQL = f"""WITH {FACT_REVIEW_CTES},
places AS (SELECT DISTINCT business_id, state, city FROM dim_business),
rows AS (SELECT p.state, p.city, d.year, f.stars FROM fact_review f
         JOIN dim_date d ON d.time_id = f.time_id JOIN places p ON p.business_id = f.business_id)
SELECT CAST(CASE grouping(state, city, year) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       state, city, year, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS mean_stars
FROM rows GROUP BY ROLLUP (state, city, year)"""


def review_cube_category_year_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube of (fact row, category item) counts over category, year and stars."""
    star = StarSchema.from_dir(spark, source_dir)
    rows = _fact_per_year(star).join(star.bridge_category, "business_id")
    agg = rows.cube("category_business", "year", "stars").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"))
    return agg.select("category_business", "year", "stars", "grouping_id", "reviews")


REVIEW_CUBE_CATEGORY_YEAR_STARS_SQL = f"""WITH {FACT_REVIEW_CTES},
rows AS (SELECT b.category_business, d.year, f.stars FROM fact_review f
         JOIN dim_date d ON d.time_id = f.time_id JOIN bridge b ON b.business_id = f.business_id)
SELECT category_business, year, stars, CAST(grouping(category_business, year, stars) AS INTEGER) AS grouping_id,
       CAST(count(*) AS BIGINT) AS reviews
FROM rows GROUP BY CUBE (category_business, year, stars)"""


def category_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: businesses, mean listing rating, fact rows and their mean rating."""
    star = StarSchema.from_dir(spark, source_dir)
    bridge = star.bridge_category
    listing = (bridge.join(star.sources.business.select("business_id", "stars"), "business_id")
               .groupBy("category_business")
               .agg(F.avg("stars").alias("mean_listing_stars")))
    counts = bridge.groupBy("category_business").agg(F.count(F.lit(1)).alias("businesses"))
    reviews = (bridge.join(_fact_per_business(star), "business_id").groupBy("category_business")
               .agg(F.sum("n").alias("reviews"), (F.sum("s") / F.sum("ns")).alias("mean_review_stars")))
    return (counts.join(listing, "category_business", "left").join(reviews, "category_business", "left")
            .select("category_business", "businesses", "mean_listing_stars",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_review_stars"))


CATEGORY_RATING_SUMMARY_SQL = f"""WITH {FACT_REVIEW_CTES},
c AS (SELECT category_business, count(*) AS n FROM bridge GROUP BY 1),
l AS (SELECT b.category_business, avg(x.stars) AS m FROM bridge b JOIN business x ON x.business_id = b.business_id
      GROUP BY 1),
r AS (SELECT b.category_business, count(*) AS n, avg(f.stars) AS m FROM bridge b
      JOIN fact_review f ON f.business_id = b.business_id GROUP BY 1)
SELECT c.category_business, CAST(c.n AS BIGINT) AS businesses, l.m AS mean_listing_stars,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, r.m AS mean_review_stars
FROM c LEFT JOIN l ON l.category_business = c.category_business
LEFT JOIN r ON r.category_business = c.category_business"""


def city_listing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, open and closed listings and mean rating per state and normalised city."""
    star = StarSchema.from_dir(spark, source_dir)
    b = star.sources.business.select("business_id", "state", "city", "is_open", "stars")
    b = b.withColumn("city", normalize_city(F.col("city"), star.city_alphabet))
    return b.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("is_open") == 1, 1)).alias("open_listings"),
        F.count(F.when(F.col("is_open") == 0, 1)).alias("closed_listings"),
        F.avg("stars").alias("mean_stars"))


CITY_LISTING_SUMMARY_SQL = f"""
SELECT state, {CITY_SQL} AS city, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(CASE WHEN is_open = 1 THEN 1 END) AS BIGINT) AS open_listings,
       CAST(count(CASE WHEN is_open = 0 THEN 1 END) AS BIGINT) AS closed_listings, avg(stars) AS mean_stars
FROM business GROUP BY 1, 2"""


def top_businesses_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five most-reviewed businesses per state and normalised city."""
    star = StarSchema.from_dir(spark, source_dir)
    counts = star.fact_review.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    cands = star.dim_business.select("state", "city", "business_id").distinct().join(counts, "business_id")
    top = top_k_per_group(cands, ["state", "city"], [F.col("reviews").desc(), F.col("business_id").asc()], 5)
    return top.select("state", "city", F.col("rank").cast("int"), "business_id", "reviews")


TOP_BUSINESSES_PER_CITY_SQL = f"""WITH {FACT_REVIEW_CTES},
n AS (SELECT business_id, count(*) AS reviews FROM fact_review GROUP BY 1),
c AS (SELECT DISTINCT d.state, d.city, d.business_id, n.reviews FROM dim_business d
      JOIN n ON n.business_id = d.business_id)
SELECT state, city, CAST(rk AS INTEGER) AS rank, business_id, CAST(reviews AS BIGINT) AS reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY state, city ORDER BY reviews DESC, business_id) AS rk FROM c) AS x
WHERE rk <= 5"""


def top_categories_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five categories carried by the most businesses in each state."""
    star = StarSchema.from_dir(spark, source_dir)
    pairs = star.sources.business.select("state", "business_id").distinct().join(star.bridge_category, "business_id")
    counts = pairs.groupBy("state", "category_business").agg(F.count(F.lit(1)).alias("businesses"))
    top = top_k_per_group(counts, ["state"], [F.col("businesses").desc(), F.col("category_business").asc()], 5)
    return top.select("state", F.col("rank").cast("int"), "category_business", "businesses")


TOP_CATEGORIES_PER_STATE_SQL = f"""WITH {BRIDGE_CTE},
p AS (SELECT DISTINCT x.state, x.business_id FROM business x),
c AS (SELECT p.state, b.category_business, count(DISTINCT p.business_id) AS n FROM p
      JOIN bridge b ON b.business_id = p.business_id GROUP BY 1, 2)
SELECT state, CAST(rk AS INTEGER) AS rank, category_business, CAST(n AS BIGINT) AS businesses FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, category_business) AS rk FROM c) AS x
WHERE rk <= 5"""


STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)


def stars_pivot_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per business split by star value, one column per value."""
    star = StarSchema.from_dir(spark, source_dir)
    cols = [F.count(F.when(F.col("stars") == v, 1)).alias(f"stars_{int(v)}") for v in STAR_VALUES]
    return star.fact_review.groupBy("business_id").agg(*cols, F.count(F.lit(1)).alias("reviews"))


STARS_PIVOT_PER_BUSINESS_SQL = f"""WITH {FACT_REVIEW_CTES}
SELECT business_id,
  CAST(count(CASE WHEN stars = 1.0 THEN 1 END) AS BIGINT) AS stars_1,
  CAST(count(CASE WHEN stars = 2.0 THEN 1 END) AS BIGINT) AS stars_2,
  CAST(count(CASE WHEN stars = 3.0 THEN 1 END) AS BIGINT) AS stars_3,
  CAST(count(CASE WHEN stars = 4.0 THEN 1 END) AS BIGINT) AS stars_4,
  CAST(count(CASE WHEN stars = 5.0 THEN 1 END) AS BIGINT) AS stars_5,
  CAST(count(*) AS BIGINT) AS reviews
FROM fact_review GROUP BY business_id"""


def state_monthly_trend_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly fact rows per state with the same month a year earlier and the growth."""
    star = StarSchema.from_dir(spark, source_dir)
    states = star.dim_business.select("business_id", "state").distinct()
    per_business_month = _fact_with_dates(star).groupBy("business_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"))
    cur = (per_business_month.join(states, "business_id").groupBy("state", "year", "month")
           .agg(F.sum("n").cast("long").alias("reviews")))
    prev = cur.select(F.col("state").alias("p_state"), (F.col("year") + 1).alias("p_year"),
                      F.col("month").alias("p_month"), F.col("reviews").alias("reviews_prev_year"))
    joined = cur.join(prev, F.col("state").eqNullSafe(F.col("p_state")) & (F.col("year") == F.col("p_year"))
                      & (F.col("month") == F.col("p_month")), "left")
    prev_n = F.coalesce("reviews_prev_year", F.lit(0)).cast("long")
    return joined.select("state", "year", "month", "reviews", prev_n.alias("reviews_prev_year"),
                         F.when(prev_n > 0, F.col("reviews") / prev_n - 1).alias("growth"))


STATE_MONTHLY_TREND_YOY_SQL = f"""WITH {FACT_REVIEW_CTES},
s AS (SELECT DISTINCT business_id, state FROM business),
c AS (SELECT s.state, d.year, d.month, count(*) AS n FROM fact_review f JOIN dim_date d ON d.time_id = f.time_id
      JOIN s ON s.business_id = f.business_id GROUP BY 1, 2, 3)
SELECT c.state, c.year, c.month, CAST(c.n AS BIGINT) AS reviews, CAST(coalesce(p.n, 0) AS BIGINT) AS reviews_prev_year,
       CASE WHEN coalesce(p.n, 0) > 0 THEN c.n / p.n - 1 END AS growth
FROM c LEFT JOIN c p ON p.state IS NOT DISTINCT FROM c.state AND p.year = c.year - 1 AND p.month = c.month"""


def open_closed_rating_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses, fact rows and mean review rating per state and open flag."""
    star = StarSchema.from_dir(spark, source_dir)
    groups = star.sources.business.select("business_id", "state", "is_open").distinct()
    rows = groups.join(_fact_per_business(star), "business_id", "left")
    return rows.groupBy("state", "is_open").agg(
        F.countDistinct("business_id").alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("s") / F.sum("ns")).alias("mean_review_stars"))


OPEN_CLOSED_RATING_COMPARE_SQL = f"""WITH {FACT_REVIEW_CTES},
g AS (SELECT DISTINCT business_id, state, is_open FROM business),
n AS (SELECT business_id, count(*) AS n, sum(stars) AS s, count(stars) AS ns FROM fact_review GROUP BY 1)
SELECT g.state, g.is_open, CAST(count(DISTINCT g.business_id) AS BIGINT) AS businesses,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS reviews, sum(n.s) / sum(n.ns) AS mean_review_stars
FROM g LEFT JOIN n ON n.business_id = g.business_id GROUP BY 1, 2"""


def user_favorite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reviewer's most reviewed category in the fact; ties to the smallest item."""
    star = StarSchema.from_dir(spark, source_dir)
    per_pair = star.fact_review.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    # Saved, so that Spark can split the reviewers of a hot business.
    counts = (per_pair.join(saved(star.bridge_category), "business_id").groupBy("user_id", "category_business")
              .agg(F.sum("n").alias("reviews")))
    # Smallest (-count, item) struct: most rows first, then the smallest item.
    best = counts.groupBy("user_id").agg(F.min(F.struct((-F.col("reviews")).alias("k"),
                                                         F.col("category_business").alias("c"))).alias("b"))
    return best.select("user_id", F.col("b.c").alias("category_business"), (-F.col("b.k")).cast("long").alias("reviews"))


USER_FAVORITE_CATEGORY_SQL = f"""WITH {FACT_REVIEW_CTES},
c AS (SELECT f.user_id, b.category_business, count(*) AS n FROM fact_review f
      JOIN bridge b ON b.business_id = f.business_id GROUP BY 1, 2)
SELECT user_id, category_business, CAST(n AS BIGINT) AS reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_business) AS rk FROM c) AS x
WHERE rk = 1"""


def category_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each city's listings carrying each category."""
    star = StarSchema.from_dir(spark, source_dir)
    places = star.dim_business.select("business_id", "state", "city").distinct()
    listings = places.groupBy("state", "city").agg(F.countDistinct("business_id").alias("listings"))
    carrying = (places.join(star.bridge_category, "business_id").select("state", "city", "category_business",
                                                                        "business_id").distinct()
                .groupBy("state", "city", "category_business").agg(F.count(F.lit(1)).alias("businesses")))
    cond = F.col("state").eqNullSafe(F.col("l_state")) & F.col("city").eqNullSafe(F.col("l_city"))
    lst = listings.select(F.col("state").alias("l_state"), F.col("city").alias("l_city"), "listings")
    return carrying.join(lst, cond).select("state", "city", "category_business", "businesses", "listings",
                                           (F.col("businesses") / F.col("listings")).alias("share"))


CATEGORY_SHARE_BY_CITY_SQL = f"""WITH {FACT_REVIEW_CTES},
p AS (SELECT DISTINCT business_id, state, city FROM dim_business),
l AS (SELECT state, city, count(DISTINCT business_id) AS n FROM p GROUP BY 1, 2),
c AS (SELECT p.state, p.city, b.category_business, count(DISTINCT p.business_id) AS n FROM p
      JOIN bridge b ON b.business_id = p.business_id GROUP BY 1, 2, 3)
SELECT c.state, c.city, c.category_business, CAST(c.n AS BIGINT) AS businesses, CAST(l.n AS BIGINT) AS listings,
       c.n / l.n AS share
FROM c JOIN l ON l.state IS NOT DISTINCT FROM c.state AND l.city IS NOT DISTINCT FROM c.city"""


def geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, distinct businesses and mean rating per tenth-of-a-degree cell."""
    b = load_sources(spark, source_dir).business
    located = b.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(F.floor(F.col("latitude") * 10).cast("int").alias("lat_cell"),
                           F.floor(F.col("longitude") * 10).cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("business_id").alias("businesses"),
        F.avg("stars").alias("mean_stars"))


GEO_GRID_DENSITY_SQL = """
SELECT CAST(floor(latitude * 10) AS INTEGER) AS lat_cell, CAST(floor(longitude * 10) AS INTEGER) AS lon_cell,
       CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       avg(stars) AS mean_stars
FROM business WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""


def review_vote_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Useful, funny and cool votes per business over distinct review rows."""
    r = distinct_reviews(load_sources(spark, source_dir).review.where(F.col("business_id").isNotNull()))
    per_review = r.groupBy("business_id", "review_id").agg(
        F.sum("useful").alias("u"), F.sum("funny").alias("f"), F.sum("cool").alias("c"))
    return per_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("useful"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("funny"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cool"))


REVIEW_VOTE_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT * FROM review WHERE business_id IS NOT NULL)
SELECT business_id, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
       CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful, CAST(coalesce(sum(funny), 0) AS BIGINT) AS funny,
       CAST(coalesce(sum(cool), 0) AS BIGINT) AS cool
FROM b GROUP BY business_id"""
