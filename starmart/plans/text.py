"""Review-text queries: lengths in words, frequent terms overall and per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import letter_terms, word_count
from starmart.operators.measures import distinct_reviews
from starmart.operators.topk import lower_median_from_histogram, top_k_per_group
from starmart.plans.star import StarSchema
from starmart.plans.warehouse import BRIDGE_CTE
from starmart.sources import load_sources

# Words: maximal runs of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORDS_SQL = r"""(CASE WHEN text IS NULL THEN NULL
  ELSE len(list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) END)"""

TERMS_SQL = r"""list_filter(regexp_split_to_array(lower(text), '[^\p{L}]+'), lambda t: length(t) >= 3)"""


def review_length_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, lower median and maximum review length in words per star value.

    The median comes from a (stars, words) histogram, so it is exact while the
    data shuffled for it is bounded by the number of distinct lengths.
    """
    r = load_sources(spark, source_dir).review.where(F.col("text").isNotNull())
    hist = distinct_reviews(r, word_count(F.col("text")).alias("w")).groupBy("stars", "w").agg(F.count(F.lit(1)).alias("n"))
    stats = hist.groupBy("stars").agg(
        F.sum("n").cast("long").alias("reviews"), (F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("mean_words"),
        F.max("w").cast("long").alias("max_words"))
    median = lower_median_from_histogram(hist, ["stars"], "w", "n", "median_words")
    cond = F.col("stars").eqNullSafe(F.col("m_stars"))
    med = median.select(F.col("stars").alias("m_stars"), F.col("median_words").cast("long").alias("median_words"))
    return stats.join(med, cond).select("stars", "reviews", "mean_words", "median_words", "max_words")


REVIEW_LENGTH_BY_STARS_SQL = f"""
WITH b AS (SELECT stars, {WORDS_SQL} AS w FROM (SELECT DISTINCT * FROM review WHERE text IS NOT NULL) AS d)
SELECT stars, CAST(count(*) AS BIGINT) AS reviews, avg(w) AS mean_words,
       CAST(quantile_disc(w, 0.5) AS BIGINT) AS median_words, CAST(max(w) AS BIGINT) AS max_words
FROM b GROUP BY stars"""


#: Reviews of one business that are counted together, and reviews that one task counts on average.
BUSY_REVIEWS = 10_000
TASK_REVIEWS = 20_000


def term_counts(review: DataFrame, busy_reviews: int = BUSY_REVIEWS) -> DataFrame:
    """``business_id, term, n`` over the distinct (review, business, text) with a text.

    Each text is sent once, to the task that counts its business, so single terms
    aren't shuffled. More reviews make more tasks, not larger ones. A business with more than ``busy_reviews`` reviews is counted in
    several shares, and then has several rows for a term.
    """
    texts = review.where("text is not null").select("review_id", "business_id", "text")
    shares = F.ceil(F.count(F.lit(1)) / F.lit(busy_reviews)).cast("int")
    # At most one row for every ``busy_reviews`` reviews.
    busy = review.groupBy("business_id").agg(shares.alias("shares")).where("shares > 1")
    share = F.pmod(F.xxhash64("review_id"), F.coalesce("shares", F.lit(1))).alias("share")
    once = (texts.join(F.broadcast(busy), "business_id", "left").select("review_id", "business_id", "text", share)
            .repartition(1 + review.count() // TASK_REVIEWS, "business_id", "share").distinct())
    terms = once.select("business_id", "share", F.explode(letter_terms(F.col("text"))).alias("term"))
    return terms.groupBy("business_id", "share", "term").agg(F.count(F.lit(1)).alias("n")).drop("share")


def category_top_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most frequent terms in the reviews of each business category.

    Terms are counted per business before joining the category bridge, so the
    join multiplies one row per (business, term), not every occurrence.
    """
    star = StarSchema.from_dir(spark, source_dir)
    per_business = term_counts(star.sources.review)
    per_category = (per_business.join(star.bridge_category, "business_id")
                    .groupBy("category_business", "term").agg(F.sum("n").cast("long").alias("occurrences")))
    top = top_k_per_group(per_category, ["category_business"],
                          [F.col("occurrences").desc(), F.col("term").asc()], 10)
    return top.select("category_business", F.col("rank").cast("int"), "term", "occurrences")


CATEGORY_TOP_TERMS_SQL = f"""WITH {BRIDGE_CTE},
b AS (SELECT DISTINCT review_id, business_id, text FROM review WHERE text IS NOT NULL),
t AS (SELECT business_id, unnest({TERMS_SQL}) AS term FROM b),
c AS (SELECT x.category_business, t.term, count(*) AS n FROM t JOIN bridge x ON x.business_id = t.business_id
      GROUP BY 1, 2)
SELECT category_business, CAST(rk AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY category_business ORDER BY n DESC, term) AS rk FROM c) AS x
WHERE rk <= 10"""
