"""The index behind a search in reviews: for every word, the businesses that it describes best.

A business's document is the text of all its reviews. Scores are those of BM25:
they rise with how often a word occurs in the document, less with each further
time, and fall with the document's length and the number of documents with the word.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import letter_terms
from starmart.plans.text import TERMS_SQL, term_counts
from starmart.session import saved, work_path
from starmart.sources import load_table

#: How soon further occurrences stop to count, and how much a document's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def search_index(review: DataFrame) -> DataFrame:
    """``term, business_id, occurrences, score`` for each term of each business's reviews.

    Repeated reviews count once, differing versions of one each. Reviews without
    text, id or business are left out, and so are businesses without a term.
    """
    counts = saved(term_counts(review.where("review_id is not null and business_id is not null"))
                   .groupBy("term", "business_id").agg(F.sum("n").alias("occurrences")))
    lengths = saved(counts.groupBy("business_id").agg(F.sum("occurrences").alias("length")))
    documents, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    spread = saved(counts.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    f, n, relative = F.col("occurrences"), F.col("n"), F.col("length") / F.lit(mean_length)
    score = (F.log(1 + (F.lit(documents) - n + 0.5) / (n + 0.5)) * (SATURATION + 1) * f
             / (f + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative)))
    return counts.join(spread, "term").join(lengths, "business_id").select("term", "business_id", "occurrences", score.alias("score"))


def write_index(index: DataFrame, path: str) -> None:
    """Store the index in order of its terms, so that a search for one reads only the row groups that can hold it."""
    (index.repartitionByRange("term", "business_id").sortWithinPartitions("term", "business_id")
     .write.mode("overwrite").parquet(path))


def find_businesses(spark: SparkSession, path: str, words: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses of a stored index that fit ``words`` best, by the sum of the words' scores."""
    terms = [row[0] for row in spark.range(1).select(F.explode(F.array_distinct(letter_terms(F.lit(words))))).collect()]
    found = spark.read.parquet(path).where(F.col("term").isin(terms))
    return (found.groupBy("business_id").agg(F.sum("score").alias("score"))
            .orderBy(F.desc("score"), "business_id").limit(k))


def review_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored index over all reviews."""
    path = work_path(spark, "search", uuid.uuid4().hex)
    write_index(search_index(load_table(spark, source_dir, "review")), path)
    return spark.read.parquet(path)


REVIEW_SEARCH_INDEX_SQL = f"""
WITH b AS (SELECT DISTINCT review_id, business_id, text FROM review
           WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL),
t AS (SELECT business_id, unnest({TERMS_SQL}) AS term FROM b),
c AS (SELECT term, business_id, count(*) AS f FROM t GROUP BY 1, 2),
l AS (SELECT business_id, sum(f) AS d FROM c GROUP BY 1),
a AS (SELECT count(*) AS docs, avg(d) AS mean_d FROM l),
s AS (SELECT term, count(*) AS n FROM c GROUP BY 1)
SELECT c.term, c.business_id, CAST(c.f AS BIGINT) AS occurrences,
       ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * c.f / (c.f + 1.2 * (0.25 + 0.75 * d / mean_d)) AS score
FROM c JOIN l ON l.business_id = c.business_id JOIN s ON s.term = c.term CROSS JOIN a"""
