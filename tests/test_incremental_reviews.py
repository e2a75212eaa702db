"""Incremental loads of the review fact, over records made up for the test."""

import dataclasses
import datetime as dt

from starmart.plans import ingest
from starmart.plans.star import StarSchema
from starmart.sources import SCHEMAS
from tests.fixtures import golden_sources


def test_late_review_on_unseen_day_adds_one_row(spark, tmp_path):
    target, first = str(tmp_path), golden_sources(spark)
    ingest.load_first_reviews(spark, first, target)
    before = {r["review_id"]: r["time_id"] for r in ingest.loaded_review_fact(spark, first, target).collect()}
    late = spark.createDataFrame([("r7", "u1", "b1", 2.0, 0, 0, 0, "late", dt.datetime(2019, 5, 1, 8))], SCHEMAS["review"])
    later = dataclasses.replace(first, review=first.review.unionByName(late))

    assert ingest.load_new_reviews(spark, later, target) == 1
    assert ingest.load_new_reviews(spark, later, target) == 0

    fact = ingest.loaded_review_fact(spark, later, target)
    after = {r["review_id"]: r["time_id"] for r in fact.collect()}
    assert before.keys() == {"r1", "r5"} and after.keys() == {"r1", "r5", "r7"}
    assert after["r7"] > max(before.values()) and before.items() <= after.items()
    full = StarSchema(later).fact_review
    assert sorted(fact.drop("time_id").collect()) == sorted(full.drop("time_id").collect())


def test_hot_keys_of_fact_joins_are_split(spark):
    """Most rows share one business and one user; Spark must deal them to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {key: spark.conf.get(key, None) for key in settings}
    base = golden_sources(spark)
    reviews = spark.range(20_000).selectExpr(
        "concat('x', id) AS review_id", "'u1' AS user_id", "'b1' AS business_id", "4.0D AS stars", "0L AS useful",
        "0L AS funny", "0L AS cool", "'fine' AS text", "timestamp_ntz'2020-01-02 00:00:00' AS date")
    tips = spark.range(20_000).selectExpr(
        "'u1' AS user_id", "'b1' AS business_id", "concat('tip ', id) AS text", "'2020-01-02 11:00:00' AS date",
        "cast(id AS string) AS compliment_count")
    spread = dataclasses.replace(base, review=base.review.unionByName(reviews.repartition(8)),
                                 tip=base.tip.unionByName(tips.repartition(8)))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        star = StarSchema(spread)
        for fact in (star.fact_review, star.fact_tip):
            fact.collect()
            assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
