"""Predict which businesses close before the next export of all listings.

Customers stay away before a business closes: it gains fewer reviews than it used to,
and its rating falls. A logistic regression learns from all earlier exports how much
each of these signs tells. The last export but one is predicted too, from what was
known on that day, so that its risks can be held against what happened since.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.lookups import checked_broadcast
from starmart.session import saved
from starmart.sources import load_table

SIGNS = ["slower", "slower_before", "slower_since", "lower_rating", "much_lower_rating", "usual_gain"]
#: Earlier exports that show the usual gain in reviews, and how many exports back the former rating lies.
USUAL, RATED = (-6, -2), 3
MAX_EXPORTS = 100_000


def closure_examples(snapshots: DataFrame) -> DataFrame:
    """``business_id, as_of, next_export``, the signs and ``closed``, for each export that shows a business as open.

    A business is open if any of its rows of that day says so, and closed if one says
    closed and none open. ``closed`` is NULL if the next export doesn't tell. A sign
    that can't be worked out, for want of earlier exports or for NULLs, is 0.
    """
    daily = saved(snapshots.groupBy("business_id", F.col("snapshot_date").alias("as_of")).agg(
        F.max("is_open").alias("is_open"), F.max("review_count").alias("reviews"), F.avg("stars").alias("stars")))
    # One row per day of the calendar at most.
    exports = daily.select("as_of").distinct().select("as_of", F.lead("as_of").over(Window.orderBy("as_of")).alias("next_export"))
    own = Window.partitionBy("business_id").orderBy("as_of")
    known = own.rowsBetween(Window.unboundedPreceding, 0)
    gained = F.greatest(F.lit(0), F.col("reviews") - F.lag("reviews").over(own))
    trend = (daily.withColumn("reviews", F.last("reviews", ignorenulls=True).over(known))
             .withColumn("stars", F.last("stars", ignorenulls=True).over(known))
             .withColumn("gained", gained))
    trend = trend.withColumn("before", F.lag("gained").over(own)).withColumn("usual", F.avg("gained").over(own.rowsBetween(*USUAL)))
    fall = F.lag("stars", RATED).over(own) - F.col("stars")
    signs = {
        "slower": F.log((F.col("usual") + 1) / (F.col("gained") + 1)),
        "slower_before": F.log((F.col("usual") + 1) / (F.col("before") + 1)),
        # Square roots of counts vary by chance alike, whether few or many.
        "slower_since": F.sqrt("usual") - F.sqrt((F.col("gained") + F.col("before")) / 2),
        "lower_rating": F.greatest(F.lit(0.0), fall),
        "much_lower_rating": (fall >= 0.5).cast("double"),
        "usual_gain": F.log1p("usual"),
    }
    following = F.lead(F.struct("as_of", "is_open")).over(own)
    seen = trend.select("business_id", "as_of", "is_open", following.alias("following"),
                        *[F.coalesce(sign, F.lit(0.0)).alias(name) for name, sign in signs.items()])
    closed = F.when(F.col("following.as_of") == F.col("next_export"), F.col("following.is_open") == 0)
    return (seen.where("is_open = 1").join(checked_broadcast(saved(exports), MAX_EXPORTS), "as_of")
            .select("business_id", "as_of", "next_export", closed.alias("closed"), *SIGNS))


def closure_risks(examples: DataFrame, day: datetime.date) -> DataFrame:
    """``business_id, as_of, risk, closed`` for the businesses open on ``day``, learned from what was known by then.

    While no closure is known yet, or nothing else, all have the same risk.
    """
    known = examples.where((F.col("next_export") <= F.lit(day)) & F.col("closed").isNotNull()).withColumn(
        "label", F.col("closed").cast("double"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    asked = examples.where(F.col("as_of") == F.lit(day))
    risk = F.lit(share)
    if 0 < share < 1:
        model = Pipeline(stages=[VectorAssembler(inputCols=SIGNS, outputCol="signs"),
                                 StandardScaler(inputCol="signs", outputCol="features"),
                                 LogisticRegression(regParam=0.001, maxIter=50)]).fit(known)
        asked, risk = model.transform(asked), vector_to_array("probability")[1]
    return asked.select("business_id", "as_of", risk.alias("risk"), "closed")


def closure_risks_with_back_test(snapshots: DataFrame) -> DataFrame:
    """The risks as of the latest export, and as of the one before with what became of each business."""
    examples = saved(closure_examples(snapshots))
    latest = snapshots.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()
    risks = examples.select("business_id", "as_of", F.lit(0.0).alias("risk"), "closed").limit(0)
    for row in latest:
        risks = risks.unionByName(closure_risks(examples, row.snapshot_date))
    return risks


def closure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each open business is to close before the next export, with a back-test on the last one."""
    return closure_risks_with_back_test(load_table(spark, source_dir, "listing_snapshot"))
