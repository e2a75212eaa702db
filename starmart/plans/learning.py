"""Learned answers: star rating from review text, business recommendations and
review themes, all trained with Spark ML on the distributed review table."""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys
from starmart.operators.lookups import checked_broadcast
from starmart.operators.products import largest_products
from starmart.operators.topk import top_k_per_group
from starmart.session import saved
from starmart.sources import load_sources

SEED = 7

# ---------------------------------------------------------------- ratings


def star_examples(review: DataFrame) -> DataFrame:
    """Distinct (review_id, text, stars) with text and rating; a review id starting
    with a digit marks a held-out test example."""
    ex = (review.where(F.col("text").isNotNull() & F.col("stars").isNotNull())
          .select("review_id", "text", "stars").distinct())
    return ex.withColumn("is_test", F.col("review_id").rlike("^[0-9]"))


STAR_CLASSES = 5


def star_model(num_features: int = 1 << 15) -> Pipeline:
    """Word TF-IDF features into a multinomial logistic regression over the five
    star values."""
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    clf = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                             maxIter=30, regParam=0.01, probabilityCol="probability")
    return Pipeline(stages=[tokens, tf, idf, clf])


def _median_class(probability) -> F.Column:
    """1-based class at which the cumulative probability first reaches one half:
    the prediction that minimises the expected absolute error."""
    p = vector_to_array(probability)
    below = [F.when(sum((p[i] for i in range(k + 1)), F.lit(0.0)) < 0.5, 1).otherwise(0)
             for k in range(STAR_CLASSES - 1)]
    return (F.lit(1) + sum(below, F.lit(0))).cast("double")


def predict_stars(examples: DataFrame) -> DataFrame:
    """Fit on training examples only and predict each test example's star value."""
    labelled = examples.withColumn(
        "label", (F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.round("stars"))) - 1).cast("double"))
    model = star_model().fit(labelled.where(~F.col("is_test")))
    scored = model.transform(labelled.where(F.col("is_test")))
    return scored.select("review_id", "stars", _median_class(F.col("probability")).alias("predicted_stars"))


def review_star_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted star rating of each held-out review, learned from its text."""
    return predict_stars(star_examples(load_sources(spark, source_dir).review))


# ---------------------------------------------------------- recommendations

TOP_N = 10


def _rating_matrix(review: DataFrame, business: DataFrame) -> DataFrame:
    known = business.select("business_id").distinct()
    rated = (review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .join(known, "business_id", "left_semi")
             .select("user_id", "business_id", "review_id", "stars").distinct()
             .groupBy("user_id", "business_id")
             .agg(F.avg("stars").cast("float").alias("rating")))
    return rated


def recommend_businesses(review: DataFrame, business: DataFrame, top_n: int = TOP_N,
                         rank: int = 12, max_iter: int = 10, reg: float = 0.08) -> DataFrame:
    """Top ``top_n`` unreviewed businesses per active reviewer by an ALS model.

    Each reviewer gets ``top_n`` of the businesses that anybody has rated, or all
    that they haven't reviewed if these are fewer. Reviewers whose reviews have no stars get
    what the average reviewer would like. Predictions are inner products of
    learned factors, so the best ones come from an index over the businesses' factors.
    """
    ratings = saved(_rating_matrix(review, business))
    users = saved(dense_keys(ratings, "user_id", "query"))
    items = saved(dense_keys(ratings, "business_id", "item"))
    data = saved(ratings.join(users, "user_id").join(items, "business_id").select("query", "item", "rating"))
    rated = data.where("rating is not null")
    if rated.isEmpty():
        return ratings.select("user_id", F.lit(0).alias("rank"), "business_id", F.lit(0.0).alias("score")).limit(0)
    als = ALS(userCol="query", itemCol="item", ratingCol="rating", rank=rank, maxIter=max_iter, regParam=reg,
              seed=SEED, nonnegative=True)
    model = als.fit(rated)
    tastes = saved(model.userFactors.select(F.col("id").cast("long").alias("query"), F.col("features").alias("vector")))
    average = tastes.agg(F.array(*[F.avg(F.col("vector")[i]).cast("float") for i in range(rank)]).alias("average"))
    tastes = (users.select("query").join(tastes, "query", "left").crossJoin(F.broadcast(average))  # one row
              .select("query", F.coalesce("vector", "average").alias("vector")))
    offers = model.itemFactors.select(F.col("id").cast("long").alias("item"), F.col("features").alias("vector"))
    top = largest_products(tastes, saved(offers), data.select("query", "item"), top_n, seed=SEED)
    return (top.join(users, "query").join(items, "item")
            .select("user_id", F.col("rank").cast("int"), "business_id", F.col("score").cast("double")))


def business_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten businesses per active reviewer that they have not reviewed, by predicted rating."""
    s = load_sources(spark, source_dir)
    return recommend_businesses(s.review, s.business)


# -------------------------------------------------------------------- topics

TOPICS = 8
TOPIC_TERMS = 6
#: Reviews that one task reads on average.
TASK_REVIEWS = 20_000


def _theme_terms(themed: DataFrame) -> DataFrame:
    """The words that stand out in each theme: frequent there, and rarer in the others."""
    counts = themed.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.withColumn("score", F.col("n") * F.col("n") / F.sum("n").over(Window.partitionBy("word")))
    top = top_k_per_group(scored, ["topic"], [F.col("score").desc(), F.col("word").asc()], TOPIC_TERMS)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top.groupBy("topic").agg(F.array_join(ranked["word"], ", ").alias("topic_terms"))


def review_words(review: DataFrame) -> DataFrame:
    """``review_id, business_id, words`` of the distinct reviews with a text: lower-cased, without stop words.

    Finding a review's theme takes far longer than reading it, so reviews are dealt out by
    their number: tasks stay equal, and more reviews make more of them.
    """
    texts = (review.where(F.col("text").isNotNull()).select("review_id", "business_id", "text")
             .repartition(1 + review.count() // TASK_REVIEWS, "review_id").distinct())
    tokens = RegexTokenizer(inputCol="text", outputCol="raw_words", pattern=r"\p{L}{3,}", gaps=False,
                            toLowercase=True)
    stop = StopWordsRemover(inputCol="raw_words", outputCol="words")
    return stop.transform(tokens.transform(texts)).select("review_id", "business_id", "words")


def topic_clusters(review: DataFrame, k: int = TOPICS, max_iter: int = 15) -> DataFrame:
    """LDA themes over distinct review texts: each review's dominant theme and
    the words that stand out in it. A text without words has no theme (NULL)."""
    hashed = HashingTF(inputCol="words", outputCol="features")
    # The model reads its features many times; ``blank`` spares it the words.
    docs = saved(hashed.transform(review_words(review)).withColumn("blank", F.size("words") == 0))
    lda = LDA(k=k, maxIter=max_iter, seed=SEED, optimizer="online", featuresCol="features",
              topicDistributionCol="mix")
    worded = docs.where("not blank")
    if worded.isEmpty():
        return docs.select("review_id", "business_id", F.lit(None).cast("int").alias("topic"),
                           F.lit(None).cast("double").alias("topic_weight"), F.lit(None).cast("string").alias("topic_terms"))
    mixed = lda.fit(worded).transform(worded).withColumn("m", vector_to_array("mix"))
    themed = saved(mixed.select("review_id", "business_id", "words", F.array_max("m").alias("topic_weight"),
                                (F.array_position("m", F.array_max("m")) - 1).cast("int").alias("topic")))
    names = checked_broadcast(saved(_theme_terms(themed)), 1000)
    columns = ["review_id", "business_id", "topic", "topic_weight", "topic_terms"]
    return themed.join(names, "topic").select(columns).unionByName(
        docs.where("blank").select("review_id", "business_id"), allowMissingColumns=True)


def review_topic_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant theme of every review text, with the theme's top terms."""
    return topic_clusters(load_sources(spark, source_dir).review)


