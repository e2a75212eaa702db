"""Approximate, sampled and learned answers, checked against exact results,
stated bounds and held-out accuracy."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.operators import products
from starmart.plans import graphs, learning
from starmart.sources import load_sources
from tests.compare import duck_result


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _within(spark_df, sql, source_dir, keys, value, rel):
    got = {tuple(r[k] for k in keys): r[value] for r in spark_df.collect()}
    want = duck_result(sql, source_dir)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        k = tuple(getattr(rec, c) for c in keys)
        exact = getattr(rec, value)
        assert abs(got[k] - exact) <= rel * exact + 1e-9, (k, got[k], exact)


def test_star_prediction_beats_mean_on_held_out(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    examples = learning.star_examples(load_sources(spark, d).review)
    mean = examples.where(~F.col("is_test")).agg(F.avg("stars")).first()[0]
    pred = learning.predict_stars(examples)
    r = pred.agg(F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))),
                 F.avg(F.abs(F.lit(mean) - F.col("stars"))), F.min("predicted_stars"), F.max("predicted_stars"),
                 F.count(F.lit(1))).first()
    assert r[4] == examples.where(F.col("is_test")).count()
    assert 1.0 <= r[2] and r[3] <= 5.0
    assert r[0] <= 0.85 * r[1]


def test_ten_new_recommendations_for_every_reviewer(spark, odd):
    recs = learning.business_recommendations(spark, odd).cache()
    src = load_sources(spark, odd)
    seen = (src.review.where("user_id is not null").join(src.business.select("business_id").distinct(), "business_id")
            .select("user_id", "business_id", "stars"))
    rated = {r.business_id for r in seen.where("stars is not null").select("business_id").distinct().collect()}
    reviewed = {}
    for r in seen.collect():
        reviewed.setdefault(r.user_id, set()).add(r.business_id)
    got = {}
    for r in recs.collect():
        got.setdefault(r.user_id, []).append(r.business_id)
    for user, businesses in reviewed.items():
        new = got.get(user, [])
        assert len(set(new)) == len(new) == min(10, len(rated - businesses))
        assert set(new) <= rated - businesses


def test_index_finds_the_largest_products(spark, monkeypatch):
    rng = np.random.default_rng(5)
    items, queries = rng.gamma(2.0, size=(3000, 8)).astype("float32"), rng.gamma(1.0, size=(200, 8)).astype("float32")
    seen = {(q, int(i)) for q in range(200) for i in rng.choice(3000, 3000 if q == 0 else 5 * (q % 40), replace=False)}
    seen -= {(0, 1), (0, 2)}  # two items are left for this query
    # Small parts, so that cells are dealt to several tasks.
    monkeypatch.setattr(products, "CELL_ITEMS", 40)
    monkeypatch.setattr(products, "CELL_QUERIES", 30)
    found = products.largest_products(
        spark.createDataFrame([(q, v.tolist()) for q, v in enumerate(queries)], "query long, vector array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item long, vector array<float>"),
        spark.createDataFrame(sorted(seen), "query long, item long"), 10)
    got = {}
    for r in found.collect():
        got.setdefault(r.query, set()).add(r.item)
    hits = total = 0
    for q, vector in enumerate(queries):
        order = [int(i) for i in np.argsort(-(items @ vector)) if (q, int(i)) not in seen][:10]
        assert len(got[q]) == len(order) and not {(q, i) for i in got[q]} & seen
        hits, total = hits + len(got[q] & set(order)), total + len(order)
    assert hits >= 0.9 * total


def test_topic_per_review(spark, odd):
    topics = learning.review_topic_clusters(spark, odd)
    docs = load_sources(spark, odd).review.where(F.col("text").isNotNull()) \
        .select("review_id", "business_id", "text").distinct().count()
    assert topics.count() == docs
    assert topics.where((F.col("topic") < 0) | (F.col("topic") >= learning.TOPICS)).isEmpty()


def test_more_reviews_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(learning, "TASK_REVIEWS", 10)
    rows = [(f"r{i}", "b", f"The soup number {i} is Great") for i in range(40)] + [("r0", "b", "The soup number 0 is Great"), ("none", "b", None)]
    words = learning.review_words(spark.createDataFrame(rows, "review_id string, business_id string, text string"))
    assert words.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, words.collect())) == sorted((f"r{i}", "b", ["soup", "number", "great"]) for i in range(40))


def test_components_match_union_find(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    rows = load_sources(spark, d).review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()) \
        .select("user_id", "business_id").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_user = {}
    for u, b in rows:
        find(b)
        if u in first_of_user:
            ra, rb = find(first_of_user[u]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first_of_user[u] = b
    groups = {}
    for b in parent:
        groups.setdefault(find(b), []).append(b)
    want = {b: min(members) for members in groups.values() for b in members}
    got = {r[0]: r[1] for r in graphs.co_review_components(spark, d).collect()}
    assert got == want
