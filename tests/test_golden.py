"""The warehouse over a hand-sized input, every output row known in advance."""

import datetime as dt

import pytest

from starmart.operators.quality import reconcile_counts
from starmart.plans.star import StarSchema
from tests.fixtures import golden_sources


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(golden_sources(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dim_date(star):
    # January 5 first appears in tips and gets its key before January 4, first seen in reviews.
    assert rows(star.dim_date) == rows_sorted([(1, 2020, 1, 1), (2, 2020, 1, 2), (3, 2020, 1, 3), (4, 2020, 1, 5),
                                               (5, 2020, 1, 4)])


def rows_sorted(values):
    return sorted(values, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dim_business(star):
    assert rows(star.dim_business) == rows_sorted([("b1", "Alpha", "NV", "Las Vegas", 1),
                                                   ("b2", "Beta", "QC", "Montr Al", 0),
                                                   ("b3", "Gamma", "MO", "St Louis", 1)])


def test_bridge(star):
    assert rows(star.bridge_category) == rows_sorted([("b1", "Food"), ("b1", "Bars"), ("b2", "Cafes,Tea")])


def test_dim_user(star):
    assert rows(star.dim_user) == rows_sorted([("u1", "Ann", 3, 1), ("u2", "Bo", 0, None)])


def test_fact_tip(star):
    # tot_compliment counts readable values; tot_tip skips NULL text; a NULL key gets 0.
    assert rows(star.fact_tip) == rows_sorted([
        ("b1", "u1", 5, 2, 2, 2, 4.5, 3, 2), ("b1", "u1", 0, 4, 2, 2, 4.5, 3, 2),
        ("b2", "u1", None, None, 0, 2, 3.0, 0, 1), ("b9", "u2", 1, 4, 1, 1, None, 0, 0),
        ("b3", None, 2, 3, 0, 0, 2.0, 2, 0)])


def test_fact_review(star):
    # r2 (no check-ins), r3 (no category) and r6 (no user) leave without being rejects;
    # u1's review_count is 4 though one review survives.
    assert rows(star.fact_review) == rows_sorted([("u1", "b1", "r1", 2, 5.0, 2, 3, 4),
                                                  ("u2", "b1", "r5", 5, 2.0, 2, 3, 1)])


def test_rejects(star):
    assert rows(star.review_rejects) == [(None, None, None, "r4", "u1", "b1", None, 4.0, None)]


def test_review_detail(star):
    assert rows(star.dim_review_detail) == rows_sorted([
        ("r1", "great", 1, 0, 0), ("r2", "ok", 0, 0, 0), ("r3", "bad", 2, 0, 1), ("r4", "undated", 0, 1, 0),
        ("r5", "meh", 0, 0, 0), ("r6", "anon", 0, 0, 0)])


def test_user_reconciliation(star):
    assert rows(reconcile_counts(star.sources.reviewer, star.dim_user)) == [(2, 2, 0)]


def test_signup_at_ten_finds_its_day(spark):
    src = golden_sources(spark)
    late = spark.createDataFrame([("u3", "Cy", 1, dt.datetime(2020, 1, 2, 10, 0))], src.reviewer.schema)
    src.reviewer = src.reviewer.unionByName(late)
    star = StarSchema(src)
    assert dict((r[0], r[3]) for r in star.dim_user.collect())["u3"] == 2
