"""Fair ratings, rating drift and the volume forecast."""

import datetime as dt
import os

import numpy as np
import pytest

from starmart.plans import forecast, ratings
from starmart.sources import SCHEMAS, load_table
from tests.compare import assert_same, duck_result


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fair_ratings_are_the_least_squares_solution(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = duck_result("""SELECT user_id, business_id, stars FROM (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM review)
                          WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL""", source)
    found = {r.business_id: r for r in ratings.fair_business_ratings(spark, source).collect()}
    mean, business, user = rows.stars.mean(), rows.business_id.factorize(), rows.user_id.factorize()
    above, q, u = (rows.stars - mean).to_numpy(), np.zeros(len(business[1])), np.zeros(len(user[1]))
    n_b, n_u = np.bincount(business[0]), np.bincount(user[0])
    for _ in range(3000):
        q = np.bincount(business[0], above - u[user[0]]) / (n_b + 5)
        u = np.bincount(user[0], above - q[business[0]]) / (n_u + 5)
    assert set(found) == set(business[1])
    for i, name in enumerate(business[1]):
        assert found[name].ratings == n_b[i]
        assert abs(found[name].fair_stars - mean - q[i]) < 1e-4


def test_no_ratings(spark):
    assert ratings.fair_ratings(spark.createDataFrame([], SCHEMAS["review"])).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rating_drift(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    assert_same(ratings.review_rating_drift(spark, source), ratings.REVIEW_RATING_DRIFT_SQL, source)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = forecast.review_volume_forecast(spark, source).collect()
    counts = {(r.state, r.month): r.n for r in forecast.monthly_counts(
        load_table(spark, source, "review"), load_table(spark, source, "business")).collect()}
    last = max(month for _, month in counts)
    number = {r: r.month.year * 12 + r.month.month - 1 for r in rows}
    assert len(rows) == 24 * len({s for s, _ in counts})
    assert all(r.forecast >= 0 and (r.actual is None) == (number[r] > last) for r in rows)
    tested = [r for r in rows if number[r] <= last]
    assert all(r.actual == counts.get((r.state, number[r]), 0) for r in tested)
    ours = sum(abs(r.forecast - r.actual) for r in tested)
    naive = sum(abs(counts.get((r.state, number[r] - 12), 0) - r.actual) for r in tested)
    assert ours <= 0.9 * naive


def test_forecast_follows_growth_and_season(spark):
    rows = [(s, m, k * (100 + m) * (2 if m % 12 == 11 else 1)) for s, k in (("A", 10), ("B", 1)) for m in range(60)]
    counts = spark.createDataFrame(rows, "state string, month int, n long")
    found = {(r.state, r.month): r.forecast for r in forecast.forecast(counts, 59).collect()}
    assert len(found) == 24
    for (state, month), value in found.items():
        want = (10 if state == "A" else 1) * (100 + month) * (2 if month % 12 == 11 else 1)
        assert abs(value / want - 1) < 0.1


def test_back_test_does_not_look_ahead(spark):
    rows = [(f"r{y}{m}{i}", None, "b", 5.0, 0, 0, 0, "", dt.datetime(y, m, 2)) for y in (2020, 2021, 2022) for m in range(1, 13)
            for i in range(3 if y < 2022 else 9)]
    business = spark.createDataFrame([("b", "nv")], "business_id string, state string")
    found = forecast.forecast_with_back_test(spark.createDataFrame(rows, SCHEMAS["review"]), business).collect()
    assert {round(r.forecast, 6) for r in found if r.actual is not None} == {3.0}
    assert forecast.forecast_with_back_test(spark.createDataFrame([], SCHEMAS["review"]), business).isEmpty()
