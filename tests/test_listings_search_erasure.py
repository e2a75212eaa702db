"""Listing history, review search and erasure of inactive users."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import erasure, listings, search
from starmart.sources import load_table, read_warehouse_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", [
    pytest.param(listings.business_history, listings.BUSINESS_HISTORY_SQL, id="history"),
    pytest.param(search.review_search_index, search.REVIEW_SEARCH_INDEX_SQL, id="search"),
    pytest.param(erasure.inactive_user_erasure, erasure.INACTIVE_USER_ERASURE_SQL, id="erasure")])
def test_equals_sql(spark, data_dir, folder, query, sql):
    source = os.path.join(data_dir, folder)
    assert_same(query(spark, source), sql, source)


def test_late_snapshot_splits_a_version(spark, tmp_path):
    rows = [("b", day, name, "c", "s", 1, None) for day, name in
            [("2024-03-31", "Old"), ("2024-12-31", "Old"), ("2024-06-30", "Old"), ("2024-09-30", "New")]]
    schema = "business_id string, snapshot_date string, name string, city string, state string, is_open long, categories string"
    for i, row in enumerate(rows):
        snapshot = spark.createDataFrame([row], schema).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
        listings.add_snapshots(spark, str(tmp_path), snapshot, first=i == 0)
    got = [(str(r.valid_from), str(r.valid_to), str(r.last_seen), r.name)
           for r in read_warehouse_table(spark, str(tmp_path), listings.HISTORY).orderBy("valid_from").collect()]
    assert got == [("2024-03-31", "2024-09-30", "2024-06-30", "Old"), ("2024-09-30", "2024-12-31", "2024-09-30", "New"),
                   ("2024-12-31", "None", "2024-12-31", "Old")]


def test_search_finds_the_business_that_fits(spark, tmp_path):
    rows = [("1", "noodles", "Noodles, noodles and soup"), ("2", "bar", "Cold drinks and NOODLES after a very long wait"),
            ("3", "bar", "cold drinks"), ("3", "bar", "cold drinks"), ("4", "garage", "They fixed the car"), ("5", "mute", "!!")]
    path = str(tmp_path / "index")
    search.write_index(search.search_index(spark.createDataFrame(rows, "review_id string, business_id string, text string")), path)
    assert [r.business_id for r in search.find_businesses(spark, path, "noodles").collect()] == ["noodles", "bar"]
    assert [r.business_id for r in search.find_businesses(spark, path, "Cold car").collect()][0] in ("bar", "garage")
    assert search.find_businesses(spark, path, "?").count() == 0


def test_erasure_keeps_ratings_and_is_final(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    tables = {name: load_table(spark, source, name) for name in erasure.ACTIVE_ON}
    once = erasure.erase_inactive_users(spark, tables, str(tmp_path / "once"))
    twice = erasure.erase_inactive_users(spark, once, str(tmp_path / "twice"))
    for name in tables:
        assert once[name].exceptAll(twice[name]).isEmpty() and twice[name].exceptAll(once[name]).isEmpty()
    assert once["reviewer"].count() < tables["reviewer"].count()

    def ratings(review):
        return review.groupBy("business_id").agg(F.count(F.lit(1)), F.avg("stars"))

    assert ratings(tables["review"]).exceptAll(ratings(once["review"])).isEmpty()
    assert once["tip"].count() == tables["tip"].count() and once["submission"].count() == tables["submission"].count()
