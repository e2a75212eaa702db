"""Streaming jobs: stopped and resumed over arriving files, they end with the
same tables a batch job computes, without losing or repeating rows."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.sources import SCHEMAS, read_stream_table
from starmart.streaming import jobs


@pytest.fixture()
def feed(spark, data_dir, tmp_path):
    """Split a source table into three files that arrive one run apart."""
    def make(name):
        src = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        parts = src.randomSplit([1.0, 1.0, 1.0], seed=3)
        folder = str(tmp_path / f"{name}_in")
        return src, parts, folder
    return make


def _arrive(part, folder, i):
    part.write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stream(spark, folder, name):
    return read_stream_table(spark, folder + "/*", SCHEMAS[name])


def test_review_dedup_resumes_exactly_once(spark, feed, tmp_path):
    src, parts, folder = feed("review")
    paths = jobs.StreamPaths(spark, "dedup", folder, base=str(tmp_path / "out"))
    for i, part in enumerate(parts):
        _arrive(part, folder, i)
        table = jobs.run_review_dedup(_stream(spark, folder, "review"), paths)
        # A repeated run with nothing new must not add rows.
        jobs.run_review_dedup(_stream(spark, folder, "review"), paths)
    got = spark.read.parquet(table).select(*jobs.REVIEW_COLUMNS)
    want = src.distinct().select(*jobs.REVIEW_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_checkin_totals_match_batch(spark, feed, tmp_path):
    src, parts, folder = feed("checkin")
    paths = jobs.StreamPaths(spark, "chk", folder, base=str(tmp_path / "out"))
    for i, part in enumerate(parts):
        _arrive(part, folder, i)
        table = jobs.run_checkin_totals(_stream(spark, folder, "checkin"), paths)
    got = jobs.read_counts(spark, table, jobs.CHECKIN_SCHEMA)
    want = jobs.checkin_totals_stream(src).where(F.col("tot_checkin") > 0)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_quarantine_partitions_input(spark, feed, tmp_path):
    src, parts, folder = feed("review")
    paths = jobs.StreamPaths(spark, "q", folder, base=str(tmp_path / "out"))
    for i, part in enumerate(parts):
        _arrive(part, folder, i)
        accepted, quarantined = jobs.run_review_quarantine(_stream(spark, folder, "review"), paths)
    acc = spark.read.parquet(accepted).drop("batch")
    qua = spark.read.parquet(quarantined).drop("batch")
    assert acc.count() + qua.count() == src.count()
    assert qua.where(F.col("reason").isNull()).isEmpty()
    assert acc.where(F.col("user_id").isNull() | F.col("business_id").isNull() | F.col("date").isNull()
                     | F.col("stars").isNull()).isEmpty()


def test_daily_counts_and_alerts_with_late_rows(spark, feed, tmp_path):
    src, parts, folder = feed("review")
    paths = jobs.StreamPaths(spark, "daily", folder, base=str(tmp_path / "out"))
    alert_paths = jobs.StreamPaths(spark, "alerts", folder, base=str(tmp_path / "alerts"))
    for i, part in enumerate(parts):
        _arrive(part, folder, i)
        table = jobs.run_daily_review_counts(_stream(spark, folder, "review"), paths)
        alerts = jobs.run_hot_day_alerts(_stream(spark, folder, "review"), alert_paths, threshold=2)
    want = (src.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("business_id", F.col("date").cast("date").alias("review_day"))
            .agg(F.countDistinct("review_id").alias("reviews")))
    got = jobs.read_counts(spark, table, jobs.DAY_SCHEMA)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    fired = jobs.read_counts(spark, alerts, jobs.DAY_SCHEMA)
    hot = want.where(F.col("reviews") >= 2)
    assert fired.count() == fired.select("business_id", "review_day").distinct().count()  # once per pair
    assert fired.exceptAll(hot).isEmpty() and hot.exceptAll(fired).isEmpty()  # with the final number of reviews


def test_date_feed_keys_each_day_once(spark, feed, tmp_path):
    src, parts, folder = feed("review")
    paths = jobs.StreamPaths(spark, "dates", folder, base=str(tmp_path / "out"))
    for i, part in enumerate(parts):
        _arrive(part, folder, i)
        days = _stream(spark, folder, "review").select(F.col("date").cast("date").alias("day"))
        table = jobs.run_dim_date_extend(days, paths)
    dim = jobs._read_batches(spark, table, jobs.DIM_SCHEMA)
    n = dim.count()
    assert n == src.where(F.col("date").isNotNull()).select(F.col("date").cast("date")).distinct().count()
    assert sorted(r[0] for r in dim.select("time_id").collect()) == list(range(1, n + 1))


def test_hourly_counts_ignore_the_session_time_zone(spark, tmp_path):
    late = "2024-03-01 00:00:00"  # arrives when the watermark is past it
    batches = [[("b", "2024-03-31 02:10:00"), ("b", "2024-03-31 02:59:59"), ("b", "2024-03-31 03:00:00"), (None, "2024-03-31 03:00:00")],
               [("b", "2024-03-31 02:30:00"), ("c", None)], [("b", late), ("c", "2024-03-31 03:30:00")]]
    zone = spark.conf.get("spark.sql.session.timeZone")
    folder = str(tmp_path / "in")
    paths = jobs.StreamPaths(spark, "hours", folder, base=str(tmp_path / "out"))
    # 02:10 doesn't exist in this zone on that day.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        for i, rows in enumerate(batches):
            part = spark.createDataFrame(rows, "business_id string, date string").withColumn("date", F.col("date").cast("timestamp_ntz"))
            _arrive(part, folder, i)
            table = jobs.run_windowed_counts(_stream(spark, folder, "review"), paths)
        got = {(r.business_id, str(r.window_start), str(r.window_end)): r.reviews
               for r in jobs.read_counts(spark, table, jobs.HOUR_SCHEMA).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    day = "2024-03-31 "
    assert got == {("b", day + "02:00:00", day + "03:00:00"): 3, ("b", day + "03:00:00", day + "04:00:00"): 1,
                   ("c", day + "03:00:00", day + "04:00:00"): 1}
