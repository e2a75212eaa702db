"""Bursts of reviews: the stream's sessions, the screening, and the groups of accounts."""

import datetime as dt
import os
from collections import Counter

import pytest

from starmart.sources import load_table, read_stream_table
from starmart.sources.schemas import SUBMISSION
from starmart.streaming import bursts
from starmart.streaming.jobs import StreamPaths
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["reviewer_session_bursts", "review_spam_screening", "coordinated_reviewer_groups"])
def test_equals_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    assert_same(getattr(bursts, name)(spark, source), getattr(bursts, name.upper() + "_SQL"), source)


def run(spark, folder, out, **options):
    stream = read_stream_table(spark, f"{folder}/*", SUBMISSION)
    return bursts.read_bursts(spark, bursts.run_session_bursts(stream, StreamPaths(spark, "b", folder, base=out), **options))


@pytest.mark.parametrize("cut", ["by chance", "by arrival"])
def test_any_cut_of_the_stream_gives_the_same_sessions(spark, data_dir, tmp_path, cut):
    source = os.path.join(data_dir, "odd")
    rows = load_table(spark, source, "submission")
    if cut == "by chance":
        parts, options = rows.randomSplit([1.0, 2.0, 1.0], seed=5), {}
    else:
        # In order of arrival, sessions become final on the way.
        a, b = (dt.datetime(2023, 11, 1), dt.datetime(2023, 12, 10))
        parts, options = [rows.where(rows.arrived_at < a), rows.where((rows.arrived_at >= a) & (rows.arrived_at < b)),
                          rows.where(rows.arrived_at >= b)], {"disorder": "1 hour"}
    for i, part in enumerate(parts):
        part.write.parquet(f"{tmp_path}/in/{i}")
        for _ in range(2):  # the second run finds nothing new
            found = run(spark, f"{tmp_path}/in", f"{tmp_path}/out", **options)
    assert_same(found, bursts.REVIEWER_SESSION_BURSTS_SQL, source)
    finals = spark.read.parquet(f"{tmp_path}/out/bursts").where("final").count()
    assert finals > 0 if cut == "by arrival" else finals == 0


def made_up(spark, rows):
    """Submissions at minutes of a day, delivered a minute later; made up for the test."""
    day = dt.datetime(2023, 10, 1)
    return spark.createDataFrame([(i, u, b, 5.0, day + dt.timedelta(minutes=m), day + dt.timedelta(minutes=m + 1)) for i, u, b, m in rows],
                                 SUBMISSION)


def test_sessions_by_hand(spark, tmp_path):
    rows = [(i, "close", "b", 10 * i) for i in range(5)] + [(10 + i, "wide", "b", 15 * i) for i in range(5)]
    rows += [(20 + i, "joined", "b", m) for i, m in enumerate([0, 1, 2, 3, 62, 63, 122])] + [(0, "close", "b", 0)]
    made_up(spark, rows).write.parquet(f"{tmp_path}/in/0")
    found = {r.user_id: (r.session_start.minute, r.session_end.hour, r.submissions, r.peak) for r in run(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    # "wide" has four within an hour at most; "joined" too, since its gaps stay under an hour.
    assert found == {"close": (0, 0, 5, 5)}


def test_sessions_of_plain_entries(spark):
    minutes = {"apart": [0, 60, 120], "chain": [0, 59, 118], "at once": [5, 5, 5, 64, 65]}
    rows = [(i, user, "b", m) for user, own in minutes.items() for i, m in enumerate(own)]
    found = bursts.with_sessions(made_up(spark, rows + rows)).groupBy("user_id", "session").agg({"*": "count", "peak": "max"}).collect()
    assert Counter((r.user_id, r["count(1)"], r["max(peak)"]) for r in found) == {
        ("apart", 1, 1): 3, ("chain", 3, 2): 1, ("at once", 5, 4): 1}


def test_links_need_three_shared_businesses(spark):
    rated = [(u, b) for u, own in {"a": "wxyz", "b": "wxy", "c": "xyz", "d": "wx", "busy": "xyz0123456789"}.items() for b in own]
    df = spark.createDataFrame(rated, "user_id string, business_id string")
    for few in (3, 24):
        links = bursts.shared_target_links(df, few=few).collect()
        assert {u for link in links for u in link} == {"a", "b", "c", "busy"}
        assert all(len({b for u, b in rated if u == r.a} & {b for u, b in rated if u == r.b}) >= 3 for r in links)


def test_screening_keeps_every_submission_once(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    rows = load_table(spark, source, "submission")
    accepted, held = bursts.screen(rows, bursts.reviewer_session_bursts(spark, source))
    once = rows.select(accepted.columns).distinct()
    assert held.count() > 0
    assert Counter(map(tuple, accepted.union(held).collect())) == Counter(map(tuple, once.collect()))
