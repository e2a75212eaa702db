"""Risks of closing, held against what happened and against a plain reading of the exports."""

import datetime as dt
import os

import pandas as pd
import pytest

from starmart.plans import closures
from starmart.sources import SCHEMAS
from tests.compare import duck_result

DAYS = [dt.date(2022, 3, 31), dt.date(2022, 6, 30), dt.date(2022, 9, 30), dt.date(2022, 12, 31)]
STANDING_SQL = """
WITH s AS (SELECT business_id, snapshot_date, max(is_open) AS is_open FROM listing_snapshot GROUP BY ALL),
d AS (SELECT DISTINCT snapshot_date FROM listing_snapshot ORDER BY 1 DESC LIMIT 2)
SELECT s.business_id, s.snapshot_date AS as_of, later.is_open = 0 AS closed
FROM s LEFT JOIN s AS later ON later.business_id = s.business_id AND later.snapshot_date > s.snapshot_date
WHERE s.is_open = 1 AND s.snapshot_date IN (FROM d)"""


def _exports(spark, rows):
    """Exports made up for the test, from (business_id, day, is_open, reviews, stars)."""
    schema = SCHEMAS["listing_snapshot"]
    given = [{"business_id": b, "snapshot_date": d, "is_open": o, "review_count": n, "stars": s} for b, d, o, n, s in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)


def _rows(df):
    return {(b, str(day)[:10], None if pd.isna(closed) else bool(closed)) for b, day, closed in zip(df.business_id, df.as_of, df.closed)}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_back_test(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    found = closures.closure_risk(spark, source).toPandas()
    known = duck_result(STANDING_SQL, source)
    assert len(found) == len(known) and _rows(found) == _rows(known)
    assert found.risk.between(0, 1).all()
    gone, stayed = (found.risk[found.closed == value].to_numpy() for value in (True, False))
    if min(len(gone), len(stayed)) >= 30:
        right = ((gone[:, None] > stayed) + 0.5 * (gone[:, None] == stayed)).mean()
        assert right >= 0.75


def test_the_future_does_not_change_earlier_risks(spark):
    history = [(f"b{i}", day, int(not (i % 5 == 0 and k == 2)), 10 * k * (i % 5 + 1), 4.0)
               for i in range(20) for k, day in enumerate(DAYS[:3])]
    risks = []
    for outcome in (0, 1):
        last = [(f"b{i}", DAYS[3], outcome, 500 * outcome, 1.0 + outcome) for i in range(20)]
        rows = closures.closure_risks_with_back_test(_exports(spark, history + last)).where(f"as_of = '{DAYS[2]}'").collect()
        assert {r.closed for r in rows} == {outcome == 0}
        risks.append({r.business_id: r.risk for r in rows})
    assert len(risks[0]) == 16 and risks[0] == pytest.approx(risks[1])


def test_odd_exports(spark):
    assert closures.closure_risks_with_back_test(_exports(spark, [])).isEmpty()
    one = closures.closure_risks_with_back_test(_exports(spark, [("a", DAYS[0], 1, None, None), ("b", DAYS[0], 0, 1, 1.0)])).collect()
    assert [tuple(r) for r in one] == [("a", DAYS[0], 0.0, None)]
    # Conflicting rows count as open, a business missing from the next export has no known end, nor has one of unknown state.
    rows = [("a", DAYS[0], 1, 1, 3.0), ("a", DAYS[0], 0, 2, 3.0), ("a", DAYS[1], 0, 2, 3.0), ("b", DAYS[0], 1, 1, 3.0),
            ("c", DAYS[0], 1, 1, 3.0), ("c", DAYS[1], None, 1, 3.0), ("d", DAYS[0], None, 1, 3.0), ("d", DAYS[1], 1, 1, 3.0)]
    found = closures.closure_risks_with_back_test(_exports(spark, rows)).collect()
    assert {(r.business_id, r.as_of, r.closed) for r in found} == {
        ("a", DAYS[0], True), ("b", DAYS[0], None), ("c", DAYS[0], None), ("d", DAYS[1], None)}
