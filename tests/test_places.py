import os
import random

import pytest

from starmart.plans import places
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicates_equal_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    assert_same(places.duplicate_listings(spark, source), places.DUPLICATE_LISTINGS_SQL, source)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_meet_within_two_edits(spark):
    """Two listings at one spot share a place exactly if their names lie within two edits."""
    rng = random.Random(4)
    names = sorted({"".join(rng.choice("abé7") for _ in range(rng.choice([1, 2, 3, 5, 8, 9]))) for _ in range(90)})
    # Each pair has a spot of its own, so that only the pair can meet.
    pairs = [(a, b) for a in range(len(names)) for b in range(a) if (a * 7 + b) % 5 == 0]
    table = [(f"{n}/{side}", names[i].upper() + " !", float(n % 80), float(n // 80)) for n, pair in enumerate(pairs) for side, i in enumerate(pair)]
    seen = spark.createDataFrame(table, "business_id string, name string, latitude double, longitude double").selectExpr(
        "*", "date'2024-03-31' as snapshot_date")
    got = {r.business_id.split("/")[0] for r in places.duplicate_places(seen).collect()}
    assert got == {str(n) for n, (a, b) in enumerate(pairs) if _edits(names[a], names[b]) <= 2}


def test_pieces_of_names_are_never_broadcast(spark):
    """A small table of listings makes very many pieces, which don't fit into one process."""
    spots = spark.createDataFrame([("cafe", 1.0, 2.0), ("caffe", 1.0, 2.0), ("bar", 1.0, 2.0)], "name string, latitude double, longitude double")
    pairs = places._near_namesakes(spots)
    assert [tuple(r) for r in pairs.collect()] == [("cafe", 1.0, 2.0, "caffe", 1.0, 2.0)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
