"""A hand-sized set of the five sources whose warehouse rows are known by hand.

The records are made up for the test.
"""

import datetime as dt

from starmart.sources import SCHEMAS, Sources


def _ts(day):
    return None if day is None else dt.datetime.fromisoformat(day)


def golden_sources(spark) -> Sources:
    business = [
        ("b1", "Alpha", None, "LAS  VEGAS, NV", "NV", None, None, None, 4.5, 1, "Food, Bars, Food"),
        ("b2", "Beta", None, "MONTRÉAL", "QC", None, None, None, 3.0, 0, "Cafes,Tea"),
        ("b3", "Gamma", None, "st. louis", "MO", None, None, None, 2.0, 1, None),
    ]
    checkin = [
        ("b1", "2020-01-02 10:00:00, 2020-01-02 10:00:00,2020-01-03 09:30:00"),
        ("b3", "2020-01-03 12:00:00, junk"),
    ]
    tip = [
        ("u1", "b1", "Good, cheap\nand quick", "2020-01-02 11:00:00", "5"),
        ("u1", "b1", None, "2020-01-05 08:00:00", "0"),
        ("u1", "b2", "Fine", "junk", "n/a"),
        ("u2", "b9", "Unknown shop", "2020-01-05 09:00:00", "1"),
        (None, "b3", "No author", "2020-01-03 09:00:00", "2"),
    ]
    reviewer = [("u1", "Ann", 3, _ts("2020-01-01 00:00:00")), ("u2", "Bo", 0, None)]
    review = [
        ("r1", "u1", "b1", 5.0, 1, 0, 0, "great", _ts("2020-01-02 00:00:00")),
        ("r1", "u1", "b1", 5.0, 1, 0, 0, "great", _ts("2020-01-02 00:00:00")),
        ("r2", "u1", "b2", 3.0, 0, 0, 0, "ok", _ts("2020-01-04 00:00:00")),
        ("r3", "u1", "b3", 1.0, 2, 1, 0, "bad", _ts("2020-01-04 00:00:00")),
        ("r4", "u1", "b1", 4.0, 0, 0, 1, "undated", None),
        ("r5", "u2", "b1", 2.0, 0, 0, 0, "meh", _ts("2020-01-04 00:00:00")),
        ("r6", None, "b1", 3.0, 0, 0, 0, "anon", _ts("2020-01-02 00:00:00")),
    ]
    rows = {"business": business, "checkin": checkin, "tip": tip, "reviewer": reviewer, "review": review}
    return Sources(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
