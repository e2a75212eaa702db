"""Declared schemas of the five raw sources. Declaring them skips schema inference
(a full pass over JSON and CSV input) and keeps column types stable."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _schema(
    ("business_id", StringType()), ("name", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("postal_code", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("stars", DoubleType()),
    ("is_open", LongType()), ("categories", StringType()),
)

CHECKIN = _schema(("business_id", StringType()), ("date", StringType()))

# Tips arrive as CSV text: every field is a string.
TIP = _schema(
    ("user_id", StringType()), ("business_id", StringType()), ("text", StringType()),
    ("date", StringType()), ("compliment_count", StringType()),
)

REVIEWER = _schema(
    ("user_id", StringType()), ("name", StringType()), ("fans", LongType()),
    ("member_since", TimestampNTZType()),
)

REVIEW = _schema(
    ("review_id", StringType()), ("user_id", StringType()), ("business_id", StringType()),
    ("stars", DoubleType()), ("useful", LongType()), ("funny", LongType()), ("cool", LongType()),
    ("text", StringType()), ("date", TimestampNTZType()),
)

# Reviews as they come in, before they are checked. A submission can be delivered more than once.
SUBMISSION = _schema(
    ("submission_id", LongType()), ("user_id", StringType()), ("business_id", StringType()),
    ("stars", DoubleType()), ("written_at", TimestampNTZType()), ("arrived_at", TimestampNTZType()),
)

# Periodic exports of all listings.
LISTING_SNAPSHOT = _schema(
    ("business_id", StringType()), ("snapshot_date", DateType()), ("name", StringType()), ("city", StringType()),
    ("state", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()), ("stars", DoubleType()),
    ("review_count", LongType()), ("is_open", LongType()), ("categories", StringType()),
)

SCHEMAS = {
    "business": BUSINESS,
    "checkin": CHECKIN,
    "tip": TIP,
    "reviewer": REVIEWER,
    "review": REVIEW,
    "submission": SUBMISSION,
    "listing_snapshot": LISTING_SNAPSHOT,
}
