"""Erase the personal data of users who have been inactive for years.

Their names go from the user table, their ids and texts from everything that they
wrote. The ratings stay, so no business's reviews or mean rating change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_day, tip_day
from starmart.operators.lookups import checked_broadcast
from starmart.session import saved, work_path
from starmart.sources import load_table, overwrite_table, read_warehouse_table

#: What shows that a user was active, in each table with user ids.
ACTIVE_ON = {
    "reviewer": lambda: calendar_day(F.col("member_since")),
    "review": lambda: calendar_day(F.col("date")),
    "tip": lambda: tip_day(F.col("date")),
    "submission": lambda: calendar_day(F.col("arrived_at")),
}
PERSONAL = {"review": ["user_id", "text"], "tip": ["user_id", "text"], "submission": ["user_id"]}


def inactive_users(tables: dict[str, DataFrame], years: int = 3) -> DataFrame:
    """Users whose last day in any table is over ``years`` years before the last day of all users.

    Users without a day are not among them.
    """
    last = None
    for name, day in ACTIVE_ON.items():
        days = (tables[name].select("user_id", day().alias("day")).where("user_id is not null and day is not null")
                .groupBy("user_id").agg(F.max("day").alias("day")))
        last = days if last is None else last.unionByName(days)
    last = saved(last.groupBy("user_id").agg(F.max("day").alias("day")))
    latest = last.agg(F.max("day")).first()[0]
    return last.where(F.col("day") < F.add_months(F.lit(latest).cast("date"), -12 * years)).select("user_id")


def without_users(tables: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the personal data of ``users``; every review, tip and submission stays as a row."""
    gone = checked_broadcast(users.select(F.col("user_id").alias("gone")))
    cleaned = {"reviewer": tables["reviewer"].join(gone, F.col("user_id") == F.col("gone"), "left_anti")}
    for name, personal in PERSONAL.items():
        marked = tables[name].join(gone, F.col("user_id") == F.col("gone"), "left")
        cleaned[name] = marked.select(*[F.when(F.col("gone").isNull(), F.col(column)).alias(column) if column in personal
                                        else F.col(column) for column in tables[name].columns])
    return cleaned


def erase_inactive_users(spark: SparkSession, tables: dict[str, DataFrame], target: str, years: int = 3) -> dict[str, DataFrame]:
    """Write the cleaned tables to ``target`` and return them as written.

    Fails if any of them still holds the id of an erased user.
    """
    users = saved(inactive_users(tables, years))
    written = {}
    for name, table in without_users(tables, users).items():
        overwrite_table(table, target, name)
        written[name] = read_warehouse_table(spark, target, name)
        if not written[name].join(checked_broadcast(users), "user_id", "left_semi").isEmpty():
            raise RuntimeError(f"table {name} in {target} still holds ids of erased users")
    return written


def inactive_user_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reviews after users inactive for three years were erased from all tables."""
    tables = {name: load_table(spark, source_dir, name) for name in ACTIVE_ON}
    return erase_inactive_users(spark, tables, work_path(spark, "erasure", uuid.uuid4().hex))["review"]


INACTIVE_USER_ERASURE_SQL = r"""
WITH d AS (
  SELECT user_id, CAST(member_since AS DATE) AS day FROM reviewer
  UNION ALL SELECT user_id, CAST(date AS DATE) FROM review
  UNION ALL SELECT user_id, CAST(arrived_at AS DATE) FROM submission
  UNION ALL SELECT user_id, TRY_CAST(substr(trim(date), 1, 10) AS DATE) FROM tip
            WHERE regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($| |T)')),
u AS (SELECT user_id, max(day) AS day FROM d WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id),
g AS (SELECT user_id FROM u WHERE day < (SELECT max(day) FROM u) - INTERVAL 3 YEAR)
SELECT review_id, CASE WHEN g.user_id IS NULL THEN r.user_id END AS user_id, business_id, stars, useful, funny, cool,
       CASE WHEN g.user_id IS NULL THEN text END AS text, date
FROM review r LEFT JOIN g ON g.user_id = r.user_id"""
