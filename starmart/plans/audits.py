"""Data-quality audits of the raw sources: duplicates, orphan keys, null and
blank profiles, check-in token quality and tip defects, plus tip and check-in
timing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import explode_tokens, read_int32, split_tokens, strict_datetime, tip_day, token_count
from starmart.operators.measures import distinct_reviews
from starmart.session import saved
from starmart.sources import SCHEMAS, load_sources
from starmart.sources.readers import SOURCE_NAMES

BLANK_TEXT = r"^[ \t\n\r]*\z"


def duplicate_review_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids found in more than one row: copies, distinct versions, conflict flag."""
    r = load_sources(spark, source_dir).review
    copies = r.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    versions = distinct_reviews(r).groupBy("review_id").agg(F.count(F.lit(1)).alias("versions"))
    return copies.join(versions, "review_id").select(
        "review_id", "copies", "versions", (F.col("versions") > 1).alias("conflicting"))


DUPLICATE_REVIEW_AUDIT_SQL = """
WITH c AS (SELECT review_id, count(*) AS copies FROM review GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT review_id, count(*) AS versions FROM (SELECT DISTINCT * FROM review) AS d GROUP BY 1)
SELECT c.review_id, CAST(c.copies AS BIGINT) AS copies, CAST(v.versions AS BIGINT) AS versions,
       v.versions > 1 AS conflicting
FROM c JOIN v ON v.review_id = c.review_id"""

REFERENCES = [
    ("review", "user_id", "reviewer", "user_id"),
    ("tip", "user_id", "reviewer", "user_id"),
    ("review", "business_id", "business", "business_id"),
    ("tip", "business_id", "business", "business_id"),
    ("checkin", "business_id", "business", "business_id"),
]


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and dangling foreign keys of each source reference."""
    tables = load_sources(spark, source_dir).as_dict()
    parts = []
    for child, key, parent, parent_key in REFERENCES:
        # Saved, so that Spark can split the rows of a hot key.
        known = saved(tables[parent].select(F.col(parent_key).alias(key)).distinct().withColumn("_known", F.lit(True)))
        flagged = tables[child].select(key).join(known, key, "left")
        orphan = F.col(key).isNotNull() & F.col("_known").isNull()
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, F.col(key))).alias("orphan_values"),
        ).select(F.lit(child).alias("source_table"), F.lit(key).alias("key_column"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS source_table, '{key}' AS key_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE c.{key} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE c.{key} IS NOT NULL AND c.{key} NOT IN (SELECT {pkey} FROM {parent})) AS BIGINT)
         AS orphan_rows,
       CAST(count(DISTINCT c.{key}) FILTER (WHERE c.{key} IS NOT NULL AND c.{key} NOT IN
         (SELECT {pkey} FROM {parent})) AS BIGINT) AS orphan_values
FROM {child} c"""
    for child, key, parent, pkey in REFERENCES)


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and blank strings of every declared column of the five sources.

    One aggregation pass per table computes all its columns; the single result
    row is then unpivoted into one row per column.
    """
    tables = load_sources(spark, source_dir).as_dict()
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in SCHEMAS[name].fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count(F.when(F.col(f.name).rlike(BLANK_TEXT), 1)).alias(f"b_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
        wide = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                     F.col(f"b_{f.name}").alias("blanks"))
            for f in SCHEMAS[name].fields]))
        parts.append(wide.select(F.col("_rows").alias("rows"), stacked.alias("c")).select(
            F.lit(name).alias("source_table"), F.col("c.column_name").alias("column_name"), "rows",
            F.col("c.nulls").alias("nulls"), F.col("c.blanks").alias("blanks")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_profile_sql() -> str:
    parts = []
    for name in SOURCE_NAMES:
        for f in SCHEMAS[name].fields:
            blank = (f"count(*) FILTER (WHERE regexp_matches({f.name}, '^[ \\t\\n\\r]*$'))"
                     if isinstance(f.dataType, StringType) else "0")
            parts.append(f"""SELECT '{name}' AS source_table, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS nulls, CAST({blank} AS BIGINT) AS blanks FROM {name}""")
    return "\nUNION ALL ".join(parts)


SOURCE_NULL_PROFILE_SQL = _null_profile_sql()


def checkin_token_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business in the check-in source: tokens, valid and invalid tokens, null lists.

    Valid tokens are counted with a higher-order filter over the split list, so
    nothing is exploded.
    """
    c = load_sources(spark, source_dir).checkin
    valid = F.when(F.col("date").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(split_tokens(F.col("date")), lambda t: strict_datetime(t).isNotNull())))
    out = c.groupBy("business_id").agg(
        F.sum(token_count(F.col("date"))).cast("long").alias("tokens"),
        F.sum(valid).cast("long").alias("valid_tokens"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_lists"))
    return out.select("business_id", "tokens", "valid_tokens",
                      (F.col("tokens") - F.col("valid_tokens")).alias("invalid_tokens"), "null_lists")


CHECKIN_TOKEN_AUDIT_SQL = r"""
WITH t AS (SELECT business_id, date, CASE WHEN date IS NULL THEN [] ELSE string_split_regex(date, ',\s*') END AS toks
           FROM checkin)
SELECT business_id, CAST(sum(len(toks)) AS BIGINT) AS tokens,
  CAST(sum(len(list_filter(toks, lambda x: regexp_matches(trim(x),
       '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND TRY_CAST(trim(x) AS TIMESTAMP) IS NOT NULL)))
       AS BIGINT) AS valid_tokens,
  CAST(sum(len(toks)) - sum(len(list_filter(toks, lambda x: regexp_matches(trim(x),
       '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND TRY_CAST(trim(x) AS TIMESTAMP) IS NOT NULL)))
       AS BIGINT) AS invalid_tokens,
  CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_lists
FROM t GROUP BY business_id"""

TIP_DEFECTS = ["null_user", "unknown_user", "null_business", "unknown_business", "no_day", "bad_compliment",
               "null_text", "repeated_row"]


def tip_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip rows per data-quality defect; a row may have several."""
    s = load_sources(spark, source_dir)
    users = saved(s.reviewer.select("user_id").distinct().withColumn("_u", F.lit(True)))
    businesses = saved(s.business.select("business_id").distinct().withColumn("_b", F.lit(True)))
    t = s.tip.join(users, "user_id", "left").join(businesses, "business_id", "left")
    cc = F.col("compliment_count")
    flags = t.agg(
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"),
        F.count(F.when(F.col("user_id").isNotNull() & F.col("_u").isNull(), 1)).alias("unknown_user"),
        F.count(F.when(F.col("business_id").isNull(), 1)).alias("null_business"),
        F.count(F.when(F.col("business_id").isNotNull() & F.col("_b").isNull(), 1)).alias("unknown_business"),
        F.count(F.when(tip_day(F.col("date")).isNull(), 1)).alias("no_day"),
        F.count(F.when(cc.isNotNull() & read_int32(cc).isNull(), 1)).alias("bad_compliment"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = s.tip.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    repeated = (s.tip.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("rows"))
                .unionByName(distinct_rows.select(F.col("_distinct").alias("n")).withColumn("k", F.lit("distinct")))
                .groupBy().pivot("k", ["rows", "distinct"]).agg(F.sum("n"))
                .select((F.col("rows") - F.coalesce(F.col("distinct"), F.lit(0))).alias("repeated_row")))
    stacked_flags = flags.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("defect"), F.col(name).cast("long").alias("rows"))
        for name in TIP_DEFECTS[:-1]])).alias("d")).select("d.defect", "d.rows")
    stacked_rep = repeated.select(F.lit("repeated_row").alias("defect"), F.col("repeated_row").cast("long").alias("rows"))
    return stacked_flags.unionByName(stacked_rep)


TIP_QUALITY_AUDIT_SQL = """
WITH t AS (SELECT * FROM tip),
x AS (SELECT
  count(*) FILTER (WHERE user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewer)) AS unknown_user,
  count(*) FILTER (WHERE business_id IS NULL) AS null_business,
  count(*) FILTER (WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business))
    AS unknown_business,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($| |T)')
                   AND TRY_CAST(substr(trim(date), 1, 10) AS DATE) IS NOT NULL, false)) AS no_day,
  count(*) FILTER (WHERE compliment_count IS NOT NULL AND NOT coalesce(
      regexp_matches(trim(compliment_count), '^[+-]?[0-9]+$')
      AND TRY_CAST(trim(compliment_count) AS INTEGER) IS NOT NULL, false)) AS bad_compliment,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tip) AS d) AS repeated_row
FROM t)
SELECT defect, CAST(rows AS BIGINT) AS rows FROM x
UNPIVOT (rows FOR defect IN (null_user, unknown_user, null_business, unknown_business, no_day, bad_compliment,
                             null_text, repeated_row))"""


def tip_compliment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: tips, summed readable compliment counts, unreadable counts."""
    t = load_sources(spark, source_dir).tip.where(F.col("business_id").isNotNull())
    n = read_int32(F.col("compliment_count"))
    return t.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("compliments"),
        F.count(F.when(n.isNull(), 1)).alias("unreadable"))


TIP_COMPLIMENT_TOTALS_SQL = """
WITH t AS (SELECT business_id, CASE WHEN regexp_matches(trim(compliment_count), '^[+-]?[0-9]+$')
                                    THEN TRY_CAST(trim(compliment_count) AS INTEGER) END AS n
           FROM tip WHERE business_id IS NOT NULL)
SELECT business_id, CAST(count(*) AS BIGINT) AS tips, CAST(coalesce(sum(n), 0) AS BIGINT) AS compliments,
       CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS unreadable
FROM t GROUP BY business_id"""


def _weekday(ts):
    return (F.weekday(ts) + 1).cast("int")


def tip_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips with an exact, real timestamp counted by weekday (1 = Monday) and hour."""
    t = load_sources(spark, source_dir).tip.select(strict_datetime(F.col("date")).alias("ts"))
    t = t.where(F.col("ts").isNotNull())
    return t.groupBy(_weekday(F.col("ts")).alias("weekday"), F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tips"))


TIP_HOUR_WEEKDAY_SQL = """
WITH t AS (SELECT TRY_CAST(trim(date) AS TIMESTAMP) AS ts FROM tip
           WHERE regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS tips
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""


def _valid_checkin_tokens(checkin: DataFrame) -> DataFrame:
    tokens = explode_tokens(checkin.where(F.col("date").isNotNull()), "date")
    return tokens.select("business_id", strict_datetime(F.col("token")).alias("ts")).where(F.col("ts").isNotNull())


def checkin_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid check-in tokens counted by weekday (1 = Monday) and hour."""
    ts = _valid_checkin_tokens(load_sources(spark, source_dir).checkin)
    return ts.groupBy(_weekday(F.col("ts")).alias("weekday"), F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("checkins"))


VALID_TOKENS_CTE = r"""
v AS (SELECT business_id, TRY_CAST(trim(tok) AS TIMESTAMP) AS ts FROM (
        SELECT business_id, unnest(string_split_regex(date, ',\s*')) AS tok FROM checkin WHERE date IS NOT NULL) AS x
      WHERE regexp_matches(trim(tok), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND TRY_CAST(trim(tok) AS TIMESTAMP) IS NOT NULL)"""

CHECKIN_HOUR_WEEKDAY_SQL = f"""WITH {VALID_TOKENS_CTE}
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS checkins
FROM v GROUP BY 1, 2"""


def checkin_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid check-in tokens per business and calendar day."""
    ts = _valid_checkin_tokens(load_sources(spark, source_dir).checkin)
    return ts.groupBy("business_id", F.col("ts").cast("date").alias("checkin_day")).agg(
        F.count(F.lit(1)).alias("checkins"))


CHECKIN_DAILY_COUNTS_SQL = f"""WITH {VALID_TOKENS_CTE}
SELECT business_id, CAST(ts AS DATE) AS checkin_day, CAST(count(*) AS BIGINT) AS checkins FROM v GROUP BY 1, 2"""

