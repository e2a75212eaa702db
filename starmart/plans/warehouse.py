"""Warehouse jobs: load each table of the star schema, the date dimension in
three batches, the tip and review facts with their reject set and exports, and
the full refresh that runs them all.

The SQL constants state, in DuckDB's dialect over the five sources registered as
views, what each job returns; the tests compare the jobs with them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.functions import flatten_newlines, replace_commas
from starmart.operators.keys import dense_keys, max_key, number_bounded
from starmart.operators.lookups import checked_broadcast
from starmart.operators.quality import count_by_label, preview, reconcile_counts
from starmart.plans.star import (
    BATCH_NAMES,
    REVIEWS,
    SEED,
    TIPS,
    StarSchema,
    checkin_days,
    day_parts,
    distinct_days,
    review_days,
    signup_days,
    tip_days,
)
from starmart.session import checkpoint_root, saved, stable_name, work_path
from starmart.sources import FolderTarget, Sources, export_csv, load_sources, overwrite_table
from starmart.sources.readers import NO_NULL_TOKEN
from starmart.sources.sinks import JdbcTarget, append_table, read_warehouse_table

# ----------------------------------------------------------------------------
# Shared SQL fragments (common table expressions) for the statements below.

# Calendar days of each batch and their keys: d (date), batch, time_id.
DAY_KEYS_CTES = r"""
days_seed AS (
  SELECT CAST(member_since AS DATE) AS d FROM reviewer
  UNION
  SELECT CAST(TRY_CAST(trim(tok) AS TIMESTAMP) AS DATE) AS d
  FROM (SELECT unnest(string_split_regex(date, ',\s*')) AS tok FROM checkin WHERE date IS NOT NULL)
  WHERE regexp_matches(trim(tok), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
),
days_tip AS (
  SELECT TRY_CAST(substr(trim(date), 1, 10) AS DATE) AS d FROM tip
  WHERE regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($| |T)')
),
days_review AS (SELECT CAST(date AS DATE) AS d FROM review),
day_batches AS (
  SELECT d, min(batch) AS batch FROM (
    SELECT d, 1 AS batch FROM days_seed
    UNION ALL SELECT d, 2 AS batch FROM days_tip
    UNION ALL SELECT d, 3 AS batch FROM days_review) AS x
  WHERE d IS NOT NULL GROUP BY d
),
day_keys AS (
  SELECT d, batch, CAST(row_number() OVER (ORDER BY batch, d) AS INTEGER) AS time_id FROM day_batches
)"""

BRIDGE_CTE = r"""
bridge AS (
  SELECT DISTINCT business_id, category_business FROM (
    SELECT business_id, unnest(string_split(categories, ', ')) AS category_business
    FROM business WHERE categories IS NOT NULL) AS x
)"""

CITY_SQL = r"""CASE WHEN city IS NULL THEN NULL ELSE trim(array_to_string(list_transform(
  string_split(lower(regexp_replace(regexp_replace(regexp_replace(city, '(?s),.*', ''),
    '[^a-zA-ZéèàôûâîÎœ''\-]', ' ', 'g'), '\s+', ' ', 'g')), ' '),
  lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')) END"""

CHECKIN_TOKENS_CTE = r"""
chk AS (
  SELECT business_id,
         CAST(sum(CASE WHEN date IS NULL THEN 0 ELSE len(string_split_regex(date, ',\s*')) END) AS BIGINT) AS tokens
  FROM checkin GROUP BY business_id
)"""

REVIEW_ROWS_CTE = r"""
rrows AS (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM review),
keyed AS (SELECT r.*, k.time_id FROM rrows r LEFT JOIN day_keys k ON k.d = CAST(r.date AS DATE))"""

FACT_REVIEW_CTES = f"""{DAY_KEYS_CTES},{BRIDGE_CTE},{CHECKIN_TOKENS_CTE},{REVIEW_ROWS_CTE},
fact_review AS (
  SELECT k.user_id, k.business_id, k.review_id, k.time_id, k.stars,
         c.nb_categories, h.tokens AS nb_connexion, u.review_count
  FROM keyed k
  JOIN (SELECT business_id, CAST(count(*) AS BIGINT) AS nb_categories FROM bridge GROUP BY business_id) c
    ON c.business_id = k.business_id
  JOIN chk h ON h.business_id = k.business_id AND h.tokens > 0
  JOIN (SELECT user_id, CAST(count(*) AS BIGINT) AS review_count FROM rrows
        WHERE user_id IS NOT NULL GROUP BY user_id) u ON u.user_id = k.user_id
  WHERE k.time_id IS NOT NULL
),
dim_date AS (
  SELECT time_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(dayofmonth(d) AS INTEGER) AS day FROM day_keys
),
dim_business AS (
  SELECT business_id, name, state, {CITY_SQL} AS city, is_open FROM business
)"""

# ----------------------------------------------------------------------------
# Statements of what each job returns.

DIM_DATE_SQL = f"""WITH {DAY_KEYS_CTES}
SELECT time_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(dayofmonth(d) AS INTEGER) AS day FROM day_keys"""

DIM_DATE_WITH_TIPS_SQL = DIM_DATE_SQL + " WHERE batch <= 2"

DIM_DATE_LOAD_AUDIT_SQL = f"""WITH {DAY_KEYS_CTES},
batches AS (SELECT * FROM (VALUES (1, 'seed'), (2, 'tips'), (3, 'reviews')) AS t(batch, name))
SELECT b.name AS batch, CAST(count(k.time_id) AS BIGINT) AS rows_added,
       min(k.time_id) AS first_key, max(k.time_id) AS last_key
FROM batches b LEFT JOIN day_keys k ON k.batch = b.batch GROUP BY b.name"""

DIM_BUSINESS_SQL = f"SELECT business_id, name, state, {CITY_SQL} AS city, is_open FROM business"

BRIDGE_CATEGORY_SQL = f"WITH {BRIDGE_CTE} SELECT business_id, category_business FROM bridge"

DIM_USER_SQL = f"""WITH {DAY_KEYS_CTES}
SELECT r.user_id, r.name, TRY_CAST(r.fans AS INTEGER) AS fans, k.time_id AS member_since
FROM reviewer r LEFT JOIN day_keys k ON k.d = CAST(r.member_since AS DATE)"""

USER_RECONCILIATION_SQL = f"""WITH {DAY_KEYS_CTES},
dim_user AS (SELECT r.user_id FROM reviewer r LEFT JOIN day_keys k ON k.d = CAST(r.member_since AS DATE))
SELECT CAST((SELECT count(*) FROM reviewer) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM dim_user) AS BIGINT) AS target_rows,
       CAST((SELECT count(*) FROM reviewer) - (SELECT count(*) FROM dim_user) AS BIGINT) AS difference"""

DIM_REVIEW_DETAIL_SQL = """SELECT DISTINCT review_id, text, TRY_CAST(useful AS INTEGER) AS useful,
       TRY_CAST(cool AS INTEGER) AS cool, TRY_CAST(funny AS INTEGER) AS funny FROM review"""

FACT_REVIEW_SQL = f"WITH {FACT_REVIEW_CTES} SELECT * FROM fact_review"

REVIEW_REJECTS_SQL = f"""WITH {DAY_KEYS_CTES},{REVIEW_ROWS_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofmonth(date) AS INTEGER) AS day, review_id, user_id, business_id, date, stars,
       time_id FROM keyed WHERE time_id IS NULL"""

REVIEW_LOSS_AUDIT_SQL = f"""WITH {DAY_KEYS_CTES},{BRIDGE_CTE},{CHECKIN_TOKENS_CTE},{REVIEW_ROWS_CTE},
reasons AS (SELECT * FROM (VALUES ('rejected_no_day'), ('no_category'), ('no_checkin'), ('no_user'), ('loaded'))
            AS t(reason)),
labelled AS (
  SELECT CASE
    WHEN k.time_id IS NULL THEN 'rejected_no_day'
    WHEN k.business_id IS NULL OR k.business_id NOT IN (SELECT business_id FROM bridge) THEN 'no_category'
    WHEN k.business_id NOT IN (SELECT business_id FROM chk WHERE tokens > 0) THEN 'no_checkin'
    WHEN k.user_id IS NULL THEN 'no_user'
    ELSE 'loaded' END AS reason
  FROM keyed k)
SELECT r.reason, CAST(count(l.reason) AS BIGINT) AS rows
FROM reasons r LEFT JOIN labelled l ON l.reason = r.reason GROUP BY r.reason"""

FACT_TIP_SQL = f"""WITH {DAY_KEYS_CTES},{CHECKIN_TOKENS_CTE},
tips AS (
  SELECT business_id, user_id, text,
         CASE WHEN regexp_matches(trim(compliment_count), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(compliment_count) AS INTEGER) END AS cc,
         CASE WHEN regexp_matches(trim(date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}($| |T)')
              THEN TRY_CAST(substr(trim(date), 1, 10) AS DATE) END AS d
  FROM tip),
pc AS (SELECT business_id, user_id, count(cc) AS n FROM tips
       WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY business_id, user_id),
ut AS (SELECT user_id, count(text) AS n FROM tips WHERE user_id IS NOT NULL GROUP BY user_id),
pr AS (SELECT business_id, user_id, count(DISTINCT review_id) AS n FROM review
       WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY business_id, user_id)
SELECT t.business_id, t.user_id, t.cc AS compliment_count, k.time_id,
       CAST(coalesce(pc.n, 0) AS BIGINT) AS tot_compliment, CAST(coalesce(ut.n, 0) AS BIGINT) AS tot_tip,
       b.stars AS avg_stars, CAST(coalesce(chk.tokens, 0) AS BIGINT) AS tot_checkin,
       CAST(coalesce(pr.n, 0) AS BIGINT) AS tot_review_business
FROM tips t
LEFT JOIN day_keys k ON k.d = t.d
LEFT JOIN pc ON pc.business_id = t.business_id AND pc.user_id = t.user_id
LEFT JOIN ut ON ut.user_id = t.user_id
LEFT JOIN business b ON b.business_id = t.business_id
LEFT JOIN chk ON chk.business_id = t.business_id
LEFT JOIN pr ON pr.business_id = t.business_id AND pr.user_id = t.user_id"""

TIP_TEXT_CLEAN_SQL = r"""SELECT user_id, business_id,
       replace(regexp_replace(text, '[\r\n]+', ' ', 'g'), ',', ';') AS text_clean FROM tip"""

REVIEW_PREVIEW_SQL = f"""WITH {FACT_REVIEW_CTES}
SELECT * FROM fact_review
ORDER BY review_id NULLS FIRST, user_id NULLS FIRST, business_id NULLS FIRST, time_id NULLS FIRST,
         stars NULLS FIRST LIMIT 20"""

MONTHLY_REVIEW_SUMMARY_SQL = f"""WITH {FACT_REVIEW_CTES}
SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS reviews, avg(f.stars) AS mean_stars
FROM fact_review f JOIN dim_date d ON d.time_id = f.time_id GROUP BY d.year, d.month"""

BUSINESS_SURROGATE_KEYS_SQL = """SELECT business_id,
       CAST(row_number() OVER (ORDER BY business_id) AS BIGINT) AS business_key
FROM (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL) AS x"""

# ----------------------------------------------------------------------------
# Output tables and their load.

WAREHOUSE_TABLES = ("dim_date", "dim_business", "bridge_category", "dim_user", "fact_tip",
                    "fact_review", "dim_review_detail")
EXPORTS = ("review_rejects", "tip_export")

FACT_TIP_SCHEMA = (
    "business_id string, user_id string, compliment_count int, time_id int, tot_compliment bigint, "
    "tot_tip bigint, avg_stars double, tot_checkin bigint, tot_review_business bigint"
)
REVIEW_REJECTS_SCHEMA = (
    "year int, month int, day int, review_id string, user_id string, business_id string, "
    "date timestamp_ntz, stars double, time_id int"
)


class DateDimensionLoader:
    """Loads the stored date dimension batch by batch.

    ``seed`` overwrites the table with the first batch keyed 1..n in ascending
    date order; ``append`` adds only days the table lacks, keyed after its
    current maximum, and never changes existing keys. New rows are saved with a
    checkpoint before they are counted and appended, so the count is the number
    written even though the append changes what the difference would give.
    """

    NAME = "dim_date"

    def __init__(self, spark: SparkSession, target: str | JdbcTarget):
        self.spark = spark
        self.target = target
        checkpoint_root(spark)

    def read(self) -> DataFrame:
        return read_warehouse_table(self.spark, self.target, self.NAME)

    def stored_days(self) -> DataFrame:
        t = self.read()
        return t.select(F.make_date("year", "month", "day").alias("day"), "time_id")

    def _write(self, numbered: DataFrame, mode: str) -> tuple[int, int | None, int | None]:
        saved = day_parts(numbered).checkpoint(eager=True)
        stats = saved.agg(F.count(F.lit(1)), F.min("time_id"), F.max("time_id")).first()
        if mode == "overwrite":
            overwrite_table(saved, self.target, self.NAME)
        elif stats[0]:
            append_table(saved, self.target, self.NAME)
        return int(stats[0]), stats[1], stats[2]

    def seed(self, days: DataFrame) -> tuple[int, int | None, int | None]:
        numbered = number_bounded(distinct_days(days), [F.col("day")], "time_id")
        return self._write(numbered, "overwrite")

    def append(self, days: DataFrame) -> tuple[int, int | None, int | None]:
        stored = self.stored_days()
        start = max_key(stored, "time_id")
        new = distinct_days(days).join(stored.select("day"), "day", "left_anti")
        numbered = number_bounded(new, [F.col("day")], "time_id", offset=start)
        return self._write(numbered, "append")


def load_date_dimension(spark: SparkSession, sources: Sources, target: str | JdbcTarget,
                        through: int = REVIEWS) -> list[tuple[str, int, int | None, int | None]]:
    """Seed the date dimension, then append tip days and review days.

    Returns (batch, rows_added, first_key, last_key) for each batch run.
    """
    loader = DateDimensionLoader(spark, target)
    audit = [("seed", *loader.seed(signup_days(sources.reviewer).unionByName(checkin_days(sources.checkin))))]
    if through >= TIPS:
        audit.append(("tips", *loader.append(tip_days(sources.tip))))
    if through >= REVIEWS:
        audit.append(("reviews", *loader.append(review_days(sources))))
    return audit


def stored_star(spark: SparkSession, sources: Sources, target: str | JdbcTarget) -> StarSchema:
    """A StarSchema whose date lookups read the stored date dimension."""
    star = StarSchema(sources)
    stored = read_warehouse_table(spark, target, DateDimensionLoader.NAME)
    star.__dict__["day_keys"] = stored.select(
        F.make_date("year", "month", "day").alias("day"), "time_id", F.lit(None).cast("int").alias("batch"))
    return star


REPORTS = ["report_date_load", "report_user_reconciliation", "report_review_loss"]


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], target: JdbcTarget | FolderTarget) -> None:
    """Replace the tables that readers of ``target`` see by ``tables``, all at once.

    Everything is loaded beside the old tables first. A load that fails, or after
    which the target holds another number of rows than were computed, changes nothing
    for readers.
    """
    for name, computed in tables.items():
        rows, loaded = computed.count(), target.stage(computed, name).count()
        if loaded != rows:
            raise RuntimeError(f"{name}: {rows} rows were computed but {loaded} loaded; the old tables stay")
    target.publish(spark, list(tables))


def run_full_refresh(spark: SparkSession, sources: Sources, target: str | JdbcTarget | FolderTarget,
                     export_dir: str | None = None) -> dict:
    """Full refresh of the warehouse in ``target``: a Parquet folder, or a store with readers of its own.

    For such a store the tables are built in the working folder and published
    together once all are complete.

    Order: the date dimension (seed, tips, reviews), then the business
    dimension, the category bridge, the user dimension, the tip fact and its CSV
    export, the review fact and its CSV reject set, and the review-detail
    dimension. Every write overwrites, and keys depend only on the data, so a
    rerun after a failure rewrites every table identically.

    Three reports are written as tables: days and keys of each date batch, source
    users against loaded ones, and what became of every review. Returns the date
    audit and the paths written.
    """
    if not isinstance(target, str):
        written = run_full_refresh(spark, sources, work_path(spark, "refresh", uuid.uuid4().hex), export_dir)
        publish_tables(spark, {name: spark.read.parquet(path) for name, path in written["tables"].items()}, target)
        return written
    export_dir = (export_dir or f"{target.rstrip('/')}/exports").rstrip("/")
    date_audit = load_date_dimension(spark, sources, target)
    star = stored_star(spark, sources, target)
    overwrite_table(star.dim_business, target, "dim_business")
    overwrite_table(star.bridge_category, target, "bridge_category")
    # Later jobs read the loaded bridge back, as a warehouse would.
    star.__dict__["bridge_category"] = read_warehouse_table(spark, target, "bridge_category")
    overwrite_table(star.dim_user, target, "dim_user")
    overwrite_table(star.fact_tip, target, "fact_tip")
    fact_tip = read_warehouse_table(spark, target, "fact_tip")
    export_csv(fact_tip, f"{export_dir}/tip_export")
    overwrite_table(star.fact_review, target, "fact_review")
    export_csv(star.review_rejects, f"{export_dir}/review_rejects")
    overwrite_table(star.dim_review_detail, target, "dim_review_detail")
    overwrite_table(spark.createDataFrame(date_audit, "batch string, rows_added long, first_key int, last_key int"),
                    target, "report_date_load")
    overwrite_table(reconcile_counts(sources.reviewer, read_warehouse_table(spark, target, "dim_user")),
                    target, "report_user_reconciliation")
    overwrite_table(review_losses(star), target, "report_review_loss")
    return {
        "reports": {name: f"{target.rstrip('/')}/{name}" for name in REPORTS},
        "date_audit": date_audit,
        "tables": {name: f"{target.rstrip('/')}/{name}" for name in WAREHOUSE_TABLES},
        "exports": {name: f"{export_dir}/{name}" for name in EXPORTS},
    }


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("nullValue", NO_NULL_TOKEN)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def warehouse_row_counts(spark: SparkSession, written: dict) -> DataFrame:
    """Row count of each written table and export, read back from storage."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).withColumn("output_name", F.lit(name))
             for name, path in written["tables"].items()]
    parts.append(read_csv_export(spark, written["exports"]["review_rejects"], REVIEW_REJECTS_SCHEMA)
                 .agg(F.count(F.lit(1)).alias("rows")).withColumn("output_name", F.lit("review_rejects")))
    parts.append(read_csv_export(spark, written["exports"]["tip_export"], FACT_TIP_SCHEMA)
                 .agg(F.count(F.lit(1)).alias("rows")).withColumn("output_name", F.lit("tip_export")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("output_name", F.col("rows").cast("long").alias("rows"))


def _work_target(spark: SparkSession, source_dir: str, job: str) -> str:
    return work_path(spark, "warehouse", stable_name(source_dir, job))


# ----------------------------------------------------------------------------
# Query entry points: (spark, source_dir) -> DataFrame.

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: every calendar day of sign-ups, check-ins, tips and reviews,
    keyed by batch (seed, tips, reviews) and ascending date within a batch."""
    return StarSchema.from_dir(spark, source_dir).dim_date


def dim_date_add_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the stored date dimension, append the tip days it lacks and return it."""
    target = _work_target(spark, source_dir, "dim_date_add_tips")
    load_date_dimension(spark, load_sources(spark, source_dir), target, through=TIPS)
    return read_warehouse_table(spark, target, DateDimensionLoader.NAME)


def dim_date_add_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored date dimension after the tip batch, extended with review days."""
    target = _work_target(spark, source_dir, "dim_date_add_reviews")
    load_date_dimension(spark, load_sources(spark, source_dir), target, through=REVIEWS)
    return read_warehouse_table(spark, target, DateDimensionLoader.NAME)


def dim_date_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days added and keys assigned by each batch of the date dimension."""
    keys = StarSchema.from_dir(spark, source_dir).day_keys
    labels = spark.createDataFrame([(b, n) for b, n in BATCH_NAMES.items()], "batch int, name string")
    stats = keys.groupBy("batch").agg(F.count(F.lit(1)).alias("rows_added"), F.min("time_id").alias("first_key"),
                                      F.max("time_id").alias("last_key"))
    return labels.join(stats, "batch", "left").select(
        F.col("name").alias("batch"), F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
        F.col("first_key").cast("int"), F.col("last_key").cast("int"))


def _load_and_read(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    target = _work_target(spark, source_dir, name)
    overwrite_table(build(StarSchema.from_dir(spark, source_dir)), target, name)
    return read_warehouse_table(spark, target, name)


def dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension: one row per business record, city normalised."""
    return _load_and_read(spark, source_dir, "dim_business", lambda s: s.dim_business)


def bridge_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (business, category item) pairs of the packed category lists."""
    return _load_and_read(spark, source_dir, "bridge_category", lambda s: s.bridge_category)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension with the sign-up time replaced by its calendar-day key."""
    return _load_and_read(spark, source_dir, "dim_user", lambda s: s.dim_user)


def dim_review_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct review texts with their three vote counts as 32-bit integers."""
    return _load_and_read(spark, source_dir, "dim_review_detail", lambda s: s.dim_review_detail)


def fact_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip fact: every tip with its day key, business rating and four counts."""
    return _load_and_read(spark, source_dir, "fact_tip", lambda s: s.fact_tip)


def fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact: de-duplicated, keyed reviews of categorised, checked-in
    businesses by known users, with business and user counts."""
    return _load_and_read(spark, source_dir, "fact_review", lambda s: s.fact_review)


def review_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicated reviews whose date finds no day key, exported as CSV."""
    rejects = StarSchema.from_dir(spark, source_dir).review_rejects
    path = _work_target(spark, source_dir, "review_rejects")
    export_csv(rejects, path)
    return read_csv_export(spark, path, REVIEW_REJECTS_SCHEMA)


def tip_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole tip fact written as CSV with a header, read back with its types."""
    path = _work_target(spark, source_dir, "tip_export")
    export_csv(StarSchema.from_dir(spark, source_dir).fact_tip, path)
    return read_csv_export(spark, path, FACT_TIP_SCHEMA)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the warehouse from the five sources; row count per output."""
    target = _work_target(spark, source_dir, "build_warehouse")
    written = run_full_refresh(spark, load_sources(spark, source_dir), target)
    return warehouse_row_counts(spark, written)


def publish_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh behind the readers' backs, then what they find: rows, filled and distinct values by column."""
    target = FolderTarget(_work_target(spark, source_dir, "publish_warehouse"))
    run_full_refresh(spark, load_sources(spark, source_dir), target)
    return column_profile({name: target.read(spark, name) for name in WAREHOUSE_TABLES})


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, those that aren't NULL, and different values."""
    parts = []
    for name, df in tables.items():
        # Digests stand for the values, so that no text is shuffled.
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.sha2(df[c].cast("string"), 256).alias("value"))
                                     for c in df.columns])).alias("v")
        found = df.select(values).groupBy("v.column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count("v.value").alias("filled"), F.count_distinct("v.value").alias("distinct_values"))
        columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        parts.append(columns.join(found, "column_name", "left").select("table_name", "column_name", *[
            F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled", "distinct_values")]))
    return reduce(DataFrame.unionByName, parts)


def user_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source user rows against loaded user-dimension rows."""
    star = StarSchema.from_dir(spark, source_dir)
    return reconcile_counts(star.sources.reviewer, star.dim_user)


LOSS_REASONS = ["rejected_no_day", "no_category", "no_checkin", "no_user", "loaded"]


def review_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every de-duplicated review: loaded, rejected for its date, or dropped and why."""
    return review_losses(StarSchema.from_dir(spark, source_dir))


def review_losses(star: StarSchema) -> DataFrame:
    """De-duplicated reviews per outcome of the fact load."""
    cats = star.bridge_category.select("business_id").distinct().withColumn("_cat", F.lit(True))
    # One saved table and one join, so that Spark can split the reviews of a hot business.
    chk = (star.checkin_tokens.where(F.col("tokens") > 0).select("business_id")
           .withColumn("_chk", F.lit(True)))
    labelled = star.keyed_reviews.join(saved(cats.join(chk, "business_id", "full")), "business_id", "left")
    reason = (F.when(F.col("time_id").isNull(), "rejected_no_day")
              .when(F.col("_cat").isNull(), "no_category")
              .when(F.col("_chk").isNull(), "no_checkin")
              .when(F.col("user_id").isNull(), "no_user")
              .otherwise("loaded"))
    return count_by_label(labelled, reason, LOSS_REASONS, "reason")


def tip_text_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip texts flattened for single-line delimited export."""
    tip = load_sources(spark, source_dir).tip
    return tip.select("user_id", "business_id",
                      replace_commas(flatten_newlines(F.col("text"))).alias("text_clean"))


def review_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First twenty review-fact rows in a fixed order."""
    fact = StarSchema.from_dir(spark, source_dir).fact_review
    order = [F.col(c).asc_nulls_first() for c in ["review_id", "user_id", "business_id", "time_id", "stars"]]
    return preview(fact, 20, order)


def monthly_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per month and their mean rating, from the review fact and the date dimension."""
    star = StarSchema.from_dir(spark, source_dir)
    return monthly_summary(star.fact_review, star.dim_date)


def monthly_summary(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return (fact.join(checked_broadcast(dates.select("time_id", "year", "month")), "time_id")
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))


def business_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense, reproducible integer keys for business ids, in byte order."""
    business = load_sources(spark, source_dir).business
    return dense_keys(business, "business_id", "business_key")


BUILD_WAREHOUSE_SQL = f"""WITH {FACT_REVIEW_CTES}
SELECT 'dim_date' AS output_name, CAST(count(*) AS BIGINT) AS rows FROM day_keys
UNION ALL SELECT 'dim_business', CAST(count(*) AS BIGINT) FROM business
UNION ALL SELECT 'bridge_category', CAST(count(*) AS BIGINT) FROM bridge
UNION ALL SELECT 'dim_user', CAST(count(*) AS BIGINT) FROM reviewer r LEFT JOIN day_keys k
  ON k.d = CAST(r.member_since AS DATE)
UNION ALL SELECT 'fact_tip', CAST(count(*) AS BIGINT) FROM tip t LEFT JOIN business b ON b.business_id = t.business_id
UNION ALL SELECT 'tip_export', CAST(count(*) AS BIGINT) FROM tip t LEFT JOIN business b ON b.business_id = t.business_id
UNION ALL SELECT 'fact_review', CAST(count(*) AS BIGINT) FROM fact_review
UNION ALL SELECT 'review_rejects', CAST(count(*) AS BIGINT) FROM keyed WHERE time_id IS NULL
UNION ALL SELECT 'dim_review_detail', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT review_id, text, TRY_CAST(useful AS INTEGER), TRY_CAST(cool AS INTEGER),
         TRY_CAST(funny AS INTEGER) FROM review) AS d"""
