"""Streaming jobs.

Each job reads a source table as a stream of files with a declared schema, keeps
its state in a checkpoint under the shared checkpoint folder, and writes to a
table in a way that a restarted or repeated micro-batch cannot duplicate: a
file sink with its commit log, or one folder per batch id replaced on
re-execution. Counts are written only where a batch changed them. The ``(spark, source_dir)`` functions run the
stream until the data available at start is consumed and return the table it
maintains; running them again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_day, tip_day, token_count
from starmart.operators.keys import number_bounded
from starmart.session import stable_name, work_path
from starmart.sources import SCHEMAS, read_stream_table

# Bump when a job's state layout changes so old checkpoints are not reused.
STATE_VERSION = "v4"


class StreamPaths:
    """Checkpoint and output folders of one job over one source folder."""

    def __init__(self, spark: SparkSession, job: str, source_dir: str, base: str | None = None):
        root = base or work_path(spark, "streams", STATE_VERSION, f"{job}-{stable_name(source_dir)}")
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name],
                             max_files_per_trigger=max_files)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_batch_folder(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this micro-batch's folder, so a re-executed batch writes it again
    instead of adding a second copy."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def _read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    if not _table_exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(table)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def run_counts(counts: DataFrame, table: str, paths: StreamPaths) -> str:
    """Keep ``counts`` in ``table``: each micro-batch adds the rows it changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_folder(batch, table, batch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    finish(q)
    return table


def read_counts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current count, the last column of ``schema``, of each key before it.

    These counts only grow, so the largest one written is the latest.
    """
    written = _read_batches(spark, table, schema)
    *keys, count = written.columns
    return written.groupBy(*keys).agg(F.max(count).alias(count))


# ------------------------------------------------------------ check-in totals

CHECKIN_SCHEMA = "business_id string, tot_checkin bigint"


def checkin_totals_stream(checkins: DataFrame) -> DataFrame:
    """Running check-in token totals per business (stateful aggregation)."""
    return (checkins.select("business_id", token_count(F.col("date")).alias("n"))
            .groupBy("business_id").agg(F.sum("n").cast("long").alias("tot_checkin")))


def run_checkin_totals(checkins: DataFrame, paths: StreamPaths) -> str:
    totals = checkin_totals_stream(checkins).where(F.col("tot_checkin") > 0)
    return run_counts(totals, paths.table("checkin_totals"), paths)


def stream_checkin_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running check-in totals per business, kept by a restartable stream."""
    paths = StreamPaths(spark, "checkin_totals", source_dir)
    table = run_checkin_totals(_stream(spark, source_dir, "checkin"), paths)
    return read_counts(spark, table, CHECKIN_SCHEMA)


# ------------------------------------------------------------ de-duplication

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def run_review_dedup(reviews: DataFrame, paths: StreamPaths) -> str:
    """Pass each distinct review row once into an append-only table.

    The stream remembers a digest of each text instead of the text.
    """
    table = paths.table("reviews_distinct")
    keys = [name for name in REVIEW_COLUMNS if name != "text"] + ["text_digest"]
    distinct = reviews.withColumn("text_digest", F.sha2("text", 256)).dropDuplicates(keys).drop("text_digest")
    q = (distinct.writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return table


def stream_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct review row of the review stream, passed on exactly once."""
    paths = StreamPaths(spark, "review_dedup", source_dir)
    table = run_review_dedup(_stream(spark, source_dir, "review"), paths)
    return spark.read.parquet(table).select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- quarantine

QUARANTINE_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "reason"]


def review_check(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed completeness check, NULL when all pass."""
    reason = (F.when(F.col("user_id").isNull(), "no_user")
              .when(F.col("business_id").isNull(), "no_business")
              .when(F.col("date").isNull(), "no_date")
              .when(F.col("stars").isNull(), "no_stars"))
    return df.withColumn("reason", reason)


def run_review_quarantine(reviews: DataFrame, paths: StreamPaths) -> tuple[str, str]:
    accepted, quarantined = paths.table("accepted"), paths.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = review_check(batch)
        _write_batch_folder(checked.where(F.col("reason").isNull()).drop("reason"), accepted, batch_id)
        _write_batch_folder(checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                            quarantined, batch_id)

    q = (reviews.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return accepted, quarantined


def stream_review_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incomplete reviews of the stream with the reason they were diverted."""
    paths = StreamPaths(spark, "review_quarantine", source_dir)
    _, quarantined = run_review_quarantine(_stream(spark, source_dir, "review"), paths)
    return spark.read.parquet(quarantined).select(*QUARANTINE_COLUMNS)


# ------------------------------------------------------------- daily counts

def _review_days(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
            .select("business_id", calendar_day(F.col("date")).alias("review_day"), "review_id")
            .dropDuplicates(["business_id", "review_day", "review_id"]))


DAY_SCHEMA = "business_id string, review_day date, reviews bigint"


def _day_counts(reviews: DataFrame) -> DataFrame:
    return _review_days(reviews).groupBy("business_id", "review_day").agg(F.count(F.lit(1)).alias("reviews"))


def run_daily_review_counts(reviews: DataFrame, paths: StreamPaths) -> str:
    """Distinct reviews per business and day; no watermark, so late rows for old
    days still update their day."""
    return run_counts(_day_counts(reviews), paths.table("daily_counts"), paths)


def stream_daily_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-business daily distinct review counts kept by a stream."""
    paths = StreamPaths(spark, "daily_review_counts", source_dir)
    return read_counts(spark, run_daily_review_counts(_stream(spark, source_dir, "review"), paths), DAY_SCHEMA)


# ------------------------------------------------------------------ alerts

# Distinct reviews of one business in one calendar day that raise an alert.
HOT_DAY_THRESHOLD = 50


def run_hot_day_alerts(reviews: DataFrame, paths: StreamPaths, threshold: int = HOT_DAY_THRESHOLD) -> str:
    """Counts of the (business, day) pairs whose distinct reviews reach the threshold,
    written again when more reviews of such a day arrive."""
    return run_counts(_day_counts(reviews).where(F.col("reviews") >= threshold), paths.table("alerts"), paths)


def stream_hot_business_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per business day with at least fifty distinct reviews, and their current number."""
    paths = StreamPaths(spark, "hot_business_days", source_dir)
    return read_counts(spark, run_hot_day_alerts(_stream(spark, source_dir, "review"), paths), DAY_SCHEMA)


# ------------------------------------------------------------ hourly windows

WINDOW = "1 hour"
LATENESS = "2 days"
HOUR_SCHEMA = "business_id string, window_start timestamp_ntz, window_end timestamp_ntz, reviews bigint"


def event_time(date: Column) -> Column:
    """The instant at which a clock in UTC shows ``date``, to the second, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(calendar_day(date)) * F.lit(86400).cast("long")
                               + F.hour(date) * 3600 + F.minute(date) * 60 + F.second(date))


def clock_time(instant: Column) -> Column:
    """What a clock in UTC shows at ``instant``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.unix_seconds(instant))


def run_windowed_counts(reviews: DataFrame, paths: StreamPaths, lateness: str = LATENESS) -> str:
    """Hourly review rows per business over event time. Each batch writes the hours
    it changed, the latest ones included; rows older than the watermark are dropped."""
    counts = (reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
              .withColumn("event_time", event_time(F.col("date")))
              .withWatermark("event_time", lateness)
              .groupBy("business_id", F.window("event_time", WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("reviews"))
              .select("business_id", clock_time(F.col("w.start")).alias("window_start"),
                      clock_time(F.col("w.end")).alias("window_end"), "reviews"))
    return run_counts(counts, paths.table("hourly_counts"), paths)


def stream_windowed_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly review counts per business; rows that arrive over two days late are left out."""
    paths = StreamPaths(spark, "windowed_review_counts", source_dir)
    return read_counts(spark, run_windowed_counts(_stream(spark, source_dir, "review"), paths), HOUR_SCHEMA)


# ------------------------------------------------------- date dimension feed

DIM_SCHEMA = "time_id int, year int, month int, day int"


def run_dim_date_extend(days: DataFrame, paths: StreamPaths) -> str:
    """Key each calendar day the first time it arrives, after the current maximum."""
    spark = days.sparkSession
    table = paths.table("dim_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = _read_batches(spark, table, DIM_SCHEMA, before=batch_id)
        known = stored.select(F.make_date("year", "month", "day").alias("day"))
        start = stored.agg(F.max("time_id")).first()[0] or 0
        new = batch.where(F.col("day").isNotNull()).distinct().join(known, "day", "left_anti")
        numbered = number_bounded(new, [F.col("day")], "time_id", offset=start)
        _write_batch_folder(numbered.select("time_id", F.year("day").alias("year"), F.month("day").alias("month"),
                                            F.dayofmonth("day").alias("day")), table, batch_id)

    q = (days.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    finish(q)
    return table


def stream_dim_date_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension grown from the review and tip streams as new days arrive."""
    paths = StreamPaths(spark, "dim_date_extend", source_dir)
    days = (_stream(spark, source_dir, "review").select(calendar_day(F.col("date")).alias("day"))
            .unionByName(_stream(spark, source_dir, "tip").select(tip_day(F.col("date")).alias("day"))))
    return _read_batches(spark, run_dim_date_extend(days, paths), DIM_SCHEMA)


# Statements of the final tables over the whole source, in DuckDB's dialect.
STREAM_CHECKIN_COUNTS_SQL = r"""
SELECT business_id, CAST(sum(CASE WHEN date IS NULL THEN 0 ELSE len(string_split_regex(date, ',\s*')) END) AS BIGINT)
       AS tot_checkin
FROM checkin GROUP BY business_id
HAVING sum(CASE WHEN date IS NULL THEN 0 ELSE len(string_split_regex(date, ',\s*')) END) > 0"""

STREAM_REVIEW_DEDUP_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM review"""

STREAM_REVIEW_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT review_id, user_id, business_id, stars, date,
         CASE WHEN user_id IS NULL THEN 'no_user' WHEN business_id IS NULL THEN 'no_business'
              WHEN date IS NULL THEN 'no_date' WHEN stars IS NULL THEN 'no_stars' END AS reason
  FROM review) AS x WHERE reason IS NOT NULL"""

STREAM_DAILY_REVIEW_COUNTS_SQL = """
SELECT business_id, CAST(date AS DATE) AS review_day, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews
FROM review WHERE business_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""

STREAM_HOT_BUSINESS_DAYS_SQL = STREAM_DAILY_REVIEW_COUNTS_SQL + " HAVING count(DISTINCT review_id) >= 50"
