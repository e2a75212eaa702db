"""Reviewers who write many reviews within an hour, found while reviews arrive.

The stream keeps, for every user, the times of recent submissions and cuts them into
sessions: runs in which each follows the one before in less than an hour. Whatever
order submissions arrive in, the sessions are those of all of them together. A session
is final once nothing that may still arrive can belong to it; its times then leave the
state. Sessions that aren't final yet are reported too, and replaced as they grow.

Two jobs build on the sessions: ``screening`` holds back what was written in them, and
``groups`` finds accounts that rate the same businesses in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import saved
from starmart.sources import load_table, read_stream_table
from starmart.sources.schemas import SUBMISSION
from starmart.streaming.jobs import StreamPaths, finish

HOUR = "INTERVAL 1 HOUR"
#: Submissions that arrive later than a day after they were written never count.
LATEST = "INTERVAL 24 HOURS"
BURST = 5
#: How far submissions may arrive out of order. The state holds the times of so many days.
DISORDER = "100 days"

ENTRY = ["submission_id", "user_id", "written_at"]
STATE = "submission_id long, user_id string, written_at timestamp_ntz, session long, last timestamp_ntz, peak long, final boolean"
CLOCK = "latest timestamp_ntz"
FOUND = "user_id string, final boolean, session_start timestamp_ntz, session_end timestamp_ntz, submissions long, peak long, batch long"


def timely(submissions: DataFrame) -> DataFrame:
    """Submissions that arrived within a day of their writing, by clocks that don't run ahead."""
    written, arrived = F.col("written_at"), F.col("arrived_at")
    return submissions.where((written <= arrived) & (arrived <= written + F.expr(LATEST))).dropna(subset=ENTRY)


def with_sessions(entries: DataFrame) -> DataFrame:
    """Distinct ``entries`` with their user's ``session``, its ``last`` time and its ``peak``.

    Every entry counts for an hour from its writing, so the running count says how many
    lie within less than an hour up to each. One that counts alone begins a session.
    """
    spans = F.array(F.struct(F.col("written_at").alias("at"), F.lit(1).alias("change")),
                    F.struct((F.col("written_at") + F.expr(HOUR)).alias("at"), F.lit(-1).alias("change")))
    so_far = Window.partitionBy("user_id").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session = Window.partitionBy("user_id", "session")
    return (entries.select(*ENTRY).repartition("user_id").distinct().select(*ENTRY, F.inline(spans))
            .withColumn("near", F.sum("change").over(so_far))
            .withColumn("session", F.count(F.when((F.col("change") == 1) & (F.col("near") == 1), 1)).over(so_far))
            .where("change = 1")
            .select(*ENTRY, "session", F.max("written_at").over(session).alias("last"), F.max("near").over(session).alias("peak")))


def run_session_bursts(submissions: DataFrame, paths: StreamPaths, disorder: str = DISORDER) -> str:
    """Read the stream as far as it goes now and write its bursts; a later run goes on from there.

    A batch reads the state that the one before it left, and replaces the state before
    that. So a batch that is run again finds what it found at first.
    """
    spark, table = submissions.sparkSession, paths.table("bursts")

    def write(batch: DataFrame, batch_id: int) -> None:
        now, before = (paths.table(f"state/{number % 2}") for number in (batch_id, batch_id - 1))
        new = timely(batch)
        clock = new.select(F.max("arrived_at").alias("latest"))
        entries = new.select(*ENTRY)
        if batch_id:
            stored = spark.read.schema(CLOCK).parquet(f"{before}/clock")
            clock = clock.unionByName(stored).select(F.max("latest").alias("latest"))
            closed = F.broadcast(stored.select((F.col("latest") - F.expr(f"INTERVAL '{disorder}'")).alias("closed")))  # one row
            entries = (new.join(closed, F.col("closed").isNull() | (F.col("arrived_at") > F.col("closed"))).select(*ENTRY)
                       .unionByName(spark.read.schema(STATE).parquet(f"{before}/entries").where("not final").select(*ENTRY)))
        clock.write.mode("overwrite").parquet(f"{now}/clock")
        settled = F.broadcast(spark.read.schema(CLOCK).parquet(f"{now}/clock").select(
            (F.col("latest") - F.expr(f"INTERVAL '{disorder}'") - F.expr(LATEST) - F.expr(HOUR)).alias("settled")))  # one row
        (with_sessions(entries).crossJoin(settled).withColumn("final", F.col("last") <= F.col("settled")).drop("settled")
         .write.mode("overwrite").parquet(f"{now}/entries"))
        (spark.read.schema(STATE).parquet(f"{now}/entries").where(F.col("peak") >= BURST).groupBy("user_id", "session", "final")
         .agg(F.min("written_at").alias("session_start"), F.max("written_at").alias("session_end"),
              F.count(F.lit(1)).alias("submissions"), F.max("peak").alias("peak")).drop("session")
         .write.mode("overwrite").parquet(f"{table}/batch={batch_id}"))

    finish(submissions.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    return table


def read_bursts(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, session_start, session_end, submissions, peak`` of all sessions with a burst so far.

    Of the sessions that aren't final, those of the last batch hold. A burst never
    disappears, so a batch without any had none to replace.
    """
    found = spark.read.schema(FOUND).parquet(table)
    last = found.agg(F.max("batch")).first()[0]
    return found.where(F.col("final") | (F.col("batch") == F.lit(last))).select("user_id", "session_start", "session_end", "submissions", "peak")


def in_bursts(submissions: DataFrame, bursts: DataFrame) -> DataFrame:
    """The distinct ``submission_id, user_id, written_at`` that belong to a burst's session."""
    spans = bursts.select(F.col("user_id").alias("by"), "session_start", "session_end")
    return timely(submissions).select(*ENTRY).distinct().join(
        spans, (F.col("user_id") == F.col("by")) & F.col("written_at").between(F.col("session_start"), F.col("session_end")), "left_semi")


def screen(submissions: DataFrame, bursts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and held submissions, each once however often it was delivered."""
    once = submissions.select("submission_id", "user_id", "business_id", "stars", "written_at").distinct()
    suspect = saved(in_bursts(submissions, bursts))
    return once.join(suspect, ENTRY, "left_anti"), once.join(suspect, ENTRY, "left_semi")


def rating_changes(accepted: DataFrame, held: DataFrame) -> DataFrame:
    """How holding submissions back changes each business's number and mean of ratings."""
    both = accepted.withColumn("held", F.lit(0)).unionByName(held.withColumn("held", F.lit(1)))
    return both.where("business_id is not null").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.sum("held").alias("held"), F.avg("stars").alias("mean_stars"),
        F.avg(F.when(F.col("held") == 0, F.col("stars"))).alias("mean_stars_accepted"))


def _subsets(rated: DataFrame, size: int) -> DataFrame:
    """``user_id`` with every choice of ``size`` of its sorted ``targets``, as ``key``."""
    left = rated.select("user_id", "targets", F.array().cast("array<string>").alias("key"))
    for _ in range(size):
        left = left.select("user_id", "key", "targets", F.posexplode("targets").alias("at", "next")).select(
            "user_id", F.array_append("key", F.col("next")).alias("key"),
            F.slice("targets", F.col("at") + 2, F.size("targets")).alias("targets"))
    return left.select("user_id", "key")


def shared_target_links(rated: DataFrame, least: int = 3, few: int = 24) -> DataFrame:
    """Links ``a, b`` that connect all users who share at least ``least`` businesses.

    ``rated`` holds distinct pairs ``user_id, business_id``. Users with up to ``few``
    businesses meet on every choice of ``least`` of them, each with the smallest user
    of the choice, so that a large group makes no pairs. The others are compared with
    everyone who shares a business with them.
    """
    popular = saved(rated.groupBy("business_id").count().where("count > 1").select("business_id"))
    rated = saved(rated.join(popular, "business_id", "left_semi"))
    sets = saved(rated.groupBy("user_id").agg(F.sort_array(F.collect_list("business_id")).alias("targets")))
    met = saved(_subsets(sets.where(F.size("targets").between(least, few)), least))
    links = met.join(saved(met.groupBy("key").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")), "key")
    busy = saved(rated.join(sets.where(F.size("targets") > few), "user_id", "left_semi").select(F.col("user_id").alias("busy"), "business_id"))
    compared = rated.join(busy, "business_id").where("user_id != busy").groupBy("user_id", "busy").count().where(F.col("count") >= least)
    return links.where("user_id != first").select(F.col("user_id").alias("a"), F.col("first").alias("b")).unionByName(
        compared.select(F.col("user_id").alias("a"), F.col("busy").alias("b"))).distinct()


def reviewer_groups(submissions: DataFrame, bursts: DataFrame) -> DataFrame:
    """Users connected by at least three businesses that both rated in bursts."""
    rated = saved(submissions.where("business_id is not null").join(in_bursts(submissions, bursts), ENTRY, "left_semi")
                  .select("user_id", "business_id").distinct())
    members = saved(connected_components(shared_target_links(rated)).select(F.col("node").alias("user_id"), F.col("component").alias("group_id")))
    common = (rated.join(members, "user_id").groupBy("group_id", "business_id").agg(F.count(F.lit(1)).alias("users"))
              .where("users > 1").groupBy("group_id").agg(F.count(F.lit(1)).alias("targets")))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(saved(sizes.join(common, "group_id")), "group_id").select("user_id", "group_id", "group_size", "targets")


def _bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths(spark, "session_bursts", source_dir)
    stream = read_stream_table(spark, f"{source_dir.rstrip('/')}/submission.parquet", SUBMISSION)
    return read_bursts(spark, run_session_bursts(stream, paths))


def reviewer_session_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions in which a reviewer wrote at least five reviews within an hour, kept by a restartable stream."""
    return _bursts(spark, source_dir)


def review_spam_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and held submissions to tables of their own; each business's rating with and without the held ones."""
    paths = StreamPaths(spark, "spam_screening", source_dir)
    for name, rows in zip(("accepted", "held"), screen(load_table(spark, source_dir, "submission"), _bursts(spark, source_dir)), strict=True):
        rows.write.mode("overwrite").parquet(paths.table(name))
    return rating_changes(spark.read.parquet(paths.table("accepted")), spark.read.parquet(paths.table("held")))


def coordinated_reviewer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of accounts that rate the same businesses in bursts."""
    return reviewer_groups(load_table(spark, source_dir, "submission"), _bursts(spark, source_dir))


REVIEWER_SESSION_BURSTS_SQL = """
WITH base AS (
  SELECT DISTINCT submission_id, user_id, written_at FROM submission
  WHERE user_id IS NOT NULL AND written_at <= arrived_at AND arrived_at <= written_at + INTERVAL 24 HOURS),
marked AS (
  SELECT *, CASE WHEN written_at - lag(written_at) OVER (PARTITION BY user_id ORDER BY written_at, submission_id) < INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS starts,
         count(*) OVER (PARTITION BY user_id ORDER BY written_at
                        RANGE BETWEEN INTERVAL '3599.999999' SECONDS PRECEDING AND CURRENT ROW) AS near
  FROM base),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY written_at, submission_id) AS session FROM marked)
SELECT user_id, min(written_at) AS session_start, max(written_at) AS session_end, count(*) AS submissions,
       CAST(max(near) AS BIGINT) AS peak
FROM numbered GROUP BY user_id, session HAVING max(near) >= 5"""

_HELD_CTES = f"""
bursts AS ({REVIEWER_SESSION_BURSTS_SQL}),
suspect AS (
  SELECT DISTINCT s.submission_id, s.user_id, s.written_at FROM submission s
  JOIN bursts b ON b.user_id = s.user_id AND s.written_at BETWEEN b.session_start AND b.session_end
  WHERE s.written_at <= s.arrived_at AND s.arrived_at <= s.written_at + INTERVAL 24 HOURS)"""

REVIEW_SPAM_SCREENING_SQL = f"""
WITH {_HELD_CTES},
once AS (SELECT DISTINCT submission_id, user_id, business_id, stars, written_at FROM submission),
judged AS (
  SELECT o.*, x.submission_id IS NOT NULL AS held FROM once o
  LEFT JOIN suspect x ON x.submission_id = o.submission_id AND x.user_id = o.user_id AND x.written_at = o.written_at)
SELECT business_id, count(*) AS submissions, CAST(sum(CASE WHEN held THEN 1 ELSE 0 END) AS BIGINT) AS held,
       avg(stars) AS mean_stars, avg(CASE WHEN NOT held THEN stars END) AS mean_stars_accepted
FROM judged WHERE business_id IS NOT NULL GROUP BY business_id"""

COORDINATED_REVIEWER_GROUPS_SQL = f"""
WITH RECURSIVE {_HELD_CTES},
rated AS (
  SELECT DISTINCT s.user_id, s.business_id FROM submission s
  JOIN suspect x ON x.submission_id = s.submission_id AND x.user_id = s.user_id AND x.written_at = s.written_at
  WHERE s.business_id IS NOT NULL),
links AS (
  SELECT a.user_id AS a, b.user_id AS b FROM rated a JOIN rated b ON a.business_id = b.business_id AND a.user_id <> b.user_id
  GROUP BY 1, 2 HAVING count(*) >= 3),
reached AS (SELECT a AS user_id, b AS other FROM links UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other),
members AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id),
common AS (
  SELECT group_id, business_id FROM rated JOIN members USING (user_id) GROUP BY 1, 2 HAVING count(*) > 1)
SELECT user_id, group_id, (SELECT count(*) FROM members n WHERE n.group_id = m.group_id) AS group_size,
       (SELECT count(*) FROM common c WHERE c.group_id = m.group_id) AS targets
FROM members m"""
