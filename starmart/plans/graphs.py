"""Network queries: categories that go together, businesses sharing an audience,
communities of businesses linked by reviewers, reviewer-authority ranking and
nearby competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.geo import haversine_km, with_cube, with_neighbour_cubes
from starmart.operators.graph import connected_components, hits_authorities
from starmart.operators.pairs import co_occurrence_counts
from starmart.plans.star import StarSchema
from starmart.plans.warehouse import BRIDGE_CTE
from starmart.sources import load_sources


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct businesses carrying each pair of different category items."""
    bridge = StarSchema.from_dir(spark, source_dir).bridge_category
    pairs = co_occurrence_counts(bridge, "business_id", "category_business")
    return pairs.select(F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"),
                        F.col("groups").alias("businesses"))


CATEGORY_PAIR_COOCCURRENCE_SQL = f"""WITH {BRIDGE_CTE}
SELECT a.category_business AS category_a, b.category_business AS category_b,
       CAST(count(DISTINCT a.business_id) AS BIGINT) AS businesses
FROM bridge a JOIN bridge b ON a.business_id = b.business_id AND a.category_business < b.category_business
GROUP BY 1, 2"""

# Minimum number of common reviewers for a pair of businesses to be reported.
MIN_COMMON_USERS = 3


def _review_edges(review: DataFrame) -> DataFrame:
    return (review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id").distinct())


def co_reviewed_business_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of businesses reviewed by at least three of the same users."""
    edges = _review_edges(load_sources(spark, source_dir).review)
    # A business with fewer than three reviewers cannot be in a reported pair.
    wide = (edges.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_COMMON_USERS).select("business_id"))
    pairs = co_occurrence_counts(edges.join(wide, "business_id", "left_semi"), "user_id", "business_id", least=MIN_COMMON_USERS)
    return pairs.select(
        F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"),
        F.col("groups").alias("common_users"))


CO_REVIEWED_BUSINESS_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT user_id, business_id FROM review WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT a.business_id AS business_a, b.business_id AS business_b, CAST(count(*) AS BIGINT) AS common_users
FROM e a JOIN e b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2 HAVING count(*) >= 3"""


def co_review_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of businesses linked by shared reviewers.

    Components are found on the reviewer-business graph itself, so no
    business-business pairs are built. Business nodes sort before reviewer
    nodes, so each component's smallest node is its smallest business.
    """
    edges = _review_edges(load_sources(spark, source_dir).review)
    graph = edges.select(F.concat(F.lit("1"), F.col("user_id")).alias("a"),
                         F.concat(F.lit("0"), F.col("business_id")).alias("b"))
    labels = connected_components(graph)
    return (labels.where(F.substring("node", 1, 1) == "0")
            .select(F.expr("substring(node, 2)").alias("business_id"),
                    F.expr("substring(component, 2)").alias("component_id")))


# Number of mutual-reinforcement rounds of the authority ranking.
AUTHORITY_ROUNDS = 20


def business_authority_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business authority after 20 HITS rounds on the reviewer-business graph."""
    edges = _review_edges(load_sources(spark, source_dir).review)
    return hits_authorities(edges, "user_id", "business_id", AUTHORITY_ROUNDS)


def _hits_sql(rounds: int) -> str:
    ctes = ["e AS (SELECT DISTINCT user_id, business_id FROM review WHERE user_id IS NOT NULL "
            "AND business_id IS NOT NULL)",
            "h0 AS (SELECT DISTINCT user_id, 1.0::DOUBLE AS s FROM e)"]
    for i in range(1, rounds + 1):
        ctes.append(f"ar{i} AS (SELECT e.business_id, sum(h.s) AS s FROM e JOIN h{i - 1} h ON h.user_id = e.user_id "
                    "GROUP BY 1)")
        ctes.append(f"a{i} AS (SELECT business_id, s / (SELECT max(s) FROM ar{i}) AS s FROM ar{i})")
        ctes.append(f"hr{i} AS (SELECT e.user_id, sum(a.s) AS s FROM e JOIN a{i} a ON a.business_id = e.business_id "
                    "GROUP BY 1)")
        ctes.append(f"h{i} AS (SELECT user_id, s / (SELECT max(s) FROM hr{i}) AS s FROM hr{i})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT business_id, s AS authority FROM a{rounds}"


BUSINESS_AUTHORITY_SCORES_SQL = _hits_sql(AUTHORITY_ROUNDS)

# Competitor radius in kilometres.
COMPETITOR_RADIUS_KM = 1.0


def nearby_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct other businesses within 1 km sharing a category, per located point."""
    star = StarSchema.from_dir(spark, source_dir)
    points = (star.sources.business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("business_id", "latitude", "longitude").distinct())
    tagged = points.join(star.bridge_category, "business_id")
    near = with_neighbour_cubes(
        tagged.select(F.col("business_id").alias("b_id"), F.col("latitude").alias("b_lat"),
                      F.col("longitude").alias("b_lon"), "category_business"),
        "b_lat", "b_lon", COMPETITOR_RADIUS_KM)
    home = with_cube(tagged, "latitude", "longitude", COMPETITOR_RADIUS_KM)
    matches = (home.join(near, ["_cx", "_cy", "_cz", "category_business"])
               .where(F.col("business_id") != F.col("b_id"))
               .where(haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon"))
                      <= COMPETITOR_RADIUS_KM)
               .select("business_id", "latitude", "longitude", "b_id").distinct()
               .groupBy("business_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("competitors")))
    return (points.join(matches, ["business_id", "latitude", "longitude"], "left")
            .select("business_id", "latitude", "longitude",
                    F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors")))


NEARBY_COMPETITORS_SQL = f"""WITH {BRIDGE_CTE},
p AS (SELECT DISTINCT business_id, latitude, longitude FROM business
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (SELECT p.*, b.category_business FROM p JOIN bridge b ON b.business_id = p.business_id),
m AS (SELECT x.business_id, x.latitude, x.longitude, count(DISTINCT y.business_id) AS n
      FROM t x JOIN t y ON x.category_business = y.category_business AND x.business_id <> y.business_id
      WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(y.latitude) - radians(x.latitude)) / 2), 2)
            + cos(radians(x.latitude)) * cos(radians(y.latitude))
            * pow(sin((radians(y.longitude) - radians(x.longitude)) / 2), 2)))) <= 1.0
      GROUP BY 1, 2, 3)
SELECT p.business_id, p.latitude, p.longitude, CAST(coalesce(m.n, 0) AS BIGINT) AS competitors
FROM p LEFT JOIN m ON m.business_id = p.business_id AND m.latitude = p.latitude AND m.longitude = p.longitude"""


CO_REVIEW_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user_id, business_id FROM review
                     WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
link AS (SELECT DISTINCT a.business_id AS x, b.business_id AS y FROM e a JOIN e b ON a.user_id = b.user_id),
reach(x, y) AS (SELECT x, y FROM link UNION SELECT r.x, l.y FROM reach r JOIN link l ON l.x = r.y)
SELECT x AS business_id, min(y) AS component_id FROM reach GROUP BY x"""
