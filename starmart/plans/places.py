"""Places that are listed under several ids, with differing spelling.

Two listings are alike if an export shows both within 100 metres, under names that
differ in two characters at most. If a name is cut into three pieces, two edits
leave one of them whole, moved by two characters at most. So listings meet in an
ordinary join on a piece, its place in the name and the area, and a busy
street doesn't compare everything with everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.geo import haversine_km, with_cube, with_neighbour_cubes
from starmart.operators.graph import connected_components
from starmart.session import saved
from starmart.sources import load_table

NEAR_KM = 0.1
EDITS = 2
SPOT = ["name", "latitude", "longitude"]


def compared_name(name: Column) -> Column:
    """Letters and digits in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _piece(name: Column, size: Column, number: Column, shift: Column) -> Column:
    """Key of piece ``number`` that names of length ``size`` have, read from ``name`` with a ``shift``."""
    start = F.floor(size * number / (EDITS + 1))
    length = F.floor(size * (number + 1) / (EDITS + 1)) - start
    return F.xxhash64(size, number, F.substring(name, (start + shift + 1).cast("int"), length.cast("int")))


def _own_pieces(name: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda number: _piece(name, F.length(name), number, F.lit(0)))


def _possible_pieces(name: Column) -> Column:
    """Keys of all pieces that a name within the edits can share with ``name``."""
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    size = F.length(name)

    def of_length(more: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda number: F.transform(
            F.filter(shifts, lambda shift: F.floor((size + more) * number / (EDITS + 1)) + shift >= 0),
            lambda shift: _piece(name, size + more, number, shift))))

    return F.array_distinct(F.flatten(F.transform(F.filter(shifts, lambda more: size + more > 0), of_length)))


def _near_namesakes(spots: DataFrame) -> DataFrame:
    """Pairs of spots within the distance and the edits: ``SPOT`` of the lesser one and ``other_name, lat, lon``."""
    # A listing has far fewer pieces of its own than possible ones, so its own are copied to the cubes around it.
    area = F.xxhash64("_cx", "_cy", "_cz", "piece").alias("area")
    here = with_neighbour_cubes(spots, "latitude", "longitude", NEAR_KM).withColumn("piece", F.explode(_own_pieces(F.col("name"))))
    other = spots.select(F.col("name").alias("other_name"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = with_cube(other, "lat", "lon", NEAR_KM).withColumn("piece", F.explode(_possible_pieces(F.col("other_name"))))
    # Spark takes both sides for as small as the listings they were made from. The hint keeps them from being broadcast.
    return (here.select(*SPOT, area).hint("merge").join(near.select("other_name", "lat", "lon", area), "area")
            .where((F.levenshtein("name", "other_name", EDITS) >= 0)
                   & (haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= NEAR_KM))
            .where(F.struct(*SPOT) < F.struct("other_name", "lat", "lon"))
            .select(*SPOT, "other_name", "lat", "lon").distinct())


def duplicate_places(snapshots: DataFrame) -> DataFrame:
    """``business_id, place_id, listings`` of every listing that is alike to another, directly or through others.

    Rows without a name or position are ignored.
    """
    rows = (snapshots.where("name is not null and latitude is not null and longitude is not null")
            .select("business_id", "snapshot_date", compared_name(F.col("name")).alias("name"), "latitude", "longitude")
            .where("name != ''").distinct())
    # Listings of one name at one spot hang on the first of them, which stands for all in the search.
    first = saved(rows.groupBy(*SPOT, "snapshot_date").agg(F.min("business_id").alias("first")))
    equal = rows.join(first, [*SPOT, "snapshot_date"]).where("business_id != first").select(F.col("business_id").alias("a"), F.col("first").alias("b"))
    spots = saved(first.groupBy(*SPOT).agg(F.collect_list(F.struct("snapshot_date", "first")).alias("seen")))

    pairs = _near_namesakes(spots.select(*SPOT))
    there = spots.select(F.col("name").alias("other_name"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                         F.col("seen").alias("other_seen"))
    both = (pairs.join(spots.select(*SPOT, "seen"), SPOT).join(there, ["other_name", "lat", "lon"])
            .select(F.explode("seen").alias("x"), "other_seen").select("x", F.explode("other_seen").alias("y"))
            .where("x.snapshot_date = y.snapshot_date").select(F.col("x.first").alias("a"), F.col("y.first").alias("b")))
    places = saved(connected_components(equal.unionByName(both)))
    sizes = places.groupBy("component").agg(F.count(F.lit(1)).alias("listings"))
    return places.join(sizes, "component").select(F.col("node").alias("business_id"), F.col("component").alias("place_id"), "listings")


def duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that show the same place as another one, with the first id of the place."""
    return duplicate_places(load_table(spark, source_dir, "listing_snapshot"))


DUPLICATE_LISTINGS_SQL = r"""
WITH RECURSIVE s AS (
  SELECT DISTINCT business_id AS id, snapshot_date AS day, latitude AS lat, longitude AS lon,
         regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name
  FROM listing_snapshot WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
link AS (
  SELECT DISTINCT x.id AS a, y.id AS b FROM s x JOIN s y ON x.day = y.day AND x.id <> y.id AND abs(x.lat - y.lat) < 0.01
  WHERE x.name <> '' AND y.name <> '' AND levenshtein(x.name, y.name) <= 2
    AND 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(y.lat) - radians(x.lat)) / 2), 2)
        + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin((radians(y.lon) - radians(x.lon)) / 2), 2)))) <= 0.1),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT a AS business_id, least(a, min(b)) AS place_id, CAST(count(*) AS BIGINT) AS listings
FROM (SELECT a, b FROM reach UNION SELECT a, a FROM link) AS x GROUP BY a"""
