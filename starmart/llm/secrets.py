r"""Find credentials in text, and tell live ones from examples that everyone copies.

Patterns give candidates with their place in the text. The hash of each
candidate's value is then counted over the whole corpus: in how many
repositories, and under how many owners, it occurs. A value under one owner is
specific to that owner and looks live; one under several is a copied example.
Loose candidates (long mixed tokens without a telling name) count as secrets only
if they are specific to an owner. A repository is named ``owner/name``; a name
without a slash is its own owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import lookup_side, packed, table, text_of
from starmart.session import saved

#: Kind, pattern, group that holds the value, characters the value needs, what else it must contain.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, ()),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, ()),
    ("hex", r"[0-9a-f]{24,}", 0, 24, ()),
    ("mixed", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", 0, 20, ("[a-z]", "[A-Z]", "[0-9]")),
)
BASE = ("assign", "access", "hex")


def _matches(text: Column, number: int) -> Column:
    """Matches of one kind, leftmost first and without overlap: what lies before each, its size and its hashed value.

    The last entry, or the only one of a text without matches, has no size.
    Matches that are too short or lack something have no value.
    """
    _, pattern, group, least, needs = KINDS[number]
    parts = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def entry(part: Column) -> Column:
        fits = F.length(part["value"]) >= least
        for need in needs:
            fits = fits & part["value"].rlike(need)
        return F.struct(F.lit(number).alias("kind"), part["gap"].alias("gap"), part["size"].alias("size"),
                        F.when(fits, F.sha2(part["value"], 256)).alias("value"))

    none = F.array().cast("array<struct<kind:int,gap:int,size:int,value:string>>")
    return F.when(text.rlike(pattern), F.transform(parts, entry)).otherwise(none)


def _placed(matches: DataFrame) -> DataFrame:
    """Matches with a value, with their places: a match starts where the gaps and matches before it end."""
    before = Window.partitionBy("row_number", "kind").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(before).cast("int")
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("value is not null")


def _meets_base(spans: DataFrame) -> DataFrame:
    """``spans`` with ``meets``: whether a base span of the same row shares a character with the span.

    One walk forwards knows how far the base spans so far reach, one backwards where the next one starts.
    """
    is_base = F.col("kind") < len(BASE)
    so_far = Window.partitionBy("row_number").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(is_base, F.col("end"))).over(so_far.orderBy("start", "kind"))
    following = F.min(F.when(is_base, F.col("start"))).over(so_far.orderBy(F.desc("start"), F.desc("kind")))
    return (spans.withColumn("reach", reach).withColumn("following", following)
            .withColumn("meets", F.coalesce(F.col("reach") > F.col("start"), F.lit(False))
                        | F.coalesce(F.col("following") < F.col("end"), F.lit(False))))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, repository: str = "source", max_owners: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``spans``, sorted by place.

    A span has ``start, end`` (characters, end exclusive), ``kind`` (its number
    in ``KINDS``), the hash of its value, and ``copied``: whether the value
    occurs under more than ``max_owners`` owners. NULL text has no spans; rows
    without a repository count under one unnamed owner. Repeated rows are
    reported each, but add nothing to the counts of their repository. The work
    grows in proportion to a text's length, however many matches it has.
    """
    text = text_of("row.text")
    rows = packed(docs).select(
        "row.doc_id", F.coalesce(F.col(f"row.{repository}").cast("string"), F.lit("")).alias("repository"),
        F.concat(*[_matches(text, number) for number in range(len(KINDS))]).alias("matches"))
    rows = saved(rows.withColumn("row_number", F.monotonically_increasing_id()))
    has_value = F.exists("matches", lambda match: match["value"].isNotNull())
    matches = (rows.where(has_value).select("doc_id", "repository", "row_number", F.posexplode("matches").alias("position", "match"))
               .select("doc_id", "repository", "row_number", "position", "match.*").where("size is not null"))
    spread = (matches.where("value is not null").groupBy("value", "repository").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("repositories"),
                                    F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners")))
    copied = lookup_side(spread.where(F.col("owners") > max_owners).select("value", F.lit(True).alias("copied")))
    # One shuffle by row serves both walks and the grouping.
    spans = _meets_base(_placed(matches.drop("repository").repartition("row_number")))
    judged = spans.join(copied, "value", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    kept = F.when((F.col("kind") < len(BASE)) | ~(F.col("copied") | F.col("meets")),
                  F.struct("start", "kind", "end", "value", "copied"))
    with_spans = judged.groupBy("row_number", "doc_id").agg(F.array_sort(F.collect_list(kept)).alias("spans")).select("doc_id", "spans")
    none = F.array().cast(with_spans.schema["spans"].dataType)
    return with_spans.unionByName(rows.where(~has_value).select("doc_id", none.alias("spans")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its secrets by kind, their places, and how many look live or copied."""
    found = find_secrets(table(spark, source_dir, "documents"))

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(number: int) -> Column:
        return count(lambda s: s["kind"] == number)

    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select(
        "doc_id", *[of_kind(number).alias(f"n_{name}") for number, name in enumerate(BASE)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count(lambda s: ~s["copied"]).alias("n_live"), count(lambda s: s["copied"]).alias("n_copied"))
