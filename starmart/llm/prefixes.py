"""The trie of conversations: which of them begin with the same turns, and what sharing saves.

Conversations are grouped by successive blocks of BLOCK turns, each known by a
digest of everything up to its end. Where all that came together go on with the same
block, its turns have the same conversations and need no further look. Only where
they go on differently are the digests of single turns compared.

Sums over a subtree need no climb either. A conversation owns the nodes of which it
is the smallest member, a chain down to its end; each subtree is made up of the
chains of its members, so its sums are plain aggregates over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import lookup_side, text_of
from starmart.session import saved

BLOCK = 4
#: Neighbouring conversation numbers that are written down together before they are hashed.
SPAN = 8192
ROOT = sha256().digest()[:16]

_BLOCKS = "array<struct<before:binary,first:int,ends:array<binary>,chars:array<long>>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each conversation in blocks; ``ends`` holds the digest of all turns up to each."""
    kind = pa.list_(pa.struct([("before", pa.binary()), ("first", pa.int32()), ("ends", pa.list_(pa.binary())),
                               ("chars", pa.list_(pa.int64()))]))
    for batch in batches:
        found = []
        for turns in batch["turns"].to_pylist():
            so_far, digests = sha256(), [ROOT]
            for turn in turns or []:
                so_far.update(turn["digest"])
                digests.append(so_far.digest()[:16])
            chars = [turn["chars"] for turn in turns or []]
            found.append([{"before": digests[i], "first": i + 1, "ends": digests[i + 1 : i + 1 + BLOCK], "chars": chars[i : i + BLOCK]}
                          for i in range(0, len(chars), BLOCK)])
        yield pa.record_batch([batch["conv_id"], pa.array(found, kind), pa.array([sum(len(b["ends"]) for b in x) for x in found], pa.int32()),
                               pa.array([x[-1]["ends"][-1] if x else ROOT for x in found], pa.binary())],
                              names=["conv_id", "blocks", "turns", "end"])


def _conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation with its blocks, its number of turns and the digest of all."""
    role, text = text_of("role"), text_of("text")
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    packed = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"),
                                              F.char_length(text).cast("long").alias("chars")).alias("turn"))
    lists = packed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    every = ids.select("conv_id").distinct().join(lists, "conv_id", "left").select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))
    return saved(every.mapInArrow(_blocks, f"conv_id long, blocks {_BLOCKS}, turns int, end binary"))


def _stretches(conversations: DataFrame) -> DataFrame:
    """Each conversation cut into stretches of turns over which its companions stay the same."""
    blocks = conversations.select("conv_id", "turns", F.explode("blocks").alias("b"))
    onward = blocks.groupBy(F.col("b.before").alias("before"), F.element_at("b.ends", -1).alias("end")).agg(F.lit(1).alias("one"))
    parting = lookup_side(onward.groupBy("before").count().where("count > 1").select(F.col("before").alias("parting")))
    known = blocks.join(parting, F.col("b.before") == F.col("parting"), "left")
    whole = F.array(F.struct(F.col("b.before").alias("before"), F.element_at("b.ends", -1).alias("end"), F.col("b.first").alias("first"),
                             F.col("b.chars").alias("chars")))
    single = F.transform("b.ends", lambda end, i: F.struct(
        F.when(i == 0, F.col("b.before")).otherwise(F.get("b.ends", i - 1)).alias("before"), end.alias("end"),
        (F.col("b.first") + i).alias("first"), F.array(F.get("b.chars", i)).alias("chars")))
    cut = known.select("conv_id", "turns", F.explode(F.when(F.col("parting").isNull(), whole).otherwise(single)).alias("s")).select(
        "conv_id", "turns", "s.*")
    top = conversations.select("conv_id", "turns", F.lit(None).cast("binary").alias("before"), F.lit(ROOT).alias("end"),
                               F.lit(0).alias("first"), F.array(F.lit(0).cast("long")).alias("chars"))
    return saved(cut.unionByName(top).withColumn("last", F.col("first") + F.size("chars") - 1))


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lists that come in several parts, one after another."""
    end, so_far = None, sha256()
    for batch in batches:
        done = []
        for new, part in zip(batch["end"].to_pylist(), batch["part"].to_pylist(), strict=True):
            if new == end:
                so_far.update(b",")
            else:
                if end is not None:
                    done.append((end, so_far.hexdigest()))
                end, so_far = new, sha256()
            so_far.update(part.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              names=["end", "ends_sha256"])
    if end is not None:
        yield pa.record_batch([pa.array([end], pa.binary()), pa.array([so_far.hexdigest()], pa.string())], names=["end", "ends_sha256"])


def _ended(conversations: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, in ascending order."""
    parts = conversations.groupBy("end", F.floor(F.col("conv_id") / SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("part"))
    parts = saved(parts)
    long = saved(parts.groupBy("end").count().where("count > 1").select("end"))
    # A node where very many conversations end is read part by part, never as a whole.
    several = parts.join(long, "end", "left_semi").repartition("end").sortWithinPartitions("end", "span").select("end", "part")
    one = parts.join(long, "end", "left_anti").select("end", F.sha2("part", 256).alias("ends_sha256"))
    return one.unionByName(several.mapInArrow(_hashed_lists, "end binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; a conversation's
    turns follow each other by ``turn`` (NULL first), then by role. NULL roles and texts
    are empty. ``conversations`` names all of them by ``conv_id`` if some have no turns.
    Rows without a ``conv_id`` are left out; repeated rows are turns of their own. No
    conversations give no rows.

    A node is named by its smallest member ``conv_id`` and its ``depth``. Returns also
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    below, or itself), ``saved_tokens`` (characters that its subtree would repeat if every
    conversation stood alone) and ``ends_sha256`` (of the conversations that end here).
    """
    turns = turns.where("conv_id is not null")
    ids = turns if conversations is None else conversations.where("conv_id is not null")
    whole = _conversations(turns, ids)
    cut = _stretches(whole)

    groups = saved(cut.groupBy("end", "before", "first", "last", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum((F.col("turns") == F.col("last")).cast("long")).alias("ended")))
    spare = (F.col("n_convs") - 1) * F.aggregate("chars", F.lit(0).cast("long"), lambda a, b: a + b)
    chains = saved(groups.groupBy("conv_id").agg(
        F.min("first").alias("top"), F.sum(spare).alias("tokens"), F.max((F.col("ended") == F.col("n_convs")).cast("long")).alias("leaf")))

    # What the chains of a node's members add up to; those that start right below it are its further children.
    below = saved(cut.join(chains, "conv_id").groupBy("end").agg(
        F.sum("tokens").alias("tokens"), F.sum("leaf").alias("n_leaves"),
        F.sum((F.col("top") == F.col("last") + 1).cast("long")).alias("branches")))
    chain = Window.partitionBy("conv_id").orderBy("first")
    nodes = groups.withColumns({
        "above": F.coalesce(F.sum(spare).over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "goes_on": F.lead("first").over(chain).isNotNull().cast("long")})
    parents = saved(groups.select(F.col("end").alias("before"), F.col("conv_id").alias("parent")))
    nodes = saved(nodes.join(below, "end")).join(parents, "before", "left").join(saved(_ended(whole)), "end", "left")

    at_end = F.col("depth") == F.col("last")
    earlier = F.aggregate(F.slice("chars", 1, F.col("depth") - F.col("first")), F.lit(0).cast("long"), lambda a, b: a + b)
    return nodes.withColumn("depth", F.explode(F.sequence("first", "last"))).select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", F.when(at_end, F.col("branches") + F.col("goes_on")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("tokens") - F.col("above") - (F.col("n_convs") - 1) * earlier).alias("saved_tokens"),
        F.when(at_end & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.sha2(F.lit(""), 256)).alias("ends_sha256"))
