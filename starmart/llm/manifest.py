"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Records are the leaves of a tree for each source; every parent hashes up to 16
neighbours, and the sources' roots make up one more tree. A parent keeps a copy of
its hash state from before each child's slot. To see what a changed record does to
the root, the state before its slot is resumed with the new digest and the siblings
to its right; those to its left are never hashed again.

Spark deals the nodes to tasks of 4,096 neighbours, which climb three levels at
once, and repeats that with their results until every tree has one node left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import lookup_side
from starmart.session import checkpoint_root, saved

RUN, HEIGHT = 16, 3
SPAN = RUN**HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


class _Levels:
    """Neighbouring nodes of one tree with all parents that they have among themselves."""

    def __init__(self, nodes: list[str], total: int):
        """``total``: nodes of the whole tree on this level, of which ``nodes`` may be a part."""
        self.nodes, self.states = [nodes], []
        while len(self.states) < HEIGHT and (total > SPAN or len(self.nodes[-1]) > 1):
            below, above, states = self.nodes[-1], [], []
            for first in range(0, len(below), RUN):
                parent = sha256()
                for child in below[first : first + RUN]:
                    states.append(parent.copy())
                    parent.update(child.encode())
                above.append(parent.hexdigest())
            self.nodes.append(above)
            self.states.append(states)

    def path(self, at: int) -> list[tuple[str, str]]:
        """The siblings to the left and to the right, from the node at ``at`` up."""
        found = []
        for nodes in self.nodes[:-1]:
            first = at - at % RUN
            found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + RUN])))
            at //= RUN
        return found

    def fold(self, at: int, digest: str, path: list[tuple[str, str]]) -> str:
        """The topmost digest if the node at ``at`` had ``digest``; ``path`` is that node's."""
        for states, (_, right) in zip(self.states, path, strict=True):
            parent = states[at].copy()
            parent.update((digest + right).encode())
            digest, at = parent.hexdigest(), at // RUN
        return digest


def _parents(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    total = nodes["total"][0].as_py()
    top = _Levels(nodes["digest"].to_pylist(), total).nodes[-1][0]
    return pa.table({"tree": nodes["tree"][:1], "at": pa.array([nodes["at"][0].as_py() // SPAN]),
                     "total": pa.array([-(-total // SPAN)]), "digest": [top]})


def _child_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of every node of a task, given its topmost node's."""
    nodes = nodes.sort_by("at")
    levels, rest = _Levels(nodes["digest"].to_pylist(), nodes["total"][0].as_py()), above["path"][0].as_py()
    paths = [[{"left": a, "right": b} for a, b in levels.path(at)] + rest for at in range(len(nodes))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes["tree"], "at": nodes["at"], "name": nodes["name"], "path": pa.array(paths, kind)})


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every record of a task."""
    nodes = nodes.sort_by("at")
    levels, rest = _Levels(nodes["digest"].to_pylist(), nodes["total"][0].as_py()), above["path"][0].as_py()
    # States before the task's own slots in the parents above it, shared by all its records.
    higher = [(sha256(step["left"].encode()), step["right"]) for step in rest]
    tail, proofs, roots = "".join(step["left"] + step["right"] for step in rest), [], []
    for at, digest in enumerate(nodes["found"].to_pylist()):
        path = levels.path(at)
        proofs.append(sha256(("".join(a + b for a, b in path) + tail).encode()).hexdigest())
        digest = levels.fold(at, digest, path)
        for state, right in higher:
            parent = state.copy()
            parent.update((digest + right).encode())
            digest = parent.hexdigest()
        roots.append(digest)
    return pa.table({"id": nodes["id"], "tree": nodes["tree"], "leaf": nodes["digest"], "proof_sha256": proofs, "folded_root": roots})


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a node's place in its tree from 0 on, and ``total``, the nodes of that tree."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A checkpoint fixes the partitions, within which places are counted.
    laid = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    laid = laid.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    runs = laid.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("total"))
    return (laid.join(lookup_side(runs), (F.col("tree") == F.col("of")) & (F.col("part") == F.col("in")))
            .withColumn("at", F.col("row") + F.col("shift")).drop("of", "in", "shift", "part", "row"))


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, then the nodes left after each climb; the last table has one for each tree."""
    steps = [nodes]
    while len(steps) == 1 or not steps[-1].where("total > 1").isEmpty():
        own = steps[-1].select("tree", "at", "total", "digest")
        steps.append(saved(own.groupBy("tree", F.floor(F.col("at") / SPAN)).applyInArrow(
            _parents, "tree string, at long, total long, digest string")))
    return steps


def _met(nodes: DataFrame, above: DataFrame):
    """The nodes of each task together with the path of its topmost node."""
    return nodes.groupBy("tree", F.floor(F.col("at") / SPAN).alias("at")).cogroup(above.groupBy("tree", "at"))


def _descended(steps: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes in ``steps[0]``, from those of the trees' roots."""
    for nodes in reversed(steps[:-1]):
        named = nodes if "name" in nodes.columns else nodes.withColumn("name", F.lit(""))
        paths = saved(_met(named.select("tree", "at", "total", "digest", "name"), paths).applyInArrow(
            _child_paths, f"tree string, at long, name string, path {PATH}"))
    return paths


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of values, each led by its length in UTF-8 bytes, NULL as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def manifest(docs: DataFrame, found: dict[str, Column] | None = None, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per row of ``docs``: its leaf, its proof, and whether what was ``found`` fits the manifest.

    ``found`` maps columns to what a copy of the dataset holds there now; the others
    are as in ``docs``. Returns ``doc_id``, ``leaf``, ``subroot`` (of the source),
    ``root``, ``proof_sha256`` (of all siblings on the way up), ``folded_root`` (the
    root if the record were as found) and ``verified`` (whether that is ``root``).

    Records of a source stand in the order of ``doc_id``, NULL first, then of their
    digests, so repeated rows are neighbours. NULL is a source of its own and the
    first one. An empty table gives an empty result.
    """
    now = {name: (found or {}).get(name, docs[name]) for name in columns}
    # Sources sort as their bytes do; the sign in front keeps an empty name apart from NULL.
    tree = F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit(""))
    leaves = saved(docs.select(docs["doc_id"].alias("id"), tree.alias("tree"), record_digest([docs[c] for c in columns]).alias("digest"),
                               record_digest(list(now.values())).alias("found")))
    leaves = _placed(leaves, ["id", "digest"])
    steps = _climbed(leaves)
    sources = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _climbed(_placed(sources, ["name"]))
    root = top[-1].select("digest").first()

    paths = _descended(top, top[-1].select("tree", "at", F.array().cast(PATH).alias("path")))
    paths = _descended(steps[1:], paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path"))
    proofs = _met(leaves.select("tree", "at", "total", "digest", "id", "found"), paths.select("tree", "at", "path")).applyInArrow(
        _proofs, f"id {dict(leaves.dtypes)['id']}, tree string, leaf string, proof_sha256 string, folded_root string")
    subroots = lookup_side(steps[-1].select("tree", F.col("digest").alias("subroot")))
    whole = F.lit(root and root[0]).cast("string")
    return proofs.join(subroots, "tree").select(
        F.col("id").alias("doc_id"), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == whole).alias("verified"))
