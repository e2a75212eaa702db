"""The Merkle manifest against a plain version that hashes every tree anew. All texts, altered ones too, are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def plain_root(rows):
    """Root over rows of ``doc_id, source, lang, n_chars, text``."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    return levels([levels([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])])[-1][0] for s in sources])[-1][0]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


@pytest.mark.parametrize("counts", [{"a": 1}, {None: 17, "": 1, "b": 16, "é": 300}, {"hot": 4200, "b": 3}])
def test_equals_plain_version(spark, counts):
    rows = [(i, s, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text é {i}") for i, s in
            enumerate(s for s, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    altered = F.when(F.col("doc_id") == len(rows) // 2, F.lit("other")).otherwise(F.col("text"))
    root, found = plain_root(rows), {r.doc_id: r for r in manifest.manifest(docs, {"text": altered}).collect()}
    assert len(found) == len(rows)
    for i, row in found.items():
        assert (row.root, row.leaf) == (root, leaf(rows[i]))
        assert row.verified == (row.folded_root == root) == (i != len(rows) // 2)
    changed = [(*r[:4], "other") if r[0] == len(rows) // 2 else r for r in rows]
    assert found[len(rows) // 2].folded_root == plain_root(changed)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None, None, None)] * 2 + [(1, "a", "en", 1, "x" * 300_000, "t", 2)] * 3, SCHEMA)
    assert all(r.verified for r in manifest.manifest(docs).collect())
    assert manifest.manifest(docs).count() == 5
    assert manifest.manifest(docs.limit(0)).count() == 0
