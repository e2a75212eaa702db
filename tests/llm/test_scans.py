"""Secret and licence scans against plain versions, on long and odd texts."""

import hashlib
import random
import re
import time

from starmart.llm import licences, secrets


def _plain_base(text):
    """Places of the base kinds, by regular expressions alone."""
    spans = []
    for number, (kind, pattern, group, least, _) in enumerate(secrets.KINDS[:len(secrets.BASE)]):
        spans += [(m.start(), number, m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return sorted(spans)


def _made_up(rng):
    """Made-up credentials and near misses."""
    some = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([5, 12, 23, 24, 40])))
    return rng.choice(["secret=", "api_key: '", "TOKEN = ", "", "", "é𝒳 "]) + rng.choice(
        [some, "AKIA" + some.upper(), some + "-xY" + some[:9].upper(), "word", "token:" + some])


def test_secrets_equal_plain_search(spark, tmp_path):
    rng = random.Random(11)
    rows = [(i, " ".join(_made_up(rng) for _ in range(rng.choice([0, 1, 8, 40]))), rng.choice(["a/x", "a/y", "b/x", None]), 1, 2)
            for i in range(120)]
    rows += [rows[7], rows[7], (500, None, "a/x", 1, 2), (501, "", None, 1, 2)]
    # Names that the scan uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_number int, value int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in secrets.document_secrets(spark, str(tmp_path)).collect())
    want = []
    for doc_id, text, *_ in rows:
        spans = _plain_base(text)
        listed = ",".join(f"{secrets.BASE[kind]}:{start}:{end}" for start, kind, end in spans)
        want.append((doc_id, *[sum(kind == number for _, kind, _ in spans) for number in range(3)],
                     hashlib.sha256(listed.encode()).hexdigest()))
    assert got == sorted(want)
    for r in secrets.find_secrets(docs).collect():
        base = [s for s in r.spans if s.kind < 3]
        for loose in (s for s in r.spans if s.kind == 3):
            assert not loose.copied and not any(s.start < loose.end and loose.start < s.end for s in base)


def test_secrets_in_a_text_of_very_many(spark):
    # Made-up tokens; every second one is a loose candidate.
    text = " ".join(f"token={i:08d} aB{i:020d}" for i in range(60_000))
    start = time.monotonic()
    [row] = secrets.find_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).collect()
    assert len(row.spans) == 120_000
    assert all(text[s.start:s.end].startswith(("token=", "aB")) for s in row.spans)
    assert time.monotonic() - start < 90


def test_marked_licences(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */\n#include": ["GPL-2.0-only"],
        "# Copyright 2020 Some Body\n# SPDX-License-Identifier: (Apache-2.0 OR MIT)\nimport os": ["MIT", "Apache-2.0"],
        "<!-- SPDX-License-Identifier: CC0-1.0 -->": ["CC0-1.0"],
        "SPDX-License-Identifier: Unknown-1.0 OR nothing": None,
        "this MIT OR Apache-2.0 has no marker, but a license": None,
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE": ["CC0-1.0"],
        "Eclipse Public License - v 2.0\n\n    THE": ["EPL-2.0"],
        "  This software is provided 'as-is', without any express or implied\n  warranty. In no event\n\n  Permission is granted to anyone to "
        "use this software for any purpose,\n  including commercial applications, and to alter it and redistribute it\n  freely, subject "
        "to the following restrictions:\n\n  1. The origin": ["Zlib"],
        "Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission": ["BSL-1.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See": ["BSL-1.0"],
        "\t\t       The Artistic License 2.0\n\n\t    Copyright": ["Artistic-2.0"],
        "x OR " * 200_000 + "\nSPDX-License-Identifier: ISC": ["ISC"],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sorted(r.licences) for r in licences.find_licences(table).select("row.doc_id", "licences").collect()}
    assert got == {i: sorted(want) for i, want in enumerate(texts.values()) if want}
