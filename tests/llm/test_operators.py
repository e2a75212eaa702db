"""Each operator against a plain version in Python, on small made-up rows with odd ones among them."""

import base64
import hashlib
import random
import re

import pytest

import corpus_pipeline
from starmart.llm import (archives, contamination, exact, licences, lines, mixing, overlap, perplexity, pseudonyms,
                          secrets)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, row int, size int"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of river stone winter light garden bread quiet market window paper".split())
                    + rng.choice(["", "", "s", ".", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 120)
    return [base, base, base.replace(" ", "\n\t", 5), base + " again", _prose(2, 60), None, "", "   ", "One.",
            _prose(3, 4000), base.upper(), "naïve café 𝒳 " + _prose(4, 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", [None, "b", "a"][i % 3], 0, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, nothing):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for row in exact.exact_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect():
        group = [i for i, b in enumerate(bare) if b == bare[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert tuple(row)[1:] == (keep, len(group), keep == row.doc_id, hashlib.sha256(bare[row.doc_id].encode()).hexdigest())
    assert exact.exact_groups(nothing).count() == 0


def test_dropping_exact_copies_leaves_one_of_repeated_rows(docs, texts):
    left = exact.drop_exact_copies(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert left.count() == len({re.sub(r"\s", "", t or "") for t in texts})


def test_mix_meets_its_targets(spark, docs, nothing):
    many = spark.range(900).selectExpr("id doc_id", "repeat('w ', cast(id % 37 as int)) text", "'en' lang",
                                       "case when id < 600 then 'hot' when id < 800 then 'b' end source")
    got = mixing.mix(many).toPandas()
    assert len(got) == 900 and got.copies.max() <= 2
    for _, own in got.groupby("source", dropna=False):
        assert abs((own.copies * own["size"]).sum() - own.target.iloc[0]) <= 37
    total = 1.5 * got["size"].sum()
    assert got.groupby("source", dropna=False).target.first().sum() == pytest.approx(total)
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def test_archives_keep_payloads_that_hold_the_magic(spark, tmp_path):
    # Made-up pages; some hold what looks like the start of an archive record.
    fake = "<p>WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 7\r\n\r\nx</p>"
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", fake),
             (6, "u", fake + "\r\n\r\nWARC/1.1\r\n" + fake), (7, "u", "<p>é</p>")]
    path = str(tmp_path / "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    got = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, html in pages:
        same = max(p[0] for p in pages if (p[2] or "") == (html or ""))
        payload, row = (html or "").encode(), got[page_id]
        assert row.stated_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.stated_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if same == page_id else ("revisit", same))
        assert bytes(row.payload) == (payload if same == page_id else b"")


def test_benchmark_hits_map_to_the_text(spark, docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)  # several automata
    passage = re.sub(r"\s+", " ", texts[4])
    items = [(1, passage), (2, "One"), (3, None), (4, "?!"), (5, "unseen words"), (5, " ".join(texts[9].split()[50:70]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.hits for r in contamination.benchmark_hits(docs, benchmark).select("row.doc_id", "hits").collect()}
    assert {i: {h.item_id for h in hits} for i, hits in found.items() if hits} == {4: {1}, 8: {2}, 9: {5}}
    hit = found[9][0]
    assert (hit.first, hit.last) == (50, 70)
    assert texts[9][hit.start:hit.end].split()[0].startswith(re.sub(r"\W", "", texts[9].split()[50]))
    assert {r.doc_id for r in contamination.without_contaminated(docs, benchmark).collect()} == set(range(12)) - {4, 8}
    assert contamination.benchmark_hits(nothing, benchmark).count() == 0


def test_near_duplicates(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(overlap, "TREE", 2)  # clusters larger than a tree
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert overlap.near_duplicates(nothing).count() == 0


def test_corpus_drops_copies_with_a_header(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join([f"h{i}" for i in range(45)] + words), " ".join(f"v{i}" for i in range(300))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()} == {0, 2}


def test_perplexity_tells_noise_from_trusted_text(spark, nothing):
    good = [(i, _prose(i, 80), "en", "a") for i in range(200)]
    bad = [(1000 + i, "".join(random.Random(i).choice("#%&QZX0193|") for _ in range(300)), "en", "a") for i in range(20)]
    table = spark.createDataFrame(good + bad + [(5000, None, None, None), (5001, "", "en", None)],
                                  "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality long, toxic long")
    kept = {r.doc_id for r in perplexity.keep_good_documents(table, labels).collect()}
    assert kept == {i for i, *_ in good}


def test_texts_that_repeat_their_words_are_rejected(spark):
    good = [(i, _prose(i, 80), "en") for i in range(200)]
    # Made-up poor texts: one word, several words in turn, a phrase.
    bad = [(1000, "river " * 60, "en"), (1001, "stone " * 20 + "light " * 20 + "paper. " * 20, "en"), (1002, "of the quiet garden " * 15, "en")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality long, toxic long")
    assert {r.doc_id for r in perplexity.keep_good_documents(table, labels).collect()} == {i for i, *_ in good}


def test_all_trusted_texts_count(spark):
    table = spark.range(25_000).selectExpr("id as doc_id", "repeat('some text ', 100) as text", "'en' as lang")
    labels = spark.range(24_000).selectExpr("id as doc_id", "1 as quality", "if(id < 1000, 1, null) as toxic")
    assert perplexity.trusted_texts(table, labels).count() == 23_000


def test_model_is_a_distribution(spark):
    model = perplexity.train(spark.createDataFrame([("abracadabra",), ("abacus",)], "text string")).toPandas()
    levels = {k: perplexity._Table(*(model[model.level == k][c].to_numpy() for c in ("key", "value"))) for k in (1, 2, 3, 12, 13)}
    import numpy as np
    context = (ord("a") << 42) | (ord("b") << 21)
    seen = np.array([context | ord(c) for c in "abrcdus"] + [context | perplexity._START])
    chances = np.exp(perplexity._scores(levels, seen))
    rest = perplexity._SYMBOLS - len(seen)
    unseen = np.exp(perplexity._scores(levels, np.array([context | ord("Z")])))[0]
    assert chances.sum() + rest * unseen == pytest.approx(1.0, abs=1e-6)


def test_secrets(spark, nothing):
    # Made-up credentials.
    key, mixed = "AKIA" + "Q7" * 8, "aB3" * 8
    rows = [(1, f"é token: 'abc' secret={key} x", "o/r"), (2, f"see {key}", "p/r"), (3, f"mine {mixed}", "o/r"),
            (4, None, "o/r"), (5, f"Secret:token:abcdefgh {'0a' * 12}", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    names = [k[0] for k in secrets.KINDS]
    got = {r.doc_id: [(names[s.kind], s.start, s.end, s.copied) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    assert got == {1: [("assign", 15, 42, True), ("access", 22, 42, True)], 2: [("access", 4, 24, True)],
                   3: [("mixed", 5, 29, False)], 4: [], 5: [("hex", 22, 46, False)]}
    assert secrets.find_secrets(nothing).count() == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    # Made-up personal data.
    text = "a 4111 1111 1111 1111, (212) 555-0147; 1999-12-31 12/31/1999 10.0.0.7 123-45-6789 jo.doe7@example.org"
    rows = [(1, text), (2, "again " + text), (3, "4111111111111112 999.1.1.1 2023-02-30"), (4, None), (5, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key")
           .select("row.doc_id", "text", "kinds").collect()}
    new = got[1].text
    assert got[1].kinds == ["card", "phone", "date", "date", "address", "social", "email"]
    assert got[2].text == "again " + new
    shape = re.compile(r"a 4\d{3} \d{4} \d{4} \d{4}, \([2-9]\d\d\) [2-9]\d\d-\d{4}; (\d{4})-(\d\d)-(\d\d) (\d\d)/(\d\d)/(\d{4}) "
                       r"\d+\.\d+\.\d+\.\d+ \d{3}-\d\d-\d{4} \w\w\.\w{4}@example\.org")
    year, month, day, *slashed = shape.fullmatch(new).groups()
    assert slashed == [month, day, year]
    digits = [int(c) for c in re.sub(r"\D", "", new.split(",")[0])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [got[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    assert not set(re.findall(r"\d{3,}", text)) - {"1999", "555"} <= set(re.findall(r"\d{3,}", new))


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    new = spark.range(600).select(pseudonyms.permuted(F.col("id"), 20, 30, F.lit("k")).alias("x")).toPandas().x
    assert sorted(new) == list(range(600))


def test_licences(spark, nothing):
    mit = dict((name, text) for name, text in licences.SENTENCES)
    rows = [(1, "Some code\nReleased under the MIT License.\n"), (2, None),
            (3, f"{mit['bsd-grant']}:\n\n1. {mit['bsd-source']}.\n2. {mit['bsd-binary']}."),
            (4, mit["mit-grant"].replace(" software and", " software\nand") + ":\n" + mit["mit-keep"] + ".\n" + mit["as-is"] + "."),
            (5, "No licence here."), (6, mit["mit-keep"] + ".")]
    got = {r.doc_id: (r.licences, r.unclaimed) for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "licences", "unclaimed").collect()}
    assert got[1] == (["MIT"], []) and got[4] == (["MIT"], []) and got[6] == ([], ["mit-keep"])
    assert set(got) == {1, 3, 4, 6}
    assert got[3] == (["BSD-2-Clause"], [])
    assert licences.find_licences(nothing).count() == 0


def test_known_sentences_hold_a_hint():
    assert all(re.search(licences.HINTS, text) for name, text in licences.SENTENCES + licences.FULL_TEXTS + licences.MARKER_SENTENCES + licences.GNU_SENTENCES + licences.COMMONS_SENTENCES)


def test_licences_of_standard_texts(spark):
    # Made-up holders of rights.
    part = dict(licences.SENTENCES)
    bsd = f"Copyright 2020 Some Body\n{part['bsd-grant']}:\n\n%s{part['bsd-source']}.\n%s{part['bsd-binary']}.\n%s"
    names = part["bsd-names"].replace("the copyright holder", "Some Firm Inc.")
    gnu = ("/* This {0} is free software{1} you can redistribute it and/or modify\n * it under the terms of the GNU {2} as published by\n"
           " * the Free Software Foundation{3} either version {4} of the License, or\n * (at your option) any later version.\n *\n"
           f" * {part['gpl-hope']}; without even")
    texts = {
        "MIT": "MIT License\n\nCopyright (c) 2020 Some Body\n" + part["mit-grant"].replace(", ", ",\n") + f":\n\n{part['mit-keep']}.\n\n{part['as-is']}.",
        "BSD-2-Clause": bsd % ("1. ", "2. ", ""), "BSD-3-Clause": bsd % ("* ", "* ", f"* {names}."),
        "GPL-3.0-or-later": gnu.format("program", ":", "General Public License", ",", "3"),
        "GPL-2.0-or-later": gnu.format("program", ";", "General Public License", ";", "2"),
        "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser General Public License", ";", "2.1"),
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance '
                      "with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless",
        "CC-BY-NC-4.0": "Some text.\nLicensed under CC BY-NC 4.0.\nMore",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "GPL-3.0": "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
    }
    texts["Unlicense"] = "Word. " * 100_000 + "1 " * 100_000 + "\n\n" + part["unlicense"] + "."
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: (r.licences, r.unclaimed) for r in licences.find_licences(table).select("row.doc_id", "licences", "unclaimed").collect()}
    assert got == {name: ([name], []) for name in texts}


def test_repeated_lines(spark, nothing):
    rows = [(1, "one two three four five six\nshort\n\nshort"), (2, "one two three FOUR five six\nother"),
            (3, "one two three four five six seven\none two  three four five six"), (4, None), (5, "shirt\n")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line_number): (r.kept_doc_id, r.kept_line_number, r.equal) for r in lines.repeated_lines(table).collect()}
    assert got == {(1, 3): (1, 1, True), (2, 0): (1, 0, False), (3, 0): (1, 0, False), (3, 1): (1, 0, True)}
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(table).collect()}
    assert left == {1: "one two three four five six\nshort\n", 2: "other", 3: "", 4: None, 5: "shirt\n"}
    assert lines.repeated_lines(nothing).count() == 0


def test_line_that_adds_a_word_to_four_goes(spark):
    rows = [(1, "one two three four"), (2, "one two new three four"), (3, "one two three five"), (4, "six seven eight nine ten"),
            (5, "six seven eight nine")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.kept_doc_id, r.equal) for r in lines.repeated_lines(table).collect()] == [(2, 1, False)]
