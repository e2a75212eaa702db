"""Repeated passages against a plain version that looks up every window."""

import random

import pytest

from starmart.llm import passages

COLUMNS = "doc_id long, text string, found int, row int, print string, n_words int"


def plain(texts, window):
    """Kept text and word numbers of repeats, by document."""
    seen, out = set(), {}
    known = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone[at : at + window] = [True] * window
            seen.add(key)
        known[doc_id] = gone
        out[doc_id] = " ".join(w for w, g in zip(words, gone) if not g)
    return out, known


def made_up(seed):
    rng = random.Random(seed)
    passages_ = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([12, 20, 21, 35, 90]))] for _ in range(8)]
    texts = {}
    for doc_id in range(60):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages_) if rng.random() < 0.6 else [f"w{rng.randrange(300)}" for _ in range(rng.randint(1, 30))]
        texts[doc_id] = rng.choice([" ", "\n", " \t "]).join(words)
    one = texts[9]
    return texts | {60: None, 61: "", 62: "  ", 63: one, 64: "same " * 100, 65: "same " * 19, 66: "é𝒳\x0b" * 30,
                    67: " ".join(f"w{rng.randrange(9)}" for _ in range(30_000))}


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 20), (3, 9)])
def test_equals_plain_version(spark, seed, window):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, 1, 2, "x", 3) for i, t in texts.items()], COLUMNS)
    want, gone = plain(texts, window)
    for row in passages.without_repeats(docs, window).collect():
        assert row.kept == want[row.doc_id]
        assert row.n_words == len(gone[row.doc_id])
        assert {i for r in row.repeats for i in range(r["first"], r["last"])} == {i for i, g in enumerate(gone[row.doc_id]) if g}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "x " + text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.kept) for r in passages.without_repeats(docs).collect())
    # Only document 2 follows another one that has the passage.
    assert kept == sorted([(0, text), (0, text), (1, "x " + text), (1, text), (1, text), (2, "")])
    assert passages.without_repeats(docs.limit(0)).count() == 0
