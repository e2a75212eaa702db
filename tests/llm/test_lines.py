"""Repeated lines against a plain version that compares each line with all earlier ones."""

import random

import pytest

from starmart.llm import lines


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, near_words):
    """Each dropped line with the place that is named for it."""
    seen, out = {}, {}
    for doc_id, text in sorted(texts.items()):
        for number, line in enumerate((text or "").split("\n")):
            words, place = tuple(line.split()), (doc_id, number)
            if not words:
                continue
            if words not in seen:
                near = [p for p, other in ((v[0], k) for k, v in seen.items()) if len(words) >= near_words and one_edit(words, other)]
                # A line that itself goes hands on the one it goes for.
                named = next(v[1] for v in seen.values() if v[0] == min(near)) if near else place
                seen[words] = (place, named)
            if seen[words][1] != place:
                out[place] = seen[words][1]
    return out


def made_up(seed):
    rng = random.Random(seed)
    known = [[rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))] for _ in range(12)]
    texts = {}
    for doc_id in range(40):
        own = []
        for _ in range(rng.randint(0, 5)):
            words = list(rng.choice(known))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randint(0, 1)] = [rng.choice("abcdefgh")] * rng.randint(0, 1)
            own.append(rng.choice([" ", "  ", "\t"]).join(words))
        texts[doc_id] = "\n".join(own)
    return texts | {40: None, 41: "", 42: "\n \n", 43: texts[3]}


@pytest.mark.parametrize(("seed", "near_words"), [(1, 5), (2, 5), (3, 3)])
def test_equals_plain_version(spark, seed, near_words):
    texts = made_up(seed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.line_number): (r.kept_doc_id, r.kept_line_number) for r in lines.repeated_lines(docs, near_words).collect()}
    assert got == plain(texts, near_words)


def test_chain_names_the_line_that_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f\na b c d e X\na b c d Y X\na b c d Y X Z")], "doc_id long, text string")
    assert {(r.line_number, r.kept_line_number) for r in lines.repeated_lines(docs).collect()} == {(1, 0), (2, 0), (3, 0)}


def test_very_long_line(spark):
    long = [f"w{i}" for i in range(10_000)]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(long[:7000] + ["new"] + long[7000:]))], "doc_id long, text string")
    assert [tuple(r)[:4] for r in lines.repeated_lines(docs).collect()] == [(2, 0, 1, 0)]
