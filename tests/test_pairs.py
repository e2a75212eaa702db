from collections import Counter
from itertools import combinations

import pytest

from starmart.operators.pairs import co_occurrence_counts


@pytest.mark.parametrize("part_pairs", [3, 1000])
def test_pairs_are_counted_in_any_number_of_parts(spark, part_pairs):
    groups = {"none": "", "one": "a", "two": "ba", "all": "hgfedcba", "some": "aceg", "others": "gca"}
    members = spark.createDataFrame([(group, item) for group, own in groups.items() for item in own], "g string, i string")
    want = Counter(pair for own in groups.values() for pair in combinations(sorted(own), 2))
    for least in (1, 3):
        got = co_occurrence_counts(members, "g", "i", least=least, part_pairs=part_pairs)
        assert {(r.item_a, r.item_b): r.groups for r in got.collect()} == {pair: n for pair, n in want.items() if n >= least}


def test_no_groups_give_no_pairs(spark):
    assert co_occurrence_counts(spark.createDataFrame([], "g string, i string"), "g", "i").isEmpty()
