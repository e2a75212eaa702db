from collections import Counter

from starmart.plans.text import term_counts


def test_terms_are_counted_where_their_texts_are(spark):
    """Made-up reviews: one repeats, one has two versions, and one business has more than are counted together."""
    rows = [(f"r{i}", "busy", "Good soup, good bread") for i in range(9)] + [("r0", "busy", "Good soup, good bread"), ("r0", "busy", "cold soup")]
    rows += [("x", None, "soup"), (None, "calm", "soup"), (None, "calm", "soup"), ("y", "calm", None)]
    counts = term_counts(spark.createDataFrame(rows, "review_id string, business_id string, text string"), busy_reviews=3)
    found = Counter()
    for r in counts.collect():
        found[r.business_id, r.term] += r.n
    assert found == {("busy", "good"): 18, ("busy", "soup"): 10, ("busy", "bread"): 9, ("busy", "cold"): 1, (None, "soup"): 1, ("calm", "soup"): 1}
    after_split = counts._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Exchange" not in after_split
