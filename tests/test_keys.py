"""Surrogate keys: reproducible, dense, and never renumbered by an append."""

import os

from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys
from starmart.plans import warehouse
from starmart.plans.warehouse import DateDimensionLoader
from tests.compare import assert_same


def test_dense_keys_independent_of_partitioning(spark):
    values = [(f"id{i % 37:03d}",) for i in range(300)] + [("Z",), ("a",), (None,)]
    df = spark.createDataFrame(values, "business_id string")
    one = dense_keys(df.repartition(1), "business_id", "k", partitions=1).collect()
    seven = dense_keys(df.repartition(7), "business_id", "k", partitions=7).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, seven))
    ordered = sorted(one, key=lambda r: r[1])
    assert [r[1] for r in ordered] == list(range(1, 40))
    assert [r[0] for r in ordered] == sorted(r[0] for r in ordered)  # byte order: 'Z' before 'a'


def _days(spark, days):
    return spark.createDataFrame([(d,) for d in days], "day date")


def test_extend_dimension_laws(spark, tmp_path):
    import datetime as dt
    target = str(tmp_path / "wh")
    loader = DateDimensionLoader(spark, target)
    d = [dt.date(2020, 1, i) for i in range(1, 6)]
    assert loader.seed(_days(spark, [])) == (0, None, None)
    assert loader.append(_days(spark, [d[2], d[0], None])) == (2, 1, 2)      # empty table: keys start at 1
    assert loader.append(_days(spark, [d[1], d[0], d[1]])) == (1, 3, 3)
    assert loader.append(_days(spark, [d[1], d[0]])) == (0, None, None)      # second run adds nothing
    keys = {r["day"]: r["time_id"] for r in loader.read().collect()}
    assert keys == {1: 1, 3: 2, 2: 3}


def test_extend_after_gapped_keys(spark, tmp_path):
    import datetime as dt
    target = str(tmp_path / "wh")
    spark.createDataFrame([(2, 2020, 1, 1), (7, 2020, 1, 9)], "time_id int, year int, month int, day int") \
        .write.parquet(f"{target}/dim_date")
    loader = DateDimensionLoader(spark, target)
    assert loader.append(_days(spark, [dt.date(2020, 1, 3), dt.date(2020, 1, 1)])) == (1, 8, 8)


def test_incremental_load_equals_single_pass(spark, data_dir):
    source_dir = os.path.join(data_dir, "sf0.001")
    stored = warehouse.dim_date_add_reviews(spark, source_dir)
    single = warehouse.dim_date(spark, source_dir)
    assert stored.exceptAll(single).isEmpty() and single.exceptAll(stored).isEmpty()
    assert_same(stored.select("time_id", "year", "month", "day"), warehouse.DIM_DATE_SQL, source_dir)
    audit = {r["batch"]: r for r in warehouse.dim_date_load_audit(spark, source_dir).collect()}
    assert sum(r["rows_added"] for r in audit.values()) == single.count()
    assert audit["tips"]["first_key"] == audit["seed"]["last_key"] + 1
    assert single.agg(F.countDistinct("time_id")).first()[0] == single.count()
