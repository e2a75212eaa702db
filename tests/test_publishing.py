"""Reading from and publishing to a database, with a stand-in that keeps its tables as Parquet.

The stand-in runs the SQL it is sent through Spark, and its transactions change
either all tables or none.
"""

import os
import re
import uuid

import pytest

from starmart.plans.warehouse import (
    FACT_TIP_SCHEMA,
    WAREHOUSE_TABLES,
    column_profile,
    publish_tables,
    read_csv_export,
    run_full_refresh,
)
from starmart.sources import FolderTarget, JdbcTarget, SourceLayout, export_csv, load_sources
from tests.fixtures import golden_sources


class StandIn(JdbcTarget):
    def __init__(self, folder):
        super().__init__("jdbc:none")
        self.folder, self.tables, self.asked, self.fail_on = str(folder), {}, [], None

    def query(self, spark, sql):
        self.asked.append(sql)
        for name, path in self.tables.items():
            spark.read.parquet(path).createOrReplaceTempView(name)
        return spark.sql(sql)

    def read(self, spark, table, ranges=None):
        self.asked.append((table, ranges))
        df = spark.read.parquet(self.tables[table])
        if not ranges:
            return df
        parts = [df.where(r) for r in ranges]
        out = parts[0]
        for part in parts[1:]:
            out = out.union(part)
        return out

    def write(self, df, table, mode):
        if table == self.fail_on:
            raise ConnectionError("made up for the test")
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.tables[table] = path

    def execute(self, spark, statements):
        after = dict(self.tables)
        for sql in statements:
            if drop := re.fullmatch(r"DROP TABLE IF EXISTS (\w+)", sql):
                after.pop(drop[1], None)
            else:
                old, new = re.fullmatch(r"ALTER TABLE (\w+) RENAME TO (\w+)", sql).groups()
                after[new] = after.pop(old)
        self.tables = after


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def layout_of(database, folder):
    return SourceLayout(
        paths={n: f"{folder}/{n}.parquet" for n in ("business", "checkin", "tip")} | {"reviewer": "users", "review": "reviews"},
        formats={"reviewer": "jdbc", "review": "jdbc"}, database=database, parts=5)


@pytest.fixture
def database(spark, data_dir, tmp_path):
    source = StandIn(tmp_path / "source")
    src = load_sources(spark, os.path.join(data_dir, "odd"))
    source.write(src.reviewer, "users", "overwrite")
    source.write(src.review, "reviews", "overwrite")
    return source


def test_tables_are_read_in_ranges_of_their_keys(spark, data_dir, database):
    folder = os.path.join(data_dir, "odd")
    src = layout_of(database, folder).load(spark)
    assert same(src.review, load_sources(spark, folder).review)
    ranges = next(a[1] for a in database.asked if a[0] == "reviews" and a[1])
    assert len(ranges) == 5
    sizes = [database.read(spark, "reviews").where(r).count() for r in ranges]
    assert sum(sizes) == src.review.count() and max(sizes) < 2 * min(sizes)


def test_odd_keys_meet_one_range_each(spark, tmp_path):
    source = StandIn(tmp_path)
    keys = [None, None, "", "it's", "it's", "a", "b", "é", "z"]
    source.write(spark.createDataFrame([(k,) for k in keys], "k string"), "t", "overwrite")
    for parts in (1, 3, 20):
        ranges = source.key_ranges(spark, "t", "k", parts)
        assert source.read(spark, "t", ranges).count() == len(keys)
    source.write(spark.createDataFrame([], "k string"), "empty", "overwrite")
    assert source.key_ranges(spark, "empty", "k", 4) == ["1 = 1"]


def test_refresh_from_and_into_databases(spark, data_dir, database, tmp_path):
    folder = os.path.join(data_dir, "odd")
    target = StandIn(tmp_path / "target")
    src = layout_of(database, folder).load(spark)
    run_full_refresh(spark, src, target)
    assert any("SELECT DISTINCT CAST(date AS DATE)" in str(sql) for sql in database.asked)
    assert set(target.tables) == set(WAREHOUSE_TABLES)
    plain = run_full_refresh(spark, load_sources(spark, folder), str(tmp_path / "plain"))
    for name in WAREHOUSE_TABLES:
        assert same(target.read(spark, name), spark.read.parquet(plain["tables"][name])), name


@pytest.mark.parametrize("kind", ["database", "folder"])
def test_a_failed_load_leaves_the_old_tables(spark, tmp_path, kind):
    target = StandIn(tmp_path) if kind == "database" else FolderTarget(str(tmp_path / "store"))
    old, new = spark.range(3), spark.range(5)
    publish_tables(spark, {"a": old, "b": old}, target)

    class Broken(type(target)):
        def stage(self, df, table):
            return super().stage(df if table == "a" else df.limit(2), table)

    whole, target.__class__ = type(target), Broken
    with pytest.raises(RuntimeError, match="b: 5 rows were computed but 2 loaded"):
        publish_tables(spark, {"a": new, "b": new}, target)
    assert target.read(spark, "a").count() == target.read(spark, "b").count() == 3
    target.__class__ = whole
    for _ in range(2):
        publish_tables(spark, {"a": new, "b": new}, target)
        assert target.read(spark, "a").count() == target.read(spark, "b").count() == 5


def test_a_lost_connection_leaves_the_old_tables(spark, tmp_path):
    target = StandIn(tmp_path)
    publish_tables(spark, {"a": spark.range(3), "b": spark.range(3)}, target)
    target.fail_on = "b_new"
    with pytest.raises(ConnectionError):
        publish_tables(spark, {"a": spark.range(5), "b": spark.range(5)}, target)
    assert target.read(spark, "a").count() == target.read(spark, "b").count() == 3


def test_profile_counts_values_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), ("", 2.0)], "x string, y double")
    found = column_profile({"t": rows, "none": rows.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [("none", "x", 0, 0, 0), ("none", "y", 0, 0, 0), ("t", "x", 3, 3, 2), ("t", "y", 3, 2, 2)]


def test_export_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = spark.createDataFrame([("", None, 1, None, 0, 0, 4.5, 1, 2), (None, 'a "b", c', None, 3, 0, 0, None, 1, 2)], FACT_TIP_SCHEMA)
    export_csv(rows, str(tmp_path / "out"))
    assert same(read_csv_export(spark, str(tmp_path / "out"), FACT_TIP_SCHEMA), rows)


def test_golden_rows_arrive_in_the_store(spark, tmp_path):
    target = FolderTarget(str(tmp_path / "store"))
    run_full_refresh(spark, golden_sources(spark), target)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profile({n: target.read(spark, n) for n in WAREHOUSE_TABLES}).collect()}
    assert len(found) == 37
    assert found["fact_tip", "user_id"] == (5, 4, 2)
    assert found["dim_business", "city"] == (3, 3, 3)
