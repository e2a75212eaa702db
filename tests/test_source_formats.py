"""The full refresh reads JSON documents and multi-line CSV with declared schemas
and loads the same warehouse as from Parquet copies of the same rows."""

import os

from starmart.plans.warehouse import WAREHOUSE_TABLES, run_full_refresh
from starmart.sources import SourceLayout, load_sources


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_json_and_csv_sources_load_the_same_warehouse(spark, data_dir, tmp_path):
    src_dir = os.path.join(data_dir, "odd")
    src = load_sources(spark, src_dir)
    raw = tmp_path / "raw"
    src.business.write.json(str(raw / "business"))
    src.checkin.write.json(str(raw / "checkin"))
    (src.tip.write.option("header", "true").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(str(raw / "tip")))
    layout = SourceLayout(
        paths={"business": str(raw / "business"), "checkin": str(raw / "checkin"), "tip": str(raw / "tip"),
               "reviewer": f"{src_dir}/reviewer.parquet", "review": f"{src_dir}/review.parquet"},
        formats={"business": "json", "checkin": "json", "tip": "csv", "reviewer": "parquet",
                 "review": "parquet"})
    from_files = layout.load(spark)
    assert _same(from_files.tip, src.tip)
    assert _same(from_files.business, src.business)
    a = run_full_refresh(spark, from_files, str(tmp_path / "wh_files"))
    b = run_full_refresh(spark, src, str(tmp_path / "wh_parquet"))
    for name in WAREHOUSE_TABLES:
        assert _same(spark.read.parquet(a["tables"][name]), spark.read.parquet(b["tables"][name])), name
    assert a["date_audit"] == b["date_audit"]


def test_rerun_rewrites_identically(spark, data_dir, tmp_path):
    src = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    target = str(tmp_path / "wh")
    first = run_full_refresh(spark, src, target)
    snapshot = {n: spark.read.parquet(p).collect() for n, p in first["tables"].items()}
    run_full_refresh(spark, src, target)
    for name, path in first["tables"].items():
        assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == \
            sorted(map(tuple, snapshot[name]), key=str), name
