"""Readers for the raw sources.

Business and check-in records come as JSON documents, tips as multi-line CSV,
users and reviews from a database; the same tables may also be stored as Parquet.
All readers take a declared schema, so no inference pass runs and Catalyst can
prune columns and push filters into columnar scans.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.schemas import SCHEMAS

if TYPE_CHECKING:
    from starmart.sources.stores import JdbcTarget

SOURCE_NAMES = ("business", "checkin", "tip", "reviewer", "review")

# A token that never occurs in text. Used as the CSV null marker so that only
# missing (unquoted empty) fields become NULL.
NO_NULL_TOKEN = "\u0000"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON object per line; fields missing from a record are NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_multiline_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                       escape: str = "\\") -> DataFrame:
    """CSV with a header; quoted fields may span lines; every column a string.

    Columns bind by header name, so the file's column order does not matter.
    ``escape`` defaults to backslash; pass ``'"'`` for RFC 4180 doubled quotes.
    An unquoted empty field reads as NULL and a quoted one (``""``) as the empty
    string. A multi-line file is read by one task, so give large inputs as many
    files.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", escape).option("enforceSchema", "false")
              .option("nullValue", NO_NULL_TOKEN))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    predicates: list[str] | None = None, fetchsize: int = 10000) -> DataFrame:
    """Scan a database table.

    Without partitioning options a JDBC scan is one task; give either a numeric
    ``partition_column`` with bounds or a list of ``predicates`` (one task each)
    for large tables.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Have the database run ``sql`` (for example a DISTINCT) and scan its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_parquet_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stream_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of files with a declared schema.

    A path naming one file is read through its folder with a file-name filter,
    since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


@dataclass
class Sources:
    """The five raw sources as DataFrames with their declared schemas."""

    business: DataFrame
    checkin: DataFrame
    tip: DataFrame
    reviewer: DataFrame
    review: DataFrame
    #: The distinct days of reviews in a column ``date``, if the source can tell them without handing over the reviews.
    review_dates: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_NAMES}


@dataclass
class SourceLayout:
    """Where and in which format each source lives.

    ``formats`` maps a source name to 'parquet', 'json', 'csv' or 'jdbc'; ``paths``
    to a path (or, for 'jdbc', a table name). ``database`` is the source database. Its
    tables are read in ``parts`` ranges of their keys at once.
    """

    paths: dict[str, str]
    formats: dict[str, str] = field(default_factory=dict)
    database: JdbcTarget | None = None
    parts: int = 32
    csv_escape: str = "\\"

    @classmethod
    def parquet_folder(cls, folder: str) -> SourceLayout:
        """All five sources as ``<folder>/<name>.parquet``."""
        folder = folder.rstrip("/")
        return cls(paths={n: f"{folder}/{n}.parquet" for n in SOURCE_NAMES},
                   formats={n: "parquet" for n in SOURCE_NAMES})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        fmt = self.formats.get(name, "parquet")
        path = self.paths[name]
        if fmt == "parquet":
            return read_parquet_table(spark, path, schema)
        if fmt == "json":
            return read_json_lines(spark, path, schema)
        if fmt == "csv":
            return read_multiline_csv(spark, path, schema, escape=self.csv_escape)
        if fmt == "jdbc":
            # The first column of each declared schema is the table's key.
            df = self.database.read(spark, path, self.database.key_ranges(spark, path, schema.fieldNames()[0], self.parts))
            return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        raise ValueError(f"unknown source format {fmt!r}")

    def load(self, spark: SparkSession) -> Sources:
        dates = None
        if self.formats.get("review") == "jdbc":
            dates = self.database.query(spark, f"SELECT DISTINCT CAST(date AS DATE) AS date FROM {self.paths['review']}")
        return Sources(**{name: self.read(spark, name) for name in SOURCE_NAMES}, review_dates=dates)


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The five sources stored as Parquet files in one folder."""
    return SourceLayout.parquet_folder(source_dir).load(spark)


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table stored as a Parquet file, with its declared schema."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])
