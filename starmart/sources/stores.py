"""Places that hold the warehouse for its readers: a database, or a shared folder.

Both take a full set of new tables first and replace the old ones afterwards, all
at once. Readers never find a half-loaded table, and a load that fails leaves what
was there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.readers import read_jdbc_query, read_jdbc_table


def quoted(value: object) -> str:
    """A text literal in SQL."""
    return "'" + str(value).replace("'", "''") + "'"


@dataclass
class JdbcTarget:
    """A database reached through JDBC, as a source or as the place of the warehouse."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        return read_jdbc_query(spark, self.url, sql, self.properties)

    def read(self, spark: SparkSession, table: str, ranges: list[str] | None = None) -> DataFrame:
        """A table, in one task or in one for each of ``ranges`` (conditions in SQL)."""
        return read_jdbc_table(spark, self.url, table, self.properties, predicates=ranges)

    def key_ranges(self, spark: SparkSession, table: str, key: str, parts: int) -> list[str]:
        """Conditions that cut ``table`` into about equal parts by ``key``.

        The database itself finds the split points, in its own sort order, which an
        index on the key answers. Every row meets exactly one condition, NULL keys the
        first. An empty table, or one with a single key, is one part.
        """
        firsts = self.query(spark, f"SELECT min({key}) AS first_key FROM (SELECT {key}, ntile({parts}) OVER (ORDER BY {key}) AS part "
                                   f"FROM {table} WHERE {key} IS NOT NULL) AS parted GROUP BY part ORDER BY min({key})")
        points = list(dict.fromkeys(quoted(row[0]) for row in firsts.collect()))[1:]
        if not points:
            return ["1 = 1"]
        middle = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(points, points[1:])]
        return [f"{key} < {points[0]} OR {key} IS NULL", *middle, f"{key} >= {points[-1]}"]

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.mode(mode).jdbc(self.url, table, properties=self.properties)

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements in one transaction."""
        jvm = spark.sparkContext._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.close()

    @staticmethod
    def _new(table: str) -> str:
        return f"{table}_new"

    def stage(self, df: DataFrame, table: str) -> DataFrame:
        """Load ``df`` beside the present table, and return what the database then holds."""
        self.write(df, self._new(table), "overwrite")
        return self.read(df.sparkSession, self._new(table))

    def publish(self, spark: SparkSession, tables: list[str]) -> None:
        """Put the staged tables in the place of the old ones."""
        self.execute(spark, [sql for table in tables for sql in (
            f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {self._new(table)} RENAME TO {table}")])


class FolderTarget:
    """Full sets of Parquet tables in a shared folder, the latest complete one for readers.

    A set counts once an empty file in ``published`` names it, which appears at once or
    not at all. Older sets stay, for readers that still use them; delete them when
    none does.
    """

    def __init__(self, path: str):
        self.path, self.new = path.rstrip("/"), uuid.uuid4().hex

    def _files(self, spark: SparkSession):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/published")
        return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _published(self, spark: SparkSession) -> list[str]:
        folder, files = self._files(spark)
        return sorted(found.getPath().getName() for found in files.listStatus(folder)) if files.exists(folder) else []

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{self._published(spark)[-1].split('-')[1]}/{table}")

    def stage(self, df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/{self.new}/{table}")
        return df.sparkSession.read.parquet(f"{self.path}/{self.new}/{table}")

    def publish(self, spark: SparkSession, tables: list[str]) -> None:
        """Name the staged set as the latest. ``tables`` are all that it holds."""
        folder, files = self._files(spark)
        number = int((self._published(spark) or ["0-"])[-1].split("-")[0]) + 1
        files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{self.new}"), False).close()
        self.new = uuid.uuid4().hex
