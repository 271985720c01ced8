"""Parallel reads from and appends to a relational database over JDBC."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.constraints import conform_to_schema
from holdfast.schemas import TableSpec

SETTING_PREFIX = "spark.holdfast.jdbc."
ROWS_PER_PARTITION = 250_000
FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` holds Spark's JDBC options and is excluded from `repr`.

    `connections` is the maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a `Database` from the session's `spark.holdfast.jdbc.*` settings, such as `url`."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"Set {SETTING_PREFIX}url to reach the source database")
        max_connections = int(options.pop("connections", cls.connections))
        return cls(spark, options, max_connections)

    def count(self, query: str) -> int:
        """Return the row count of `query`, pushing the count down to the database."""
        return int(
            self._select(f"SELECT COUNT(*) AS n FROM ({query}) counted").first()[0]
        )

    def read(self, spec: TableSpec, query: str | None = None) -> DataFrame:
        """Read a table, or a query with the same columns, in parallel by primary key range.

        The outer ranges are unbounded and the first includes null keys, so each row is read once.
        """
        query = query or build_select_query(spec)
        min_key, max_key, row_count = self._select(
            f"SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi, COUNT(*) AS n "
            f"FROM ({query}) bounded"
        ).first()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(row_count / ROWS_PER_PARTITION),
        )
        df = self._select(
            query,
            partitionColumn=spec.key,
            lowerBound=int(min_key or 0),
            upperBound=int(max_key or 0),
            numPartitions=min(num_partitions, self.connections),
        )
        return conform_to_schema(df.toDF(*spec.columns), spec)

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to `table`, matching columns by name and creating the table if needed."""
        options = {**self.options, "dbtable": table, "numPartitions": self.connections}
        df.write.format("jdbc").options(**options).mode("append").save()

    def _select(self, query: str, **options: object) -> DataFrame:
        options = {"fetchsize": FETCH_SIZE, **self.options, **options}
        return self.spark.read.format("jdbc").load(
            dbtable=f"({query}) selected", **options
        )


def build_select_query(spec: TableSpec) -> str:
    """Build a SELECT statement for the table's declared columns."""
    return f"SELECT {', '.join(spec.columns)} FROM {spec.name}"
