"""Read and write relational tables through Spark's JDBC source. Values are sent as bound parameters."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import IntegralType

from wokflow.session import materialize

SETTINGS_PREFIX = "spark.wokflow.database."

# Appended rows are hashed evenly into this many shards, so reads can be partitioned without a numeric key.
_N_SHARDS = 1024
_TRACKING_COLUMNS = ["append_id", "line", "shard"]


def _has_tracking_columns(df: DataFrame) -> bool:
    return set(_TRACKING_COLUMNS) <= set(df.columns)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection `properties` and maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Read `spark.wokflow.database.url`, `.connections` and any JDBC properties, such as `.user`."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to the JDBC address of the database"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to `table`, creating the table if needed. Each partition is committed in one transaction.

        A task that fails just after committing writes its partition again on retry. In tables created here,
        each row gets a stable `append_id` and `line`, so `read` can drop retry duplicates while keeping
        legitimately identical rows. Externally created tables keep their schema and may get duplicates.
        """
        row_ids = {
            "append_id": lit(secrets.randbits(63)).cast("bigint"),
            "line": monotonically_increasing_id(),
        }
        tracked = materialize(df.withColumns(row_ids)).withColumn(
            "shard", pmod(xxhash64("line"), lit(_N_SHARDS))
        )
        tracked.limit(0).write.jdbc(self.url, table, "ignore", dict(self.properties))
        output = tracked.repartition(self.connections, "line")
        if not _has_tracking_columns(self._whole(df.sparkSession, table)):
            output = output.drop(*_TRACKING_COLUMNS)
        output.write.jdbc(self.url, table, "append", dict(self.properties))

    def _whole(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read `table`, in parallel if it has an integer column to partition on. Filters are pushed down."""
        df = self._whole(spark, table)
        if _has_tracking_columns(df):
            return (
                self.scan(spark, table, "shard", 0, _N_SHARDS)
                .distinct()
                .drop(*_TRACKING_COLUMNS)
            )
        column = next(
            (
                field.name
                for field in df.schema
                if isinstance(field.dataType, IntegralType)
            ),
            None,
        )
        if column is None:
            return df
        quoted = self._quoted(spark, column)
        low, high = self._whole(
            spark,
            f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) limits",
        ).first()
        return (
            self.scan(spark, table, column, low, high)
            if low is not None and high - low < 2**63
            else df
        )

    def read_joined(
        self, spark: SparkSession, table: str, other: str, key: str, column: str
    ) -> DataFrame:
        """Read `table` with `column` from `other`, joining on `key` in the database to allow filter pushdown."""
        key = self._quoted(spark, key)
        column = self._quoted(spark, column)
        return self._whole(
            spark,
            f"(SELECT a.*, b.{column} FROM {table} a JOIN {other} b ON a.{key} = b.{key}) joined",
        )

    def scan(
        self, spark: SparkSession, table: str, column: str, low: int, high: int
    ) -> DataFrame:
        """Read all of `table`, range-partitioned on a numeric `column` with approximate bounds `low` and `high`."""
        return spark.read.jdbc(
            self.url,
            table,
            column,
            low,
            high,
            self.connections,
            properties=dict(self.properties),
        )
