"""Versioned snapshot and upsert tables that support reads during writes.

Each change is written to a new version directory. Readers only see committed versions, so an
interrupted write leaves the table unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wokflow.session import empty_dataframe
from wokflow.sources import files

_PREFIX = "version-"


def _version_path(path: str, version: int) -> str:
    return f"{path}/{_PREFIX}{version}"


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix(_PREFIX))
        for name in files.list_names(spark, path)
        if name.startswith(_PREFIX)
    ]


def _latest_complete_version(spark: SparkSession, path: str) -> int | None:
    versions_desc = sorted(_list_versions(spark, path), reverse=True)
    return next(
        (
            version
            for version in versions_desc
            if files.is_write_complete(spark, _version_path(path, version))
        ),
        None,
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest committed snapshot, or return None if there is none."""
    version = _latest_complete_version(spark, path)
    return None if version is None else spark.read.parquet(_version_path(path, version))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot and return a DataFrame backed by it. Earlier versions are retained."""
    snapshot_path = _version_path(
        path, max(_list_versions(df.sparkSession, path), default=-1) + 1
    )
    df.write.parquet(snapshot_path)
    return df.sparkSession.read.schema(df.schema).parquet(snapshot_path)


class MergedTable:
    """A keyed merge-on-read table whose amortized upsert cost scales with batch size, not table size.

    `merge_fn` reduces any mix of existing and new rows to one row per key, and must be commutative and
    associative. Each batch is stored as a separate version. To limit the versions merged on read, every
    8th version (by default) compacts the previous 7, every 64th the previous 63, and so on, so a row is
    rewritten only a logarithmic number of times. Version 0 holds the initial rows, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        fold_every: int = 8,
    ):
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self._spark = spark
        self.path = path
        self._schema = schema
        self._merge = merge_fn
        self._fold_every = fold_every
        self._written: set[int] = set()

    def exists(self) -> bool:
        return _latest_complete_version(self._spark, self.path) is not None

    def has_batch(self, batch_id: int) -> bool:
        return (_latest_complete_version(self._spark, self.path) or 0) > batch_id

    def read(self) -> DataFrame:
        versions = self._covering(_latest_complete_version(self._spark, self.path) or 0)
        versions += (
            [0]
            if files.is_write_complete(self._spark, _version_path(self.path, 0))
            else []
        )
        return (
            self._merge(self._scan(versions))
            if len(versions) > 1
            else self._scan(versions)
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from `df`. This is a no-op if the table already exists."""
        if not self.exists():
            self._write(df, 0)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch (IDs start at 0). Replaying the last batch after a restart is a no-op."""
        latest_version = _latest_complete_version(self._spark, self.path) or 0
        version = batch_id + 1
        if version == latest_version:
            return
        if version != latest_version + 1:
            raise ValueError(
                f"{self.path} expects batch {latest_version}, not {batch_id}; it has lost its checkpoint or data"
            )
        active_versions = self._covering(latest_version)
        if versions_to_compact := [
            v for v in active_versions if v not in self._covering(version)
        ]:
            df = self._scan(versions_to_compact).unionByName(df)
            # Delete previously compacted versions, which get no new readers. Retain those written by earlier runs.
            for obsolete_version in self._written.difference(active_versions):
                files.remove_own_folder(
                    self._spark, _version_path(self.path, obsolete_version)
                )
            self._written.intersection_update(active_versions)
        self._write(df, version)
        self._written.add(version)

    def _covering(self, version: int) -> list[int]:
        """Return the versions that together contain every batch up to `version` exactly once."""
        versions, span = [], 1
        while version > 0:
            versions.append(version)
            while version % (span * self._fold_every) == 0:
                span *= self._fold_every
            version -= span
        return versions

    def _scan(self, versions: list[int]) -> DataFrame:
        if not versions:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[_version_path(self.path, version) for version in versions]
        )

    def _write(self, df: DataFrame, version: int) -> None:
        self._merge(df).write.parquet(
            _version_path(self.path, version), mode="overwrite"
        )
