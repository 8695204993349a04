"""Parquet input tables that can be read from Spark, DuckDB and plain Python."""

import datetime
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wokflow.sources.schemas import SCHEMAS


def march_timestamp(
    day: int, hour: int = 12, microsecond: int = 0
) -> datetime.datetime:
    return datetime.datetime(2024, 3, day, hour, microsecond=microsecond)


class Tables:
    """A collection of named Parquet tables stored under `folder`."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)

    def names(self) -> list[str]:
        return [name for name in SCHEMAS if self._path(name).exists()]

    def add(self, name: str, rows: Iterable[dict]) -> "Tables":
        """Append `rows` to the table as a new Parquet file. Missing columns default to null."""
        path = self._path(name)
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        # Write to a hidden file and rename atomically so a running stream never reads a partial file.
        pq.write_table(table, path / ".arriving")
        (path / ".arriving").rename(
            path / f"delivery-{len(list(path.iterdir()))}.parquet"
        )
        return self

    def copy_from(self, source: "Tables", *names: str) -> "Tables":
        for name in names:
            self.add(name, source.rows(name))
        return self

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self._path(name)).to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in self.names():
                connection.register(name, pq.read_table(self._path(name)))
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def _path(self, name: str) -> Path:
        return Path(self.folder, f"{name}.parquet")
