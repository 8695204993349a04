"""Helpers for comparing results as unordered multisets of rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return list(result)


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def group_rows(rows: DataFrame | Iterable[dict], *keys: str) -> dict:
    """Group rows by a single key value, or by a tuple of values when given multiple keys."""
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def group_ranked_rows(rows: DataFrame | Iterable[dict], key: str) -> dict:
    """Group rows by key, sort each group by rank, and assert that ranks are consecutive from 1."""
    groups = {
        value: sorted(group, key=lambda row: row["rank"])
        for value, group in group_rows(rows, key).items()
    }
    for group in groups.values():
        assert [row["rank"] for row in group] == list(range(1, len(group) + 1))
    return groups


def _sort_key(row: dict) -> str:
    return repr(
        [row[column] for column in sorted(row) if not isinstance(row[column], float)]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match in any order, with a rounding tolerance for floating-point columns."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        is_equal = row.keys() == expected_row.keys() and all(
            _values_equal(row[column], expected_row[column]) for column in row
        )
        assert (
            is_equal
        ), f"of {len(actual)} and {len(expected)} rows, these differ first:\n{row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function(col("value")).alias("result")))
    ]
