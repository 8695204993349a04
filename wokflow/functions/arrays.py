"""Shared helpers for array column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    collect_list,
    create_map,
    expr,
    from_json,
    get,
    least,
    lit,
    map_from_arrays,
    named_struct,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark's subexpression elimination does not apply inside `transform` or `filter` lambdas, so an
    expression used in one would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def or_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def length_or_zero(values: Column | str) -> Column:
    return coalesce(array_size(values), lit(0))


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null input."""
    return or_empty(sort_array(array_distinct(array_compact(values))))


def as_structs(values: Column | str, field_name: str) -> Column:
    """Wrap each element in a struct with a single field, `field_name`."""
    return transform(values, lambda value: struct(value.alias(field_name)))


def collect_in_order(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values, including nulls, ordered by `position`. Intended for groups of bounded size."""
    entry = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_list(entry))["value"]


def mean_vector(vector_col: str, size: int) -> Column:
    """Aggregate float arrays of length `size` into their element-wise mean."""
    return expr(
        f"array({', '.join(f'float(avg({vector_col}[{i}]))' for i in range(size))})"
    )


def _last_amount_per_name(names: Column, amounts: Column) -> Column:
    """Return the last amount for each name, in order of first occurrence. Sorting avoids a scan per name."""

    def extract_last_amounts(entries: Column) -> Column:
        def get_run_boundaries(offset: int) -> Column:
            return F.filter(
                entries,
                lambda entry, i: ~entry["name"].eqNullSafe(
                    get(entries, i + offset)["name"]
                ),
            )

        runs = arrays_zip(
            get_run_boundaries(-1)["place"].alias("place"),
            get_run_boundaries(1)["amount"].alias("amount"),
        )
        return sort_array(runs)["amount"]

    positions = sequence(lit(1), array_size(names))
    entries = arrays_zip(
        names.alias("name"), positions.alias("place"), amounts.alias("amount")
    )
    return bind(sort_array(entries), extract_last_amounts)


def zip_ingredients(names: Column, amounts: Column) -> Column:
    """Return a struct of aligned `names` and `amounts` arrays, truncated to the shorter input.

    Names are deduplicated, keeping the first position and last amount of each.
    """

    def deduplicate(arrays: Column) -> Column:
        size = least(array_size(arrays["names"]), array_size(arrays["amounts"]))
        keys = F.slice(arrays["names"], 1, size)
        values = F.slice(arrays["amounts"], 1, size)
        unique_keys = array_distinct(keys)
        last_values = when(array_size(unique_keys) == size, values).otherwise(
            _last_amount_per_name(keys, values)
        )
        return struct(unique_keys.alias("names"), last_values.alias("amounts"))

    return bind(struct(names.alias("names"), amounts.alias("amounts")), deduplicate)


def ingredient_map(names: Column, amounts: Column) -> Column:
    """Build a name-to-amount map from the output of `zip_ingredients`, preserving order."""
    return bind(
        zip_ingredients(names, amounts),
        lambda pairs: map_from_arrays(pairs["names"], pairs["amounts"]),
    )


def map_value(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), key
    )


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array from a single literal; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")
