"""Validate JSON values against JSON Schemas, both stored in variant columns, using only built-in functions.

Supported at any depth: type, const, enum, minimum, maximum, exclusiveMinimum, exclusiveMaximum, minLength,
maxLength, minItems, maxItems, required, properties, additionalProperties and items. Other keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from wokflow.functions.arrays import bind, map_value, or_empty

_OBJECT_TYPE = "map<string, variant>"
_STATE_SCHEMA = "struct<todo array<struct<path string, value variant, schema variant>>, violations array<string>>"

# Maps the first character of a JSON value to its type; any other character indicates a number.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _get_numeric_bound(node: Column, name: str) -> Column:
    """Return a keyword's value if numeric, else null. Older drafts use booleans, which a cast would read as 0 or 1."""
    return to_json(_get_keyword(node, name, "variant")).try_cast("double")


def _node_violations(node: Column, json_text: Column) -> Column:
    """Return a node's violations without validating its children. `json_text` is its serialized value."""
    value = node["value"]
    json_type = coalesce(
        map_value(json_text.substr(1, 1), _TYPES_BY_FIRST_CHAR), lit("number")
    )
    number = when(json_type == "number", value.try_cast("double"))
    length = when(json_type == "string", F.length(value.try_cast("string")))
    n_items = when(json_type == "array", array_size(value.try_cast("array<variant>")))
    allowed_types = coalesce(
        _get_keyword(node, "type", "array<string>"),
        array(_get_keyword(node, "type", "string")),
    )
    is_allowed_integer = array_contains(allowed_types, "integer") & (
        number % 1
    ).eqNullSafe(0)
    too_low = (number < _get_numeric_bound(node, "minimum")) | (
        number <= _get_numeric_bound(node, "exclusiveMinimum")
    )
    too_high = (number > _get_numeric_bound(node, "maximum")) | (
        number >= _get_numeric_bound(node, "exclusiveMaximum")
    )
    violation_conditions = {
        "unexpected": to_json(node["schema"]) == "false",
        "wrong_type": ~(array_contains(allowed_types, json_type) | is_allowed_integer),
        "wrong_constant": to_json(_get_keyword(node, "const", "variant")) != json_text,
        "not_in_enum": ~exists(
            _get_keyword(node, "enum", "array<variant>"),
            lambda choice: to_json(choice) == json_text,
        ),
        "out_of_range": too_low | too_high,
        "wrong_length": ~length.between(
            _get_numeric_bound(node, "minLength"), _get_numeric_bound(node, "maxLength")
        ),
        "wrong_size": ~n_items.between(
            _get_numeric_bound(node, "minItems"), _get_numeric_bound(node, "maxItems")
        ),
    }
    violations = array(
        *[
            when(condition, concat(lit(f"{name} "), node["path"]))
            for name, condition in violation_conditions.items()
        ]
    )
    missing_keys = array_except(
        _get_keyword(node, "required", "array<string>"),
        map_keys(value.try_cast(_OBJECT_TYPE)),
    )
    required_violations = transform(
        missing_keys, lambda name: concat(lit("missing "), node["path"], lit("."), name)
    )
    return F.filter(
        concat(violations, or_empty(required_violations)),
        lambda violation: violation.isNotNull(),
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object field or array element that has an applicable subschema."""

    def build_child(path_suffix: Column, value: Column, schema: Column) -> Column:
        return struct(
            concat(node["path"], path_suffix).alias("path"),
            value.alias("value"),
            schema.alias("schema"),
        )

    def build_field_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        schema = coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return build_child(concat(lit("."), entry["key"]), entry["value"], schema)

    def build_element_node(value: Column, index: Column) -> Column:
        return build_child(
            concat(lit("["), index, lit("]")),
            value,
            _get_keyword(node, "items", "variant"),
        )

    fields = transform(
        map_entries(node["value"].try_cast(_OBJECT_TYPE)), build_field_node
    )
    elements = transform(node["value"].try_cast("array<variant>"), build_element_node)
    return F.filter(
        coalesce(fields, elements, array()), lambda child: child["schema"].isNotNull()
    )


def schema_violations(value: Column, schema: Column) -> Column:
    """Validate `value` against `schema` (both variants), returning one message per violation, e.g. `wrong_type $.limit`."""

    def validate_level(state: Column, _: Column) -> Column:
        level_violations = transform(
            state["todo"],
            lambda node: bind(
                to_json(node["value"]),
                lambda json_text: _node_violations(node, json_text),
            ),
        )
        children = flatten(transform(state["todo"], _child_nodes))
        return struct(
            children.alias("todo"),
            concat(state["violations"], flatten(level_violations)).alias("violations"),
        )

    # The number of opening braces is an upper bound on the schema's nesting depth.
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    initial_state = struct(array(struct(lit("$"), value, schema)), array()).cast(
        _STATE_SCHEMA
    )
    return aggregate(levels, initial_state, validate_level)["violations"]
