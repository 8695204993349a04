"""UTF-8 CSV with headers that round-trips quotes, line breaks, whitespace, and nulls versus empty strings.

Files, folders and streams are all read as strings, split on line feeds, and then cast to the schema,
so any mix of LF and CRLF line endings is supported.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_replace,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A null is written as an empty field and an empty string as "". Spark reads both as null unless
# `nullValue` is a sentinel that never occurs in the data. The sentinel itself is never written.
_NULL_MARKER = "null-3f9c1e7a5b2d4c68"

# Line breaks that would be mistaken for row terminators are escaped as U+FDD0 plus a letter.
# U+FDD0 is a Unicode noncharacter reserved for internal use, so other tools' files do not contain it.
_ESCAPES = [("\ufdd0", "\ufdd0e"), ("\r", "\ufdd0r"), ("\n", "\ufdd0n")]


def read_options(multiline: bool) -> dict[str, str]:
    """Return CSV reader options. `multiline` lets values span lines but limits each file to one task."""
    options = {"header": "true", "escape": '"', "nullValue": _NULL_MARKER}
    return options | {"multiLine": "true", "lineSep": "\n"} if multiline else options


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def encode_for_csv(
    df: DataFrame, partition_by: Sequence[str] = (), multiline: bool = True
) -> DataFrame:
    """Serialize nested columns as JSON and escape ambiguous line breaks (all of them, unless `multiline`)."""
    fields = [field for field in df.schema if field.name not in partition_by]
    encoded_columns = {
        field.name: to_json(field.name) for field in fields if _is_nested(field)
    }
    for field in fields:
        if field.dataType == StringType():
            text = col(field.name)
            needs_escaping = (
                text.endswith("\r")
                if multiline and field is fields[-1]
                else lit(not multiline)
            )
            escaped = when(
                needs_escaping | text.contains("\ufdd0"), _replace_all(text, _ESCAPES)
            )
            encoded_columns[field.name] = escaped.otherwise(text)
    return df.withColumns(encoded_columns)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    multiline: bool = True,
) -> None:
    """Write `df` to a CSV folder; see `encode_for_csv`."""
    writer = encode_for_csv(df, partition_by, multiline).write.options(**WRITE_OPTIONS)
    writer.partitionBy(*partition_by).csv(path, mode=mode)


def text_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a batch or stream read with `text_schema(schema)` to `schema`. Unparseable fields become null."""
    values = [raw_df[f"`{name}`"] for name in schema.names]
    # CRLF leaves a carriage return at the end of an unquoted last field, or as the only content of a blank line.
    is_blank = values[0].eqNullSafe("\r") & coalesce(*values[1:], lit(None)).isNull()
    values[-1] = when(values[-1] != "\r", regexp_replace(values[-1], r"\r\z", ""))

    def parse_field(value: Column, field: StructField) -> Column:
        if field.dataType == StringType():
            return _replace_all(
                value, [(escape, char) for char, escape in reversed(_ESCAPES)]
            )
        return (
            from_json(value, field.dataType)
            if _is_nested(field)
            else value.try_cast(field.dataType)
        )

    return (
        raw_df.filter(~is_blank)
        .select(*map(parse_field, values, schema))
        .toDF(*schema.names)
    )


def infer_schema(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> StructType:
    """Infer the schema from the header and all rows. `text_columns` stay strings to preserve values like 1.20."""
    inferred = spark.read.options(**read_options(True)).csv(
        path, inferSchema=True, ignoreTrailingWhiteSpace=True
    )
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in text_columns else f
            for f in inferred.schema
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file or folder; a byte-order mark is accepted.

    If `schema` is given, its nested columns are parsed from JSON. Otherwise, the schema is inferred
    in an extra pass.
    """
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or infer_schema(spark, path)
    )
    return cast_to_schema(
        spark.read.options(**read_options(multiline), **options).csv(
            path, text_schema(schema)
        ),
        schema,
    )
