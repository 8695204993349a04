"""Read flat recipe exports (CSV with headers) in this library's format or the legacy one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, monotonically_increasing_id, when
from pyspark.sql.types import StringType, StructType

from wokflow.functions.literals import encode_dictionary
from wokflow.session import materialize
from wokflow.sources.csv_files import infer_schema, read_csv
from wokflow.sources.schemas import SCHEMAS


def _ingredients_to_dict(ingredients: Column) -> Column:
    """Convert this library's JSON ingredient arrays to the legacy name-to-amount dictionary format."""
    entries = from_json(ingredients, "array<struct<ingredient string, amount string>>")
    dict_literal = encode_dictionary(entries["ingredient"], entries["amount"])
    return when(ingredients.startswith("["), dict_literal).otherwise(ingredients)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into the `recipes_csv` schema, matching columns by name and ignoring extras.

    Types are inferred, but names, descriptions and display counts stay strings.
    If there is no `row_id` column, `doc_id` is used; if both are missing, ids are generated.
    """
    target_schema = StructType.fromDDL(SCHEMAS["recipes_csv"])
    source_schema = infer_schema(
        spark,
        path,
        [field.name for field in target_schema if field.dataType == StringType()],
    )
    df = read_csv(spark, path, source_schema).withColumn(
        "ingredients", _ingredients_to_dict(col("ingredients"))
    )
    if "row_id" not in df.columns:
        df = df.withColumnRenamed("doc_id", "row_id")
    if "row_id" not in df.columns:
        df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    return df.select(
        *[
            df[field.name].try_cast(field.dataType).alias(field.name)
            for field in target_schema
        ]
    )
