"""Tokenized corpora built from the recipe export: one for keywords and three for word vectors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    transform,
    when,
)

from wokflow.functions.arrays import or_empty
from wokflow.functions.literals import decode_dictionary, decode_list
from wokflow.functions.numerals import spell_numbers
from wokflow.functions.text import (
    clean_ingredient_name,
    strip_brackets,
    strip_characters,
    strip_step_number,
    to_half_width,
)
from wokflow.operators.segmentation import Segmenter
from wokflow.operators.sizing import repartition_if_small


def filter_described_recipes(export: DataFrame) -> DataFrame:
    """Return the rows that have a name and a description, as input for the keyword jobs."""
    return export.select("row_id", "recipe_id", "recipe_name", "description").dropna()


def build_keyword_corpus(
    export: DataFrame, segmenter: Segmenter, with_pieces: bool = False
) -> DataFrame:
    """Strip non-word characters from each described recipe's `description` and segment it into `tokens`."""
    cleaned = repartition_if_small(filter_described_recipes(export)).withColumn(
        "description", strip_characters("description")
    )
    return segmenter.segment(cleaned, ["row_id"], col("description"), with_pieces)


def _drop_incomplete_rows(export: DataFrame, column: str) -> DataFrame:
    return repartition_if_small(export.dropna().select("row_id", "recipe_id", column))


def _normalize_prose(half_width_text: Column) -> Column:
    """Remove bracketed text and non-word characters. Numbers are spelled out first because digits are stripped."""
    return strip_characters(spell_numbers(strip_brackets(half_width_text)))


def build_ingredient_corpus(export: DataFrame) -> DataFrame:
    """Build one sentence per complete row, with each cleaned ingredient name as a single token."""
    names = transform(
        decode_dictionary(col("ingredients"))["names"], clean_ingredient_name
    )
    tokens = or_empty(array_compact(names))
    return _drop_incomplete_rows(export, "ingredients").select(
        "row_id", "recipe_id", tokens.alias("tokens")
    )


def build_step_corpus(export: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Tokenize each complete row's steps as one sentence. Tokens never cross step boundaries."""
    steps = transform(
        decode_list(col("steps")),
        lambda step: _normalize_prose(strip_step_number(to_half_width(step))),
    )
    return segmenter.segment(
        _drop_incomplete_rows(export, "steps"), ["row_id"], array_join(steps, " ")
    ).drop("steps")


def build_description_corpus(export: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Tokenize each complete row's description as one sentence."""
    text = _normalize_prose(to_half_width("description"))
    return segmenter.segment(
        _drop_incomplete_rows(export, "description"), ["row_id"], text
    ).drop("description")


def _summarize_corpus(name: str, corpus: DataFrame, min_count: int) -> DataFrame:
    # Each document is counted once: an empty one yields one null-token row, and any other one row at position 0.
    token_counts = corpus.select(
        posexplode_outer("tokens").alias("pos", "token")
    ).groupBy("token")
    token_counts = token_counts.agg(
        count("token").alias("uses"),
        count_if(coalesce("pos", lit(0)) == 0).alias("starts"),
    )
    summary = token_counts.agg(
        lit(name).alias("corpus"),
        F.sum("starts").alias("n_documents"),
        F.sum(when(col("token").isNull(), col("starts"))).alias("n_empty"),
        F.sum("uses").alias("n_tokens"),
        count("token").alias("n_terms"),
        count_if(col("uses") >= min_count).alias("n_frequent"),
    )
    return summary.fillna(0)


def corpus_stats(corpora: dict[str, DataFrame], min_count: int) -> DataFrame:
    """Compute exact size and vocabulary statistics in a single pass over each named corpus."""
    return reduce(
        DataFrame.unionByName,
        [
            _summarize_corpus(name, corpus, min_count)
            for name, corpus in corpora.items()
        ],
    )
