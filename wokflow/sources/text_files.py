"""Readers and writers for line-based text files: word lists, segmentation dictionaries and token corpora."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    lit,
    regexp_extract,
    split,
    when,
    xxhash64,
)

# A dictionary line is "word", "word frequency" or "word frequency tag".
_DICTIONARY_LINE_PATTERN = r"(?s)\A(.*?)(?: (-?[0-9]+)(?: [A-Za-z]+)?)?\z"


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one `word` per non-empty line. Entries are not trimmed, since a space can be a stop word."""
    return (
        spark.read.text(path)
        .select(col("value").alias("word"))
        .filter(col("word") != "")
    )


def write_word_list(words: DataFrame, path: str) -> None:
    words.select("word").write.mode("overwrite").text(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a segmentation dictionary as `(word, freq)` rows. A missing frequency defaults to 1."""
    frequency = regexp_extract("word", _DICTIONARY_LINE_PATTERN, 2)
    return read_word_list(spark, path).select(
        regexp_extract("word", _DICTIONARY_LINE_PATTERN, 1).alias("word"),
        when(frequency == "", lit(1))
        .otherwise(frequency.try_cast("bigint"))
        .alias("freq"),
    )


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Overwrite `path` with one line of space-separated `tokens` per row."""
    corpus.select(array_join("tokens", " ")).write.mode("overwrite").text(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a `tokens` array. An empty line yields an empty array."""
    return spark.read.text(path).select(
        array_remove(split("value", " "), "").alias("tokens")
    )


def write_verified_corpus(corpus: DataFrame, path: str) -> None:
    """Write the corpus and raise ValueError if it does not round-trip, e.g. when a token contains a space."""
    metrics = [
        count("*").alias("sentences"),
        F.sum(xxhash64("tokens").cast("decimal(38,0)")).alias("checksum"),
    ]
    observation = Observation()
    write_corpus(corpus.observe(observation, *metrics), path)
    if (
        read_corpus(corpus.sparkSession, path).agg(*metrics).first().asDict()
        != observation.get
    ):
        raise ValueError(f"the corpus at {path} does not read back as it was written")
