"""Jobs that run each operator on the full `documents`, `benchmark` and `conversations` tables in a directory.

Each job reports on every document and replaces long outputs with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wokflow.llm.chat_format import format_conversations
from wokflow.llm.decontamination import find_contamination
from wokflow.llm.language_model import train_language_model
from wokflow.llm.mixing import cyclic_weights, plan_mix
from wokflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from wokflow.llm.pretokens import tokenizer_file
from wokflow.llm.quality import assess_quality
from wokflow.llm.repeats import remove_repeats
from wokflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wokflow.llm.token_counts import count_document_tokens
from wokflow.llm.token_shards import checksum_token_shards, write_token_shards
from wokflow.operators.sizing import repartition_if_small
from wokflow.session import output_folder
from wokflow.sources.tables import Inputs, Source

SHARD_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# The mix targets 1.5x the corpus size, assigns these weights round-robin, and caps each source at two epochs.
MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 2

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def _read_table(spark: SparkSession, inputs: Source, table: str) -> DataFrame:
    return spark.read.parquet(Inputs.of(inputs).path(table))


def _read_documents(spark: SparkSession, inputs: Source) -> DataFrame:
    return repartition_if_small(
        _read_table(spark, inputs, "documents"), _MIN_SPLIT_BYTES
    )


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def token_shards(
    spark: SparkSession,
    inputs: Source,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write Simple-8b token shards, read them back, and report each document's location and checksum."""
    shard_dir = f"{output_folder(spark, out_dir)}/token_shards"
    write_token_shards(
        _read_table(spark, inputs, "documents"),
        shard_dir,
        tokenizer_file(SHARD_TOKENIZER, tokenizer_dir),
    )
    return checksum_token_shards(spark, shard_dir)


def near_duplicates(spark: SparkSession, inputs: Source) -> DataFrame:
    """Cluster documents that share 80% of their four-word shingles, and select one representative per cluster."""
    return find_near_duplicates(
        _read_documents(spark, inputs), SimilarityConfig(shingle_words=4)
    )


def document_quality(spark: SparkSession, inputs: Source) -> DataFrame:
    """Estimate each document's probability of being high quality, using rule accuracies learned without labels."""
    return assess_quality(_read_documents(spark, inputs))


def source_mix(spark: SparkSession, inputs: Source) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    plan = plan_mix(
        _read_documents(spark, inputs),
        cyclic_weights(MIX_WEIGHTS),
        [MIX_SHARE],
        MIX_EPOCHS,
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, inputs: Source) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    contamination = find_contamination(
        _read_documents(spark, inputs), _read_table(spark, inputs, "benchmark")
    )
    item_cols = size("items").cast("long").alias("n_items"), _list_digest(
        col("items")
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def token_counts(
    spark: SparkSession, inputs: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    counts = count_document_tokens(
        _read_documents(spark, inputs), tokenizer_file(COUNT_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, inputs: Source) -> DataFrame:
    """List the credentials in each document, whether in plain text or under one or more layers of encoding."""

    def format_findings(findings: Column) -> Column:
        return transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["layers"]) == 0
    )
    return find_secrets(_read_documents(spark, inputs)).select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        _list_digest(format_findings(plaintext_findings)).alias("base_sha256"),
        array_join(format_findings(col("findings")), ",").alias("spans"),
    )


def chat_transcripts(spark: SparkSession, inputs: Source) -> DataFrame:
    """Format each conversation as canonical JSON, with tool calls linked and validated against the `tools` table."""
    return format_conversations(
        _read_table(spark, inputs, "conversations"), _read_table(spark, inputs, "tools")
    )


def language_model_scores(spark: SparkSession, inputs: Source) -> DataFrame:
    """Train a hidden Markov language model on 90% of the documents, then score all of them."""
    docs = _read_documents(spark, inputs)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    model = train_language_model(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, inputs: Source) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and report on the remaining text."""
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    deduplicated = remove_repeats(_read_documents(spark, inputs))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
