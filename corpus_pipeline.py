"""Convert raw documents to token shards: filter by quality, deduplicate, decontaminate, mix, and encode.

Each stage's output is written to Parquet and read back by the next stage. This avoids recomputation and
limits the work lost on executor failure to the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from wokflow.llm import jobs
from wokflow.llm.decontamination import drop_contaminated
from wokflow.llm.mixing import cyclic_weights, mix_sources
from wokflow.llm.near_duplicates import drop_near_duplicates
from wokflow.llm.pretokens import tokenizer_file
from wokflow.llm.quality import filter_by_quality
from wokflow.llm.token_shards import checksum_token_shards, write_token_shards
from wokflow.operators.sizing import repartition_if_small
from wokflow.session import output_folder

# Spark config key for a new token shard directory. If unset, the shards only exist for the application's lifetime.
SHARD_DIR_CONFIG_KEY = "spark.wokflow.corpus.shards"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely to be high quality than low quality."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return mix_sources(
        docs, cyclic_weights(jobs.MIX_WEIGHTS), jobs.MIX_SHARE, jobs.MIX_EPOCHS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards, then read them back to return each document's offset, length and checksum."""
    shard_dir = output_folder(spark, spark.conf.get(SHARD_DIR_CONFIG_KEY, None))
    write_token_shards(docs, shard_dir, tokenizer_file(jobs.SHARD_TOKENIZER))
    return checksum_token_shards(spark, shard_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to a new directory under `out_dir`."""
    base_dir = output_folder(spark, out_dir)
    docs = repartition_if_small(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
