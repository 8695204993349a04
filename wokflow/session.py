"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wokflow.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed partitions at runtime. Text processing is CPU-heavy, so spread even small shuffles over all cores.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Collected lists are short, so many groups fit in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Speed up plan construction and reuse compiled generated code across streams and jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Deduplication state for photo ids grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# TCP adds about 40 ms to every Python task. Local only: cluster work paths may be too long for Unix sockets.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}

_MAX_CONCURRENT_ACTIONS = 5


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs; if `master` is omitted, spark-submit supplies it."""
    defaults = SETTINGS | (
        _LOCAL_SETTINGS if master and master.startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("wokflow").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{files.qualify_path(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = f"file://{tempfile.gettempdir()}/wokflow-{uuid.uuid4().hex}"
        sc.setCheckpointDir(files.make_temporary_folder(spark, temp_dir))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is cheap to reuse and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Checkpoints:
    """Tracks temporary checkpoints for explicit cleanup. Spark would otherwise keep them until garbage collection."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[str] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        checkpointed = materialize(df)
        self._written.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return checkpointed

    def release(self) -> None:
        """Delete all tracked checkpoints. Their DataFrames must not be read afterwards."""
        while self._written:
            files.remove_own_folder(self._spark, self._written.pop())


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet for column pruning and accurate size statistics.

    A checkpoint inherits its source plan's size estimate, which iterative joins inflate without bound.
    """
    spark = df.sparkSession
    path = f"{output_folder(spark, None)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently, since a single action leaves the cluster idle between stages."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new folder in shared storage that is deleted on application exit."""
    if out_dir is not None:
        return str(out_dir)
    return files.make_temporary_folder(
        spark, f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )
