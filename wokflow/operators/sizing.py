"""Partition sizing for expensive operations."""

import math

from pyspark.sql import DataFrame

# Below this many bytes per core, a scan or a coalesced shuffle produces fewer partitions than cores.
_SMALL_INPUT_BYTES_PER_CORE = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    df: DataFrame, bytes_per_core: int = _SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; return a large one unchanged."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if estimated_bytes(df) < cores * bytes_per_core else df


def choose_fit_partition_count(n_rows: int, smallest: int, largest: int) -> int:
    """Return the partition count for an iterative fit, given the `smallest` and `largest` partition size in rows.

    Each iteration scans every partition and then exchanges one model-sized update per partition.
    The square root balances the two costs and does not depend on the cluster, so fits are reproducible.
    A power of two leaves few cores idle in an iteration's last wave of tasks.
    """
    return 2 ** math.ceil(
        math.log2(max(2, math.sqrt(n_rows / smallest), n_rows / largest))
    )
