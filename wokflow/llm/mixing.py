"""Mix sources to target weights using hash-threshold sampling, without sorting any documents.

Each document gets a sampling key (the `lot` column), a hash of its id and text. A source sampled at 1.4
times its word count contributes every document once, plus a second copy of those whose key is below the
threshold that covers 0.4 of its words. A histogram over the keys' leading bits locates the bucket containing
that threshold, and only that bucket is refined further. Thresholds for increasing budgets are nested, so a
larger mix is a superset of every smaller one.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wokflow.llm.text import WORD, count_matches, document_id, text_or_empty
from wokflow.operators.joins import broadcast_if_small
from wokflow.session import materialize_parquet

# Adds a `weight` column to a DataFrame with one row per source and the columns `source` and `source_size`.
WeightFn = Callable[[DataFrame], DataFrame]

_SAMPLING_KEY_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(weights: dict[str | None, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(pattern: Sequence[float]) -> WeightFn:
    """Assign weights by cycling through `pattern`, with sources in code-point order and nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        pattern
    )
    return lambda sources: sources.withColumn(
        "weight", lit([float(weight) for weight in pattern])[index]
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _lot(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), document_id(), text_or_empty()), 64 - _SAMPLING_KEY_BITS
    )


def _compute_sizes_and_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    word_count = count_matches(text_or_empty(), WORD)
    columns = {
        "doc_id": document_id(),
        "origin": _source_join_key(),
        "lot": _lot(seed),
        "size": word_count,
    }
    return materialize_parquet(
        docs.select(*[column.alias(name) for name, column in columns.items()])
    )


def _compute_targets(
    keyed_docs: DataFrame,
    weight_fn: WeightFn,
    shares: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute target word counts per source and share, capped at `max_epochs` with the excess redistributed by weight."""
    sources = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = weight_fn(sources.withColumn("source", col("origin.source")))
    sources = sources.withColumn(
        "share", explode(lit(sorted({float(share) for share in shares})))
    )
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)

    # Water-filling: sources reach their caps in order of cap / weight. Each source gives a candidate level
    # (words per unit weight) by assuming only the preceding sources are capped. The maximum is the true level.
    share_window = Window.partitionBy("share")
    running_window = share_window.orderBy(
        try_divide(cap, weight), "source"
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = col("share") * F.sum("source_size").over(share_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(share_window) - (
        F.sum(weight).over(running_window) - weight
    )
    levels = sources.withColumn(
        "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
    )
    target = least(cap, weight * F.max("level").over(share_window))
    targets = levels.select("origin", "share", "source_size", target.alias("target"))
    return targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )


def _refine_thresholds(
    keyed_docs: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Bucket sampling keys by their bits above `shift` and narrow each search to the bucket containing its threshold."""
    buckets = keyed_docs.groupBy(
        "origin", "share", shiftright("lot", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("lot").alias("low"),
        F.max("lot").alias("high"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("origin", "share").orderBy("bucket")
    )
    buckets = buckets.withColumn("before", cumulative_words - col("words"))
    joined = searches.drop("words", "low", "high").join(buckets, ["origin", "share"])
    missing_words = col("missing") - col("before")
    boundary_buckets = joined.filter(
        (missing_words >= 0) & (missing_words < col("words"))
    )
    return boundary_buckets.withColumn("missing", missing_words).select(
        *searches.columns
    )


def _compute_quotas(
    keyed_docs: DataFrame,
    weight_fn: WeightFn,
    shares: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute `target`, full `epochs` and `threshold` per source and share. Keys below the threshold get an extra copy."""
    # Each search tracks the key range containing the threshold (`low` to `high`), its `words`, and the words still `missing`.
    full_range = {
        "low": lit(0).cast("long"),
        "high": lit((1 << _SAMPLING_KEY_BITS) - 1),
        "words": col("source_size"),
    }
    missing_words = col("target") - col("epochs") * col("source_size")
    searches = materialize_parquet(
        _compute_targets(keyed_docs, weight_fn, shares, max_epochs).withColumns(
            full_range | {"missing": missing_words}
        )
    )
    is_converged = (col("low") == col("high")) | (col("missing") <= 0)
    converged = [searches.filter(is_converged)]
    for shift in range(_SAMPLING_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        searches = searches.filter(~is_converged)
        if searches.isEmpty():
            break
        ranges = broadcast_if_small(searches.select("origin", "share", "low", "high"))
        docs_in_range = keyed_docs.join(ranges, "origin").filter(
            col("lot").between(col("low"), col("high"))
        )
        searches = materialize_parquet(
            _refine_thresholds(docs_in_range, searches, shift)
        )
        converged.append(searches.filter(is_converged))
    # Include the boundary key only if that brings the total closer to the target.
    threshold = col("low") + (2 * col("missing") > col("words")).cast("long")
    quotas = reduce(DataFrame.union, converged).withColumn("threshold", threshold)
    return broadcast_if_small(
        quotas.select("origin", "share", "source_size", "target", "epochs", "threshold")
    )


def _copy_count() -> Column:
    return col("epochs") + (col("lot") < col("threshold")).cast("long")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    shares: Sequence[float],
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document's copy count in each mix: `(doc_id, source, share, size, source_size, target, copies)`.

    A mix contains `share` times the total word count, allocated by weight across the values of the
    `source` column. Documents are never split, so a source misses its target by at most half a document.
    Only the per-source aggregates go through a single task, never the documents.

    Null is treated as a regular source, and null or empty text has size 0. Every row gets a result, even with
    a null id. Duplicate rows share a sampling key and count as one large document. Empty input returns no rows.
    """
    keyed_docs = _compute_sizes_and_sampling_keys(docs, seed)
    plan = keyed_docs.join(
        _compute_quotas(keyed_docs, weight_fn, shares, max_epochs), "origin"
    ).withColumn("copies", _copy_count())
    return plan.select(
        "doc_id", "origin.source", "share", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    share: float,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated by its `plan_mix` copy count. Texts are filtered map-side."""
    quotas = _compute_quotas(
        _compute_sizes_and_sampling_keys(docs, seed), weight_fn, [share], max_epochs
    )
    rows = docs.select(
        struct("*").alias("row"),
        _source_join_key().alias("origin"),
        _lot(seed).alias("lot"),
    )
    repeats = explode(array_repeat(lit(0), _copy_count().cast("int")))
    return rows.join(quotas, "origin").select("row", repeats).select("row.*")
