"""Detect benchmark contamination in training documents and remove the affected passages or documents.

Hashes of the benchmark's word windows (n-grams) are broadcast, so every document window is probed map-side.
Only hash matches are converted to text and verified against the benchmark, which rules out hash collisions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wokflow.functions.arrays import bind, or_empty
from wokflow.llm.text import (
    count_matches,
    document_key,
    lower_ascii,
    positions_to_spans,
    text_or_empty,
    extract_words,
)
from wokflow.operators.joins import broadcast_if_small, lookup_join
from wokflow.session import materialize_parquet

# Words consist of ASCII alphanumerics and any non-ASCII characters. Matching is case-insensitive for ASCII only.
_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
_WORD_PATTERN = f"[{_WORD_CHARACTERS}]+"
_SEPARATOR_PATTERN = f"[^{_WORD_CHARACTERS}]*"

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# About 130 MB as a hash table. Larger benchmarks are split into chunks, each requiring one scan of the documents.
MAX_BROADCAST_WINDOWS = 4_000_000


def _explode_windows(df: DataFrame, max_width: int) -> DataFrame:
    """Explode `words` into one row per sliding window of `width` words, with its `start` and `probe` hash.

    The hash is fully case-insensitive, which is faster than ASCII-only lowercasing and adds no false negatives.
    """
    hashes = col("hashes")
    start = col("start")
    width = col("width")
    starts = when(size(hashes) >= width, sequence(lit(0), size(hashes) - width))
    probe = xxhash64(
        *[when(width > offset, hashes[start + offset]) for offset in range(max_width)]
    )
    return df.withColumn("start", explode(starts)).withColumn("probe", probe)


def _with_words(df: DataFrame, key_col: Column) -> DataFrame:
    tokenized = df.select(
        key_col, extract_words(text_or_empty(), _WORD_PATTERN).alias("words")
    )
    return tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(lower(word)))
    )


def _window_text() -> Column:
    return lower_ascii(
        array_join(F.slice("words", col("start") + 1, col("width")), " ")
    ).alias("window")


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `window` in the `(item_id, text)` benchmark, with the `items` that contain it.

    An item shorter than `window_words` yields a single window, and an item with no words yields none.
    """
    items = _with_words(benchmark, col("item_id").cast("string").alias("item"))
    items = items.withColumn(
        "width", least(greatest(size("words"), lit(1)), lit(window_words))
    )
    windows = _explode_windows(items, window_words).groupBy(
        _window_text(), "width", "probe"
    )
    return windows.agg(sort_array(collect_set("item")).alias("items"))


def _find_verified_hits(
    docs: DataFrame, windows: DataFrame, max_broadcast_windows: int
) -> DataFrame:
    """Return one row per occurrence of a benchmark window in a document. `windows` must be materialized."""
    n_windows, widths = windows.agg(count("*"), collect_set("width")).first()
    widths = widths or [1]
    tokenized = _with_words(docs, document_key().alias("key")).withColumn(
        "width", explode(lit(widths))
    )
    probes = _explode_windows(tokenized, max(widths))
    n_chunks = max(1, math.ceil(n_windows / max_broadcast_windows))

    def find_candidates(chunk: int) -> DataFrame:
        hash_set = windows.filter(pmod("probe", lit(n_chunks)) == chunk).select("probe")
        hits = probes.join(broadcast(hash_set), "probe", "left_semi")
        return materialize_parquet(
            hits.select(
                "key", size("words").alias("n_words"), "start", "width", _window_text()
            )
        )

    candidates = reduce(DataFrame.union, map(find_candidates, range(n_chunks)))
    return lookup_join(candidates, windows.select("window", "items"), ["window"])


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_windows: int
) -> DataFrame:
    """Return `(key, n_words, n_hit, spans, items)` for each document that overlaps the benchmark."""
    hits = _find_verified_hits(
        docs,
        materialize_parquet(benchmark_windows(benchmark, window_words)),
        max_broadcast_windows,
    )
    overlaps = hits.groupBy("key", "n_words").agg(
        collect_set(struct("start", "width")).alias("windows"),
        collect_set("items").alias("items"),
    )

    def merge_distinct(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    covered = merge_distinct(
        transform(
            "windows",
            lambda hit: sequence(hit["start"], hit["start"] + hit["width"] - 1),
        )
    )
    overlaps = overlaps.select(
        "key",
        "n_words",
        covered.alias("covered"),
        merge_distinct("items").alias("items"),
    )
    return overlaps.withColumns(
        {"n_hit": size("covered"), "spans": positions_to_spans(col("covered"))}
    ).drop("covered")


def _is_contaminated(min_hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit").cast("long") >= min_hit_percent * col("n_words").cast("long")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, spans, items, contaminated)` for each input row.

    A word is a hit if it falls within any occurrence of a benchmark window. `spans` holds the zero-based
    ranges of consecutive hits, and `items` the matched item ids as sorted strings. A document is
    contaminated if it has at least one hit and at least `min_hit_percent` percent of its words are hits.

    Null or empty texts have no words, and long texts are not truncated. Null ids and duplicate rows are
    preserved. Items with a null id produce hits but are not listed, and duplicate items are listed once.
    An empty benchmark produces no hits, and an empty `docs` produces no rows.
    """
    overlaps = broadcast_if_small(
        _compute_overlaps(docs, benchmark, window_words, max_broadcast_windows).drop(
            "n_words"
        )
    )
    word_counts = docs.select(
        document_key().alias("key"),
        count_matches(text_or_empty(), _WORD_PATTERN).alias("n_words"),
    )
    report = word_counts.join(overlaps, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        or_empty("spans").alias("spans"),
        or_empty("items").alias("items"),
    )
    return report.withColumn("contaminated", _is_contaminated(min_hit_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, window_words, MAX_BROADCAST_WINDOWS)
    contaminated = broadcast_if_small(
        overlaps.filter(_is_contaminated(min_hit_percent)).select("key")
    )
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(contaminated, "key", "left_anti").select("row.*")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of `docs`, with each matched word and its trailing separator removed from `text`."""
    overlaps = broadcast_if_small(
        _compute_overlaps(docs, benchmark, window_words, MAX_BROADCAST_WINDOWS).select(
            "key", "spans"
        )
    )
    text, spans = col("row.text"), col("spans")

    def remove_spans(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        clean_segments = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(clean_segments), "")

    cleaned_text = concat(
        regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0),
        bind(extract_words(text, _WORD_PATTERN + _SEPARATOR_PATTERN), remove_spans),
    )
    joined = docs.select(struct("*").alias("row"), document_key().alias("key")).join(
        overlaps, "key", "left"
    )
    cleaned_row = col("row").withField(
        "text", when(spans.isNull(), text).otherwise(cleaned_text)
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")
