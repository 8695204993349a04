"""Score document quality with weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Applying every rule as a hard filter drops good documents that fail just one. Instead, each rule is weighted by
its agreement with the others (Dawid and Skene, 1979), and a document is kept if it is likely to be good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wokflow.functions.arrays import bind
from wokflow.llm.text import count_matches, text_or_empty, extract_words
from wokflow.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filters: minimum word count and maximum percentage of words in repeated windows (n-grams).
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


class LabelingRule(NamedTuple):
    """A rule that votes good if the SQL expression `measure` is in the range `good`, and bad if outside `tolerated`.

    The rule abstains if the measure is null or falls between the two.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    LabelingRule("punctuation", "try_divide(n_marks, n_words)", (0.03, 0.3), (0, 0.5)),
    LabelingRule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.4)),
    LabelingRule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.25)),
    LabelingRule("word_length", "try_divide(word_chars, n_words)", (4, 6.5), (3, 7.5)),
    LabelingRule(
        "sentence_ends", "try_divide(n_stops, n_words)", (0.02, 0.25), (0.005, 0.5)
    ),
    LabelingRule(
        "finished_lines", "try_divide(n_finished_lines, n_lines)", (0.9, 1), (0.5, 1)
    ),
    LabelingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    LabelingRule(
        "repeated_windows", "try_divide(n_repeat_words, n_words)", (0, 0.05), (0, 0.3)
    ),
    LabelingRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.85, 1),
        (0.75, 1),
    ),
)

# Limits the vote patterns collected to the driver during fitting to 3 ** 12.
_MAX_RULES = 12

# Prior: each rule starts with this pseudo-count of documents per class, labeled with these accuracies.
_PRIOR_DOCUMENTS = 10
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
_PRIOR_GOOD_SHARE = 0.8

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def _map_windows(
    words: Column, offsets: range, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply `func` to each sliding window, passing its words at `offsets` and its start index.

    Zips shifted arrays because slicing inside a lambda copies the whole array on every call.
    """
    shifted = [
        F.slice(words, offset + 1, size(words) - REPEAT_WINDOW + 1).alias(str(offset))
        for offset in offsets
    ]
    return transform(
        arrays_zip(*shifted),
        lambda window, start: func([window[str(offset)] for offset in offsets], start),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in `words`."""

    def build_window(window_words: list[Column], start: Column) -> Column:
        return struct(concat_ws(" ", *window_words).alias("text"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(windows, index - 1)
            next_window = get(windows, index + 1)
            return window["text"].eqNullSafe(prev_window["text"]) | window[
                "text"
            ].eqNullSafe(next_window["text"])

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Prefilter on a hash of every other word, which duplicate windows must share. Only the few texts with a match are sorted.
    fingerprints = _map_windows(
        words,
        range(0, REPEAT_WINDOW, 2),
        lambda window_words, _: xxhash64(*window_words),
    )
    exact_count = bind(
        bind(
            sort_array(_map_windows(words, range(REPEAT_WINDOW), build_window)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
    n_windows = size(words) - REPEAT_WINDOW + 1
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(fingerprints)) == n_windows, 0)
        .otherwise(exact_count)
    )


def _compute_signals(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return `passthrough` and the counts used by the rules, computed per row without a shuffle."""
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    marks = col("marks")
    parsed_docs = docs.select(
        passthrough,
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Extract all visible ASCII except lowercase letters, so the counts below avoid rescanning the full text.
        array_join(extract_words(text, r"[!-`{-~]+"), "").alias("marks"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(marks, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(
                lines, lambda line: line.substr(-8, 8).rlike(r"""[.!?。！？"'”)]\s*$""")
            )
        ),
        "n_marks": count_matches(marks, r"\p{Punct}"),
        "n_stops": count_matches(marks, r"[.!?]"),
        "n_capitals": count_matches(marks, r"[A-Z]"),
        "n_digits": count_matches(marks, r"[0-9]"),
    }
    return parsed_docs.select(
        parsed_docs.columns[0],
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's per-class accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[int, Sequence[float]]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good vs. bad) per vote. Rules no better than chance contribute 0."""
        return [
            {
                GOOD: max(0.0, math.log(good_acc / (1 - bad_acc))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good_acc) / bad_acc)),
            }
            for good_acc, bad_acc in zip(self.accuracies[GOOD], self.accuracies[BAD])
        ]

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good given its `votes`."""
        log_odds = lit(self.prior_log_odds())
        for index, weights in enumerate(self.evidence()):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[index] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one expectation-maximization step."""
    evidence = model.evidence()
    n_correct = {
        label: [_PRIOR_DOCUMENTS * accuracy] * len(evidence)
        for label, accuracy in _PRIOR_ACCURACY.items()
    }
    n_votes = {
        label: [float(_PRIOR_DOCUMENTS)] * len(evidence) for label in _PRIOR_ACCURACY
    }
    n_good = _PRIOR_DOCUMENTS * _PRIOR_GOOD_SHARE
    for votes, count in pattern_counts.items():
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(evidence, votes)
        )
        expected_good = count / (1 + math.exp(-log_odds))
        n_good += expected_good
        for label, expected_count in (
            (GOOD, expected_good),
            (BAD, count - expected_good),
        ):
            for index, vote in enumerate(votes):
                n_votes[label][index] += expected_count * (vote != ABSTAIN)
                n_correct[label][index] += expected_count * (vote == label)
    accuracies = {
        label: [
            correct / total for correct, total in zip(n_correct[label], n_votes[label])
        ]
        for label in n_correct
    }
    return LabelModel(
        n_good / (sum(pattern_counts.values()) + _PRIOR_DOCUMENTS), accuracies
    )


def fit_label_model(docs_with_votes: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the `votes` column of all rows.

    The model depends only on vote pattern counts, so Spark aggregates them once and
    the EM iterations run on the driver.
    """
    if n_rules > _MAX_RULES:
        raise ValueError(f"at most {_MAX_RULES} rules can be combined")
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(docs_with_votes.groupBy("votes").count().collect())
    }
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        {label: [accuracy] * n_rules for label, accuracy in _PRIOR_ACCURACY.items()},
    )
    for _ in range(_MAX_ITERATIONS):
        previous, model = model, _em_step(model, pattern_counts)
        accuracy_delta = max(
            math.dist(model.accuracies[label], previous.accuracies[label])
            for label in (GOOD, BAD)
        )
        if accuracy_delta + abs(model.good_share - previous.good_share) < _TOLERANCE:
            break
    return model


def _score_documents(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[LabelingRule],
    min_quality: float,
) -> DataFrame:
    docs_with_votes = materialize(_compute_signals(docs, passthrough)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    quality = fit_label_model(docs_with_votes, len(rules)).quality(col("votes"))
    scored_docs = docs_with_votes.withColumns(
        {"base_failed": base_failed, "quality": quality}
    )
    return scored_docs.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return `doc_id`, signal counts, rule `votes`, `base_failed`, the posterior `quality` and `kept` for each row.

    A document is kept if it passes the hard length and repetition filters and its quality is
    at least `min_quality`. Only the vote pattern counts are shuffled.

    Null or empty texts have no words and fail the hard filters; long texts are not truncated. Ids are only
    passed through, so null ids and duplicate rows each produce an output row. Empty input returns no rows.
    """
    return _score_documents(docs, col("doc_id"), rules, min_quality)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` keeps, unchanged."""
    return (
        _score_documents(docs, struct("*").alias("row"), rules, min_quality)
        .filter("kept")
        .select("row.*")
    )
