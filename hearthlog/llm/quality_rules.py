"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

The procedure is "Learn then Test" (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). A proposal
split of the labelled documents defines a grid of increasingly strict cutoffs per stratum. On the
held-out split, an exact binomial test certifies those whose false rejection rate is within the limit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    pmod,
    size,
    stddev_pop,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hearthlog.llm.batches import (
    flatten_bytes,
    map_groups,
    text_or_empty,
    apply_in_slices,
    to_struct_array,
)
from hearthlog.llm.tables import with_struct_fields
from hearthlog.llm.words import HashedWords, split_words
from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
}
_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_capitals BIGINT,
    n_digits BIGINT, n_lines BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"""

# Candidate tolerances, in standard deviations above the mean of the good documents.
_TOLERANCE_GRID = tuple(2 ** (step / 4) for step in range(24, -1, -1))
_PROPOSAL_SPLIT_DIVISOR = 4
_CERTIFICATE_SCHEMA = """stratum STRING, tolerance DOUBLE, n_good BIGINT, good_rejected BIGINT,
    n_bad BIGINT, bad_rejected BIGINT, p_value DOUBLE"""


class Rule(NamedTuple):
    """A quality rule whose ``statistic``, a SQL expression over the metrics, is high for bad text.

    ``min_spread`` is a floor on its standard deviation, since good text often has zero variance.
    """

    name: str
    statistic: str
    min_spread: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.01),
    Rule("capitals", "n_capitals / word_chars", 0.01),
    Rule("digits", "n_digits / word_chars", 0.02),
    Rule("long_words", "word_chars / n_words", 0.2),
    Rule("short_words", "n_words / word_chars", 0.01),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.02),
    Rule("repeated_words", "n_repeat_words / n_words", 0.02),
)


@dataclass(frozen=True)
class RiskLimit:
    """An upper bound on the false rejection rate that holds for all strata with ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the rate and the confidence must lie strictly between 0 and 1"
            )


STANDARD_LIMIT = RiskLimit()


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    limit: RiskLimit = STANDARD_LIMIT,
) -> DataFrame:
    """Compute text metrics, certify cutoffs on the labelled documents, and apply them to all.

    Returns one row per row of ``docs``, with ``doc_id``, ``stratum`` and the columns added by
    ``compute_text_metrics`` and ``apply_cutoffs``. Null is treated as its own stratum. The texts
    are read once, and only their metrics are materialized or shuffled.
    """
    texts = docs.select("doc_id", col(stratum).cast("string").alias("stratum"), "text")
    metrics = materialize(compute_text_metrics(texts).drop("text"))
    return apply_cutoffs(metrics, certify_cutoffs(metrics, labels, rules, limit), rules)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics over each row's full ``text`` (all 0 if null) and a ``base_failed`` flag.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    8-grams that occur more than once. A text fails the fixed base rule if it has fewer than 20
    words or more than 30% of them are repeated.
    """
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = with_struct_fields(
        docs,
        apply_in_slices(_compute_batch_metrics, _METRICS_SCHEMA, text_or_empty("text")),
    )
    return metrics.withColumn("base_failed", expr(base_failed_sql))


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    limit: RiskLimit = STANDARD_LIMIT,
) -> DataFrame:
    """Return the rule ``cutoffs`` per ``stratum``, with the held-out counts that certify them.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 or 0. Null labels are ignored, and a document
    with conflicting labels counts as good. The guarantee covers the good documents that pass the
    base rule, assuming the labelled ones are a random sample of them.

    Tolerances are tested from most to least lenient, stopping at the first failure. This
    fixed-sequence testing needs no multiple-testing correction, and the error budget is split
    equally across strata (Bonferroni). The certified tolerance with the fewest held-out errors is
    selected, with ties going to the more lenient. Strata with too few labels to certify any
    tolerance are omitted.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good")).dropna()
    )
    labelled = materialize(
        metrics.filter("NOT base_failed")
        .groupBy("doc_id")
        .agg(
            F.max(struct("stratum", _rule_statistics(rules).alias("values"))).alias(
                "measured"
            )
        )
        .join(doc_labels, "doc_id")
        .selectExpr("doc_id", "measured.*", "is_good")
    )
    in_proposal_split = pmod(xxhash64("doc_id"), _PROPOSAL_SPLIT_DIVISOR) == 0
    stratum_stats = materialize(
        _compute_stratum_stats(
            labelled.filter(in_proposal_split & col("is_good")), rules
        )
    )
    alpha = (1 - limit.confidence) / max(stratum_stats.count(), 1)

    def certify_stratum(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield from (
            (*key, *best)
            for best in _select_best_tolerance(rows, limit.max_false_rejection, alpha)
        )

    n_tolerances_passed = size(
        F.filter(
            lit(list(_TOLERANCE_GRID)), lambda tol: ~_exceeds_any_cutoff(_cutoffs(tol))
        )
    )
    pass_counts = (
        skew_join(
            labelled.filter(~in_proposal_split), stratum_stats, ["stratum"], "doc_id"
        )
        .groupBy("stratum", "is_good", n_tolerances_passed.alias("rungs_passed"))
        .agg(count("*").alias("n"))
    )
    certificates = materialize(
        map_groups(pass_counts, ["stratum"], [], certify_stratum, _CERTIFICATE_SCHEMA)
    )
    return materialize(
        skew_join(certificates, stratum_stats, ["stratum"], "stratum")
        .withColumn("cutoffs", _cutoffs(col("tolerance")))
        .drop("means", "spreads")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the names of the ``failed_rules``, and ``kept`` if all rules and the base rule pass.

    In a stratum without certified cutoffs, only the base rule applies.
    """
    rule_names = lit([rule.name for rule in rules])
    exceeds_cutoff = zip_with(
        _rule_statistics(rules), "cutoffs", lambda value, cutoff: value > cutoff
    )
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs")
    return (
        skew_join(
            metrics.drop("cutoffs"), stratum_cutoffs, ["stratum"], "doc_id", "left"
        )
        .withColumn("failed_rules", exceeds_cutoff)
        .withColumn(
            "failed_rules", F.filter(rule_names, lambda _, i: get("failed_rules", i))
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("cutoffs")
    )


def binomial_tail(k: int, n: int, p: float) -> float:
    """Return the exact binomial CDF, P(X <= k), for ``n`` trials with success probability ``p``."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_tail(n - k - 1, n, 1 - p)
    log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log_comb + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    # Terms decrease monotonically below the mean, so stop once they no longer change the sum.
    while total + term > total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _rule_statistics(rules: Sequence[Rule]) -> Column:
    return when(col("n_words") > 0, array(*[expr(rule.statistic) for rule in rules]))


def _compute_stratum_stats(good_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    values = [col("values")[i] for i in range(len(rules))]
    stddevs = [
        greatest(stddev_pop(v), lit(r.min_spread)) for v, r in zip(values, rules)
    ]
    # Round off floating-point noise from Spark's nondeterministic summation order.
    return good_docs.groupBy("stratum").agg(
        array(*[F.round(avg(value), 6) for value in values]).alias("means"),
        array(*[F.round(stddev, 6) for stddev in stddevs]).alias("spreads"),
    )


def _cutoffs(tolerance: Column) -> Column:
    return zip_with("means", "spreads", lambda mean, stddev: mean + tolerance * stddev)


def _exceeds_any_cutoff(cutoffs: Column) -> Column:
    return array_max(zip_with("values", cutoffs, lambda value, cutoff: value > cutoff))


def _select_best_tolerance(
    pass_counts: Iterator[tuple], max_rate: float, alpha: float
) -> list[tuple]:
    """Return the certificate row for a stratum's best tolerance, or no rows if none is certified."""
    counts = np.zeros((2, len(_TOLERANCE_GRID) + 1), np.int64)
    for row in pass_counts:
        counts[int(row.is_good), row.rungs_passed] = row.n
    bad_rejected, good_rejected = counts.cumsum(axis=1).tolist()
    n_bad = bad_rejected[-1]
    n_good = good_rejected[-1]
    best, best_gain = [], -math.inf
    for tolerance, false_rejects, true_rejects in zip(
        _TOLERANCE_GRID, good_rejected, bad_rejected
    ):
        p_value = binomial_tail(false_rejects, n_good, max_rate)
        if p_value > alpha:
            break
        if true_rejects - false_rejects > best_gain:
            best = [(tolerance, n_good, false_rejects, n_bad, true_rejects, p_value)]
            best_gain = true_rejects - false_rejects
    return best


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)

    def count_chars(characters: bytes) -> np.ndarray:
        is_counted = np.isin(np.arange(256), list(characters))
        return np.diff(np.searchsorted(np.flatnonzero(is_counted[data]), offsets))

    words = split_words(texts)
    lines_per_text = [
        _lines_with_words(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - count_chars(_WHITESPACE_BYTES),
        **{
            name: count_chars(characters)
            for name, characters in _COUNTED_CHARACTERS.items()
        },
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=_count_repeated_words(words),
    )


def _lines_with_words(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(_WHITESPACE_BYTES)]


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    *_, ngram_hashes = words.ngrams(REPEAT_WINDOW)
    text_indices = words.text_numbers()
    ends = np.flatnonzero(words.places() >= REPEAT_WINDOW - 1)
    keys = ngram_hashes[ends] + text_indices[ends].astype(np.uint64)
    _, inverse, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_ends = ends[key_counts[inverse] > 1]
    is_repeated = np.zeros(len(ngram_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_ends - offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
