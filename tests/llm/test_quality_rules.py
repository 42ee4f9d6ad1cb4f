"""Tests for quality metrics against reference counts, and for the certified cutoffs' risk bound."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from hearthlog.llm import queries
from hearthlog.llm.quality_rules import (
    RiskLimit,
    Rule,
    apply_cutoffs,
    binomial_tail,
    certify_cutoffs,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, sample_folder

BASE_MEASURE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id BIGINT, quality INT"
MEASURE_SCHEMA = (
    "doc_id BIGINT, stratum STRING, oddness DOUBLE, n_words BIGINT, base_failed BOOLEAN"
)
ODDNESS_RULES = [Rule("odd", "oddness", 0.01)]


def expected_base_measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    non_blank_lines = [line for line in lines if re.search(r"[^ \t-\r]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(non_blank_lines) - len(set(non_blank_lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def build_measures_and_cutoffs(spark, strata, risk_limit=RiskLimit()):
    """Build measures and cutoffs from a mapping of stratum to ``(oddness, quality)`` rows."""
    rows = [
        (stratum, *row)
        for stratum, stratum_rows in strata.items()
        for row in stratum_rows
    ]
    measures_df = create_df(
        spark, [(n, *row[:2], 50, False) for n, row in enumerate(rows)], MEASURE_SCHEMA
    )
    labels_df = create_df(
        spark, [(n, row[2]) for n, row in enumerate(rows)], LABEL_SCHEMA
    )
    return measures_df, certify_cutoffs(
        measures_df, labels_df, ODDNESS_RULES, risk_limit
    )


def test_text_metrics_match_reference_counts(spark):
    rng = Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é𝒳\n",
        "\n",
        " \n",
        "\x0b",
        "\xa0",
        "\x1c",
        "<#> ",
        "a\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        "a " * 8,
        "a " * 8,
        "a " * 9,
        generate_text(rng, 200_000, longest=1),
    ]
    measures_df = compute_text_metrics(
        with_conflicting_columns(
            create_documents_df(spark, texts), "n_words", "base_failed"
        )
    )
    expected = [(n, *expected_base_measures(text)) for n, text in enumerate(texts)]
    assert_rows(measures_df.select("doc_id", *BASE_MEASURE_COLUMNS), expected)


@pytest.mark.parametrize(
    ("k", "n"), [(0, 0), (0, 59), (3, 200), (10, 200), (25, 200), (200, 200)]
)
def test_binomial_tail_matches_exact_value(k, n):
    p = Fraction(1, 20)
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_tail(k, n, 0.05) == pytest.approx(float(exact), rel=1e-9)


@pytest.mark.usefixtures("as_if_huge")
def test_each_stratum_respects_risk_limit_when_classes_overlap(spark):
    # Oddness is exponentially distributed for good documents, so the true false rejection rate
    # is known. Stricter cutoffs would reject more bad documents, but the limit must still hold.
    rng = Random(3)
    scales = {None: 1, "b": 2, "c": 5, "d": 9}
    strata = {
        stratum: [(rng.expovariate(1 / scale), 1) for _ in range(1500)]
        + [(scale * rng.uniform(2, 9), 0) for _ in range(1500)]
        for stratum, scale in scales.items()
    }
    _, cutoffs_df = build_measures_and_cutoffs(spark, strata)
    cutoff_by_stratum = dict(
        collect_rows(cutoffs_df.selectExpr("stratum", "cutoffs[0]"))
    )
    assert all(
        0.01 < math.exp(-cutoff_by_stratum[stratum] / scale) <= 0.05
        for stratum, scale in scales.items()
    )


def test_more_strata_require_more_samples_per_stratum(spark):
    # With zero errors, a single stratum needs 59 held-out documents; ten strata need 104 each.
    small_stratum = [(0.0, 1)] * 105 + [(5.0, 0)] * 10
    measures_df, single_stratum_cutoffs_df = build_measures_and_cutoffs(
        spark, {"a": small_stratum}
    )
    assert (
        apply_cutoffs(measures_df, single_stratum_cutoffs_df, ODDNESS_RULES)
        .filter("NOT kept")
        .count()
        == 10
    )
    measures_df, multi_stratum_cutoffs_df = build_measures_and_cutoffs(
        spark, {"a": small_stratum} | {str(n): [(0.0, 1)] * 30 for n in range(9)}
    )
    assert (
        apply_cutoffs(measures_df, multi_stratum_cutoffs_df, ODDNESS_RULES)
        .filter("NOT kept")
        .count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    rows = [(n, generate_text(rng, 60), None) for n in range(200)]
    uppercase_text = generate_text(rng, 60).upper()
    edge_case_rows = [
        (200, None, None),
        (201, uppercase_text, None),
        (201, uppercase_text, None),
        (None, uppercase_text, "new"),
    ]
    docs_df = create_df(
        spark, rows + edge_case_rows, "doc_id BIGINT, text STRING, lang STRING"
    )
    label_rows = [(n, 1) for n in range(200)] + [
        (0, 0),
        (200, None),
        (None, 1),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        create_df(spark, label_rows, LABEL_SCHEMA), "stratum"
    )
    evaluated_df = evaluate_quality(
        with_conflicting_columns(docs_df, "stratum", "kept", "cutoffs"), labels_df
    )
    assert evaluated_df.count() == 204
    rejected_df = evaluated_df.filter("NOT kept").select(
        "doc_id", "base_failed", "failed_rules"
    )
    assert_rows(rejected_df, [(200, True, []), *[(201, False, ["capitals"])] * 2])
    assert evaluate_quality(docs_df, labels_df.limit(0)).filter("NOT kept").count() == 1
    assert evaluate_quality(docs_df.limit(0), labels_df).isEmpty()


def test_error_rates_on_sample_documents(spark):
    quality_by_doc_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    evaluated_df = queries.quality_verdicts(spark, sample_folder("sf0.1")).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        (quality_by_doc_id.get(doc_id), kept)
        for doc_id, kept in collect_rows(evaluated_df["doc_id", "kept"])
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
