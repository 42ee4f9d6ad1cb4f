"""Tests for cross-entropy difference scores against leave-one-out reference models."""

import math
from collections import Counter
from random import Random
from statistics import median

import pytest

from hearthlog.llm import queries
from hearthlog.llm.cross_entropy import NgramConfig, compute_cross_entropy_difference
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, sample_folder


def ids(spark, doc_ids):
    return create_df(spark, zip(doc_ids), "doc_id BIGINT")


def ngrams_by_token(text, order):
    tokens = ["start"] * order + (text or "").encode().lower().split() + ["end"]
    end_offsets = range(order + 1, len(tokens) + 1)
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in end_offsets
    ]


def count(rows, order):
    ngrams = [
        ngram
        for _, text in rows
        for token_ngrams in ngrams_by_token(text, order)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def expected_scores(rows, target_ids, config):
    for index, (doc_id, text) in enumerate(rows):
        training_rows = rows[:index] + rows[index + 1 :]
        corpus_counts = count(training_rows, config.order)
        target_counts = count(
            [row for row in training_rows if row[0] in target_ids], config.order
        )
        corpus_size, doc_ngrams = corpus_counts[1][()] or 1, ngrams_by_token(
            text, config.order
        )
        losses = []
        for (ngram_counts, context_counts), scale in [
            (target_counts, 1),
            (corpus_counts, target_counts[1][()] / corpus_size),
        ]:
            bits = 0
            for token_ngrams in doc_ngrams:
                probability = corpus_counts[0][token_ngrams[0]] / corpus_size
                for ngram in token_ngrams:
                    smoothed_count = (
                        scale * ngram_counts[ngram] + config.prior_weight * probability
                    )
                    probability = smoothed_count / (
                        scale * context_counts[ngram[:-1]] + config.prior_weight
                    )
                bits -= math.log2(
                    probability * (1 - config.unknown_share) or config.unknown_share
                )
            losses.append(bits / len(doc_ngrams))
        n_unknown = sum(
            token_ngrams[0] not in corpus_counts[0] for token_ngrams in doc_ngrams
        )
        yield doc_id, len(doc_ngrams), n_unknown, *losses, losses[0] - losses[1]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (2, 2000), (3, 10**6)])
def test_scores_match_reference_models(spark, order, block_bytes):
    rng = Random(5)
    rows = [
        (n, generate_text(rng, rng.randrange(80), longest=1 + n % 2)) for n in range(24)
    ]
    rows += [(30, None), (31, " "), (32, "BA ba É"), (32, "BA ba É"), (None, "ba")]
    rows += [(33, "ba " * 17_000)]
    target_ids = [0, 2, 4, 4, 6, 8, 32, 99, None]
    config = NgramConfig(order, prior_weight=5)
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "block", "score", "target_id"
    )
    scored_df = compute_cross_entropy_difference(
        docs_df, ids(spark, target_ids), config, block_bytes
    )
    assert_rows(scored_df, expected_scores(rows, set(target_ids) - {None}, config))


def test_handles_empty_target_single_document_and_empty_corpus(spark):
    scored_df = compute_cross_entropy_difference(
        create_documents_df(spark, ["a b", "a c"]), ids(spark, [])
    )
    assert_rows(scored_df.select("score"), [(0.0,), (0.0,)])
    single_doc_df = compute_cross_entropy_difference(
        create_documents_df(spark, [None]), ids(spark, [0])
    )
    assert_rows(single_doc_df.select("n_tokens", "n_unknown", "score"), [(1, 1, 0.0)])
    assert compute_cross_entropy_difference(
        create_documents_df(spark, []), ids(spark, [1])
    ).isEmpty()


@pytest.mark.usefixtures("many_partitions", "losing_executors")
def test_low_quality_documents_have_higher_cross_entropy_difference(spark):
    scored_df = queries.target_likeness(spark, sample_folder("sf0.01"))
    scores = dict(collect_rows(scored_df["doc_id", "score"]))
    labels = read_sample_rows("labels", "sf0.01")
    high_quality_scores, low_quality_scores = (
        [scores[r["doc_id"]] for r in labels if r["quality"] == label]
        for label in (1, 0)
    )
    assert len(scores) == 1000
    assert median(low_quality_scores) > median(high_quality_scores) + 1
