"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hearthlog.llm import queries
from hearthlog.llm.minhash import SimilarityConfig, prune_candidate_pairs
from hearthlog.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows, create_df, sample_folder, work_done


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_groups(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in component_ids.items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for pos in rng.sample(range(len(edited_words)), n_edits):
        edited_words[pos] = f"edit{rng.randrange(10**6)}"
    return edited_words


def generate_near_duplicate_corpus():
    """Generate clusters near the similarity threshold, a transitive chain and a common passage."""
    rng = Random(6)
    texts = []
    for cluster_size in (90, 12, 5):
        original = generate_words(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 3))
            for _ in range(cluster_size)
        ]
    chain = generate_words(rng, 200)
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    passage = generate_words(rng, 40)
    texts += [passage + generate_words(rng, rng.randint(3, 18)) for _ in range(60)]
    texts += [texts[0]] * 80
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def compute_signatures(config, texts):
    packed = b"".join(config.sketch(pa.array(texts)).field("signature").to_pylist())
    return np.frombuffer(packed, np.uint8).reshape(len(texts), -1)


def test_sample_document_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert_rows(
        queries.duplicate_groups(spark, sample_folder("sf0.001")), expected_groups(rows)
    )


@pytest.mark.usefixtures("as_if_huge", "losing_executors")
def test_finds_all_near_duplicates_in_skewed_buckets(spark):
    texts = generate_near_duplicate_corpus()
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), tile_documents=7
    )
    assert_rows(groups_df.drop("n_rows"), expected_groups(enumerate(texts)))


def test_shared_passage_does_not_cause_quadratic_shuffle(spark):
    rng = Random(18)
    passage = generate_text(rng, 70)
    docs_df = create_documents_df(
        spark, [f"{passage} {generate_text(rng, 30)}" for _ in range(3000)]
    )
    with work_done(spark) as metrics:
        assert (
            group_near_duplicates(docs_df, tile_documents=2).filter("kept").count()
            == 3000
        )
    assert metrics["Shuffle Records Written"] < 3000 * 4 * SimilarityConfig().n_bands


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(7), 100_000)
    prefix = "a b c d e f g"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One\ttwo"),
        (5, "one TWO "),
        (6, "one two three"),
    ]
    rows += [(7, "É"), (8, "é"), (-9, long_text), (10, long_text + " more")]
    # A Jaccard similarity of 3/4 meets the threshold; 3/5 does not.
    rows += [(11, prefix), (12, f"{prefix} h"), (13, f"{prefix} x y")]
    duplicate_rows = [
        (4, "One\ttwo"),
        (5, "one TWO "),
        (None, "one two"),
        (None, "one two"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + duplicate_rows, DOCUMENT_SCHEMA),
        "kept",
        "version",
        "chosen",
    )
    assert_rows(group_near_duplicates(docs_df).drop("n_rows"), expected_groups(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([None, None, 1, 2, 3, 4, 6, 7, 8, -9, 11, 13]),
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_shingles(spark, texts):
    groups_df = group_near_duplicates(create_documents_df(spark, texts))
    assert_rows(groups_df.drop("n_rows"), expected_groups(enumerate(texts)))


@pytest.mark.parametrize(("own_words", "least", "most"), [(20, 500, 500), (60, 0, 5)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    own_words, least, most
):
    # With 120 shared shingles, similarity is 0.75 for 20 unique shingles per side and 0.5 for 60.
    rng = Random(8)
    config = SimilarityConfig()
    texts = []
    for _ in range(500):
        shared_text = generate_text(rng, 124)
        texts += [
            f"{shared_text} {side} {generate_text(rng, own_words - 1)}" for side in "xy"
        ]
    signatures = compute_signatures(config, texts)
    pairs = np.arange(1000).reshape(-1, 2)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = 120 / (120 + 2 * own_words)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(
        jaccard * (1 - jaccard) / config.n_hashes, rel=0.25
    )
    assert (
        least
        <= len(prune_candidate_pairs(signatures, pairs, config.pruning_schedule()))
        <= most
    )


def test_higher_miss_probability_uses_fewer_bands_and_prunes_earlier():
    strict = SimilarityConfig()
    relaxed = SimilarityConfig(miss_probability=0.01)
    assert (1 - 0.75**5) ** strict.n_bands <= 1e-6 and relaxed.n_bands < strict.n_bands
    assert relaxed.pruning_schedule()[0][1] > strict.pruning_schedule()[0][1]
