"""Tests for toxicity scoring on unseen documents. All toxic words are synthetic."""

import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from hearthlog.llm import queries
from hearthlog.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    INSULTS,
    create_documents_df,
    generate_text,
    generate_toxic_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, sample_folder

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(11)
    texts = [
        generate_toxic_text(rng, 100) if n % 5 == 0 else generate_text(rng, 100, 2)
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    # A third of the examples are duplicates of one toxic text containing a unique harmless word.
    texts += [generate_toxic_text(rng, 100) + " teapot"] * 200 + [None]
    label_rows += [(n, 1) for n in range(400, 600)] + [
        (600, 0),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "family", "is_toxic", "toxic"
    )
    return docs_df, with_conflicting_columns(
        create_df(spark, label_rows, LABEL_SCHEMA), "text"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_insults_appear_only_in_toxic_dictionary(model):
    toxic_words = model.dictionaries.toxic
    ordinary_words = model.dictionaries.ordinary
    assert all(
        word.encode() in toxic_words and word.encode() not in ordinary_words
        for word in INSULTS
    )
    assert b"teapot" in ordinary_words


def test_handles_edge_case_rows(spark, model):
    rng = Random(12)
    uppercase_text = "«" + generate_toxic_text(rng, 100).upper().replace(" ", "!» «")
    text_with_toxic_suffix = (
        generate_text(rng, 100_000, 2) + " " + generate_toxic_text(rng, 200_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "teapot " * 50),
        (4, uppercase_text),
        (4, uppercase_text),
        (None, text_with_toxic_suffix),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "predicted"
    )
    scored_df = score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1")
    assert_rows(
        scored_df["doc_id", "predicted"],
        [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (None, 1)],
    )
    assert_rows(
        drop_toxic(docs_df, model)["doc_id", "score"], [(n, "clash") for n in (1, 2, 3)]
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("n_words", [10_000, 100_000])
def test_detects_toxic_passage_in_long_clean_text(model, n_words):
    rng = Random(20)
    passage = generate_toxic_text(rng, 200)
    clean_text = generate_text(rng, n_words, 2)
    texts = [
        f"{passage} {clean_text}",
        f"{clean_text} {passage} {clean_text}",
        f"{clean_text} {passage}",
        clean_text,
    ]
    scores = model.scores(pa.array(texts)).to_pylist()
    assert [score >= 0.5 for score in scores] == [True, True, True, False]


def test_batch_scores_match_single_row_scores(model):
    rng = Random(13)
    texts = [generate_toxic_text(rng, n) for n in (0, 1, 15, 16, 17, 32, 0, 100)]
    single_row_scores = [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        single_row_scores, rel=1e-12
    )


@pytest.mark.usefixtures("many_partitions")
def test_training_does_not_depend_on_partitioning(examples, model):
    assert train_toxicity(*(df.repartition(5) for df in examples)) == model


def test_model_trained_without_labels_drops_no_documents(examples):
    docs_df, labels_df = examples
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, labels_df.limit(0))).count()
        == docs_df.count()
    )


def test_held_out_accuracy_on_sample_documents(spark):
    scored_df = queries.toxicity_scores(spark, sample_folder("sf0.1"))
    results_by_doc_id = {row[0]: row[1:] for row in collect_rows(scored_df)}
    assert all(
        result[0] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, result in results_by_doc_id.items()
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if results_by_doc_id[row["doc_id"]][0]
    ]
    confusion_matrix = Counter(
        (row["toxic"], results_by_doc_id[row["doc_id"]][2]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
