"""End-to-end tests for the corpus pipeline. All toxic words and credentials are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    generate_toxic_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

DOCUMENT_TABLE_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_tables(spark, folder, texts, labels, benchmark_items):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_TABLE_SCHEMA), "score", "kept", "token_ids"
        ),
        "labels": create_df(spark, labels, "doc_id BIGINT, toxic INT"),
        "benchmark": create_df(
            spark, enumerate(benchmark_items), "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


@pytest.mark.usefixtures("losing_executors")
def test_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, library_tokenizer
):
    rng = Random(17)
    item = generate_text(rng, 40)
    long_text = generate_text(rng, 100_000, 2)
    texts = {
        n: generate_toxic_text(rng, 100) if n % 4 == 0 else generate_text(rng, 100, 2)
        for n in range(400)
    }
    clean_texts = {n: text for n, text in texts.items() if n % 4}
    clean_texts |= {400: None, 401: "", 402: long_text, None: generate_text(rng, 50, 2)}
    dirty_texts = {
        500: texts[1],
        501: texts[2] + " and more",
        502: f"{generate_text(rng, 80, 2)}\n{item}",
        503: "log in with password=hunter2hunter2 today",
    }
    rows = [*(texts | clean_texts | dirty_texts).items(), (3, texts[3])]
    write_tables(spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in texts], [item])

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    result = collect_rows(encoded_df["doc_id", "token_ids", "round_trips"])
    expected = clean_texts | {400: "", 503: "log in with password=[REDACTED] today"}
    assert {
        doc_id: library_tokenizer.decode(ids) for doc_id, ids, _ in result
    } == expected
    assert [round_trips for *_, round_trips in result] == [True] * len(expected)


def test_filter_stages_preserve_schema_on_empty_input(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, [], [], [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs_df, str(tmp_path)).dtypes == docs_df.dtypes
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
