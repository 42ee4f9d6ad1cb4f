"""Tests for benchmark contamination detection against a brute-force edit-distance search."""

import re
from collections import Counter
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from hearthlog.llm import decontamination, queries
from hearthlog.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, sample_folder

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def min_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for col, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (text_char != pattern_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(("hits_at_once", "block_chars"), [(10**6, 1000), (40, 7)])
def test_q_gram_filter_matches_brute_force_search(
    spark, monkeypatch, hits_at_once, block_chars
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(9)
    config = OverlapConfig(30, error_rate=0.14, min_chars=20, q=4)

    def generate_letters(n):
        return "".join(rng.choices("abé", k=n))

    items = [generate_letters(n) for n in (20, 25, 30, 47, 60)] + ["ab" * 20]
    passages = [rng.choice(items)[rng.choice([0, 0, 6]) :] for _ in range(120)]
    texts = [
        generate_letters(rng.choice([0, 25]))
        + add_typos(rng, passage, n % 8)
        + generate_letters(n % 3)
        for n, passage in enumerate(passages)
    ]
    expected = []
    for item_id, item in enumerate(items):
        last_start = max(len(item) - 30, 0)
        windows = [item[start : start + 30] for start in range(last_start + 1)]
        for doc_id, text in enumerate(texts):
            distances = [
                n
                for w in windows
                if (n := min_edit_distance(w, text)) <= int(0.14 * len(w))
            ]
            expected += (
                [(doc_id, item_id, len(distances), min(distances))] if distances else []
            )
    benchmark_df = create_df(spark, enumerate(items), ITEM_SCHEMA)
    matches_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, config, block_chars
    )
    assert 30 < len(expected) < 110
    assert_rows(matches_df.drop("start", "end"), expected)


@pytest.mark.parametrize("n_edits", [0, 6])
def test_finds_passage_at_any_item_offset(spark, n_edits):
    # The benchmark item and its passages with typos are synthetic.
    rng = Random(18)
    item = generate_text(rng, 40).replace(" ", "0")
    texts = [
        add_typos(rng, item[start : start + 80], n_edits)
        for start in range(len(item) - 79)
    ]
    docs_df = create_documents_df(spark, [f"1 {text} 2" for text in texts])
    matches_df = find_contamination(
        docs_df,
        create_df(spark, [(1, item)], ITEM_SCHEMA),
        OverlapConfig(error_rate=0.075),
    )
    assert_rows(matches_df.select("doc_id"), zip(range(len(texts))))


@pytest.mark.parametrize("edit", ["", "x", "x{}"])
def test_finds_passage_with_worst_case_q_gram_edits(spark, edit):
    # The benchmark item (300 distinct characters) and its corrupted passages are synthetic.
    item = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))

    def corrupt_passage(start, n_edits):
        edit_positions = range(4 + start % 7, 80, 5)[:n_edits]
        return "".join(
            edit.format(c) if n in edit_positions else c
            for n, c in enumerate(item[start:][:80])
        )

    docs_df = create_documents_df(
        spark,
        [corrupt_passage(start, 12) for start in range(221)] + [corrupt_passage(0, 14)],
    )
    matches_df = find_contamination(docs_df, create_df(spark, [(1, item)], ITEM_SCHEMA))
    assert_rows(
        matches_df["doc_id", "min_edits"], [(doc_id, 12) for doc_id in range(221)]
    )


def test_index_skips_most_q_gram_hits_in_clean_text(spark):
    def extract_q_grams(text):
        return [text[start : start + 5] for start in range(len(text) - 4)]

    rng, config = Random(20), OverlapConfig()
    items = [generate_text(rng, 40) for _ in range(50)]
    text = generate_text(rng, 5000)
    chunks = decontamination._iter_item_chunks(
        create_df(spark, enumerate(items), ITEM_SCHEMA), config, 1000
    )
    matcher = decontamination._BlockMatcher(list(chunks), config)
    assert matcher.occurrences(pa.array([text])).to_pylist() == [[]]
    text_gram_counts = Counter(extract_q_grams(text))
    block_grams = extract_q_grams("".join(items))
    hits = sum(
        text_gram_counts[block_grams[pos]]
        for index in matcher._indexes
        for pos in index.places
    )
    assert (
        0
        < hits
        < 0.4
        * sum(
            text_gram_counts[gram] for item in items for gram in extract_q_grams(item)
        )
    )


def test_skips_alignment_for_windows_with_few_shared_words(spark, monkeypatch):
    # The synthetic items and text use a small vocabulary, so they share many words.
    rng, config = Random(21), OverlapConfig()
    words = ["".join(rng.choices(ascii_lowercase, k=3 + n % 7)) for n in range(60)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(50)]
    texts = pa.array([" ".join(rng.choices(words, k=5000)), items[7]])
    chunks = decontamination._iter_item_chunks(
        create_df(spark, enumerate(items), ITEM_SCHEMA), config, 1000
    )
    matcher = decontamination._BlockMatcher(list(chunks), config)
    aligned_text_indices = []
    original_align = matcher._align

    def align_and_record(text, text_indices, *args):
        aligned_text_indices.extend(text_indices)
        return original_align(text, text_indices, *args)

    monkeypatch.setattr(matcher, "_align", align_and_record)
    matches = matcher.occurrences(texts).to_pylist()
    assert [{row["item_id"] for row in rows} for rows in matches] == [set(), {7}]
    candidates = matcher._candidates(decontamination._normalise(texts[:1]))
    assert (
        aligned_text_indices.count(0)
        < sum(groups.shape[1] for groups in candidates) / 10
    )


def test_finds_short_item_with_replaced_word(spark):
    # The question and its modified copy are synthetic.
    item = "Which of the following best describes the temperature of a gas that is slowly squeezed?"
    docs_df = create_documents_df(
        spark, [item.replace("temperature", "viscosity"), item[:50]]
    )
    matches_df = find_contamination(docs_df, create_df(spark, [(1, item)], ITEM_SCHEMA))
    assert_rows(
        matches_df["doc_id", "min_edits"],
        [(0, min_edit_distance(" temperature ", " viscosity "))],
    )


def test_very_short_items_require_exact_whole_word_match(spark):
    rng = Random(19)
    items = [
        "a",
        "b",
        "ab",
        "a b",
        "abba",
        "ab ba",
        "b ab aab",
        "who wrote the abba songs",
    ]
    texts = ["".join(rng.choices("ab ", k=n % 40)) for n in range(200)]
    texts += ["so who wrote the abba songs", "who wrote the abba song", "b ab aab"]
    expected = [
        (doc_id, item_id, 0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {' '.join(text.split())} "
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert_rows(matches_df["doc_id", "item_id", "min_edits"], expected)


def test_handles_edge_case_rows(spark):
    rng = Random(10)
    item = generate_text(rng, 40)
    null_id_item = generate_text(rng, 40)
    reformatted = item.upper().replace(" ", ",\n  ")
    filler = "𝒳 " + generate_text(rng, 300_000) + ": "
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "ba be"),
        (None, null_id_item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "ba be"),
        (4, reformatted),
        (4, reformatted),
        (None, item[:60]),
    ]
    # A passage split across a document boundary must not match either document.
    rows += [
        (5, filler + item + ". And so on"),
        (6, item[:50]),
        (7, item[50:100]),
        (8, null_id_item),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "item_id", "start", "edits"
    ).coalesce(1)
    benchmark_df = with_conflicting_columns(
        create_df(spark, items, ITEM_SCHEMA), "doc_id"
    )
    assert_rows(
        find_contamination(docs_df, benchmark_df).drop("n_windows"),
        [
            (3, 4, 0, 0, 5),
            (5, 4, 0, *re.search(r"\bba be\b", filler).span()),
            (4, 1, 0, 0, len(reformatted)),
            (5, 1, 0, len(filler), len(filler + item)),
            (8, None, 0, 0, len(null_id_item)),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id"), zip([1, 2, None, 6, 7]))
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [None]), benchmark_df
    ).isEmpty()


def test_rejects_config_that_allows_false_negatives():
    with pytest.raises(ValueError, match="no q-gram"):
        OverlapConfig(error_rate=0.1, q=10)


def test_flags_contaminated_sample_documents(spark):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, read_sample_rows("benchmark", "sf0.01")))
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_sample_rows("documents", "sf0.01")
    }
    result_df = queries.benchmark_contamination(spark, sample_folder("sf0.01"))
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert dict(collect_rows(result_df["doc_id", "contaminated"])) == expected
