"""Tests for secret detection and redaction. All credentials are synthetic."""

import math
import re
import string
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlog.llm import queries
from hearthlog.llm.secret_scan import (
    SecretRules,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    collect_rows,
    sample_folder,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    "ToKen",
    "toKen",
    "api_key",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "AKIA",
    "Q7" * 4,
    "𝒳",
]
FRAGMENTS += ["0a1b2c3d4e5f", "\n"]
RANDOM_KEY = "q8Zr2LxT0vKc7YwM4nBd9HsJ"


def find_secret_matches(text, rules=SecretRules()):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in rules.find(pa.array([text]))[0]
    ]


def expected_spans(text):
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 6
    ]
    spans = [("assign", *match.span()) for match in assignments]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_known_patterns_match_reference_regex_search(text):
    (spans,) = SecretRules().find(pa.array([text]))
    assert [span[:3] for span in spans if "entropy" not in span.kind] == expected_spans(
        text
    )


@settings(deadline=None, derandomize=True)
@given(st.text("abc01", max_size=80), st.integers(1, 20))
def test_incremental_entropy_matches_full_recomputation(text, window):
    def compute_entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    expected = [
        compute_entropy(text[start : start + window])
        for start in range(len(text) - window + 1)
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_full_span_of_random_keys_without_known_pattern(alphabet):
    rng = Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(
        key in dict(find_secret_matches(f"é ({key})")).values() for key in keys
    ) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    ("letters", "length"),
    [
        *[(string.ascii_lowercase, length) for length in (16, 20, 24)],
        *[
            (letters, 16)
            for letters in ("abcdef", string.ascii_uppercase, string.ascii_letters)
        ],
    ],
)
def test_detects_full_span_of_lowercase_and_short_keys(letters, length):
    rng = Random(2)
    keys = [
        "".join(rng.choices(letters + string.digits, k=length)) for _ in range(1000)
    ]
    assert sum(
        key in dict(find_secret_matches(f"é ({key})")).values() for key in keys
    ) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "6f1c9e2a-47b8-4d03-a5c1-90be73f2d648",
        "sha384-" + RANDOM_KEY,
        "TheQuickBrownFoxJumpsOverALazyDog".replace("ALazy", "Lazy"),
        "src/main/java/org/quick_brown-fox/v2/Jumps",
        "abcdefghijklmnopqrstuvwxyz",
        "uncopyrightables",
        "2025030417486912",
        "XyXyXyXy1XyXyXyXy1XyXyXyXy",
    ],
)
def test_does_not_flag_harmless_strings(harmless):
    assert find_secret_matches(f"see {harmless}.") == []


def test_allow_list_suppresses_only_entropy_matches():
    rules = SecretRules(allow_list=("^q8Z",))
    assert find_secret_matches(RANDOM_KEY) == [("entropy_base64", RANDOM_KEY)]
    assert find_secret_matches(RANDOM_KEY, rules) == []
    assert find_secret_matches(f"token={RANDOM_KEY}", rules) == [
        ("assign", f"token={RANDOM_KEY}")
    ]


def test_sliding_window_detects_key_inside_low_entropy_string():
    ((_, matched_text),) = find_secret_matches("z" * 200 + RANDOM_KEY + "z" * 200)
    assert RANDOM_KEY in matched_text and len(matched_text) < 40


def test_handles_edge_case_rows(spark):
    multi_secret_text = f"token = \"{'ab12' * 8}\" and {RANDOM_KEY}"
    rows = [
        (1, None),
        (2, ""),
        (3, multi_secret_text),
        (3, multi_secret_text),
        (None, "x " * 10**6 + "passwd:hunter2"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "secrets"
    )
    kinds = ["assign", "hex", "entropy_base64"]
    expected = [
        (1, [], []),
        (2, [], []),
        *[(3, kinds, [0, 9, 47])] * 2,
        (None, ["assign"], [2e6]),
    ]
    assert_rows(
        scan_secrets(docs_df).select("doc_id", "secrets.kind", "secrets.start"),
        expected,
    )

    redacted_df = redact_secrets(docs_df, mark="[…]")
    expected_suffixes = [None, "", *['"[…]" and […]'] * 2, " x passwd:[…]"]
    assert redacted_df.columns == docs_df.columns
    assert_rows(redacted_df.selectExpr("right(text, 13)"), zip(expected_suffixes))
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    assert scan_secrets(redact_secrets(create_documents_df(spark, []))).isEmpty()


def test_scans_once_and_recomputes_length_only_for_redacted_rows(spark):
    docs_df = create_df(
        spark, [("clean", None), ("token=abcdefgh", 14)], "text STRING, n_chars BIGINT"
    )
    redacted_df = redact_secrets(docs_df, mark="*", length_column="n_chars")
    assert physical_plan(redacted_df, "simple").count("by_slice(") == 1
    assert_rows(redacted_df, [("clean", None), ("token=*", 7)])


def test_detects_secret_spans_in_sample_documents(spark):
    scanned_df = queries.secret_spans(spark, sample_folder("sf0.01"))
    results_by_doc_id = {row[0]: row[1:] for row in collect_rows(scanned_df)}
    for row in read_sample_rows("documents", "sf0.01"):
        spans = expected_spans(row["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert results_by_doc_id.pop(row["doc_id"]) == (
            *counts,
            sha256(serialised_spans),
            serialised_spans,
        )
    assert not results_by_doc_id
