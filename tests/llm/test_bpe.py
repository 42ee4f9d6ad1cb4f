"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlog.llm import queries
from hearthlog.llm.bpe import (
    Tokenizer,
    decode_token_ids,
    encode_documents,
    read_tokenizer,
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
    evaluate_expression,
    create_df,
    physical_plan,
    sample_folder,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\0",
]
FRAGMENTS += [
    "a",
    "the",
    "é",
    "7",
    "'",
    "'s",
    "'ll",
    ".",
    "—",
    "語",
    "🙂",
    "<|endoftext|>",
    "<|end",
]
LETTERS = st.characters(max_codepoint=0x7FF)
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(LETTERS)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(tokenizer, library_tokenizer, texts):
    encoded = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    assert encoded.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(tokenizer, library_tokenizer, ids):
    (decoded,) = tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_lowest_rank_first_and_skips_stale_pairs():
    a, b, c = b"abc"
    vocabulary = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"aa"]
    merge = Tokenizer(vocabulary, [(b, c), (a, b), (a, a)], {}).merge
    assert list(map(merge, [b"abc", b"aaa", b"aab", b""])) == [
        [a, 256],
        [258, a],
        [a, 257],
        [],
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 150_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "Token_Ids", "n_tokens"
    )
    encoded_df = encode_documents(docs_df, tokenizer)
    assert "Exchange" not in physical_plan(encoded_df)
    expected_ids = [library_tokenizer.encode(text or "").ids for _, text in rows]
    assert_rows(
        encoded_df.select(
            "doc_id", "token_ids", "n_tokens", decode_token_ids("token_ids", tokenizer)
        ),
        [
            (doc_id, ids, len(ids), text or "")
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )
    malformed_ids = [None, [], [None, -1, 64]]
    assert evaluate_expression(
        spark, decode_token_ids("x", tokenizer), malformed_ids, "ARRAY<INT>"
    ) == ["", "", "a"]
    assert encode_documents(create_documents_df(spark, []), tokenizer).isEmpty()


def test_sample_document_digests_match_reference_tokenizer(spark, library_tokenizer):
    expected = []
    for row in read_sample_rows("documents"):
        ids = library_tokenizer.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((row["doc_id"], len(ids), sha256(packed), sha256(row["text"])))
    assert_rows(queries.token_digests(spark, sample_folder("sf0.001")), expected)
