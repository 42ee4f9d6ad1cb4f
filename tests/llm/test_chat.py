"""Tests for chat sequence formatting, loss masks and round trips. All turns are synthetic."""

from collections import defaultdict
from itertools import product

import pytest

from hearthlog.llm.chat import (
    ChatFormat,
    ChatTemplate,
    format_conversations,
    summarise_sequences,
)
from tests.llm.corpus import read_sample_rows, sha256, with_conflicting_columns
from tests.support import assert_rows, evaluate_expression, create_df, collect_rows

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CONTROL_TOKENS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<|role|>",
    "<|text|>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def form(tokenizer):
    return ChatFormat(tokenizer)


def assert_round_trip(turns_df, rows, chat_format, **options):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    summary_df = summarise_sequences(
        format_conversations(turns_df, chat_format, **options), chat_format
    )
    assert_rows(summary_df.select(summary_df.columns[:5]), expected)


@pytest.mark.parametrize("learns_turn_end", [False, True])
def test_inserts_special_tokens_between_separately_encoded_parts(
    spark, tokenizer, library_tokenizer, learns_turn_end
):
    chat_format = ChatFormat(tokenizer, ChatTemplate(learns_turn_end=learns_turn_end))
    user_ids, greeting_ids, assistant_ids, reply_ids = (
        library_tokenizer.encode(text).ids
        for text in ("user", "Hi ", "assistant", " Hello!")
    )
    prompt_ids = [
        50257,
        *user_ids,
        50258,
        *greeting_ids,
        50259,
        50257,
        *assistant_ids,
        50258,
    ]
    input_ids = [*prompt_ids, *reply_ids, 50259]
    loss_mask = [False] * len(prompt_ids) + [True] * len(reply_ids) + [learns_turn_end]
    turns_df = create_df(
        spark, [(7, 1, "assistant", " Hello!"), (7, 0, "user", "Hi ")], TURN_SCHEMA
    )
    assert_rows(
        format_conversations(turns_df, chat_format), [(7, 0, input_ids, loss_mask)]
    )
    chunks = [
        (7, offset // 4, input_ids[offset : offset + 4], loss_mask[offset : offset + 4])
        for offset in range(0, len(input_ids), 4)
    ]
    assert_rows(format_conversations(turns_df, chat_format, max_tokens=4), chunks)


def test_escapes_all_control_tokens_reversibly(spark, form):
    parts = ["<", "\\", "/s>", "[", "INST]", "x", *CONTROL_TOKENS[4:]]
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    escaped = evaluate_expression(spark, form.escaped("x"), texts)
    assert not any(token in text for text in escaped for token in CONTROL_TOKENS)
    assert list(map(form.unescape, escaped)) == texts
    assert evaluate_expression(spark, form.escaped("x"), ["a\\b <i> [1]"]) == [
        "a\\b <i> [1]"
    ]


def test_edge_case_rows_round_trip(spark, form):
    rows = [
        (1, 0, "user", "".join(CONTROL_TOKENS)),
        (1, 1, "assistant", "<\\/s> </"),
        (1, 2, "assistant", "s> 🙂"),
        (2, None, "assistant", "last"),
        (2, 5, None, None),
        (2, 5, "assistant", "twice"),
        (2, 5, "assistant", "twice"),
        (2, 5, "assistant", "a tie"),
        (3, 0, "<|text|>assistant", ""),
        (None, 0, "assistant", "long " * 30_000),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURN_SCHEMA), "ids", "start", "sequence_no"
    )
    assert_round_trip(turns_df, rows, form)
    assert_round_trip(turns_df.filter("conv_id < 3"), rows[:-2], form, max_tokens=1)
    assert_round_trip(turns_df.limit(0), [], form)


@pytest.mark.usefixtures("as_if_huge", "many_partitions")
def test_splits_large_conversation_without_data_loss(spark, form):
    rows = [tuple(row.values()) for row in read_sample_rows("conversations")]
    rows += [
        (-5, n // 3, ("user", "assistant")[n % 2], f"turn {n % 50}") for n in range(600)
    ]
    turns_df = create_df(spark, rows, TURN_SCHEMA).repartition(3)
    assert_round_trip(turns_df, rows, form, max_tokens=64)
    max_length_df = format_conversations(turns_df, form, 64).selectExpr(
        "max(size(input_ids))"
    )
    assert collect_rows(max_length_df) == [(64,)]
