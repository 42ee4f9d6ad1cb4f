"""Convert conversations to token sequences with a loss mask for supervised fine-tuning.

Each turn is formatted as ``role_start role role_end text turn_end``. Role and text are tokenized
separately and joined with the three special token ids, so no token spans a mask boundary. Mask
start and end positions come from prefix sums over segment lengths, then over turn lengths.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    left,
    lit,
    regexp_replace,
    size,
    when,
)

from hearthlog.llm.batches import map_groups, text_or_empty
from hearthlog.llm.bpe import Tokenizer, token_ids
from hearthlog.operators.running import sum_before

# Length of the text prefix used to break ties on turn number before comparing token ids.
_OPENING_CHARS = 16
_SUMMARY_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT,
    loss_sha256 STRING, formatted_chars BIGINT, n_tokens BIGINT, loss_tokens BIGINT"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and loss mask settings.

    Attributes:
        role_start, role_end, turn_end: Control strings, registered as special tokens.
        also_escaped: Control strings from other templates that must also be escaped in content.
        learned_roles: Roles whose text contributes to the loss.
        learns_turn_end: Whether the end-of-turn token of those roles also contributes to the loss.
    """

    role_start: str = "<|role|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    also_escaped: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_turn_end: bool = False


DEFAULT_TEMPLATE = ChatTemplate()


class ChatFormat:
    """A chat template bound to a tokenizer extended with the template's special tokens.

    Control strings in content are escaped by inserting a backslash after their first character.
    Occurrences that already have backslashes there get one more, so escaping is always reversible.
    All other text is unchanged.
    """

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate = DEFAULT_TEMPLATE):
        delimiters = (template.role_start, template.role_end, template.turn_end)
        if len(set(delimiters)) < len(delimiters):
            raise ValueError("the marks of a template must differ")
        self.template = template
        self.tokenizer = tokenizer.with_special_tokens(delimiters)
        self.role_start, self.role_end, self.turn_end = map(
            self.tokenizer.special_ids.get, delimiters
        )
        self._inside_control = _build_escape_pattern(
            [*self.tokenizer.special_ids, *template.also_escaped]
        )

    def escaped(self, content: Column | str) -> Column:
        """Escape all control strings in ``content``."""
        return regexp_replace(content, self._inside_control, r"\\")

    def unescape(self, content: str) -> str:
        """Restore escaped content to its original form."""
        return (
            re.sub(rf"{self._inside_control}\\", "", content)
            if "\\" in content
            else content
        )

    def spell(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, keeping special tokens and escapes."""
        tokens = map(self.tokenizer.vocabulary.__getitem__, ids.tolist())
        return b"".join(tokens).decode(errors="replace")


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, max_tokens: int = 4096
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    The result has ``conv_id``, ``sequence_no``, ``input_ids`` and a ``loss_mask`` of the same
    length. Conversations longer than ``max_tokens`` are split into multiple sequences, so nothing
    is truncated and very large conversations are distributed across tasks.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role, text prefix and token ids. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    order_by = ["is_unnumbered", "turn", "role", "opening", "ids"]
    offsets_df = sum_before(
        _encode_turns(turns_df, chat_format), ["conv_id"], order_by, start=size("ids")
    )
    sequence_nos_expr = (
        f"sequence(start div {max_tokens}, (start + size(ids) - 1) div {max_tokens})"
    )
    # Split each turn into one part per sequence it overlaps, covering positions [first, end).
    parts_df = (
        offsets_df.selectExpr("*", f"explode({sequence_nos_expr}) AS sequence_no")
        .withColumn("first", expr(f"greatest(start, sequence_no * {max_tokens})"))
        .withColumn(
            "end", expr(f"least(start + size(ids), (sequence_no + 1) * {max_tokens})")
        )
        .withColumn("ids", expr("slice(ids, first - start + 1, end - first)"))
    )
    mask_expr = "at >= start + loss_start AND at < start + loss_end"
    part_expr = f"struct(first, ids, transform(sequence(first, end - 1), at -> {mask_expr}) AS mask)"
    return (
        parts_df.groupBy("conv_id", "sequence_no")
        .agg(expr(f"sort_array(collect_list({part_expr})) AS parts"))
        .selectExpr(
            "conv_id",
            "sequence_no",
            "flatten(parts.ids) AS input_ids",
            "flatten(parts.mask) AS loss_mask",
        )
    )


def summarise_sequences(sequences_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode sequences and compute counts and checksums to validate content, order and masking.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each turn's role and
    text, both newline-terminated; ``loss_chars`` and ``loss_sha256`` over the unescaped text
    selected by the loss mask; ``formatted_chars``, ``n_tokens`` and ``loss_tokens``. Hashing is
    sequential, so each conversation streams through a single task, one turn at a time.
    """

    def summarise_conversation(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
        for ids, mask in _reassemble_turns(rows, chat_format.turn_end):
            role_end_idx = np.argmax(ids == chat_format.role_end)
            for content_ids in (ids[1:role_end_idx], ids[role_end_idx + 1 : -1]):
                turns_hash.update(
                    f"{chat_format.unescape(chat_format.spell(content_ids))}\n".encode()
                )
            loss_text = chat_format.unescape(chat_format.spell(ids[mask]))
            loss_hash.update(loss_text.encode())
            n_turns += 1
            loss_chars += len(loss_text)
            formatted_chars += len(chat_format.spell(ids))
            n_tokens += len(ids)
            loss_tokens += int(mask.sum())
        checksum_fields = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
        yield *key, n_turns, *checksum_fields, formatted_chars, n_tokens, loss_tokens

    input_df = sequences_df.select("conv_id", "sequence_no", "input_ids", "loss_mask")
    return map_groups(
        input_df, ["conv_id"], ["sequence_no"], summarise_conversation, _SUMMARY_SCHEMA
    )


def _encode_turns(turns_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Tokenize each turn into ``ids`` and compute its loss span, ``[loss_start, loss_end)``."""
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    encoded_df = normalized_df.withColumns(
        {
            f"{name}_ids": token_ids(chat_format.escaped(name), chat_format.tokenizer)
            for name in ("role", "text")
        }
    )
    role_start, role_end, turn_end = (
        lit([token_id])
        for token_id in (
            chat_format.role_start,
            chat_format.role_end,
            chat_format.turn_end,
        )
    )
    loss_start = size("role_ids") + 2
    n_loss_tokens = size("text_ids") + int(chat_format.template.learns_turn_end)
    is_loss_role = col("role").isin(*chat_format.template.learned_roles)
    return encoded_df.select(
        *normalized_df.drop("text").columns,
        left("text", lit(_OPENING_CHARS)).alias("opening"),
        concat(role_start, "role_ids", role_end, "text_ids", turn_end).alias("ids"),
        loss_start.alias("loss_start"),
        (loss_start + when(is_loss_role, n_loss_tokens).otherwise(0)).alias("loss_end"),
    )


def _reassemble_turns(
    rows: Iterable[tuple], turn_end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each turn's token ids and loss mask, rejoining turns split across sequences."""
    ids, masks = [], []
    for row in rows:
        ends = np.flatnonzero(row.input_ids == turn_end_id) + 1
        for i, part in enumerate(
            zip(np.split(row.input_ids, ends), np.split(row.loss_mask, ends))
        ):
            ids.append(part[0])
            masks.append(part[1])
            if i < len(ends):
                yield np.concatenate(ids), np.concatenate(masks)
                ids, masks = [], []


def _build_escape_pattern(control_strings: Sequence[str]) -> str:
    """Build a regex matching the position after the first character of a control string.

    The pattern is valid in both Java and Python.
    """
    first_chars = {control[:1] for control in control_strings}
    if any(
        len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in control_strings
    ):
        raise ValueError(
            "a control string needs an opening character that no control holds inside"
        )
    lookarounds = [
        rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in control_strings
    ]
    return (
        f"(?<=[{re.escape(''.join(sorted(first_chars)))}])(?:{'|'.join(lookarounds)})"
    )
