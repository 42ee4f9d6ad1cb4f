"""Detect and redact credentials using known patterns and string entropy.

Each text is scanned in full and independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, struct

from hearthlog.llm.batches import text_or_empty, apply_in_slices
from hearthlog.llm.tables import with_struct_fields


class SecretPattern(NamedTuple):
    """A match of ``pattern`` is a secret if its last group has at least ``min_chars`` characters.

    The pattern must behave the same in Python's ``re`` and in RE2, which prefilters the texts.
    """

    kind: str
    pattern: str
    min_chars: int


class CharacterClass(NamedTuple):
    """An entropy threshold, in bits per character, for ``window`` characters from ``alphabet``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", "([0-9a-f]{24,})", 24),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base36", "0-9a-z", 20, 3.5),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_\\-", 20, 3.75),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 16, 2.75),
    CharacterClass("entropy_base36", "0-9A-Z", 16, 3.25),
    CharacterClass("entropy_base36", "0-9a-z", 16, 3.25),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_\\-", 16, 3.45),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders, sequential characters,
# and identifiers or paths made of words and numbers.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|abcdefghij|0123456789",
    r"^(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]++)*+)[0-9]*+(?:[+/_-]|$))++$",
)

_SECRETS_DDL = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value_start: INT>>"
_OFFSET_FIELDS = [(name, pa.int32()) for name in ("start", "end", "value_start")]
_SECRETS_ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), *_OFFSET_FIELDS]))


class Secret(NamedTuple):
    """A span in code points, end exclusive. Anything before ``value_start`` is the key prefix."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretRules:
    """Rules for detecting secrets.

    Attributes:
        forms: Patterns whose matches are always reported.
        classes: Character classes to check for entropy, by longest window, then smallest alphabet.
        allow_list: Patterns that exempt a candidate from the entropy check if found anywhere in it.
    """

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def find(self, texts: pa.Array) -> list[list[Secret]]:
        """Return the secrets in each text, sorted by start offset and then by rule order."""
        findings: list[list[Secret]] = [[] for _ in range(len(texts))]
        for rule in self.forms:
            for text_idx, text in _find_matching_texts(texts, rule.pattern):
                findings[text_idx] += _find_pattern_secrets(text, rule)
        if self.classes:
            alphabet = "".join(char_class.alphabet for char_class in self.classes)
            candidate_pattern = f"[{alphabet}]{{{min(char_class.window for char_class in self.classes)},}}"
            for text_idx, text in _find_matching_texts(texts, candidate_pattern):
                findings[text_idx] += self._random_strings(
                    text, candidate_pattern, findings[text_idx]
                )
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def _random_strings(
        self, text: str, pattern: str, known_secrets: list[Secret]
    ) -> list[Secret]:
        """Return the high-entropy spans that are not fully covered by earlier findings."""
        is_covered = bytearray(len(text))
        for _, start, end, _ in known_secrets:
            is_covered[start:end] = b"\1" * (end - start)
        new_secrets = []
        for candidate in re.finditer(pattern, text):
            if any(
                re.search(allowed_pattern, candidate[0])
                for allowed_pattern in self.allow_list
            ):
                continue
            for char_class in self.classes:
                run_pattern = re.compile(
                    f"[{char_class.alphabet}]{{{char_class.window},}}"
                )
                for run in run_pattern.finditer(text, *candidate.span()):
                    for start, end in _find_high_entropy_spans(run, char_class):
                        if is_covered.find(0, start, end) >= 0:
                            is_covered[start:end] = b"\1" * (end - start)
                            new_secrets.append(
                                Secret(char_class.kind, start, end, start)
                            )
        return new_secrets


STANDARD_RULES = SecretRules()


def scan_secrets(docs: DataFrame, rules: SecretRules = STANDARD_RULES) -> DataFrame:
    """Add a ``secrets`` array with the ``Secret`` spans found in each row's ``text``.

    Spans of different kinds may overlap. Null or empty text gives an empty array. Rows are not
    deduplicated.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(rules.find(texts), _SECRETS_ARROW_TYPE)

    spans = apply_in_slices(scan, _SECRETS_DDL, text_or_empty("text"))
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    rules: SecretRules = STANDARD_RULES,
    mark: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mark``, merging overlapping secrets.

    No rows are dropped. Rows without secrets are unchanged, so null text stays null. In redacted
    rows, ``length_column``, if given, is set to the new character count.
    """

    def redact(texts: pa.Array) -> pa.Array:
        findings = zip(texts, rules.find(texts))
        redacted = [
            _redact_text(text.as_py(), spans, mark) if spans else None
            for text, spans in findings
        ]
        return pa.array(redacted, pa.string())

    updates = {"text": apply_in_slices(redact, "STRING", text_or_empty("text"))}
    if length_column:
        updates[length_column] = length(updates["text"])
    return docs.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )


def window_entropies(string: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in O(1) per window.

    Entropy is log2(n) - sum(c log2 c) / n over the counts c, and a step changes only two of them.
    """
    c_log_c = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for i, incoming in enumerate(string):
        total += c_log_c[counts[incoming] + 1] - c_log_c[counts[incoming]]
        counts[incoming] += 1
        if i >= window - 1:
            yield math.log2(window) - total / window
            outgoing = string[i - window + 1]
            total += c_log_c[counts[outgoing] - 1] - c_log_c[counts[outgoing]]
            counts[outgoing] -= 1


def _find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_pattern_secrets(text: str, rule: SecretPattern) -> Iterator[Secret]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        value_start, value_end = match.span(match.re.groups)
        if value_end - value_start >= rule.min_chars:
            yield Secret(rule.kind, *match.span(), value_start)


def _find_high_entropy_spans(
    run: re.Match, char_class: CharacterClass
) -> list[list[int]]:
    """Merge a run's high-entropy windows into spans, absorbing gaps and ends shorter than a window."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(
        window_entropies(run[0], char_class.window), run.start()
    ):
        if entropy < char_class.min_bits:
            continue
        end = (
            run.end()
            if run.end() - start < 2 * char_class.window
            else start + char_class.window
        )
        if spans and start - spans[-1][1] < char_class.window:
            spans[-1][1] = end
        else:
            spans.append(
                [run.start() if start - run.start() < char_class.window else start, end]
            )
    return spans


def _redact_text(text: str, secrets: list[Secret], mark: str) -> str:
    parts, cursor = [], 0
    for secret in sorted(secrets, key=lambda secret: secret.value_start):
        if secret.value_start >= cursor:
            parts += [text[cursor : secret.value_start], mark]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
