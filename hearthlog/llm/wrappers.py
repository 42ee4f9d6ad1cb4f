"""Infer a site's template from its pages as a union-free regular expression.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). Each page is a stream of tags and text
and serves as its own initial wrapper. Aligning a wrapper with another page generalises it. A text
mismatch turns a constant into a slot. A tag mismatch produces a repeated group if the unmatched
part repeats its siblings, and an optional part otherwise. Wrappers can be aligned with each other
in the same way, so a site's pages support partial aggregation.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

# Non-tag labels: text, link-heavy text, and three group types. A sequence repeats its parts in
# order. A mix, ``(a? b?)+``, matches its parts in any order; ``ANY_MIX`` is a mix that covers the
# entire content of an element.
TEXT, LINKS = "#text", "#links"
SEQUENCE = "(sequence)"
MIX = "(mix)"
ANY_MIX = "(any)"

# Content with more parts than this is collapsed into a single mix to bound the alignment cost.
MAX_PARTS = 64
_MAX_PERIOD = 4
_LEFT, _RIGHT = 1, 2

CountCombiner = Callable[[int, int], int]


class Node(NamedTuple):
    """An element, text or group node in a wrapper, with statistics from the matched pages.

    Attributes:
        pages: Number of pages that contain the node.
        chars: Total length of the text values seen at a text node.
        constant: Hash of those values if they are all identical. Otherwise the node is a slot.
        only_page: Content hash of the node's pages, if they are all duplicates of each other.
        blocks: For nodes of a marked page, the indices of that page's text blocks matched here.
    """

    label: str
    children: tuple["Node", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    constant: int | None = None
    only_page: int | None = None
    blocks: tuple[int, ...] | None = None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and all of its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def expression(self) -> str:
        """Render the regular expression as a string, such as ``<ul><li>#links</li>+</ul>?``."""
        inner = "".join([child.expression() for child in self.children])
        if self.label[0] == "(":
            inner = f"({inner})"
        elif self.label[0] != "#":
            inner = f"<{self.label}>{inner}</{self.label}>"
        return (inner or self.label) + ("", "?", "+", "*")[
            self.optional + 2 * self.repeated
        ]


def align(left: Node, right: Node, count: CountCombiner = operator.add) -> Node:
    """Merge two wrappers with the same label into one that matches everything either matches.

    ``count`` combines page counts; use ``max`` when both sides come from the same pages.
    """
    if left.label in (MIX, ANY_MIX):
        children = _merge_by_label(left.children + right.children, count)
    else:
        children = _align_parts(left.children, right.children, count)
    is_marked = left.blocks is not None or right.blocks is not None
    return Node(
        left.label,
        children,
        left.optional or right.optional,
        left.repeated or right.repeated,
        count(left.pages, right.pages),
        left.chars + right.chars,
        left.constant if left.constant == right.constant else None,
        left.only_page if left.only_page == right.only_page else None,
        (left.blocks or ()) + (right.blocks or ()) if is_marked else None,
    )


def build_unordered_group(parts: Sequence[Node], label: str = MIX) -> Node:
    """Build a group that matches the given siblings in any order, any number of times."""
    return _build_repeated_group(label, _merge_by_label(parts, max))


def prune_rare_parts(wrapper: Node, max_nodes: int) -> Node:
    """Prune the parts with the lowest page counts until the wrapper fits within ``max_nodes``.

    Pruning loses no text: aligning a page that contains a pruned part restores that part.
    """

    def prune(node: Node, min_pages: int) -> Node:
        children = (
            prune(child, min_pages)
            for child in node.children
            if child.pages >= min_pages
        )
        return node._replace(children=tuple(children))

    page_counts = sorted((node.pages for node in wrapper.walk()), reverse=True)
    return (
        prune(wrapper, page_counts[max_nodes] + 1)
        if len(page_counts) > max_nodes
        else wrapper
    )


def to_json(wrapper: Node) -> str:
    """Serialise a wrapper to JSON for storage in a table."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialise a wrapper written by ``to_json``."""

    def parse_node(fields: list) -> Node:
        return Node(fields[0], tuple(map(parse_node, fields[1])), *fields[2:])

    return parse_node(json.loads(text))


def _align_parts(
    left: Sequence[Node], right: Sequence[Node], count: CountCombiner
) -> tuple[Node, ...]:
    if _labels(left) == _labels(right):
        return tuple([align(a, b, count) for a, b in zip(left, right)])
    if [ANY_MIX] in (_labels(left), _labels(right)):
        return (align(_as_wildcard_group(left), _as_wildcard_group(right), count),)
    left, right = _collapse_known_sequences(left, right), _collapse_known_sequences(
        right, left
    )
    parts, side_masks = [], []
    for a, b in _match_by_weighted_lcs(left, right):
        parts.append(align(a, b, count) if a and b else a or b)
        side_masks.append(_LEFT * bool(a) + _RIGHT * bool(b))
    resolved = tuple(_resolve_mismatches(parts, side_masks))
    return resolved if len(resolved) <= MAX_PARTS else (_as_wildcard_group(resolved),)


def _match_by_weighted_lcs(
    left: Sequence[Node], right: Sequence[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Pair nodes by the LCS of their labels, weighted by subtree similarity. Gaps are ``None``."""
    left_edges = list(map(_label_edges, left))
    right_edges = list(map(_label_edges, right))
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    matches = set()
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                match_score = (
                    scores[i + 1][j + 1]
                    + 1
                    + _jaccard_similarity(left_edges[i], right_edges[j])
                )
                if match_score >= scores[i][j]:
                    scores[i][j] = match_score
                    matches.add((i, j))
    i = j = 0
    while i < len(left) or j < len(right):
        advance_left = (
            (i, j) in matches or i < len(left) and scores[i][j] == scores[i + 1][j]
        )
        advance_right = (i, j) in matches or not advance_left
        yield left[i] if advance_left else None, right[j] if advance_right else None
        i, j = i + advance_left, j + advance_right


def _resolve_mismatches(parts: list[Node], side_masks: list[int]) -> Iterator[Node]:
    """Collapse parts found on only one side into a repeated group, or else mark them optional."""
    pos = 0
    while pos < len(parts):
        for period in range(1, _MAX_PERIOD + 1):
            end = _end_of_repeats(parts, pos, period)
            if group := _detect_repetition(parts[pos:end], side_masks[pos:end], period):
                yield group
                pos = end
                break
        else:
            yield (
                parts[pos]
                if side_masks[pos] == _LEFT + _RIGHT
                else parts[pos]._replace(optional=True)
            )
            pos += 1


def _end_of_repeats(parts: list[Node], start: int, period: int) -> int:
    end = start + period
    while end < len(parts) and _are_similar(parts[end], parts[end - period]):
        end += 1
    return end - (end - start) % period


def _detect_repetition(
    parts: list[Node], side_masks: list[int], period: int
) -> Node | None:
    """Return a repeated group for a run if the two sides repeat its body a different number of times."""
    if len(parts) < 2 * period or set(side_masks) == {_LEFT + _RIGHT}:
        return None
    body = _labels(parts[:period])
    side_labels = [
        _labels(p for p, s in zip(parts, side_masks) if s & side)
        for side in (_LEFT, _RIGHT)
    ]
    if any(labels != body * (len(labels) // period) for labels in side_labels):
        return None
    group = _build_repeated_sequence(parts, period)
    return group if all(side_labels) else group._replace(optional=True)


def _build_repeated_sequence(parts: Sequence[Node], period: int) -> Node:
    body = tuple(_merge_nodes(parts[offset::period], max) for offset in range(period))
    if period == 1:
        return body[0]._replace(repeated=True)
    return _build_repeated_group(" ".join([SEQUENCE, *_labels(body)]), body)


def _collapse_known_sequences(
    parts: Sequence[Node], other_side: Sequence[Node]
) -> list[Node]:
    """Collapse runs of parts that match a repeated sequence on the other side."""
    parts = list(parts)
    for body in (
        _labels(node.children) for node in other_side if node.label.startswith(SEQUENCE)
    ):
        pos = 0
        while body and pos < len(parts):
            end = pos
            while _labels(parts[end : end + len(body)]) == body:
                end += len(body)
            if end > pos:
                parts[pos:end] = [_build_repeated_sequence(parts[pos:end], len(body))]
            pos += 1
    return parts


def _merge_by_label(parts: Iterable[Node], count: CountCombiner) -> tuple[Node, ...]:
    by_label: dict[str, list[Node]] = {}
    for part in parts:
        by_label.setdefault(part.label, []).append(part)
    return tuple(
        _merge_nodes(by_label[label], count)._replace(optional=True)
        for label in sorted(by_label)
    )


def _merge_nodes(nodes: Sequence[Node], count: CountCombiner) -> Node:
    """Align nodes that share a label. Long lists are split in half to limit copying of ``blocks``."""
    if len(nodes) > MAX_PARTS:
        nodes = [
            _merge_nodes(nodes[: len(nodes) // 2], count),
            _merge_nodes(nodes[len(nodes) // 2 :], count),
        ]
    return reduce(lambda left, right: align(left, right, count), nodes)


def _build_repeated_group(label: str, parts: tuple[Node, ...]) -> Node:
    pages = max((part.pages for part in parts), default=0)
    is_marked = any(part.blocks is not None for part in parts)
    return Node(
        label, parts, repeated=True, pages=pages, blocks=() if is_marked else None
    )


def _as_wildcard_group(parts: Sequence[Node]) -> Node:
    return (
        parts[0]
        if _labels(parts) == [ANY_MIX]
        else build_unordered_group(parts, ANY_MIX)
    )


def _labels(parts: Iterable[Node]) -> list[str]:
    return [part.label for part in parts]


def _label_edges(node: Node) -> set[tuple[str, str]]:
    return {
        (parent.label, child.label)
        for parent in node.walk()
        for child in parent.children
    }


def _jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def _are_similar(left: Node, right: Node) -> bool:
    return (
        left.label == right.label
        and _jaccard_similarity(_label_edges(left), _label_edges(right)) >= 0.5
    )
