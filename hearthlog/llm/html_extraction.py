"""Main text extraction from web pages, using per-host wrapper induction.

A wrapper records which text nodes belong to a site's template, which are variable slots, and which
slots hold most of the site's content. This locates the article even on pages where it is very short.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, pmod, regexp_extract

from hearthlog.llm.batches import map_groups, map_rows, text_or_empty
from hearthlog.llm.html_parsing import (
    BOILERPLATE_MARKER,
    PROSE_TAGS,
    Page,
    parse_page,
    get_tag,
)
from hearthlog.llm.wrappers import (
    TEXT,
    Node,
    align,
    from_json,
    to_json,
    prune_rare_parts,
)
from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARTS_PER_HOST = 64
_PAGE_BATCH_SIZE = 5000
_MAX_WRAPPER_NODES = 2000
_WRAPPER_CACHE_SIZE = 200

# Text counts as template once it is identical on this many pages, unless they are all duplicates.
_MIN_TEMPLATE_PAGES = 3
# Weights for a nested container's contribution to its parent, and for regions inside boilerplate.
_NESTED_WEIGHT = 0.5
_BOILERPLATE_WEIGHT = 0.02
# Score multipliers for a region that is an article element or, failing that, has a headline.
_ARTICLE_BONUS = 3
_HEADLINE_BONUS = 1.5
_LIST_TAGS = frozenset(("ul", "ol", "dl"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its JSON ``wrapper``, readable ``expression`` and ``n_pages``.

    All pages with a host are used. Pages with the same shape are pre-aggregated before the shuffle,
    and each host's shapes are merged in two stages, so a skewed host does not overload one task.
    The merge order is deterministic, which makes the result independent of partitioning.
    """
    pages_with_host = _with_hosts(pages).filter("host != ''").select("host", "html")
    shapes = map_rows(
        pages_with_host,
        _aggregate_by_shape,
        "host STRING, shape BIGINT, wrapper STRING",
    )
    partial_wrappers = map_groups(
        shapes.withColumn("part", pmod("shape", _PARTS_PER_HOST)),
        ["host", "part"],
        ["shape"],
        lambda key, rows: [(*key, to_json(_generalise(rows)))],
        "host STRING, shape BIGINT, wrapper STRING",
    )

    def merge_partial_wrappers(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        wrapper = _generalise(rows)
        yield *key, to_json(wrapper), wrapper.expression(), wrapper.pages

    schema = "host STRING, wrapper STRING, expression STRING, n_pages BIGINT"
    return map_groups(
        partial_wrappers, ["host"], ["shape"], merge_partial_wrappers, schema
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each row's main text from ``html`` as ``page_id``, ``url``, ``text``, ``n_chars``.

    Article blocks are joined with single spaces in document order. If ``wrappers`` is omitted, it
    is inferred from ``pages``. A page with no URL or an unknown host is used as its own wrapper.
    Null HTML gives an empty text, duplicate rows are kept, and other columns are ignored.
    """
    host_wrappers = materialize(
        (wrappers or infer_wrappers(pages)).select("host", "wrapper")
    )

    def extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        parse_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(from_json)
        for row in rows:
            text = extract_page_text(
                row.html, row.wrapper and parse_wrapper(row.wrapper)
            )
            yield row.page_id, row.url, text, len(text)

    joined = skew_join(_with_hosts(pages), host_wrappers, ["host"], "page_id", "left")
    return map_rows(
        joined, extract_rows, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"
    )


def extract_page_text(source: str, wrapper: Node | None = None) -> str:
    """Extract the main text of one page, using its host's wrapper if provided."""
    page = parse_page(source)
    tree = (
        align(wrapper, build_page_wrapper(page, is_marked=True), max)
        if wrapper
        else page.tree
    )
    _, _, region = _find_best_region(tree)
    blocks = set(_iter_article_blocks(region))
    if blocks and not any(
        blocks & set(headline) for headline in _iter_headlines(region)
    ):
        preceding_headlines = [
            headline
            for headline in _iter_headlines(tree)
            if max(headline) < min(blocks)
        ]
        blocks.update(max(preceding_headlines, default=()))
    return " ".join(page.texts[block] for block in sorted(blocks))


def build_page_wrapper(page: Page, is_marked: bool = False) -> Node:
    """Build a wrapper from one page. If ``is_marked``, keep its indices into the page's texts."""
    digest = xxhash.xxh3_64_intdigest("\n".join(page.texts).encode())

    def add_page_digest(node: Node) -> Node:
        return node._replace(
            children=tuple(map(add_page_digest, node.children)),
            only_page=digest if node.chars else None,
            blocks=node.blocks if is_marked else None,
        )

    return add_page_digest(page.tree)


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )


def _aggregate_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    while True:
        by_shape: dict[tuple[str, int], Node] = {}
        for host, source in islice(pages, _PAGE_BATCH_SIZE):
            wrapper = build_page_wrapper(parse_page(source))
            key = (host, xxhash.xxh3_64_intdigest(wrapper.expression().encode()) >> 1)
            by_shape[key] = (
                align(by_shape[key], wrapper) if key in by_shape else wrapper
            )
        if not by_shape:
            return
        yield from ((*key, to_json(wrapper)) for key, wrapper in by_shape.items())


def _generalise(rows: Iterable[tuple]) -> Node:
    """Merge wrappers that are sorted by ``shape``. Merging within a shape is order-independent."""
    by_shape = groupby(rows, lambda row: row.shape)
    shapes = (
        reduce(align, (from_json(row.wrapper) for row in group))
        for _, group in by_shape
    )
    return reduce(
        lambda acc, wrapper: prune_rare_parts(align(acc, wrapper), _MAX_WRAPPER_NODES),
        shapes,
    )


def _get_children_on_page(node: Node) -> list[Node]:
    return [child for child in node.children if child.blocks is not None]


def _is_template(node: Node) -> bool:
    return (
        node.constant is not None
        and node.only_page is None
        and node.pages >= _MIN_TEMPLATE_PAGES
    )


def _find_best_region(node: Node) -> tuple[float, float, Node]:
    """Return the weighted character count of a node's slots, and its best region's score and root.

    Regions are scored by their average character count per page of the host. Prose elements and
    repeated nodes are not candidate regions, and an ``article`` is never split.
    """
    if node.chars:
        return (
            (node.chars if node.label == TEXT and not _is_template(node) else 0),
            0,
            node,
        )
    weight, score, region = 0.0, 0.0, node
    for child in _get_children_on_page(node):
        child_weight, child_score, child_region = _find_best_region(child)
        weight += child_weight
        if child_score > score:
            score, region = child_score, child_region
    tag = get_tag(node.label)
    if node.repeated or tag in PROSE_TAGS or tag == "h1":
        score = 0
    else:
        bonus = (
            _HEADLINE_BONUS
            if any(child.label == "h1" for child in node.children)
            else 1
        )
        node_score = (
            weight / node.pages * (_ARTICLE_BONUS if tag == "article" else bonus)
        )
        if node_score >= score or tag == "article":
            score, region = max(score, node_score), node
    if node.label.startswith(BOILERPLATE_MARKER):
        return 0, score * _BOILERPLATE_WEIGHT, region
    is_container = tag in _LIST_TAGS or not (
        tag in PROSE_TAGS or tag == "h1" or node.label[0] == "("
    )
    return weight * (_NESTED_WEIGHT if is_container else 1), score, region


def _iter_article_blocks(node: Node) -> Iterator[int]:
    """Yield a region's text block indices, skipping boilerplate, template text and link-only nodes.

    Prose without a class always counts as content, even if every page has the same subheading.
    """
    is_plain_prose = node.label == "h1" or node.label in PROSE_TAGS
    is_content = node.label in ("p", "h1") or any(
        child.label == TEXT for child in node.children
    )
    for child in _get_children_on_page(node):
        if child.chars:
            if is_content and (is_plain_prose or not _is_template(child)):
                yield from child.blocks
        elif not child.label.startswith(BOILERPLATE_MARKER):
            yield from _iter_article_blocks(child)


def _iter_headlines(
    node: Node, in_article: bool = False, in_boilerplate: bool = False
) -> Iterator[tuple]:
    """Yield the blocks of each ``h1`` that may be the article headline rather than the site name."""
    for child in _get_children_on_page(node):
        tag = get_tag(child.label)
        if get_tag(node.label) == "h1" and child.chars:
            if child.constant is None or not (in_boilerplate or _is_template(child)):
                yield child.blocks
        else:
            is_article_header = in_article and "header" in child.label
            is_boilerplate = (
                child.label.startswith(BOILERPLATE_MARKER) and not is_article_header
            )
            yield from _iter_headlines(
                child, in_article or tag == "article", in_boilerplate or is_boilerplate
            )
