"""Tests for wrapper inference and main text extraction. All pages are synthetic."""

import html
import re
from functools import reduce
from random import Random

import pytest

from hearthlog.llm import queries
from hearthlog.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
    build_page_wrapper,
)
from hearthlog.llm.html_parsing import parse_page
from hearthlog.llm.wrappers import Node, align, from_json, to_json, prune_rare_parts
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_rows, sample_folder

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def induce_wrapper(*sources):
    return reduce(align, (build_page_wrapper(parse_page(source)) for source in sources))


def generate_plain_page(rng, n_paragraphs, paragraph_words=60):
    """Return the HTML and expected main text of a page with no semantic markup."""
    title = generate_text(rng, 4)
    paragraphs = [generate_text(rng, paragraph_words) for _ in range(n_paragraphs)]
    n_links = rng.randint(3, 6)
    n_comments = rng.randrange(4)
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(rng, 1)}</a>' for n in range(n_links)
    )
    comments = [
        f"<div><b>Reader:</b><p>{generate_text(rng, 12)}</div>"
        for _ in range(n_comments)
    ]
    source = f"""<div id=a><h1>The Site</h1><ul>{menu}</ul></div>
        {rng.choice(["", "<div id=n>We are closed on Sunday.</div>"])}
        <div id=b><h1>{title}</h1>
          <div id=c><p>{"<p>".join(paragraphs)}<div id=d>Print this page</div></div>
          <div id=e>{"".join(comments)}</div></div>
        <div id=f><p>{"About us and our long history. " * 40}</div>"""
    return source, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("sources", "expression"),
    [
        (["<x></x><y></y>", "<y></y>"], "x?y"),
        (["<x></x><x></x>", "<x></x><x></x>"], "xx"),
        (["<x></x><y></y>", "<x></x><x></x><x></x><y></y>"], "x+y"),
        (["<y></y>", "<x></x><x></x><y></y>"], "x*y"),
        (["<x></x><y></y>" * n + "<z></z>" for n in (1, 2, 5)], "(xy)+z"),
        (["<x></x>", "<y></y>"], "x?y?"),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(sources, expression):
    actual = induce_wrapper(*sources).expression()
    assert re.sub(r"<(.)></.>", r"\1", actual) == f"<page>{expression}</page>"


def test_differing_texts_become_slots():
    wrapper = induce_wrapper("<x>Price</x><y>3</y>", "<x>Price</x><y>45</y>")
    label, price = (element.children[0] for element in wrapper.children)
    assert label.constant is not None and (
        price.constant,
        price.pages,
        price.chars,
    ) == (None, 2, 3)
    assert from_json(to_json(wrapper)) == wrapper


@pytest.mark.parametrize("seed", range(40))
def test_wrapper_matches_all_source_pages(seed):
    rng = Random(seed)

    def generate_tree(label, depth):
        labels = (
            rng.choices("xyz", k=rng.randrange(3)) * rng.randrange(4) if depth else []
        )
        return Node(
            label,
            tuple(
                generate_tree(child, depth - 1)
                for child in labels + ["w"] * (depth == 2)
            ),
        )

    def to_tokens(node):
        return [
            node.label,
            *(token for child in node.children for token in to_tokens(child)),
            "end",
        ]

    def find_match_ends(node, tokens, starts):
        def match_once(positions):
            steps = (
                node.children
                if node.label[0] == "("
                else [node.label, *node.children, "end"]
            )
            for step in steps:
                next_positions = {
                    pos + 1 for pos in positions if tokens[pos : pos + 1] == [step]
                }
                positions = (
                    find_match_ends(step, tokens, positions)
                    if isinstance(step, Node)
                    else next_positions
                )
            return positions

        ends = match_once(starts)
        while node.repeated and (new_ends := match_once(ends) - ends):
            ends |= new_ends
        return ends | starts if node.optional else ends

    pages = [generate_tree("page", 2) for _ in range(8)]
    wrapper = align(reduce(align, pages[:4]), reduce(align, pages[4:]))
    assert all(
        len(tokens) in find_match_ends(wrapper, tokens, {0})
        for tokens in map(to_tokens, pages)
    )


def test_wrapper_extracts_articles_without_semantic_markup(spark):
    rng = Random(14)
    pages = [generate_plain_page(rng, 1 + n % 5) for n in range(30)] + [
        generate_plain_page(rng, 1, 2)
    ]
    rows = [
        (n, f"https://user@Site.example:80/{n}", source)
        for n, (source, _) in enumerate(pages)
    ]
    extracted_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA))
    assert_rows(
        extracted_df["page_id", "text"],
        [(n, text) for n, (_, text) in enumerate(pages)],
    )
    assert "About us" in extract_page_text(pages[-1][0])


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<P>a&amp;b &lt;i&gt; &#233;&nbsp;\n c<BR/>d<p>un<b>broken</b>",
            "a&b <i> é c d unbroken",
        ),
        ('<script>"</p>x"</script><!-- <p>y --><p title="a>b">1 < 2<style>z', "1 < 2"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<form><main><h1>T</h1><p>body</p></main></form>", "T body"),
        (
            '<div class="has-sidebar"><p>body</p><div class="rightSidebar">x</div></div>',
            "body",
        ),
        (
            '<div class="page-with-ads"><h2 class="section-header">Part</h2><p>body',
            "Part body",
        ),
        (
            '<article><div class="post-header"><h1>T</h1>Today</div><p>body</article>',
            "T body",
        ),
        ("<table><tr><td><a href=/>Home</a><td><p>one<p>two</table>", "one two"),
        (
            """<header><h1>Site</h1></header><div id="cookie-notice">Accept</div>
            <article><header><h1>Title</h1><p>Posted today</p></header>
              <p>One <span class="ad">Buy</span><a href="/x">link</a>.</p><aside>Other</aside>
              <h2>Part</h2><ul><li>a<li>b</ul><p><a href="/y">Only a link</a></p><p hidden>x</p>
              <table><tr><td>c<td>d</table><ul><li><a href="/t">tag</a></ul><form>Sign up</form>
              <section class="comments"><article><p>A remark by a reader.</article></section>
            </article>""",
            "Title One link. Part a b Only a link c d",
        ),
    ],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize("depth", [3, 79, 100, 5000])
@pytest.mark.parametrize(
    "source",
    [
        "{0}<nav>Home</nav><h1>T</h1><p>body <span class=ad>Buy</span><div class=comments>Hi</div>",
        "<div class=sidebar>{0}<article><h1>T</h1><p>body</article>",
        "{0}<article><h1>T</h1>{0}<p>body<aside>Other</aside></article><footer>Imprint",
        "{0}<article><h1>T</h1><p>body<section class=comments>{0}<article><p>Hi</article>",
    ],
)
def test_detects_boilerplate_and_landmarks_at_any_depth(source, depth):
    page = source.format("<div>" * depth)
    assert (
        extract_page_text(page)
        == extract_page_text(page, induce_wrapper(page, page))
        == "T body"
    )


def test_keeps_constant_subheading_and_drops_constant_boilerplate():
    source = (
        "<article><h2>Summary</h2><p>page {}</p><p class=plug>Follow us</p></article>"
    )
    wrapper = induce_wrapper(*map(source.format, range(3)))
    assert extract_page_text(source.format(1), wrapper) == "Summary page 1"


def test_pruning_rare_parts_preserves_text():
    sources = [
        f"<article><p>page {n}</p><x{n}>own {n}</x{n}></article>" for n in range(100)
    ]
    wrapper = prune_rare_parts(induce_wrapper(*sources), max_nodes=20)
    assert len(list(wrapper.walk())) <= 20
    assert extract_page_text(sources[70], wrapper) == "page 70 own 70"


def test_handles_edge_case_rows(spark):
    duplicate_template = (
        "<article><h1>Same</h1><p>on every page</p></article><footer>{}</footer>"
    )
    numbers = list(map(str, range(10_000)))
    pages = [
        (1, "http://a/1", None, ""),
        (2, None, f"<p>no 𝒳 host&#{'9' * 5000};", "no 𝒳 host\ufffd"),
        (None, "not a url", "", ""),
        (
            3,
            "http://a/long",
            "".join(f"<div>{n}</div>" for n in numbers),
            " ".join(numbers),
        ),
        (4, "http://a/deep", "<div>" * 5000 + "deep", "deep"),
        *[
            (
                6,
                "http://b/",
                "<article>" + ("<ul><li>" * 99 + "x" + "</ul>" * 99) * 2,
                "x x",
            )
        ]
        * 2,
        *[
            (
                5,
                "http://copies/",
                duplicate_template.format(n // 2),
                "Same on every page",
            )
            for n in range(6)
        ],
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGE_SCHEMA), "host", "wrapper", "text"
    )
    assert_rows(
        extract_main_text(pages_df),
        [(*page[:2], page[3], len(page[3])) for page in pages],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_wrappers_do_not_depend_on_partitioning(spark):
    rng = Random(15)
    rows = [(n, f"http://h{n % 2}/", generate_plain_page(rng, 2)[0]) for n in range(60)]
    single_partition_df = infer_wrappers(
        create_df(spark, rows, PAGE_SCHEMA).coalesce(1)
    )
    assert_rows(
        infer_wrappers(create_df(spark, rows[::-1], PAGE_SCHEMA).repartition(7)),
        collect_rows(single_partition_df),
    )
    assert_rows(single_partition_df["host", "n_pages"], [("h0", 30), ("h1", 30)])


@pytest.mark.usefixtures("as_if_huge")
def test_extracts_article_text_from_sample_pages(spark):
    def extract_article_text(source):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return " ".join(" ".join(map(html.unescape, parts)).split())

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_sample_rows("pages", "sf0.01")
    ]
    assert_rows(
        queries.page_texts(spark, sample_folder("sf0.01"))["page_id", "text"], expected
    )
