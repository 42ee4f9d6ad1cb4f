"""Lenient parsing of HTML, even if malformed, into a balanced stream of block tags and text."""

import html
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import xxhash

from hearthlog.llm.wrappers import (
    ANY_MIX,
    LINKS,
    MAX_PARTS,
    TEXT,
    Node,
    build_unordered_group,
)

# Label prefix for elements that are clearly not article content.
BOILERPLATE_MARKER = "!"
ROOT_LABEL = "page"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text. They can appear in any order, regardless of the template.
PROSE_TAGS = _HEADING_TAGS - {"h1"} | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp
    rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# An element containing one of these may wrap the article, regardless of its label.
_LANDMARK_TAGS = frozenset(("article", "h1", "main"))
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)
# An element with a taller subtree is flattened into its parent, which bounds the tree depth.
# This happens when it closes, so all tags have already been applied to the text.
_MAX_HEIGHT = 80
# Flattening preserves the page outline: on each path, up to this many each of the outermost
# boilerplate elements, landmarks, and other elements with distinct labels.
_OUTLINE_PER_ROLE = 6
_LANDMARK_ROLE = "#landmark"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Far outside the Unicode range, and may exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile("(^|[-_])(has|no|with|without|category|tag)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Page(NamedTuple):
    """A parsed page: its wrapper ``tree`` and the ordered ``texts`` that the tree's blocks index."""

    tree: Node
    texts: list[str]


def parse_page(source: str) -> Page:
    """Parse a page in time linear in its length.

    Inline tags are stripped, character references are decoded, and whitespace is collapsed to
    single spaces. Scripts, styles and comments are dropped, as is the content of boilerplate
    elements that contain no landmark.
    """
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(source):
        if markup.start() > offset:
            builder.add_text(source[offset : markup.start()])
        offset = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(source[offset:])
    return builder.finish()


def get_tag(label: str) -> str:
    """Return the tag name from an element's label."""
    return label.removeprefix(BOILERPLATE_MARKER).partition(".")[0]


class _OpenElement(NamedTuple):
    tag: str
    label: str
    # Child nodes, plus nested lists holding the children of flattened elements.
    children: list
    landmarks_before: int
    texts_before: int
    outline: tuple[str, ...]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [_OpenElement("", ROOT_LABEL, [], 0, 0, ())]
        self.heights = [0]
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.pieces: list[str] = []
        self.linked_chars = 0
        # Number of open elements when the current link started; 0 outside a link.
        self.link_depth = 0
        self.n_landmarks = 0

    def add_text(self, source: str) -> None:
        self.pieces.append(
            text := html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", source))
        )
        if self.link_depth:
            self.linked_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag not in _IGNORED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            label = _build_label(tag, attributes)
            if tag not in _INLINE_TAGS:
                tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                while self.open[-1].tag == "p" or self.open[-1].tag in tags_to_close:
                    self._close()
            if (
                tag not in _INLINE_TAGS
                or label.startswith(BOILERPLATE_MARKER)
                or tag == self.open[-1].tag
            ):
                self._open(tag, label)
            if tag == "a" and "href" in attributes.lower():
                self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.pieces.append(" ")

    def finish(self) -> Page:
        while len(self.open) > 1:
            self._close()
        self._end_text()
        return Page(
            Node(ROOT_LABEL, _group_content(self.open[0].children), blocks=()),
            self.texts,
        )

    def _open(self, tag: str, label: str) -> None:
        self._end_text()
        self.n_landmarks += tag in _LANDMARK_TAGS
        outline = _extend_outline(self.open[-1].outline, tag, label)
        self.open.append(
            _OpenElement(tag, label, [], self.n_landmarks, len(self.texts), outline)
        )
        self.heights.append(0)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        self._end_text()
        element = self.open.pop()
        height = self.heights.pop()
        self.open_tags[element.tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        if (
            element.label.startswith(BOILERPLATE_MARKER)
            and element.landmarks_before == self.n_landmarks
        ):
            del self.texts[element.texts_before :], element.children[:]
            height = 0
        parent = self.open[-1]
        self.heights[-1] = max(self.heights[-1], height + 1)
        if height > _MAX_HEIGHT and element.outline == parent.outline:
            parent.children.append(element.children)
        else:
            parent.children.append(
                Node(element.label, _group_content(element.children), blocks=())
            )
        return element.tag

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            label = LINKS if 3 * self.linked_chars >= 2 * len(text) else TEXT
            digest = xxhash.xxh3_64_intdigest(text.encode())
            node = Node(
                label, chars=len(text), constant=digest, blocks=(len(self.texts),)
            )
            self.open[-1].children.append(node)
            self.texts.append(text)
        self.pieces, self.linked_chars = [], 0


def _extend_outline(outline: tuple[str, ...], tag: str, label: str) -> tuple[str, ...]:
    """Return a path's outline, with the element's role appended if it belongs in the outline."""
    if label.startswith(BOILERPLATE_MARKER) or tag in _LANDMARK_TAGS:
        role = (
            BOILERPLATE_MARKER
            if label.startswith(BOILERPLATE_MARKER)
            else _LANDMARK_ROLE
        )
        return (*outline, role) if outline.count(role) < _OUTLINE_PER_ROLE else outline
    n_other = (
        len(outline) - outline.count(BOILERPLATE_MARKER) - outline.count(_LANDMARK_ROLE)
    )
    return (
        (*outline, label)
        if n_other < _OUTLINE_PER_ROLE and label not in outline
        else outline
    )


def _flatten_children(children: list) -> list[Node]:
    nodes, stack = [], children[::-1]
    while stack:
        if isinstance(child := stack.pop(), list):
            stack += reversed(child)
        else:
            nodes.append(child)
    return nodes


def _group_content(children: list) -> tuple[Node, ...]:
    """Return an element's children, combining each run of prose into one unordered group."""
    parts, children = [], _flatten_children(children)
    for is_prose, run in groupby(
        children, lambda c: c.label[0] == "#" or get_tag(c.label) in PROSE_TAGS
    ):
        nodes = list(run)
        parts += (
            [build_unordered_group(nodes)]
            if is_prose and any(n.label[0] != "#" for n in nodes)
            else nodes
        )
    return (
        tuple(parts)
        if len(parts) <= MAX_PARTS
        else (build_unordered_group(parts, ANY_MIX),)
    )


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and first class, id or role, dropping digits as they vary by page."""
    if not attributes:
        return BOILERPLATE_MARKER + tag if tag in _BOILERPLATE_TAGS else tag
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for attr in ("class", "id", "role")
        for name in values.get(attr, "").split()
    ]
    words = _NAME_WORD_PATTERN.findall(
        " ".join(name for name in names if not _MODIFIER_CLASS_PATTERN.search(name))
    )
    keywords = (
        _BOILERPLATE_KEYWORDS - {"header"}
        if tag in _HEADING_TAGS
        else _BOILERPLATE_KEYWORDS
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(map(str.lower, words))
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    name = "-".join(_NAME_WORD_PATTERN.findall(names[0])).lower() if names else ""
    return BOILERPLATE_MARKER * bool(is_boilerplate) + (
        f"{tag}.{name}" if name and tag not in _HEADING_TAGS else tag
    )
