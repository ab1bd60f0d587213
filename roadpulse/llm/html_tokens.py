"""Parse HTML into a well-formed tree of block elements and text for wrapper inference."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import pairwise

TEXT = "#text"
MAX_DEPTH = 100

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain prose, and elements that lay out other elements.
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header hgroup main menu nav
    section summary table tbody td tfoot th thead tr""".split()
)
# Tags that only end a block, and elements whose content is never rendered as text.
_BREAK_TAGS = frozenset("body br head hr html".split())
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | set(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_NESTABLE_TAGS = frozenset("object svg template".split())
# Inline elements that may be boilerplate, and those that are part of a sentence unless hidden.
_INLINE_CONTAINER_TAGS = frozenset("ins small span".split())
_PHRASING_TAGS = frozenset(
    "a abbr b cite code em font i label mark q s strong sub sup time u".split()
)
# Elements that are parsed even inside inline boilerplate, which may just be missing its end tag.
_LANDMARK_TAGS = frozenset("article h1 main".split())
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_DEFAULT_IMPLIED_END_TAGS = HEADING_TAGS | {"p"}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element itself.
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- .*? (?: --> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_TAG_BOUNDARY_PATTERNS = {
    tag: re.compile(
        rf"<{'/?' if tag in _NESTABLE_TAGS else '/'}{tag}(?![\w-])[^>]*+>?",
        re.IGNORECASE,
    )
    for tag in _NON_RENDERED_TAGS
}
_LABEL_ATTRIBUTE = re.compile(r"""\s(class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN = re.compile(
    r"\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=.?true"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Node:
    """An element with its children, or a text block. Inline tags do not split a block.

    `kind` is the token used to align pages: the tag plus its first class or, if the element has no
    class, the tags of its leading descendants.
    """

    def __init__(self, tag: str, name: str = "", is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.name = name
        self.is_furniture = is_boilerplate
        self.kind = self.opening = tag
        self.children: list[Node] = []
        self.text, self.chars, self.link_chars = "", 0, 0
        self.has_headline = tag in ("h1", "main")

    def finish(self) -> None:
        """Drop children without text, aggregate the totals of the rest, and set `kind`."""
        self.children = [child for child in self.children if child.chars]
        for child in self.children:
            self.chars += child.chars
            self.link_chars += child.link_chars
            self.has_headline |= child.has_headline
        if self.name or self.is_furniture:
            self.kind = self.opening = (
                f"{self.tag}{'!' if self.is_furniture else '.'}{self.name}"
            )
        elif self.children:
            self.opening = f"{self.tag}/{self.children[0].opening}"[:60]
            if self.tag in ("div", "section", "table", "tr", "td", "ul", "ol"):
                self.kind = self.opening


def parse_page(source: str) -> Node:
    """Parse HTML into a node tree. Missing end tags are inferred and unmatched ones are ignored."""
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in _NON_RENDERED_TAGS:
            builder.open(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end := _find_element_end(tag, source, position):
                position = end
            elif tag in _RAW_TEXT_TAGS:
                position = len(source)
            else:
                unclosed_tags.add(tag)
    builder.add_text(source[position:])
    return builder.finish()


def _find_element_end(tag: str, source: str, position: int) -> int | None:
    """Return the end offset of the non-rendered element open at `position`, or None if unclosed."""
    depth = 1
    for match in _TAG_BOUNDARY_PATTERNS[tag].finditer(source, position):
        if match[0].startswith("</"):
            depth -= 1
        elif not match[0].endswith("/>"):
            depth += 1
        if not depth:
            return match.end()
    return None


class _PageBuilder:
    def __init__(self) -> None:
        self._root = Node("body")
        self._open = [("body", self._root)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Stack of (tag, depth) for the inline element whose content is being skipped, and for any
        # open elements with the same tag nested inside it.
        self._muted_by: list[tuple[str, int]] = []

    def add_text(self, raw: str) -> None:
        if self._muted_by:
            return
        if "&" in raw:
            raw = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
        self._runs.append(raw)
        if self._in_link:
            self._link_chars += len(raw.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            if tag in _LANDMARK_TAGS:
                self._muted_by.clear()
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, _DEFAULT_IMPLIED_END_TAGS
            ):
                self._pop()
            node = parent = self._open[-1][1]
            if len(self._open) < MAX_DEPTH:
                node = Node(tag, *_classify_element(tag, attributes))
                parent.children.append(node)
            self._open.append((tag, node))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS and not self._muted_by:
            self._end_block()
        else:
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            if not attributes.endswith("/") and self._mutes(tag, attributes):
                self._muted_by.append((tag, len(self._open)))

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            self._in_link = False
            is_open = self._open_tags[tag] > 0
            while is_open:
                is_open = self._pop() != tag
        elif tag == "a":
            self._in_link = False
        if self._muted_by and tag == self._muted_by[-1][0]:
            self._muted_by.pop()

    def finish(self) -> Node:
        self._end_block()
        while self._open:
            self._pop()
        return self._root

    def _mutes(self, tag: str, attributes: str) -> bool:
        if self._muted_by:
            return tag == self._muted_by[-1][0]
        if "-" in tag:
            # For a custom element such as <cookie-banner>, treat the tag name as a class.
            return _classify_element(tag, f" class={tag} {attributes}")[1]
        # In a code block, classes such as "comment" are only syntax highlighting.
        if tag in _INLINE_CONTAINER_TAGS:
            return not self._open_tags["pre"] and _classify_element(tag, attributes)[1]
        return tag in _PHRASING_TAGS and bool(_HIDDEN.search(attributes.lower()))

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < MAX_DEPTH:
            node.finish()
        while self._muted_by and self._muted_by[-1][1] > len(self._open):
            self._muted_by.pop()
        return tag

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            block = Node(TEXT)
            block.text, block.chars = text, len(text)
            block.link_chars = min(self._link_chars, len(text))
            if 2 * block.link_chars > block.chars:
                block.opening = "a"
            self._open[-1][1].children.append(block)
        self._runs, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name (letters only) and whether it is marked as boilerplate."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS
    attributes = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    names = [
        name
        for attribute, value in sorted(_LABEL_ATTRIBUTE.findall(attributes))
        if attribute != "id" or tag not in HEADING_TAGS
        for name in value.lstrip("\"'").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    # Also concatenate adjacent words, so that "side-bar" matches "sidebar".
    word_lists = [re.findall("[a-z]+", name) for name in names]
    candidates = (
        word
        for words in word_lists
        for word in (*words, *map("".join, pairwise(words)))
    )
    has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(candidates)
    is_boilerplate = (
        has_keyword or tag in _BOILERPLATE_TAGS or bool(_HIDDEN.search(attributes))
    )
    return re.sub("[^a-z]", "", names[0])[:30] if names else "", is_boilerplate
