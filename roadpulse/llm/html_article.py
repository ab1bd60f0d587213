"""Select the wrapper slots that contain the article and extract their text from a page."""

from __future__ import annotations

from collections.abc import Iterator

from roadpulse.llm.html_tokens import PROSE_TAGS, TEXT, Node
from roadpulse.llm.html_wrappers import Term, children_by_kind, text_digest

# Score multipliers for a container that is inside `article` or `main`, is inside a record such as
# a comment, or contains the headline.
LABELLED_BONUS = 10.0
RECORD_BONUS = 0.2
HEADLINE_BONUS = 3.0
# Static text gets a small weight so that a site of identical pages still yields an article.
STATIC_TEXT_WEIGHT = 0.05
# Minimum number of pages for static text to count as template when its slot has other text too.
STATIC_TEXT_MIN_PAGES = 5
MENU_LINK_SHARE = 0.7


class Slot:
    """A wrapper term with text statistics aggregated over a site's pages."""

    def __init__(self, term: Term) -> None:
        self.term = term
        self.inner = {child.kind: Slot(child) for child in term.terms}
        self.fixed_chars = sum(term.fixed.values()) * term.pages
        if term.kind == TEXT:
            non_link_ratio = 1 - term.link_chars / term.chars
            self.content = (
                term.chars - (1 - STATIC_TEXT_WEIGHT) * self.fixed_chars
            ) * non_link_ratio
        else:
            self.fixed_chars = sum(slot.fixed_chars for slot in self.inner.values())
            self.content = sum(slot.content for slot in self.inner.values())

    def is_template(self, text: str) -> bool:
        """Return whether `text` appears in this slot on every page of the site."""
        term = self.term
        min_pages = 2 if self.fixed_chars == term.chars else STATIC_TEXT_MIN_PAGES
        return (
            bool(term.fixed)
            and term.pages >= min_pages
            and text_digest(text) in term.fixed
        )


def extract_article_text(page: Node, wrapper: Slot | None) -> str:
    """Return the article text, one block per line. A missing wrapper is inferred from the page."""
    return "\n".join(
        _PageAlignment(page, wrapper or Slot(Term().absorb([page]))).article()
    )


class _PageAlignment:
    """A mapping from each node of a page to its wrapper slot."""

    def __init__(self, page: Node, wrapper: Slot) -> None:
        self._page, self._wrapper = page, wrapper
        self._slots: dict[Node, Slot] = {}
        self._bind([page], wrapper)

    def article(self) -> list[str]:
        """Return the article's blocks, expanding from the container whose prose varies the most."""
        score, _, path = max(
            self._candidates([self._page], 1.0), key=lambda item: item[:2]
        )
        if not score:
            return []
        depth = len(path) - 1
        while self._slots[path[depth]].term.repeated or path[depth].tag == "section":
            depth -= 1
        depth = max(
            (i for i, node in enumerate(path) if node.tag == "article"), default=depth
        )

        best_slot = self._slots[path[-1]]
        path_slots = {self._slots[node] for node in path}
        is_dynamic = best_slot.fixed_chars < 0.75 * best_slot.term.chars
        parts = [path[depth]]
        if parts[0].name and parts[0].tag != "article":
            # An ad may split the article across several containers with the same name.
            parts = [
                node for node in path[depth - 1].children if node.kind == parts[0].kind
            ]
        blocks = [
            block
            for part in parts
            for block in self._blocks(part, path_slots, is_dynamic)
        ]
        if parts[0].has_headline:
            return blocks
        return self._headline([*path[:depth], parts[0]]) + blocks

    def _bind(self, nodes: list[Node], slot: Slot) -> None:
        self._slots.update(dict.fromkeys(nodes, slot))
        for kind, children in children_by_kind(nodes).items():
            self._bind(
                children, slot.inner.get(kind) or Slot(Term(kind).absorb(children))
            )

    def _candidates(
        self, path: list[Node], bonus: float
    ) -> Iterator[tuple[float, int, list[Node]]]:
        """Yield (site-wide score, text length, path) for each non-boilerplate container."""
        node = path[-1]
        if self._is_record(node):
            bonus = RECORD_BONUS
        elif node.tag in ("article", "main"):
            bonus = LABELLED_BONUS
        prose_scores = {}
        for child in node.children:
            if self._is_furniture(child):
                continue
            slot = self._slots[child]
            is_paragraph = (
                child.tag == "div" and slot.term.repeated and list(slot.inner) == [TEXT]
            )
            if child.tag == TEXT or child.tag in PROSE_TAGS or is_paragraph:
                prose_scores[child.kind] = slot.content / slot.term.pages
            else:
                yield from self._candidates([*path, child], bonus)
        term = self._slots[node].term
        mean_score = sum(prose_scores.values()) * term.pages / term.matches
        yield mean_score * bonus * (
            HEADLINE_BONUS if node.has_headline else 1.0
        ), node.chars, path

    def _blocks(
        self, node: Node, path_slots: set[Slot], is_dynamic: bool
    ) -> Iterator[str]:
        for child in node.children:
            slot = self._slots[child]
            if child.tag == TEXT:
                if node.tag == "h1" or not (
                    is_dynamic and slot.is_template(child.text)
                ):
                    yield child.text
            elif slot in path_slots or not self._is_inset(child):
                yield from self._blocks(child, path_slots, is_dynamic)
            elif node.tag != "body":
                yield from (title.text for title in self._titles(child))

    def _headline(self, path: list[Node]) -> list[str]:
        """Return the nearest title before the article that is not part of the site template."""
        titles = []
        for parent, node in zip(path, path[1:]):
            preceding = parent.children[: parent.children.index(node)]
            for sibling in preceding:
                if (
                    sibling.tag == "h2"
                    and sibling is preceding[-1]
                    and node is path[-1]
                ):
                    titles += [block for block in sibling.children if block.text]
                elif not sibling.is_furniture or self._slots[sibling].term.pages > 1:
                    titles += self._titles(sibling)
        return [t.text for t in titles if not self._slots[t].is_template(t.text)][-1:]

    def _titles(self, node: Node) -> Iterator[Node]:
        if node.has_headline and (not node.is_furniture or "header" in node.kind):
            for child in node.children:
                yield from (
                    [child] if node.tag == "h1" and child.text else self._titles(child)
                )

    def _is_furniture(self, node: Node) -> bool:
        """Check for a boilerplate label, unless the node wraps the whole page, as some forms do."""
        if not node.is_furniture:
            return False
        if node.tag in ("article", "main"):
            return not node.has_headline
        may_wrap = node.tag == "form" or (
            node.tag in ("div", "section") and node.has_headline
        )
        return not (may_wrap and 2 * self._slots[node].content > self._wrapper.content)

    def _is_inset(self, node: Node) -> bool:
        """Check for boilerplate, a link list, or records such as comments inside an article."""
        if node.tag not in ("div", "section", "ul", "ol") or node.is_furniture:
            return node.is_furniture
        term = self._slots[node].term
        is_menu = term.link_chars > MENU_LINK_SHARE * term.chars
        return is_menu or any(map(self._is_record, [node, *node.children]))

    def _is_record(self, node: Node) -> bool:
        """Check for a repeated multi-field element that does not start with a section heading."""
        if node.tag not in ("div", "article", "li") or node.children[0].tag in (
            "h2",
            "h3",
        ):
            return False
        fields = {
            child.kind for child in node.children if child.tag not in ("ul", "ol")
        }
        return len(fields) > 1 and self._slots[node].term.repeated
