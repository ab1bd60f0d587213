"""Wrappers: union-free regular expressions that describe the pages of one site.

The approach follows RoadRunner (Crescenzi, Mecca and Merialdo, VLDB 2001): a wrapper is aligned
with each page in turn and generalised at each mismatch. A token occurs only once among its
siblings, so alignment never backtracks, and wrappers learned by different tasks can be merged.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterable

from xxhash import xxh3_64_hexdigest

from roadpulse.llm.html_tokens import TEXT, Node

MAX_TERMS = 1_000
MAX_SIBLING_TERMS = 200
MAX_STATIC_TEXTS = 16


class Term:
    """A text slot, or an element with the expression for its content.

    A term may be `optional` and `repeated`. A `joined` term forms a repeated group with the
    preceding term. `fixed` maps digest to length for static texts, which appear in the slot on
    every page. The counters are running totals over everything the term has matched.
    """

    def __init__(self, kind: str = "body") -> None:
        self.kind = kind
        self.optional = self.repeated = self.joined = False
        self.pages = self.matches = self.chars = self.link_chars = 0
        self.fixed: dict[str, int] = {}
        self.terms: list[Term] = []

    def absorb(self, nodes: list[Node]) -> Term:
        """Generalise the term to match `nodes`, its occurrences on a new page."""
        for node in nodes:
            self._align([child.kind for child in node.children])
            self.matches += 1
            self.chars += node.chars
            self.link_chars += node.link_chars
        if self.kind == TEXT:
            # Template text surrounds the page content, so the first and last nodes are enough.
            boundary_nodes = (
                nodes[: MAX_STATIC_TEXTS // 2] + nodes[-MAX_STATIC_TEXTS // 2 :]
            )
            self._keep_fixed(
                {text_digest(node.text): node.chars for node in boundary_nodes}
            )
        else:
            children = children_by_kind(nodes)
            for term in self.terms:
                if term.kind in children:
                    term.absorb(children[term.kind])
        self.pages += 1
        return self

    def merge(self, other: Term) -> Term:
        """Generalise the term to also match everything that `other` matches."""
        other_terms = {term.kind: term for term in other.terms}
        self._align(list(other_terms))
        for group in other.groups():
            kinds = [term.kind for term in group]
            indices = [i for i, term in enumerate(self.terms) if term.kind in kinds]
            if len(indices) > 1 and kinds not in [
                [t.kind for t in g] for g in self.groups()
            ]:
                _make_optional(self._join(indices[0], indices[-1]))
        for term in self.terms:
            if term.kind in other_terms:
                term.merge(other_terms[term.kind])
        self._keep_fixed(other.fixed)
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages += other.pages
        self.matches += other.matches
        self.chars += other.chars
        self.link_chars += other.link_chars
        return self

    def trim(self) -> Term:
        """Prune the deepest terms beyond MAX_TERMS. Pruned parts are inferred per page instead."""
        remaining, queue = MAX_TERMS, deque([self])
        while queue:
            term = queue.popleft()
            del term.terms[remaining:]
            remaining -= len(term.terms)
            queue += term.terms
        return self

    def groups(self) -> list[list[Term]]:
        """Return the child terms as one list per repeated group or standalone term."""
        groups = []
        for term in self.terms:
            if not term.joined:
                groups.append([])
            groups[-1].append(term)
        return groups

    def pattern(self) -> str:
        """Render the expression in regex notation, such as `<ul>(<li>#text</li>)+</ul>`."""
        parts = (
            ("".join(term.pattern() for term in group), len(group))
            for group in self.groups()
        )
        content = "".join(f"({part})+" if size > 1 else part for part, size in parts)
        expr = TEXT if self.kind == TEXT else f"<{self.kind}>{content}</{self.kind}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({expr}){quantifier}" if quantifier else expr

    def to_json(self) -> str:
        """Serialize the wrapper to JSON, omitting falsy fields."""
        return json.dumps(
            self,
            default=lambda term: {
                name: value for name, value in vars(term).items() if value
            },
            separators=",:",
        )

    @classmethod
    def from_json(cls, text: str) -> Term:
        """Deserialize a wrapper written by `to_json`."""

        def decode_term(fields: dict) -> Term | dict:
            if "kind" not in fields:
                return fields
            term = cls()
            vars(term).update(fields)
            return term

        return json.loads(text, object_hook=decode_term)

    def _align(self, tokens: list[str]) -> None:
        """Align the child terms with `tokens`, generalising at each mismatch."""
        kinds = [term.kind for term in self.terms]
        cursor = -1
        if tokens == kinds:
            return
        for token in tokens:
            if token not in kinds:
                if len(kinds) < MAX_SIBLING_TERMS:
                    cursor += 1
                    term = Term(token)
                    term.joined = cursor < len(kinds) and self.terms[cursor].joined
                    term.optional = term.joined or self.matches > 0
                    self.terms.insert(cursor, term)
                    kinds.insert(cursor, token)
                continue
            index = kinds.index(token)
            if index == cursor:
                self.terms[index].repeated = True
            elif index > cursor:
                _make_optional(self.terms[cursor + 1 : index])
            else:
                self._loop_back(index, cursor)
            cursor = index
        _make_optional(self.terms[cursor + 1 :])

    def _loop_back(self, first: int, last: int) -> None:
        """Mark the terms from `first` to `last` (inclusive) as a repeated group."""
        joined_flags = {term.joined for term in self.terms[first + 1 : last + 1]}
        group = self._join(first, last)
        if len(joined_flags) > 1 or len(group) > last - first + 1:
            _make_optional(group)

    def _join(self, first: int, last: int) -> list[Term]:
        for term in self.terms[first + 1 : last + 1]:
            term.joined = True
        return next(group for group in self.groups() if self.terms[first] in group)

    def _keep_fixed(self, texts: dict[str, int]) -> None:
        self.fixed = (
            dict(sorted(self.fixed.items() & texts.items())) if self.pages else texts
        )


def children_by_kind(nodes: list[Node]) -> dict[str, list[Node]]:
    """Group the children of all `nodes` by their alignment token, `kind`."""
    children = defaultdict(list)
    for node in nodes:
        for child in node.children:
            children[child.kind].append(child)
    return children


def text_digest(text: str) -> str:
    """Return the hash that a wrapper stores in place of the text."""
    return xxh3_64_hexdigest(text.encode())


def _make_optional(terms: Iterable[Term]) -> None:
    for term in terms:
        term.optional = True
