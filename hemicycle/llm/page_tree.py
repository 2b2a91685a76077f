"""Parse HTML into a tree of block elements with text leaves, and extract per-node features."""

import re
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from hemicycle.llm.tree_model import Tree

# Tags by rendering behaviour: void (no content), inline, and skipped (not rendered as text).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rb rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}
_LANDMARK_TAGS = {"h1", "article", "main", "form", "input", "button"}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State classes such as "has-sidebar" describe the rest of the page, not the element itself.
_STATE_NAME = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without)[-_]\S*|\S*[-_](?:open|closed)(?!\S))"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_NEAR_ANCESTORS = 6
_SHORT_TEXT_CHARS = 400
_SHARE_BIN_EDGES = (0.02, 0.1, 0.3, 0.5, 0.75, 0.95)


@dataclass(slots=True)
class Node:
    """An element, or a leaf tagged ``text``. ``marks`` holds its tag and attribute tokens."""

    parent: int
    depth: int
    marks: tuple[str, ...]
    text: str = ""
    link_chars: int = 0
    landmarks: frozenset[str] = frozenset()


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Any string is accepted."""
    builder = _TreeBuilder()
    # The trailing <hr> flushes the last block. An unterminated tag or comment is left unparsed.
    builder.feed(
        _OVERLONG_REFERENCE.sub("&#xFFFD;", html.removeprefix(_BYTE_ORDER_MARK))
        + "<hr>"
    )
    builder.end_block()
    return builder.nodes


def describe(nodes: list[Node]) -> Tree:
    """Extract each node's features: its own and nearby markup, and its text length and position."""
    chars = [len(node.text) for node in nodes]
    link_chars = [node.link_chars for node in nodes]
    subtree_landmarks = [node.landmarks for node in nodes]
    nearby_prose = [0] * (len(nodes) + 1)
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        chars[parent] += chars[i]
        link_chars[parent] += link_chars[i]
        subtree_landmarks[parent] |= subtree_landmarks[i]
        if nodes[i].text:
            nearby_prose[parent] += chars[i] - link_chars[i]
            nearby_prose[nodes[parent].parent] += chars[i] - link_chars[i]
    total_prose = max(chars[0] - link_chars[0], 1)
    sibling_counts = Counter((node.parent, node.marks) for node in nodes)
    page_features = [
        f"page has {landmark}"
        for landmark in sorted(subtree_landmarks[0] & {"article", "main"})
    ]

    features = [["root"]]
    ancestor_features = {0: ()}
    last_child_tag = {}
    h1_sibling_kind = {}
    h1_count = 0
    for i, node in enumerate(nodes[1:], 1):
        kind, parent = "text" if node.text else "element", node.parent
        share_bin = bisect(_SHARE_BIN_EDGES, (chars[i] - link_chars[i]) / total_prose)
        node_features = [
            *node.marks,
            *page_features,
            *dict.fromkeys(
                mark for marks in ancestor_features[parent] for mark in marks
            ),
            f"{kind} under {nodes[parent].marks[0]}",
            f"{kind} size {min(chars[i].bit_length(), 11)}",
            f"{kind} links {bisect(_SHARE_BIN_EDGES, link_chars[i] / max(chars[i], 1))}",
            f"{kind} share {share_bin}",
            f"{kind} after headline {h1_count > 0}",
            f"{node.marks[0]} after {last_child_tag.get(parent)}",
            f"{node.marks[0]} beside {h1_sibling_kind.get(parent)}",
        ]
        if node.text:
            node_features += [
                f"sentence {node.text[-1] in '.!?'}",
                f"copyright {'©' in node.text}",
            ]
        else:
            node_features += [
                f"holds {landmark}" for landmark in sorted(subtree_landmarks[i])
            ]
            node_features.append(
                f"near prose {bisect(_SHARE_BIN_EDGES, nearby_prose[i] / total_prose)}"
            )
            node_features.append(
                f"{node.marks[0]} twins {min(sibling_counts[parent, node.marks], 3)}"
            )
            node_features += [
                f"{mark} brief" for mark in node.marks if chars[i] < _SHORT_TEXT_CHARS
            ]
            # The class or id of an element wrapping the article is a weak signal for its text.
            is_wrapper = (subtree_landmarks[i] - node.landmarks) & {
                "h1",
                "article",
                "main",
            }
            inherited = [
                f"{'framed by' if is_wrapper else 'in'} {mark}" for mark in node.marks
            ]
            ancestor_features[i] = (
                inherited,
                *ancestor_features[parent][: _NEAR_ANCESTORS - 1],
            )
        if "h1" in subtree_landmarks[i]:
            h1_count += node.marks[0] == "h1"
            h1_sibling_kind[parent] = "headline" if chars[i] < 200 else "story"
        last_child_tag[parent] = node.marks[0]
        features.append(node_features)
    return Tree(
        [node.parent for node in nodes], [node.depth for node in nodes], features
    )


class _OpenElement(NamedTuple):
    """A parser stack entry: the tag, its text's parent node, and its link and skip flags.

    ``block`` is the nearest block element, even if hidden, that a start tag could implicitly close.
    """

    tag: str
    block: str
    node: int
    in_link: bool
    unread: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, ("page",))]
        self._open = [_OpenElement("", "", 0, False, False)]
        self._places = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in ("input", "button"):
            self.nodes[self._open[-1].node].landmarks |= {tag}
        if tag in _VOID_TAGS:
            self._break(tag)
            return
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        while is_block and (open_block := self._open[-1].block) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._places[open_block][-1])
        _, block, node, in_link, is_skipped = self._open[-1]
        if is_block and not is_skipped:
            self.end_block()
        block = block if tag in _INLINE_TAGS else tag
        is_skipped = (
            is_skipped or tag in _SKIPPED_TAGS or any(map(_is_hiding_attribute, attrs))
        )
        if is_block and not is_skipped:
            landmarks = frozenset(_LANDMARK_TAGS.intersection([tag]))
            node = self._add(
                Node(node, 0, (tag, *_name_words(attrs)), landmarks=landmarks)
            )
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, block, node, in_link or tag == "a", is_skipped)
        )

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._places[tag]:
            stack_index = self._places[tag][-1]
            if (
                tag not in _INLINE_TAGS
                or self._open[stack_index].node == self._open[-1].node
            ):
                self._close_from(stack_index)
        elif tag == "p" and not self._open[-1].unread:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises an error on most of them."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush any buffered text into a leaf node."""
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self._add(Node(self._open[-1].node, 0, ("text",), text, link_chars))
        self._parts, self._link_chars = [], 0

    def _break(self, tag: str) -> None:
        """Treat ``<br>`` as whitespace. Two in a row, or an ``<hr>``, end the block."""
        if tag in ("br", "hr") and not self._open[-1].unread:
            if tag == "hr" or self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True

    def _add(self, node: Node) -> int:
        node.depth = self.nodes[node.parent].depth + 1
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _close_from(self, stack_index: int) -> None:
        if self._open[stack_index - 1].node != self._open[-1].node:
            self.end_block()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_INVISIBLE.search(value or ""))
    )


def _name_words(attributes: list) -> list[str]:
    names = " ".join(
        value for name, value in attributes if value and name in _NAMING_ATTRIBUTES
    )
    return sorted(
        {f".{word.lower()}" for word in _NAME_WORD.findall(_STATE_NAME.sub("", names))}
    )
