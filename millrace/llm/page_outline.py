"""Parse a web page into a tree of block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash

# Element types inferred from markup (FURNITURE is boilerplate). When nested, the higher value wins.
PLAIN, HEADLINE, ARTICLE, FURNITURE = range(4)

_BLOCKS = pa.list_(pa.struct({"position": pa.int32(), "text": pa.string()}))
OUTLINE = pa.list_(
    pa.struct(
        {
            "path": pa.int64(),
            "parent": pa.int32(),
            "cue": pa.int32(),
            "style": pa.int64(),
            "blocks": _BLOCKS,
        }
    )
)

# HTML tags grouped by layout behavior, and common names for boilerplate elements.
_TRANSPARENT_TAGS = frozenset(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_REPEATING_TAGS = frozenset("blockquote dd dt h2 h3 h4 h5 h6 li p pre".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ARTICLE_NAMES = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer form header masthead menu nav navbar navigation newsletter notice pagination "
    "popup related replies search share sidebar social subscribe".split()
)
# Modifier classes such as "has-sidebar" or "comments-open" give an element's state, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|layout|no|tag|with)[-_]\S*"
    r"|\S*[-_](?:closed|disabled|enabled|layout|open)(?!\S))"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class _Node:
    path: int
    parent: int
    cue: int
    children: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class _OpenElement:
    tag: str
    node: int | None
    in_article: bool = False
    labels: dict[str, int] = field(default_factory=dict)
    # Nested plain inline tags. Their end tags must not close an outer hidden or advert element.
    namesakes: list[str] = field(default_factory=list)


def parse_outline(html: str) -> list[tuple]:
    """Parse HTML into ``OUTLINE`` rows, with the root first and each node after its parent.

    ``path`` hashes the tags, classes and sibling positions from the root down, so equal paths on
    two pages identify the same template slot. Paragraphs and other repeating siblings share one
    node. ``style`` hashes the sequence of a node's children. Truncated trailing markup is dropped.
    """
    parser = _OutlineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    if not re.match("<[!/?a-zA-Z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return [
        (node.path, node.parent, node.cue, _hash(" ".join(node.children)), node.blocks)
        for node in parser.nodes
    ]


class _OutlineParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node(0, -1, PLAIN)]
        self._node_by_path: dict[int, int] = {}
        self._open = [_OpenElement("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._block_count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = (
            {}
            if tag in ("html", "body")
            else {name: value or "" for name, value in attrs}
        )
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        is_excluded = tag in _SKIPPED_TAGS or is_hidden
        if tag in _TRANSPARENT_TAGS and not (is_excluded or _is_advert(attributes)):
            if self._open_tags[tag]:
                self._open[-1].namesakes.append(tag)
            return
        if tag not in _TRANSPARENT_TAGS and tag not in _SKIPPED_TAGS:
            while self._innermost_block() in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_element()
        should_skip = is_excluded or self._open[-1].node is None
        self._open.append(
            _OpenElement(tag, None) if should_skip else self._enter(tag, attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self._open[-1].namesakes:
            self._open[-1].namesakes.remove(tag)
        elif self._open_tags[tag]:
            while self._close_element() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1].node is not None:
            self._text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![...>" as a comment, as browsers do; the base class may raise on it.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            node_id = next(
                elem.node for elem in reversed(self._open) if elem.node is not None
            )
            self.nodes[node_id].blocks.append((self._block_count, text))
            self._block_count += 1
        self._text.clear()

    def _innermost_block(self) -> str:
        return next(
            elem.tag
            for elem in reversed(self._open)
            if elem.tag not in _TRANSPARENT_TAGS
        )

    def _close_element(self) -> str:
        if self._open[-1].node is not None:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _enter(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        self.end_block()
        outer = self._open[-1]
        words = _extract_attribute_words(attributes)
        parent = self.nodes[outer.node]
        label = ".".join([tag, *words])
        if parent.children[-1:] != [label]:
            parent.children.append(label)
        position = outer.labels[label] = (
            0 if tag in _REPEATING_TAGS else outer.labels.get(label, 0) + 1
        )
        path = _hash(f"{parent.path}/{label}/{position}")
        node_id = self._node_by_path.setdefault(path, len(self.nodes))
        if node_id == len(self.nodes):
            self.nodes.append(
                _Node(
                    path,
                    outer.node,
                    _classify_element(tag, attributes.get("role"), words),
                )
            )
        if tag == "main" or (tag == "h1" and outer.in_article):
            self._clear_wrappers()
        return _OpenElement(
            tag, node_id, outer.in_article or self.nodes[node_id].cue == ARTICLE
        )

    def _clear_wrappers(self) -> None:
        """Reclassify wrappers around the main content as ``PLAIN``.

        A form or "sidebar-layout" that encloses the article's heading is not boilerplate.
        """
        for element in self._open:
            node = self.nodes[element.node]
            if node.cue == FURNITURE and element.tag not in _BOILERPLATE_TAGS:
                node.cue = PLAIN


def _extract_attribute_words(attributes: dict[str, str]) -> list[str]:
    if not attributes:
        return []
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS.sub("", attribute_text))
    return sorted({word.lower() for word in words})


def _is_advert(attributes: dict[str, str]) -> bool:
    return "class" in attributes and not _ADVERT_WORDS.isdisjoint(
        _extract_attribute_words(attributes)
    )


def _classify_element(tag: str, role: str | None, words: list[str]) -> int:
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint([tag, *words]):
        return ARTICLE if tag == "main" else FURNITURE
    if tag in _ARTICLE_NAMES or role in _ARTICLE_NAMES:
        return ARTICLE
    return HEADLINE if tag == "h1" else PLAIN


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
