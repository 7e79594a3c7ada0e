"""Parse a page's HTML into an outline of its block elements and the text blocks they contain.

Elements with the same role, such as the paragraphs of an article, are merged into one node. A node's key is a hash of
its path, rooted at the site, so equal keys on two pages identify the same position in that site's template.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

from barlake.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

# Node types inferred from the markup. FURNITURE marks boilerplate.
UNMARKED, ARTICLE, FURNITURE, FORM = range(4)

# Tags whose content is never rendered as text, followed by layout tags and body text tags.
NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|svg|iframe|select|button"
)
LAYOUT_TAGS = frozenset("""
    address article aside center details dialog div fieldset footer form header main menu nav section table td ul
""".split())
TEXT_TAGS = frozenset("""
    blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre summary th tr
""".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in an element's class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe widget
""".split())
# A class such as "has-sidebar" or "tag-social" describes the page or its subject, not the element.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({NON_CONTENT_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][\w:-]*+)({_ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A page's elements at one position in the site's template. `parent` is an index into `Outline.nodes`."""

    key: int
    parent: int
    marking: int
    children: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0


class Outline:
    """A parsed page: its `nodes`, parents first, and its `blocks` as (node index, text) pairs in document order."""

    def __init__(self, site: str, html: str) -> None:
        self.nodes = [Node(digest(site), -1, UNMARKED)]
        self.blocks: list[tuple[int, str]] = []
        self._positions: dict[int, int] = {}
        # Stack of open elements, as (tag, node index, child label counts).
        self._open: list[tuple[str, int, dict[str, int]]] = [("", 0, {})]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._read(html)

    def _read(self, html: str) -> None:
        parts, in_link = MARKUP.split(html), False
        self._pending.append(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag in TEXT_TAGS or tag in LAYOUT_TAGS:
                self._end_block()
                if is_end_tag:
                    self._close(tag)
                    in_link = False
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                self._pending.append(" ")
            elif tag == "hr":
                self._end_block()
            if text:
                self._pending.append(text)
                if in_link:
                    self.nodes[self._open[-1][1]].link_chars += len(text.strip())
        self._end_block()

    def _end_block(self) -> None:
        if self._pending:
            text = " ".join("".join(map(_decode_entities, self._pending)).split())
            node_index = self._open[-1][1]
            self._pending = []
            if text:
                self.blocks.append((node_index, text))
                self.nodes[node_index].texts.append(text)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. Unmatched end tags are ignored."""
        n_remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(n_remaining, 0):
            self._n_open[self._open.pop()[0]] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(innermost)
        _, parent_index, label_counts = self._open[-1]
        parent = self.nodes[parent_index]
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        label = " ".join([tag + "!" * is_hidden, *names])
        if tag in LAYOUT_TAGS:
            label_counts[label] = label_counts.get(label, 0) + 1
            label += f" {label_counts[label]}"
        parent.children.append(label)
        key = digest(label, parent.key)
        node_index = self._positions.setdefault(key, len(self.nodes))
        if node_index == len(self.nodes):
            node_type = (
                FURNITURE
                if is_hidden
                else _classify_element(tag, names, parent.marking)
            )
            self.nodes.append(Node(key, parent_index, node_type))
        self._open.append((tag, node_index, {}))
        self._n_open[tag] += 1


def digest(text: str, seed: int = 0) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's classes, id and role with digits removed, and whether the element is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes.lower())
    }
    names = re.sub(
        "[0-9]+", "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    ).split()
    return sorted(names), "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")


def _classify_element(tag: str, names: list[str], parent_type: int) -> int:
    if tag == "main":
        return ARTICLE
    words = {
        word
        for name in names
        if not name.startswith(DESCRIPTIVE_PREFIXES)
        for word in re.split("[-_]", name)
    }
    is_page_header = parent_type != ARTICLE and (tag == "header" or "header" in words)
    if (
        parent_type == FURNITURE
        or tag in BOILERPLATE_TAGS
        or is_page_header
        or words & BOILERPLATE_KEYWORDS
    ):
        return FURNITURE
    # Some sites wrap the whole page in a form, so an article inside a form is still classified as an article.
    return {"article": ARTICLE, "form": FORM}.get(tag, parent_type)
