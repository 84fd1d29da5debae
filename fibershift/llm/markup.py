"""A fault-tolerant HTML parser that produces a well-nested tree of block elements and text nodes.

Inline tags, comments, scripts and styles produce no nodes: the text between two block tags becomes one text node.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from typing import Any

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Unterminated constructs match to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Element roles. ``FURNITURE`` is boilerplate, ``SUSPECT`` is likely boilerplate based on its name alone, and ``BOX``
# is a non-semantic container.
FURNITURE, SUSPECT, ARTICLE, MAIN, HEADLINE, BOX, PROSE, TEXT = range(8)
TAG_TO_ROLE = {
    **dict.fromkeys(
        "nav header footer aside menu dialog select template".split(), FURNITURE
    ),
    **dict.fromkeys(
        "div section center table thead tbody tfoot tr td th fieldset".split(), BOX
    ),
    **dict.fromkeys(
        "p h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address".split(),
        PROSE,
    ),
    **dict.fromkeys("figure figcaption caption details summary legend".split(), PROSE),
    "form": SUSPECT,
    "article": ARTICLE,
    "main": MAIN,
    "h1": HEADLINE,
}
INLINE_BOILERPLATE_TAGS = frozenset(
    "button label svg canvas object video audio".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICITLY_CLOSED_BY["tr"] = ("td", "th", "tr")
CLOSED_BY_ANY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
BOILERPLATE_ARIA_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager header masthead footer sidebar aside widget related recommended share sharing social "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login comment comments reply "
    "replies".split()
)
# Class names such as ``has-sidebar`` describe the page or its topic, not the element.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Elements nested deeper than this are flattened, as in browsers. Their text is preserved.
MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node.

    Nodes with equal ``key`` are the same token. ``pattern`` is the node's position in the host's wrapper.
    """

    key: str | tuple
    role: int
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    pattern: Any = None
    # Position identifiers shared by all pages of the host, and whether an adjacent sibling has the same key.
    slot: int = 0
    path: int = 0
    repeated: bool = False


def _classify_tag(tag: str, raw_attributes: str) -> tuple[str, int | None]:
    """Return a start tag's key (tag name plus first class without digits) and role (None for plain inline tags)."""
    role = TAG_TO_ROLE.get(
        tag,
        FURNITURE if tag in INLINE_BOILERPLATE_TAGS else BOX if "-" in tag else None,
    )
    if not raw_attributes:
        return tag, role
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    aria_role = attributes.get("role", "").lower()
    style = attributes.get("style", "").lower().replace(" ", "")
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    # Ignore the ids of headings and paragraphs, which are anchors generated from the element's own text.
    hints = attributes.get("class", "").split() if tag in CLOSED_BY_ANY_BLOCK else names
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+",
        " ".join(n for n in hints if not n.startswith(DESCRIPTIVE_PREFIXES)),
    )
    if (
        aria_role in BOILERPLATE_ARIA_ROLES
        or "hidden" in attributes
        or "display:none" in style
    ):
        role = FURNITURE
    elif "main" in (aria_role, tag):
        role = MAIN
    elif role != FURNITURE and not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, words)
    ):
        role = SUSPECT
    elif aria_role == "article":
        role = ARTICLE
    return f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag, role


class _TreeBuilder:
    """Builds the tree from tags and raw text in document order."""

    def __init__(self) -> None:
        self.tags, self.nodes = [""], [Node("page", BOX)]
        self.pieces, self.linked = [], 0
        # The depth at which the current link was opened, and the open inline tags whose text is skipped as boilerplate.
        self.link_depth, self.muting = 0, []

    def add_text(self, raw_text: str) -> None:
        if not self.muting:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append(text)
            self.linked += len(text.strip()) if self.link_depth else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.nodes[-1].children.append(
                Node("#text", TEXT, text=text, linked=min(self.linked, len(text)))
            )
        self.pieces, self.linked, self.muting = [], 0, []

    def _pop(self) -> str:
        self.nodes.pop()
        if len(self.nodes) < self.link_depth:
            self.link_depth = 0
        return self.tags.pop()

    def block_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        self.end_block()
        if is_closing:
            while tag in self.tags and self._pop() != tag:
                pass
            return
        while self.tags[-1] in CLOSED_BY_ANY_BLOCK or self.tags[
            -1
        ] in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop()
        if len(self.tags) < MAX_DEPTH:
            self.nodes[-1].children.append(
                node := Node(*_classify_tag(tag, attributes))
            )
            self.nodes.append(node)
            self.tags.append(tag)

    def inline_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag == "a":
            self.link_depth = (
                len(self.nodes)
                if not is_closing and "href" in attributes.lower()
                else 0
            )
        if tag == "hr":
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in self.muting:
            self.muting = (
                self.muting[:-1] if is_closing else [*self.muting[:MAX_DEPTH], tag]
            )
        elif not (
            is_closing or self.muting or tag in VOID_TAGS or attributes.endswith("/")
        ):
            self.muting = (
                [tag]
                if _classify_tag(tag, attributes)[1] in (FURNITURE, SUSPECT)
                else []
            )


def parse(page: str) -> Node:
    """Parse an HTML page into a tree, decoding character references and collapsing whitespace in text nodes."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for is_closing, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if name:
            tag = name.lower()
            (
                builder.block_tag
                if tag in TAG_TO_ROLE or "-" in tag
                else builder.inline_tag
            )(tag, attributes, is_closing)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.nodes[0]
