"""Parse an HTML page into block elements and text nodes, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags for body text and for page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "article center div hgroup main section table tbody td tfoot th thead tr".split()
)
# Boilerplate is detected by tag, or by keywords in the class, id or role.
BOILERPLATE_BLOCK_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
BOILERPLATE_INLINE_TAGS = frozenset(
    "audio button canvas label object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS | BOILERPLATE_BLOCK_TAGS
_NON_CONTAINER_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = dict(
    li=("li",), dd=_TERMS, dt=_TERMS, td=_CELLS, th=_CELLS, tr=(*_CELLS, "tr")
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>]) .*? (?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\b")
# Modifiers like "has-sidebar", "tag-social" or "comments-open" don't identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S+"
    r"|(?<!\S)(?:(?:category|tag|topic)[-_]\S+|\S+[-_](?:closed|disabled|enabled|open)(?!\S))"
)
_ARTICLE_LABEL_PATTERN = re.compile(r"\b(?:article|entry|post|story)\b")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if `text` is set, a run of text between block boundaries.

    Attributes:
        token: hash of the host, the path from the root and the text; stable across pages.
        label: the element's class, id and role.
        is_furniture: whether the markup identifies the node as boilerplate.
        prose: number of text characters outside links.
    """

    parent: "Node | None"
    token: int
    tag: str = ""
    label: str = ""
    is_furniture: bool = False
    text: str = ""
    prose: int = 0


def parse_outline(markup: str, host: str) -> list[Node]:
    """Return the page's root, element and text nodes in document order."""
    parser = _OutlineParser(host)
    parts = _MARKUP_PATTERN.split(markup)
    for text, closing, tag, attributes in zip(
        *(parts[n::5] for n in (0, 2, 3, 4)), strict=False
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    _propagate_boilerplate(parser.nodes)
    return parser.nodes


def get_self_and_ancestors(node: Node | None) -> set[Node]:
    """Return the node and all of its ancestors."""
    nodes = set()
    while node:
        nodes.add(node)
        node = node.parent
    return nodes


class _OutlineParser:
    def __init__(self, host: str) -> None:
        self.element = Node(None, _hash(0, host))
        self.nodes = [self.element]
        # Each open tag, with the `element`, `muted` and `in_link` state to restore when it closes.
        self.stack: list[tuple[str, Node, bool, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.siblings: Counter[tuple[Node, str]] = Counter()
        self.describe = cache(_classify_element)
        self.texts: list[str] = []
        self.prose = 0
        self.muted = False
        self.in_link = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _NON_CONTAINER_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        label, is_boilerplate = self.describe(tag, attributes)
        if tag in _BLOCK_TAGS:
            while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.element.tag)
        self.stack.append((tag, self.element, self.muted, self.in_link))
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._enter(tag, label, is_boilerplate or tag in BOILERPLATE_BLOCK_TAGS)
        else:
            in_code = self.open_tags["pre"] or self.open_tags["code"]
            self.muted |= tag in BOILERPLATE_INLINE_TAGS or (
                is_boilerplate and not in_code
            )
            self.in_link |= tag == "a" and "href" in attributes.lower()

    def close(self, tag: str) -> None:
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag, element, self.muted, self.in_link = self.stack.pop()
            self.open_tags[closed_tag] -= 1
            if element is not self.element:
                self.end_block()
                self.element = element

    def add_text(self, text: str) -> None:
        if not self.muted:
            self.texts.append(_unescape(text))
            self.prose += 0 if self.in_link else len(self.texts[-1].strip())

    def end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            token = _hash(self.element.token, f">{text}")
            prose_chars = min(self.prose, len(text))
            self.nodes.append(Node(self.element, token, text=text, prose=prose_chars))
        self.texts, self.prose = [], 0

    def _enter(self, tag: str, label: str, is_boilerplate: bool) -> None:
        path_segment = f"<{tag} {label}"
        if tag in LAYOUT_TAGS:
            # Add the sibling index, since identical containers serve different roles by position.
            self.siblings[self.element, path_segment] += 1
            path_segment += f" {self.siblings[self.element, path_segment]}"
        self.element = Node(
            self.element,
            _hash(self.element.token, path_segment),
            tag,
            label,
            is_boilerplate,
        )
        self.nodes.append(self.element)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its attributes mark it as hidden or boilerplate."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are link anchors generated from the heading text.
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    label = " ".join(attrs[name] for name in label_attrs if name in attrs)
    words = map(
        str.lower, _LABEL_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", label))
    )
    is_boilerplate = (
        not BOILERPLATE_KEYWORDS.isdisjoint(words)
        or "hidden" in attrs
        or attrs.get("aria-hidden", "").lower() == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return _NUMERIC_SUFFIX_PATTERN.sub("", label), is_boilerplate


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers of the content or title."""
    title = next((node for node in reversed(nodes) if node.tag == "h1"), None)
    title_path = get_self_and_ancestors(title)
    prose_chars = Counter()
    for node in reversed(nodes):
        prose_chars[node] += node.prose
        prose_chars[node.parent] += prose_chars[node]

    content = get_self_and_ancestors(
        next((node for node in nodes if node.tag == "main"), None)
    )
    content |= get_self_and_ancestors(
        next((n for n in nodes if n.tag == "article" and n in title_path), None)
    )
    content |= {
        n
        for n in title_path
        if n.tag != "header" and prose_chars[n] > prose_chars[nodes[0]] / 2
    }
    if any(
        n.tag == "main" or _ARTICLE_LABEL_PATTERN.search(f"{n.tag} {n.label}")
        for n in title_path
    ):
        content.add(title)
    for node in nodes[1:]:
        node.is_furniture = node not in content and (
            node.is_furniture or node.parent.is_furniture
        )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric character references with thousands of digits raise instead of being replaced.
        return html.unescape(re.sub(r"&#\d{10,};?", "�", text))


def _hash(seed: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
