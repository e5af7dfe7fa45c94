"""Extract the main text of web pages from the highest-scoring slot of each host's template."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dockside.llm.html_outline import (
    HEADINGS,
    TEXT_TAGS,
    Node,
    get_self_and_ancestors,
    parse_outline,
)
from dockside.llm.html_templates import HOST, infer_templates
from dockside.llm.tokens import slice_by_bytes
from dockside.operators.skew import salted_join
from dockside.sources.scratch import stage_with_metrics

# Broadcast the templates if they total at most this many tokens (56 bytes each).
MAX_BROADCAST_TOKENS = 500_000

# Score multipliers for a slot's host-wide text (relative to one page) and for containing the title.
_HOST_WEIGHT = 3
_TITLE_WEIGHT = 3

# Trust an `article` or `main` element if it contains the title or this share of the page's weight.
_MIN_CANDIDATE_SHARE = 0.25

_TEMPLATE_CACHE_SIZE = 256
_EMBEDDED_TAGS = ("blockquote", "figure", "pre", "table")
_LIST_AND_TABLE_ITEM_TAGS = (
    "dd",
    "dt",
    "li",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
)
_LEAD_LABEL_PATTERN = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:abstract|intro|introduction|lead|lede|standfirst|subtitle|summary)(?![a-z])"
)


class _TemplateEntry(NamedTuple):
    equivalence_class: int
    parent_class: int | None
    mean_prose: float
    varying_prose: float


_Template = Mapping[int, _TemplateEntry]


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for every row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; a line break ends a block. The text is empty if none is found or `html` is null.
    Pages without a URL or template are extracted using only their own markup.

    Args:
        templates: output of `infer_templates`; inferred from `pages` by default.
        max_broadcast_tokens: total template size above which a salted join replaces the broadcast.
    """
    templates, metrics = stage_with_metrics(
        infer_templates(pages) if templates is None else templates,
        tokens="coalesce(sum(size(template)), 0)",
    )
    pages_with_host = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "html", f"{HOST} AS host"
    )
    if metrics["tokens"] <= max_broadcast_tokens:
        joined = pages_with_host.join(broadcast(templates), "host", "left")
    else:
        joined = salted_join(
            pages_with_host, templates, ["host"], spread_by=["page_id"], how="left"
        )
    return joined.mapInArrow(
        _extract_batches, "page_id bigint, url string, text string"
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    template_cache: dict[str, _Template] = {}
    for pages in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["html"])
    ):
        texts = []
        hosts, markups = (
            pages[name].fill_null("").to_pylist() for name in ("host", "html")
        )
        for host, markup, template in zip(
            hosts, markups, pages["template"], strict=True
        ):
            if host not in template_cache:
                template_cache = (
                    template_cache if len(template_cache) < _TEMPLATE_CACHE_SIZE else {}
                )
                entries = (entry.values() for entry in template.as_py() or [])
                template_cache[host] = {
                    token: _TemplateEntry(*fields) for token, *fields in entries
                }
            texts.append(
                "\n".join(
                    _Page(
                        parse_outline(markup, host), template_cache[host]
                    ).main_blocks()
                )
            )
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


class _Page:
    """A page with boilerplate removed, scored against its host's template."""

    def __init__(self, nodes: list[Node], template: _Template) -> None:
        self.template = template
        self.nodes = _remove_navigation_links(
            [node for node in nodes if not node.is_furniture]
        )
        self.children: dict[Node, list[Node]] = defaultdict(list)
        self.filling: Counter[Node] = Counter()
        self.varying: set[Node] = set()
        for node in reversed(self.nodes[1:]):
            # Give template text a small weight so the main slot is still found on identical pages.
            self.filling[node] += node.prose * (0.01 if node.token in template else 1)
            self.filling[node.parent] += self.filling[node]
            self.children[node.parent].append(node)
            if node in self.varying or (node.prose and node.token not in template):
                self.varying.update((node, node.parent))

        titles = [node for node in self.nodes if node.prose and node.parent.tag == "h1"]
        if any(node.text and node.token not in template for node in self.nodes):
            titles = [node for node in titles if node.token not in template]
        self.title = titles[-1] if titles else None
        self.around_title = get_self_and_ancestors(self.title)

    def main_blocks(self) -> list[str]:
        """Return the main slot's text blocks, plus any title and lead located outside it."""
        *ancestors, slot = self._path_to_main_slot()
        selected = {slot, self.title}
        if self.title and slot not in self.around_title:
            title_depth = sum(node in self.around_title for node in ancestors) - 1
            siblings = (
                child
                for node in ancestors[title_depth or 1 :]
                for child in self.children[node]
            )
            selected.update(
                node
                for node in siblings
                if node.tag in TEXT_TAGS or self._is_lead(node)
            )
        excluded = self._inserts(slot)
        for node in self.nodes[1:]:
            if node.parent in selected and node not in excluded:
                selected.add(node)

        blocks = [node for node in self.nodes if node.text and node in selected]
        template_chars = sum(
            node.prose for node in blocks if node.token in self.template
        )
        entry = self.template.get(slot.token)
        # Static text that makes up most of the slot is an article duplicated across pages.
        is_duplicate_article = (
            template_chars > (entry.mean_prose if entry else self.filling[slot]) / 2
        )
        return [
            node.text
            for node in blocks
            if is_duplicate_article or node.token not in self.template
        ]

    def _weight(self, node: Node) -> float:
        entry = self.template.get(node.token)
        host_score = entry.varying_prose if entry else self.filling[node]
        return self.filling[node] + _HOST_WEIGHT * host_score

    def _promise(self, node: Node) -> float:
        return self._weight(node) * (_TITLE_WEIGHT if node in self.around_title else 1)

    def _path_to_main_slot(self) -> list[Node]:
        """Descend through the highest-scoring containers, stopping before body text is lost."""
        path = [self.nodes[0]]
        min_weight = _MIN_CANDIDATE_SHARE * self._weight(path[0])
        semantic_nodes = (
            node for node in self.nodes if node.tag in ("article", "main")
        )
        candidates = [
            n
            for n in semantic_nodes
            if n in self.around_title or self._weight(n) >= min_weight
        ]
        candidates.sort(
            key=lambda n: (n.tag == "article", n in self.around_title, self._weight(n))
        )
        semantic_path = get_self_and_ancestors(candidates[-1] if candidates else None)

        while path[-1].tag != "article":
            children = [
                n
                for n in self.children[path[-1]]
                if self.filling[n] or n in semantic_path
            ]
            best = max(
                children,
                key=lambda n: (n in semantic_path, self._promise(n)),
                default=None,
            )
            if best is None or (
                best not in semantic_path and self._is_running_text(best, children)
            ):
                break
            path.append(best)
        return path

    def _is_running_text(self, node: Node, siblings: list[Node]) -> bool:
        """Return whether the node is body text that continues in its siblings, not a slot."""
        if node.text or node.tag in TEXT_TAGS:
            return True
        has_title = node in self.around_title
        node_score = self.filling[node]
        paragraph_score = sum(
            self.filling[other] for other in siblings if other.tag == "p"
        )
        if paragraph_score > (node_score if has_title else node_score / 4):
            return True
        similar_nodes = [
            other
            for other in siblings
            if (other.tag, other.label) == (node.tag, node.label)
        ]
        entries = [self.template.get(other.token) for other in similar_nodes]
        # Containers that always co-occur are layout columns; a variable count indicates a list.
        are_columns = (
            all(entries) and len({entry.equivalence_class for entry in entries}) == 1
        )
        is_list = not are_columns and (bool(node.label) or not has_title)
        return len(similar_nodes) > 1 and (node.tag == "section" or is_list)

    def _is_lead(self, node: Node) -> bool:
        return bool(_LEAD_LABEL_PATTERN.search(node.label))

    def _has_varying_paragraphs(self, container: Node) -> bool:
        level = [container]
        while level and not any(node.tag in TEXT_TAGS for node in level):
            level = [
                n for node in level for n in self.children[node] if n in self.varying
            ]
        return bool(level)

    def _inserts(self, slot: Node) -> set[Node]:
        """Return labelled template containers embedded between article paragraphs, such as ads.

        All containers in an `article` slot are treated as content. In other slots, a container is
        content if it is labelled as the lead or has body text that varies by page.
        """
        if slot.tag == "article":
            return set()
        paragraph_score = sum(
            self.filling[node] for node in self.children[slot] if node.tag == "p"
        )
        containers = [
            node for node in self.children[slot] if node.tag in ("div", "section")
        ]
        largest = max(containers, key=self.filling.__getitem__, default=None)
        body_label = (
            largest.label
            if largest and self.filling[largest] > paragraph_score
            else None
        )
        return {
            container
            for container in containers
            if container.token in self.template
            and container.label not in ("", body_label)
            and container not in self.around_title
            and not any(
                child.tag in _EMBEDDED_TAGS for child in self.children[container]
            )
            and not (
                self._is_lead(container) or self._has_varying_paragraphs(container)
            )
        }


def _remove_navigation_links(nodes: list[Node]) -> list[Node]:
    """Drop link-dense text, except in paragraphs, headings and mostly non-link lists or tables."""
    total_chars: Counter[Node] = Counter()
    prose_chars: Counter[Node] = Counter()
    for node in reversed(nodes[1:]):
        total_chars[node.parent] += total_chars[node] + len(node.text)
        prose_chars[node.parent] += prose_chars[node] + node.prose

    def is_menu_entry(node: Node) -> bool:
        if not node.text or node.parent.tag == "p" or node.parent.tag in HEADINGS:
            return False
        container = node.parent
        while container.tag in _LIST_AND_TABLE_ITEM_TAGS:
            container = container.parent
        if node.prose * 4 < len(node.text):
            return (
                container is node.parent
                or prose_chars[container] * 2 < total_chars[container]
            )
        # Menus render the entry for the current page without a link.
        return (
            node.parent.tag == "li"
            and prose_chars[container] * 4 < total_chars[container]
        )

    return [node for node in nodes if not is_menu_entry(node)]
