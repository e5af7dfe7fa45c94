"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A page is a sequence of tokens: block elements and text nodes, identified by their path from the
root. Tokens generated by the same template fragment occur equally often on each page, so tokens
with the same occurrence vector across a host's pages form an equivalence class. The template
consists of the frequent, consistently ordered, nested classes. Remaining content fills its slots.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dockside.functions.expressions import alias_exprs, quoted
from dockside.llm.html_outline import parse_outline
from dockside.llm.tokens import slice_by_bytes
from dockside.operators.skew import salted_join
from dockside.sources.scratch import stage

_HOST_IN_URL = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)"
HOST = f"nullif(regexp_extract(lower(trim(url)), {quoted(_HOST_IN_URL)}), '')"

# A class is ordered if its tokens first occur in the same order on at least this share of its pages.
_MIN_ORDERED_SHARE = 0.9

_TOKEN_COLUMNS = (
    "root",
    "page",
    "token",
    "parent",
    "is_text",
    "position",
    "occurrences",
    "prose",
)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Return the `template` of each `host` that has one, from rows with `url` and `html`.

    A template is a list of tokens, each with its `class`, enclosing `parent_class`, and statistics
    of its subtree's non-link characters per page: `mean_prose` and `varying_prose` (mean minus min).

    A class must occur on at least `min_pages` pages and `min_share` of its host's pages. This caps a
    template at `1 / min_share` times the average page's token count, regardless of host size.
    """
    pages_with_host = pages.selectExpr(
        f"{HOST} AS host", "xxhash64(url, html) AS page", "html"
    )
    schema = ", ".join(["host string", *(f"{name} bigint" for name in _TOKEN_COLUMNS)])
    tokens = stage(
        pages_with_host.filter("host IS NOT NULL AND html != ''").mapInArrow(
            _tokenise_page_batches, schema
        )
    )

    # Fingerprint each occurrence vector by its length and an order-independent sum of hashes.
    vectors = tokens.groupBy("host", "root", "token", "parent", "is_text").agg(
        *alias_exprs(
            support="count(*)",
            digest="sum(hash(page, occurrences))",
            position="avg(position)",
            mean_prose="avg(prose)",
            varying_prose="avg(prose) - min(prose)",
        )
    )
    candidates = stage(vectors.filter(f"support >= {min_pages}"))
    host_page_counts = candidates.filter("token = root").selectExpr(
        "root", "support AS pages"
    )
    frequent_tokens = stage(
        salted_join(candidates, host_page_counts, ["root"], spread_by=["token"])
        .filter(f"support >= {min_share} * pages")
        .selectExpr("*", "xxhash64(root, support, digest) AS class")
    )
    ordered_classes = stage(_find_ordered_classes(tokens, frequent_tokens))
    template_tokens = frequent_tokens.join(
        _find_nested_classes(frequent_tokens, ordered_classes), "class"
    )
    entry_expr = "struct(token, class, parent_class, mean_prose, varying_prose)"
    return template_tokens.groupBy("host").agg(
        *alias_exprs(template=f"collect_list({entry_expr})")
    )


def _find_nested_classes(
    frequent_tokens: DataFrame, ordered_classes: DataFrame
) -> DataFrame:
    """Return the ordered classes that start at the root or are nested in another ordered class.

    A class must also contain markup, since a text-only class is a passage shared between articles.
    """
    ordered_tokens = frequent_tokens.join(ordered_classes, "class")
    parents = ordered_tokens.selectExpr("token AS parent", "class AS enclosing")
    agg_exprs = alias_exprs(
        parent_class="min_by(enclosing, position)",
        is_root="bool_or(token = root)",
        has_markup="bool_or(is_text = 0)",
    )
    classes = (
        ordered_tokens.join(parents, "parent", "left").groupBy("class").agg(*agg_exprs)
    )
    nested_classes = classes.filter(
        "has_markup AND (is_root OR parent_class IS NOT NULL)"
    )
    return nested_classes.select("class", "parent_class")


def _find_ordered_classes(tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    positions = tokens.select("page", "token", "position")
    return (
        salted_join(
            positions,
            frequent_tokens.select("token", "class"),
            ["token"],
            spread_by=["page"],
        )
        .groupBy("class", "page")
        .agg(
            *alias_exprs(
                order="xxhash64(sort_array(collect_set(struct(position, token))).token)"
            )
        )
        .groupBy("class", "order")
        .count()
        .groupBy("class")
        .agg(*alias_exprs(commonest="max(count) / sum(count)"))
        .filter(f"commonest >= {_MIN_ORDERED_SHARE}")
        .select("class")
    )


def _tokenise_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["html"])
    ):
        rows = [row for page in pages.to_pylist() for row in _tokenise_page(**page)]
        yield pa.record_batch(
            [*map(list, zip(*rows, strict=True))], ["host", *_TOKEN_COLUMNS]
        )


def _tokenise_page(host: str, page: int, html: str) -> Iterator[tuple]:
    nodes = parse_outline(html, host)
    occurrences = Counter(node.token for node in nodes)
    prose_chars = Counter()
    parents = {
        node.token: (node.parent.token if node.parent else 0, node.text)
        for node in nodes
    }
    for node in nodes:
        prose_chars[node.token] += 0 if node.is_furniture else node.prose
    for token, (parent, _) in reversed(parents.items()):
        prose_chars[parent] += prose_chars[token]
    for position, (token, (parent, text)) in enumerate(parents.items()):
        stats = (position, occurrences[token], prose_chars[token])
        yield host, nodes[0].token, page, token, parent, int(bool(text)), *stats
