"""Replace PII and secrets with realistic surrogates, keeping the text suitable for training."""

from pyspark.sql import DataFrame

from dockside.functions.expressions import alias_exprs
from dockside.llm.documents import ROW_KEY, join_annotations
from dockside.llm.pii_detection import find_entities
from dockside.llm.pii_surrogates import assign_surrogates
from dockside.operators.skew import salted_join
from dockside.sources.scratch import stage

_IS_NUMBER = "kind IN ('card', 'iban', 'phone', 'ssn')"
_IS_CASELESS = "kind IN ('email', 'ipv6')"

# Normalize separators and case so that all variants of an entity have the same value.
_NORMALIZED_VALUE = f"""CASE WHEN {_IS_NUMBER} THEN regexp_replace(surface, '[^0-9A-Z]', '')
    WHEN {_IS_CASELESS} THEN lower(surface) ELSE surface END"""

# Format the surrogate with the separators or case of the original mention.
_REPLACEMENT = f"""CASE
    WHEN {_IS_NUMBER} THEN aggregate(
        split(surface, ''),
        struct('' AS written, surrogate AS rest),
        (s, c) -> if(c RLIKE '[0-9A-Z]',
            struct(s.written || left(s.rest, 1) AS written, substr(s.rest, 2) AS rest),
            struct(s.written || c AS written, s.rest AS rest)),
        s -> s.written || s.rest)
    WHEN {_IS_CASELESS} THEN concat_ws('', zip_with(
        split(surrogate, ''), split(surface, ''), (c, was) -> if(was != lower(was), upper(c), c)))
    ELSE surrogate END"""

# The one-element array binds the text's bytes to a lambda variable, avoiding a copy per edit.
_REWRITTEN_TEXT = """transform(array(binary(doc.text)), bytes -> concat_ws('',
    transform(found.edits, (edit, i) -> string(substring(
        bytes,
        int(coalesce(get(found.edits, i - 1).stop, 0) + 1),
        int(edit.start - coalesce(get(found.edits, i - 1).stop, 0)))) || edit.replacement),
    string(substring(bytes, int(element_at(found.edits, -1).stop + 1)))))[0]"""


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates, and add `n_replaced` and `replacements` columns.

    Covers names, street, e-mail and IP addresses, phone, card, bank account and social security
    numbers, passwords, tokens and keys. An entity gets the same surrogate across documents and
    formats, and no two entities share one. Null texts and texts without PII are unchanged.
    Duplicate rows are rewritten identically.

    Each replacement holds its `kind`, the original's `start` and `stop` offsets in UTF-8 bytes, and
    the new text. Original values are never returned.

    Args:
        key: the secret used to derive surrogates. It can be recovered from the query plan, so
            Spark's logs are as sensitive as the key itself.
    """
    mentions = stage(
        find_entities(docs).selectExpr("*", f"{_NORMALIZED_VALUE} AS value")
    )
    entities = mentions.groupBy("kind", "value").agg(*alias_exprs(gender="min(gender)"))
    matched = salted_join(
        mentions, assign_surrogates(entities, key), ["kind", "value"], ROW_KEY
    )
    span_fields = "start, start + octet_length(surface) AS stop"
    edit_expr = f"struct({span_fields}, kind, {_REPLACEMENT} AS replacement)"
    edits_by_doc = matched.selectExpr(*ROW_KEY, f"{edit_expr} AS edit").groupBy(
        *ROW_KEY
    )
    return join_annotations(
        docs,
        edits_by_doc.agg(*alias_exprs(edits="sort_array(collect_list(edit))")),
        text=f"if(found.edits IS NULL, doc.text, {_REWRITTEN_TEXT})",
        n_replaced="bigint(coalesce(array_size(found.edits), 0))",
        replacements="coalesce(found.edits, array())",
    )
