"""ID normalization and controlled vocabularies for carrier codes."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from dockside.functions.expressions import comma_separated, quoted

UNKNOWN = "UNKNOWN"

# Canonical service levels and shipment statuses, mapped to the aliases that carriers use.
SERVICE_LEVELS = {
    "NDD": ("NEXT_DAY", "NEXT DAY", "1D", "NEXTDAY", "OVERNIGHT"),
    "2D": ("TWO_DAY", "TWO DAY", "2DAY"),
    "STANDARD": ("STD", "GROUND", "ECONOMY"),
}
SHIPMENT_STATUSES = {
    "DELIVERED": ("DEL", "COMPLETE", "COMPLETED"),
    "IN_TRANSIT": ("INTRANSIT", "IN TRANSIT", "SHIPPED"),
    "PENDING": ("PROCESSING", "LABEL_CREATED"),
    "EXCEPTION": ("FAILED", "RETURNED", "LOST"),
}


def normalize_text(text: str) -> str:
    """Trim and uppercase so that IDs match regardless of padding or case. Preserves nulls."""
    return f"upper(trim({text}))"


def normalize_columns(
    columns: Iterable[str], only: Collection[str] | None = None
) -> list[str]:
    """Normalize columns, keeping their names. If `only` is set, the rest pass through unchanged."""
    return [
        f"{normalize_text(name)} AS {name}" if only is None or name in only else name
        for name in columns
    ]


def normalize_code(raw: str, vocabulary: Mapping[str, Sequence[str]]) -> str:
    """Map a carrier code to its canonical value.

    Unmapped codes are normalized and retained so that they can be found and mapped later.
    Null becomes UNKNOWN.
    """
    map_entries = comma_separated(
        quoted(code, term) for term, codes in vocabulary.items() for code in codes
    )
    return f"coalesce(try_element_at(map({map_entries}), {normalize_text(raw)}), {normalize_text(raw)}, '{UNKNOWN}')"
