"""The two daily feeds: their file formats, schemas, keys and required columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
MONEY = DecimalType(12, 4)
DATE = DateType()
TIMESTAMP = TimestampType()

FILE_FORMATS = ("csv", "json")


def build_schema(**columns: DataType) -> StructType:
    """Build a nullable schema. Source systems don't enforce keys, so checks report nulls."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AUDIT_SCHEMA = build_schema(
    _ingestion_date=DATE, _ingested_at=TIMESTAMP, _source_name=TEXT, _run_id=TEXT
)


@dataclass(frozen=True)
class Feed:
    """Configuration for a source feed.

    Attributes:
        name: the landing folder name, also used as `_source_name`.
        table: the raw table that stores ingested rows.
        archive: the table that stores landed files, one row per line.
        file_format: "csv" (with a header) or "json" (one object per line).
        schema: the record schema, in file order.
        key: the raw table's primary key fields.
        ids: the string key fields, which arrive with inconsistent case and padding.
        recency: the optional field that orders records within a batch for deduplication.
        trusted_by: the columns that set precedence when deduplicating ingested rows. Stock prefers
            the latest load, since a correction may carry an older count. Shipping prefers the
            latest scan, since scans arrive out of order.
        business_time: the field that determines a record's business date.
        required: the fields whose null rate is checked in every batch.
    """

    name: str
    table: str
    archive: str
    file_format: str
    schema: StructType
    key: tuple[str, ...]
    ids: tuple[str, ...]
    recency: str | None
    trusted_by: tuple[str, ...]
    business_time: str
    required: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}: {self.file_format!r}"
            )
        if not self.key or not set(self.key) <= set(self.fields):
            raise ValueError(
                f"the key must name some of the fields {self.fields}: {self.key}"
            )

    @classmethod
    def declare(
        cls,
        name: str,
        file_format: str,
        schema: StructType,
        key: Sequence[str],
        required: Sequence[str] = (),
        recency: str | None = None,
    ) -> "Feed":
        """Create a custom feed that is ingested into a raw table of the same name.

        Supports strings, numbers, booleans, dates and timestamps, plus structs of those for JSON.
        """
        return cls(
            name=name,
            table=name,
            archive=f"{name}_landing",
            file_format=file_format,
            schema=schema,
            key=tuple(key),
            ids=(),
            recency=recency,
            trusted_by=("_ingested_at",),
            business_time="_ingestion_date",
            required=tuple(required),
        )

    @property
    def newest_by(self) -> list[str]:
        """The sort columns for deduplicating a batch. Record fields break ties, left to right."""
        return [self.recency] if self.recency else []

    @property
    def history_table(self) -> str:
        """The table of all ingested records, including those superseded in the raw table."""
        return f"{self.table}_history"

    @property
    def fields(self) -> list[str]:
        """The names of a record's fields."""
        return self.schema.fieldNames()

    @property
    def has_header(self) -> bool:
        """Whether each file starts with a header row."""
        return self.file_format == "csv"

    @property
    def raw_schema(self) -> StructType:
        """The raw table's schema: the record's fields, then the audit columns."""
        return StructType(self.schema.fields + AUDIT_SCHEMA.fields)

    @property
    def raw_columns(self) -> list[str]:
        """The raw table's column names."""
        return self.raw_schema.fieldNames()

    def deciding(self, *selected_fields: str) -> list[str]:
        """Return the raw columns needed to get the deduplicated values of `selected_fields`.

        Ties are broken left to right, so fields after the last selected one can be pruned.
        """
        leading_fields = self.fields[: max(map(self.fields.index, selected_fields)) + 1]
        return list(dict.fromkeys([*leading_fields, *self.key, *self.trusted_by]))


STOCK = Feed(
    name="warehouse_stock",
    table="stock_feed",
    archive="stock_landing",
    file_format="csv",
    schema=build_schema(
        warehouse_id=TEXT,
        sku_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        supplier_id=TEXT,
        units_on_hand=INTEGER,
        units_reserved=INTEGER,
        units_on_order=INTEGER,
        reorder_point=INTEGER,
        reorder_quantity=INTEGER,
        unit_cost=MONEY,
        unit_price=MONEY,
        warehouse_zone=TEXT,
        last_counted_at=TIMESTAMP,
        stock_snapshot_date=DATE,
    ),
    key=("warehouse_id", "sku_id", "stock_snapshot_date"),
    ids=("warehouse_id", "sku_id"),
    recency="last_counted_at",
    trusted_by=("_ingested_at", "last_counted_at"),
    business_time="stock_snapshot_date",
    required=("warehouse_id", "sku_id", "units_on_hand", "stock_snapshot_date"),
)

SHIPPING = Feed(
    name="shipping_events",
    table="shipping_feed",
    archive="shipping_landing",
    file_format="json",
    schema=build_schema(
        shipment_id=TEXT,
        order_id=TEXT,
        warehouse_id=TEXT,
        customer_id=TEXT,
        sku_id=TEXT,
        units_shipped=INTEGER,
        carrier_id=TEXT,
        service_level=TEXT,
        promised_delivery=DATE,
        actual_delivery=DATE,
        ship_date=DATE,
        shipment_status=TEXT,
        region=TEXT,
        shipping_cost=MONEY,
        event_timestamp=TIMESTAMP,
    ),
    key=("shipment_id", "order_id"),
    ids=("shipment_id", "order_id"),
    recency="event_timestamp",
    trusted_by=("event_timestamp", "_ingested_at"),
    business_time="event_timestamp",
    required=("shipment_id", "order_id", "warehouse_id", "sku_id"),
)

FEEDS = (STOCK, SHIPPING)
