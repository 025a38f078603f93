"""Source feed definitions. To support another point-of-sale system, add a `Feed`."""

from dataclasses import dataclass

from tillbook.schemas import (
    LEDGER_ENTRIES,
    QU_TRANSACTIONS,
    TOAST_TRANSACTIONS,
    TableSchema,
)


@dataclass(frozen=True)
class Feed:
    """Column mapping and location join keys for a source system.

    `location_columns` are the columns of the location dimension that may hold the feed's store
    code. The amount is treated as net unless `is_gross` is set, in which case the discount has
    yet to be subtracted.
    """

    name: str
    table: TableSchema
    id_column: str
    code_column: str
    date_column: str
    amount_column: str
    location_columns: tuple[str, ...]
    discount_column: str | None = None
    guests_column: str | None = None
    is_gross: bool = False

    def __post_init__(self) -> None:
        if self.is_gross and self.discount_column is None:
            raise ValueError(f"feed {self.name} is gross but names no discount column")

    @property
    def net_amount(self) -> str:
        """SQL expression for a row's net amount. Evaluates to null if any operand is null."""
        if self.is_gross:
            return f"{self.amount_column} - {self.discount_column}"
        return self.amount_column


TOAST = Feed(
    name="toast",
    table=TOAST_TRANSACTIONS,
    id_column="transaction_id",
    code_column="location_id",
    date_column="transaction_date",
    amount_column="net_sales",
    location_columns=("toast_loc_id",),
    discount_column="discount_amount",
    guests_column="covers",
)

QU = Feed(
    name="qu",
    table=QU_TRANSACTIONS,
    id_column="order_id",
    code_column="store_code",
    date_column="order_date",
    amount_column="gross_sales",
    location_columns=("qu_store_code",),
    discount_column="promo_deductions",
    guests_column="guest_count",
    is_gross=True,
)

LEDGER = Feed(
    name="r365",
    table=LEDGER_ENTRIES,
    id_column="entry_id",
    code_column="location_code",
    date_column="posting_date",
    amount_column="amount",
    location_columns=("toast_loc_id", "qu_store_code"),
)

SALES_FEEDS = (TOAST, QU)
FEEDS = (*SALES_FEEDS, LEDGER)
FEED_TABLES = tuple(feed.table for feed in FEEDS)
