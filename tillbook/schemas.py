"""Explicit schemas for all source tables. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and, for strings, its maximum length in code points."""

    name: str
    data_type: str
    width: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """The schema of a table as exported by its source system.

    A `stamped` table gets an `export_date` column at ingestion: the date of the nightly export
    that delivered the row.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    stamped: bool = False

    @property
    def columns(self) -> list[str]:
        """The exported column names, in order."""
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        """The stored column names, in order."""
        return [*self.columns, "export_date"] if self.stamped else self.columns

    @property
    def ddl(self) -> str:
        """The exported schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def stored_ddl(self) -> str:
        """The stored schema as a DDL string."""
        return f"{self.ddl}, export_date date" if self.stamped else self.ddl


_AMOUNT_TYPE = "decimal(12,2)"

LOCATIONS = TableSchema(
    "dim_locations",
    (
        Field("location_key", "bigint"),
        Field("location_name", "string", 100),
        Field("brand", "string", 50),
        Field("region", "string", 50),
        Field("toast_loc_id", "string", 20),
    ),
    primary_key="location_key",
)

QU_CROSSWALK = TableSchema(
    "qu_location_crosswalk",
    (
        Field("location_key", "bigint"),
        Field("location_name", "string", 100),
        Field("qu_store_code", "string", 20),
    ),
)

LEDGER_CROSSWALK = TableSchema(
    "r365_location_crosswalk",
    (
        Field("location_key", "bigint"),
        Field("location_name", "string"),
        Field("r365_code", "string"),
    ),
)

# The columns that the two crosswalks add to the location dimension.
QU_KEY = Field("qu_store_code", "string", 10)
LEDGER_KEY = Field("r365_code", "string")

TOAST_TRANSACTIONS = TableSchema(
    "toast_transactions",
    (
        Field("transaction_id", "string", 20),
        Field("location_id", "string", 20),
        Field("transaction_date", "date"),
        Field("net_sales", _AMOUNT_TYPE),
        Field("discount_amount", _AMOUNT_TYPE),
        Field("covers", "int"),
    ),
    stamped=True,
)

QU_TRANSACTIONS = TableSchema(
    "qu_transactions",
    (
        Field("order_id", "string", 20),
        Field("store_code", "string", 20),
        Field("order_date", "date"),
        Field("gross_sales", _AMOUNT_TYPE),
        Field("promo_deductions", _AMOUNT_TYPE),
        Field("guest_count", "int"),
    ),
    stamped=True,
)

LEDGER_ENTRIES = TableSchema(
    "r365_gl_entries",
    (
        Field("entry_id", "string", 20),
        Field("location_code", "string", 20),
        Field("account_code", "int"),
        Field("account_name", "string", 100),
        Field("posting_date", "date"),
        Field("amount", _AMOUNT_TYPE),
    ),
    stamped=True,
)

SOURCE_TABLES = (
    LOCATIONS,
    QU_CROSSWALK,
    TOAST_TRANSACTIONS,
    QU_TRANSACTIONS,
    LEDGER_ENTRIES,
)

EXPORT_LINES = TableSchema(
    "export_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
    ),
)

COST_RATES = TableSchema(
    "cost_rates",
    (
        Field("location_code", "string"),
        Field("account_code", "int"),
        Field("account_name", "string"),
        Field("rate", "decimal(5,4)"),
    ),
)

REPORT_FILTERS = TableSchema(
    "report_filters",
    (
        Field("filter_id", "bigint"),
        Field("brand", "string"),
        Field("region", "string"),
        Field("location_key", "bigint"),
        Field("date_from", "date"),
        Field("date_to", "date"),
    ),
    primary_key="filter_id",
)

FISCAL_YEARS = TableSchema(
    "fiscal_years",
    (Field("year_start", "date"), Field("fiscal_year", "int")),
    primary_key="year_start",
)

REPORT_DATES = TableSchema(
    "report_dates", (Field("calendar_date", "date"), Field("day_note", "string"))
)

DATED_CROSSWALK = TableSchema(
    "dated_location_crosswalk",
    (
        Field("location_key", "bigint"),
        Field("feed", "string"),
        Field("store_code", "string"),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
)

LOCATION_BUDGETS = TableSchema(
    "location_budgets",
    (
        Field("budget_id", "bigint"),
        Field("location_key", "bigint"),
        Field("fiscal_year", "int"),
        Field("fiscal_period", "int"),
        Field("budget_net_sales", _AMOUNT_TYPE),
        Field("budget_cogs", _AMOUNT_TYPE),
        Field("budget_labor", _AMOUNT_TYPE),
    ),
    primary_key="budget_id",
)
