"""CSV outputs that round-trip losslessly, except that empty strings are read back as null."""

from tillbook.sources.stored_table import Table
from tillbook.sources.warehouse import Warehouse

_CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Preserve line breaks inside values.
    "multiLine": "true",
    "lineSep": "\n",
    # Fail the read if the header does not match the schema or a row is malformed.
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def csv_table(warehouse: Warehouse, name: str) -> Table:
    """Return the warehouse table `<name>_csv`, stored as CSV files that each have a header row."""
    return Table(warehouse.spark, f"{warehouse.root}/{name}_csv", "csv", _CSV_OPTIONS)
