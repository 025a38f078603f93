"""Fuzz test CSV parsing and validation against a character-by-character reference parser."""

import datetime
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import export_lines, collect_sorted_rows, write_tables
from tillbook.plans.loading.exports import csv_scan, rejected_export_lines
from tillbook.schemas import LEDGER_ENTRIES

# Synthetic boundary values and deliberately malformed fields.
VALID_FIELDS = {
    "string": [
        "",
        " a",
        '"a,b"',
        '""',
        '""""',
        '"a""b"',
        "é𝔘" * 10,
        "x" * 21,
        '"\\"',
        "a\r",
    ],
    "date": ["", "2024-02-29", "0001-01-01", "9999-12-31", '"2024-01-01"'],
    "int": ["", "-0", "2147483647", "-2147483648", "0" * 50 + "7"],
    "decimal(12,2)": [
        "",
        "-0.004",
        "0.005",
        "9999999999.994",
        "0" * 45 + "1.5",
        "1." + "9" * 50,
    ],
}
MALFORMED_FIELDS = [
    '"',
    'a"',
    '"a"b',
    '"""',
    "1\n",
    "+1",
    "-",
    "1.",
    "9999999999.995",
    "2100-02-29",
    ",",
]


def split(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.replace('"', "")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def parse_field(text, data_type):
    if not text or data_type == "string":
        return text or None
    if data_type == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return datetime.date.fromisoformat(text)
    if (
        data_type == "int"
        and re.fullmatch(r"-?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if data_type.startswith("decimal") and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=100)
        )
        if abs(amount) < 10**10:
            return amount
    raise ValueError(text)


def expected_parse_result(line, columns):
    """Return the line's rejection reason, or its parsed values in schema order if valid."""
    raw_fields = split(line)
    if raw_fields is None or len(raw_fields) != len(columns):
        return "shape"
    try:
        values = {
            column: parse_field(text, column.data_type)
            for column, text in zip(columns, raw_fields)
        }
    except ValueError:
        return "type"
    if any(
        column.width and len(text) > column.width
        for column, text in zip(columns, raw_fields)
    ):
        return "width"
    return tuple(values.get(column) for column in LEDGER_ENTRIES.fields)


def test_random_lines_match_reference_parser(spark, tmp_path):
    rng, files, expected = random.Random(1), {}, {}
    for file_index in range(50):
        name = f"r365_gl_entries/{file_index}.csv"
        columns = rng.sample(LEDGER_ENTRIES.fields, rng.randint(2, 6))
        files[name] = [",".join(column.name for column in columns)]
        for line_no in range(2, 80):
            field_choices = (
                (
                    MALFORMED_FIELDS
                    if rng.random() < 0.1
                    else VALID_FIELDS[column.data_type]
                )
                for column in columns
            )
            files[name].append(",".join(map(rng.choice, field_choices)))
            expected[name, line_no] = expected_parse_result(files[name][-1], columns)

    data_dir = write_tables(tmp_path, export_lines=export_lines(files))
    loaded = {
        row[:2]: row[2:] for row in collect_sorted_rows(csv_scan(spark, data_dir))
    }
    rejected = {
        row[:2]: row[3]
        for row in collect_sorted_rows(rejected_export_lines(spark, data_dir))
    }
    assert min(len(loaded), len(rejected)) > 500
    assert len(loaded) + len(rejected) == len(expected)
    assert loaded | rejected == expected
