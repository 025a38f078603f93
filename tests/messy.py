"""Small test tables covering a wide range of data quality issues. All values are synthetic."""

import datetime
import random
from decimal import Decimal

from tests.support import day, export_lines

_LOCATIONS = [
    (-1, "Negative key", "Brand A", "North", "T-9"),
    (1, "Busy", "Brand A", "North", "T-1"),
    (2, 'Twin, "left"', "Brand A", "South", "T-2"),
    (3, "Twin right", "Brand A ", None, "T-2"),
    (4, None, None, None, "T-4"),
    (5, "Same code in both", "Brand B", "North", "X-5"),
    (6, "Café 東口", "Brand B", "South", None),
    (7, "Overlong code", "Brand B", "South", None),
    (8, "Shares a qu code", "brand b", "", None),
    (9, "No feed", "Brand C", "North", None),
    (10, "Empty code", "", None, ""),
    (11, "Beyond the basic plane", "𝔅rand", "South", "T-11"),
    (2**40, "Sorts before it by code point", "Ｂrand", "South", "T-12"),
]
_QU_CROSSWALK = [
    (5, "Same code in both", "X-5"),
    (6, "Cafe", "Q-6"),
    (6, "Café 東口", "Q-6"),
    (6, None, "Q-6b"),
    (6, None, None),
    (7, "Overlong code", "Q-7-TOO-LONG"),
    (8, "Shares a qu code", "Q-6"),
    (8, "Shares a qu code", "Q-6"),
    (4, "Has no name there", "𝔔" * 10),
    (1, "Busy", "T-4"),
    (9, "No feed", None),
    (None, "Lost", "Q-0"),
    (None, None, None),
    (99, "Unknown", "Q-99"),
]
_LEDGER_CROSSWALK = [
    (9, "No feed", "R-9"),
    (9, "No feed", "R-9b"),
    (7, None, "R-9b"),
    (1, "Busy", "T-1"),
    (11, None, "T-12"),
    (99, None, "R-9"),
    (2, None, None),
]
_TOAST_CODES = ["T-1"] * 6 + [
    "T-2",
    "T-2",
    "T-4",
    "X-5",
    "t-1",
    "T-1 ",
    "",
    "T-11",
    "T-12",
    "Q-6",
]
_QU_CODES = ["Q-6"] * 4 + [
    "X-5",
    "X-5",
    "Q-6b",
    "Q-7-TOO-LONG",
    "𝔔" * 10,
    "T-4",
    "T-1",
    "Q-0",
]
_ACCOUNTS = [
    *[(5100, "Food"), (6000, "Wages")] * 6,
    *[
        (4000, "Takings"),
        (4999, "Sundry"),
        (5000, ' Stock, "counted" '),
        (5999, "Rebates"),
    ],
    *[(6999, "Agency\r\nstaff"), (7000, "Rent"), (-1, "")],
]

_TOAST_HEADER = (
    "transaction_id,location_id,transaction_date,net_sales,discount_amount,covers"
)

# Synthetic CSV exports with deliberately malformed records.
EXPORT_FILES = {
    "dim_locations/a.csv": [
        "location_key,location_name,brand,region,toast_loc_id",
        "1,Busy,Brand A,North,T-1",
        '2,"Twin, ""left""",Brand A,,T-1',
        "4,,,,T-4",
        "6," + "x" * 101 + ",Brand B,South,",
        "1,Second time,Brand A,North,T-1",
        ",No key,Brand A,North,T-0",
        "9223372036854775808,Key overflows,,,",
    ],
    "dim_locations/b.csv": [
        "brand,location_key",
        "Brand B,6",
        "Brand B,0006",
        "Brand D,50",
        ",2",
    ],
    "qu_location_crosswalk/a.csv": [
        'qu_store_code,"location_key"',
        *[
            "Q-6b,6",
            "Q-7,6",
            ",5",
            "Q-7-TOO-LONG,8",
            "Q-0,7",
            "Q-1,",
            "Q-2,77",
            "Q-3,x",
        ],
    ],
    "toast_transactions/2025-03-20_a.csv": [
        _TOAST_HEADER,
        *["N1,T-1,2025-03-18,10.005,0,2"] * 2,
        "",
        'N2,T-2,2025-03-17,-0.005,"",1',
        ",,,,,",
        "N3,T-1,2025-02-30,1,0,1",
        "N4,T-1,2025-03-18,1,0",
        'N5,"T-1,2025-03-18,1,0,1',
        _TOAST_HEADER,
    ],
    "toast_transactions/b +%20ü.csv": [
        "net_sales,location_id",
        *(f"{n}.5,T-4" for n in range(40)),
    ],
    "toast_transactions/header_only.csv": [_TOAST_HEADER],
    "toast_transactions/repeated_name.csv": ["covers,covers", "1,2"],
    "toast_transactions/blank_header.csv": ["", "1"],
    "qu_transactions/a.csv": [
        "order_date,store_code,gross_sales,promo_deductions",
        *["2025-03-19,Q-6,20,2.50", "2025-03-19,Q-6b,30,", "2024-05-05,Q-6b,7,1"],
    ],
    "qu_transactions/wrong_name.csv": ["order_id,Store_Code", "A,Q-6"],
    "r365_gl_entries/a.csv": [
        "entry_id,location_code,account_code,account_name,posting_date,amount",
        'E1, T-1 ,5100,"Food, ""fresh""",2025-03-18,-9999999999.994',
        "E2,T-1,5100,NULL,2025-03-18,-9999999999.995",
        "E3,T-1,2147483648,Food,2025-03-18,1",
        "𝔈" * 20 + ",T-1,-0,\\N,2024-02-29,007",
    ],
    "notes/readme.csv": ["anything", "at all"],
}


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, spanning enough weeks for year-over-year comparisons."""
    rng = random.Random(seed)
    dates = [
        day("2023-12-20") + datetime.timedelta(n)
        for n in (*range(75), *range(350, 442))
    ]

    def random_amount() -> Decimal:
        edge_case = rng.choice(["0", "0", "-25.00", "25.00", "0.01", "12345.67"])
        return (
            Decimal(edge_case)
            if rng.random() < 0.1
            else Decimal(rng.randint(500, 9000)).scaleb(-2)
        )

    def generate_feed_rows(prefix: str, num_records: int, make_values) -> list[tuple]:
        rows = []
        for index in range(num_records):
            date = rng.choice(dates)
            row_id = rng.choice(
                [f"{prefix}{index}"] * 6 + [f"{prefix}{index // 2}", "RESENT"]
            )
            row = [
                None if rng.random() < 0.04 else value
                for value in (row_id, *make_values(date))
            ]
            exported_row = (
                *row,
                date + datetime.timedelta(rng.choice([1, 1, 1, 1, 2, 9, 40])),
            )
            rows += [exported_row] * rng.choice([1] * 12 + [2, 3])
        return [*rows, (*[None] * 6, dates[-1])]

    def make_sale_factory(codes: list[str]):
        return lambda date: (
            rng.choice(codes),
            date,
            random_amount(),
            random_amount() // 9,
            rng.randint(-1, 5),
        )

    def make_ledger_entry(date: datetime.date) -> tuple:
        code = rng.choice([*_TOAST_CODES, *_QU_CODES, "R-9", "OFFICE"])
        return code, *rng.choice(_ACCOUNTS), date, -random_amount()

    def random_date_bound() -> datetime.date | None:
        return rng.choice(
            [None, None, day("2020-01-01"), day("2030-01-01"), *rng.sample(dates, 6)]
        )

    def make_report_filter(filter_id: int) -> tuple:
        brand = rng.choice(
            [None] * 5 + ["Brand A", "Brand A", "Brand B", "", "Unknown"]
        )
        region = rng.choice([None] * 5 + ["North", "South", ""])
        location_key = rng.choice([None] * 6 + [1, 1, 3, 4, 6, 9, 404])
        return (
            filter_id,
            brand,
            region,
            location_key,
            random_date_bound(),
            random_date_bound(),
        )

    def make_dated_crosswalk_row() -> tuple:
        location_key = rng.choice(
            [None, 404, *(location[0] for location in _LOCATIONS)]
        )
        feed, codes = rng.choice(
            [("toast", _TOAST_CODES), ("qu", _QU_CODES), ("QU", ["Q-6"])]
        )
        return (
            location_key,
            feed,
            rng.choice(codes),
            random_date_bound(),
            random_date_bound(),
        )

    def make_budget(budget_id: int) -> tuple:
        budget_key = (
            rng.choice([1, 9, 404]),
            rng.choice([24, 2024, 2025]),
            rng.choice([0, 1, 2, 12, 13]),
        )
        values = (*budget_key, random_amount() * 99, random_amount(), random_amount())
        return budget_id, *(None if rng.random() < 0.1 else value for value in values)

    extreme_entries = [
        (
            "MAX",
            "OFFICE",
            1900,
            "Suspense",
            "2024-01-05",
            sign + "9999999999.99",
            "2024-01-06",
        )
        for sign in ("", "", "-")
    ]
    return {
        "dim_locations": _LOCATIONS,
        "qu_location_crosswalk": _QU_CROSSWALK,
        "r365_location_crosswalk": _LEDGER_CROSSWALK,
        "toast_transactions": generate_feed_rows(
            "T", 900, make_sale_factory(_TOAST_CODES)
        ),
        "qu_transactions": generate_feed_rows("Q", 500, make_sale_factory(_QU_CODES)),
        "r365_gl_entries": generate_feed_rows("G", 1400, make_ledger_entry)
        + extreme_entries,
        "export_lines": [
            *export_lines(EXPORT_FILES),
            ("qu_transactions/no_header.csv", 2, "A"),
        ],
        "cost_rates": [
            *[("T-1", 5100, "Food", "0.2925")] * 2,
            *[("T-1", 6000, name, "0.3000") for name in (None, "wages", "Wages")],
            ("T-1", 6000, "A lower rate", "0.2500"),
            ("Q-6", 5100, None, "0.5000"),
            ("Q-6", None, "No account", "0.1000"),
            ("T-2", 5100, "No rate", None),
            (None, 5100, "No code", "0.1000"),
        ],
        "report_filters": [
            *map(make_report_filter, range(200)),
            *((-n, *[None] * 5) for n in range(1, 30)),
        ],
        "fiscal_years": [("2024-01-01", 2024), ("2025-01-06", 2025)],
        "report_dates": [
            (date, None) for date in (*dates[:9], *dates[5:7], None, dates[12])
        ],
        "dated_location_crosswalk": [make_dated_crosswalk_row() for _ in range(90)],
        "location_budgets": [*map(make_budget, range(80))],
    }
