"""Generate random test tables with dirty but schema-valid data. All data is synthetic.

Values are drawn from small pools, so that ties, duplicates and multiple join matches are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from creditclose.settings import REAL_ESTATE_CATEGORIES
from creditclose.sources.schemas import REVIEW_LISTS
from tests.building import make_loan, review, make_review_tables, make_sheet

NBSP = "\N{NO-BREAK SPACE}"
CLEF = "\N{MUSICAL SYMBOL G CLEF}"
UNICODE_ID = f"{CLEF}1-71234{CLEF}-é"

MONTH_ENDS = (
    [20171231] * 8 + [20171130] * 4 + [20171031, 20171031, 20170831, 20180131, 20160229]
)
EDGE_CASE_DATE_KEYS = [
    None,
    -1,
    0,
    20171230,
    20170229,
    20160228,
    20171331,
    19991231,
    21000131,
    2**31 - 1,
]
SUFFIXES = ["123117"] * 8 + ["113017"] * 3 + ["103117", "022916", "013118", "053117"]
EDGE_CASE_SUFFIXES = [
    "",
    "123117 ",
    "123117\n",
    "022917",
    "999999",
    "+23117",
    "a/b=c",
    "é",
]
EDGE_CASE_IDS = [
    "",
    " ",
    "01-7",
    "123",
    "00-00000000",
    "01-10000001\n",
    UNICODE_ID,
    "01-7 ",
]
SCORES = [
    None,
    None,
    0,
    299,
    300,
    619,
    620,
    650,
    700,
    739,
    740,
    850,
    851,
    2**31 - 1,
    -(2**31),
]
RATIOS = [
    None,
    None,
    *map(Decimal, "0 -3 1.9999 2 60 80 80.0001 100 200 99999.9999".split()),
]
BALANCES = [
    None,
    *map(Decimal, "0 -5 0.01 250000 9999999.99 10000000 9999999999999999.99".split()),
]
DATES = [None, date(1900, 1, 1), date(2009, 3, 1), date(2017, 12, 31), date(2049, 1, 1)]
TIMESTAMPS = [
    datetime(2017, 11, 5, 1, 30),
    datetime(2017, 12, 11),
    datetime(2018, 1, 9, 23, 59, 59, 999_999),
    datetime(2018, 1, 10),
    datetime(2018, 1, 10) + timedelta(days=30),
    datetime(2018, 2, 20, 0, 0, 0, 500_000),
    datetime(2018, 3, 11, 2, 30),
]
CATEGORIES = [
    *REAL_ESTATE_CATEGORIES[:2],
    *REAL_ESTATE_CATEGORIES[5:7],
    "Prêt auto",
    "",
]
STATUSES = [None, "", "Y", "y ", "N", "vérifié", 'said "no", twice']
CELLS = [
    "",
    '""',
    "80",
    '"0700"',
    "80.",
    "1.23456",
    "N/A",
    " 7",
    "٧",
    'a"b',
    '"a,""b"""',
    '"open',
]


def generate_tables(seed: int, num_loans: int = 900) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def add_noise(text: str) -> str | None:
        variants = [
            None,
            text.lower(),
            text + "  ",
            " " + text,
            text + NBSP,
            text + "\t",
        ]
        return choice(variants) if rng.random() < 0.15 else text

    def biased_choice(common: list, edge_cases: list) -> object:
        return choice(edge_cases if rng.random() < 0.1 else common)

    plain_keys = [f"100000{number:02d}" for number in range(40)]
    check_digit_keys = [f"71234{digit}-{check}" for digit in "012" for check in "9k"]
    formatted_ids = [
        f"{prefix}-{key}"
        for prefix in ("01", "02")
        for key in plain_keys + check_digit_keys
    ]
    short_keys = [
        *plain_keys,
        *check_digit_keys,
        *(f"0{key[:6]}{key[-1]}" for key in check_digit_keys),
        "00000000",
        "",
    ]
    accounts = [f"cl{number:03d}" for number in range(45)]

    def generate_loan() -> dict:
        index = rng.randrange(len(accounts))
        return make_loan(
            add_noise(biased_choice([accounts[index]], EDGE_CASE_IDS)),
            add_noise(
                biased_choice(
                    [
                        formatted_ids[2 * index],
                        formatted_ids[2 * index],
                        choice(formatted_ids),
                    ],
                    EDGE_CASE_IDS,
                )
            ),
            date_key=biased_choice(MONTH_ENDS, EDGE_CASE_DATE_KEYS),
            source_code=add_noise(biased_choice(["AFS", "ML", "IL"], ["CC", ""])),
            category=add_noise(biased_choice([CATEGORIES[index % 4]], CATEGORIES)),
            orig_balance=choice(BALANCES),
            curr_fico=choice(SCORES),
            lien_position=biased_choice([1 + index % 2], [None, 0, -1]),
            orig_date=choice(DATES),
            loan_status=add_noise(biased_choice(["OPEN"], ["CLOSED", ""])),
            loaded_at=choice(TIMESTAMPS),
        )

    def generate_review() -> dict:
        code = choice(["AFS", "ML", "IL"])
        account = biased_choice(
            accounts if code == "AFS" else formatted_ids,
            EDGE_CASE_IDS + accounts + formatted_ids,
        )
        typos = [
            account[1:],
            account + "1",
            account[:-2] + account[:-3:-1],
            account[:-1] + CLEF,
        ]
        values = choice(RATIOS), choice(SCORES), choice(SCORES), choice(STATUSES)
        entry = review(
            code,
            add_noise(biased_choice([account], typos)),
            *values,
            loaded_at=choice(TIMESTAMPS),
        )
        entry["period_suffix"] = biased_choice(SUFFIXES, EDGE_CASE_SUFFIXES)
        return entry | (
            {"formatted_id": add_noise(choice(formatted_ids))} if code == "AFS" else {}
        )

    def generate_sheet_content(headers: list[str]) -> str | None:
        header_row = rng.sample(headers, len(headers))
        header_row += biased_choice([[]], [['"Notes, if any"'], headers[:1]])
        lines = [
            ",".join(
                biased_choice([header], [header.upper(), f'"{header}"', " x"])
                for header in header_row
            )
        ]
        for _ in range(rng.randrange(8)):
            width = len(header_row) + biased_choice([0], [-1, 1, -len(header_row)])
            lines.append(
                ",".join(biased_choice(["007", "650", ""], CELLS) for _ in range(width))
            )
        text = choice(["", "\N{BYTE ORDER MARK}"]) + choice(["\n", "\r\n"]).join(lines)
        return biased_choice(
            [text, text + "\n", text + "\r"], [None, "", "\N{BYTE ORDER MARK}", "\n1"]
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    def generate_lookup(
        keys: list[str], num_rows: int, *value_pools: list
    ) -> list[tuple]:
        return add_duplicates(
            [
                (add_noise(choice(keys)), *map(choice, value_pools))
                for _ in range(num_rows)
            ]
        )

    reviews = add_duplicates([generate_review() for _ in range(num_loans // 4)])
    status_variants = [
        entry | {"check_status": add_noise("Y")}
        for entry in reviews[:30]
        for _ in range(2)
    ]
    submissions = [
        (
            generate_sheet_content(list(dict.fromkeys(review_list.headers.values()))),
            biased_choice([review_list.code], ["ml", "XX", ""]),
            biased_choice(["013118", "123117"], EDGE_CASE_SUFFIXES),
        )
        for review_list in REVIEW_LISTS * 40
    ]
    # Cases that random sampling misses: misfiled collateral, and one outlier among identical scores.
    misfiled_loans = [make_loan("misfiled", "03-799999-k", category=CATEGORIES[0])] * 2
    loans_with_outlier = [
        make_loan(f"equal{n}", category="Equals", curr_fico=700 if n else 400)
        for n in range(40)
    ]
    return {
        "loans": add_duplicates([generate_loan() for _ in range(num_loans)])
        + misfiled_loans
        + loans_with_outlier,
        "origination": generate_lookup(short_keys, 60, SCORES),
        "loan_facts": generate_lookup(
            [f"01-{key}" for key in short_keys] + EDGE_CASE_IDS, 70, RATIOS, RATIOS
        ),
        "employee_facts": generate_lookup(short_keys, 20, RATIOS, RATIOS),
        "collateral": generate_lookup(short_keys, 60, SCORES, RATIOS)
        + [("0799999K ", None, 70)] * 2,
        **make_review_tables(*reviews, *status_variants),
        "review_sheets": [
            make_sheet(
                1000 - index,
                content,
                code,
                period_suffix=suffix,
                received_at=choice(TIMESTAMPS),
            )
            for index, (content, code, suffix) in enumerate(add_duplicates(submissions))
        ],
    }
