"""Generate a small dataset of edge cases.

All rows are synthetic, and many string values are deliberately malformed. The data is skewed: one customer
accounts for a third of the rows and one row is heavily duplicated. Amounts and timestamps have low cardinality,
so ties are common.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillflow.schemas import REQUIRED_COLUMNS, TRANSACTION_COLUMNS

EDGE_CASE_PRICES = [
    *(
        "INVALID",
        "NaN",
        "Infinity",
        "",
        " ",
        "-5.00",
        "+7",
        " 5",
        "5\t",
        "5\n",
        ".5",
        "12.",
        "12,5",
        "$12",
        "１２",
    ),
    *(
        "1e3",
        "2.5E-1",
        "1e400",
        "1e",
        "12f",
        "0",
        "000012.345",
        "0.005",
        "-0.005",
        "9999999999.995",
        "1" * 45,
        None,
    ),
]
EDGE_CASE_QUANTITIES = [
    *(
        "NaN",
        " NaN ",
        "nan",
        "",
        "3.7",
        "3.",
        "-8.6",
        ".9",
        "+2",
        " 4",
        "1e2",
        "25e-1",
        "two",
        "0",
    ),
    *("2147483648", "0000000000003", None),
]
EDGE_CASE_DISCOUNTS = [
    "",
    ".25",
    "25%",
    "0.335",
    "-0.1",
    "1",
    "1.5",
    "NaN",
    "999.995",
    "2500",
    None,
]
EDGE_CASE_DATES = [
    *(
        "",
        "unknown",
        "05/03/2024",
        "2024-02-30",
        "2024-02-29",
        "2024-03-05 25:00:00",
        "0000-00-00 00:00:00",
        None,
    ),
    *(
        " 2024-03-05\t",
        " 2024-10-05 10:57:18.848812 ",
        "2024-03-05T10:11:12",
        "2024-12-31T23:30:00-05:00",
    ),
    *(
        "2025-01-01T03:00:00+07:00",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00Z",
        "1970-01-01T00:00:00+07:00",
    ),
    *(
        "2024-03-05 10:11:12.5",
        "2024-03-05 10:11:12.1234567",
        "2024-03-05 10:11",
        "2024-03-05Z",
    ),
]
PRODUCT_NAMES = [
    "Desk Lamp",
    "desk lamp!!",
    "\tDESK LAMP\u2003",
    "Desk  Lamp",
    "Cà phê sữa",
    'Arm, 12"',
    "back\\slash",
    "Mug",
]
EDGE_CASE_PRODUCT_NAMES = [
    *("", "  ", "***", "чайник", "\x1fTwo\nLines\x85\u2028", "Mug\r\n"),
    *('"\x00', "🎁 Mug", "\uffee", "x," * 3_000, None),
]
CUSTOMER_IDS = [f"STD_{number}" for number in range(2, 26)] + [
    "std_2",
    "STD_2 ",
    "STD_é",
    "STD_🎁",
    "STD_\uffee",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        datetime(1970, 1, 1),
        datetime(2024, 12, 30),
        datetime(2025, 12, 31, 23, 59, 59, 999_999),
    ),
    *(datetime(2026, 1, 1), datetime(2024, 3, 10, 2, 30), datetime(2034, 6, 1), None),
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    raw_rows = _add_duplicates(rng, [_make_raw_row(rng) for _ in range(900)])
    return {
        "raw_transactions": raw_rows,
        "typed_transactions": _add_duplicates(
            rng, [_make_typed_row(rng) for _ in range(1_200)]
        )
        + _make_declining_customer_rows(),
        "transaction_feed": _add_duplicates(
            rng,
            [
                _make_delivery_row(rng, delivery_id)
                for delivery_id in rng.sample(range(9_999), 500)
            ],
        ),
        "transaction_files": _make_file_rows(rng),
        "product_catalog": [
            (
                100 - i,
                name,
                rng.choice(["office", "kitchen", None]),
                rng.choice([Decimal("9.99"), None]),
            )
            for i, name in enumerate(PRODUCT_NAMES[:5] + EDGE_CASE_PRODUCT_NAMES)
        ],
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    complete_row = next(row for row in rows if all(row))
    rows = rows + rng.sample(rows, len(rows) // 20) + [complete_row] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_ids(rng: random.Random) -> tuple:
    transaction_id = _maybe_edge_case(
        rng,
        f"TXN_{rng.randrange(700):07d}",
        ["TXN_0000001", "txn_0000001", "", None],
        0.1,
    )
    return transaction_id, _maybe_edge_case(
        rng, rng.choice(CUSTOMER_IDS), ["STD_1"], 1 / 3
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1) + timedelta(
        days=rng.randrange(731), hours=rng.choice([0, 0, 9])
    )


def _make_raw_row(rng: random.Random, event_time: datetime | None = None) -> tuple:
    return (
        *_random_ids(rng),
        _maybe_edge_case(
            rng,
            (event_time or _random_timestamp(rng)).isoformat(" ", "microseconds"),
            EDGE_CASE_DATES,
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["10.0", "19.99", "40", "250.5", "999.99"]),
            EDGE_CASE_PRICES,
        ),
        _maybe_edge_case(rng, str(rng.randint(1, 10)), EDGE_CASE_QUANTITIES),
        _maybe_edge_case(
            rng, rng.choice(["0.0", "0.1", "0.25", "0.5"]), EDGE_CASE_DISCOUNTS
        ),
        _maybe_edge_case(rng, rng.choice(PRODUCT_NAMES), EDGE_CASE_PRODUCT_NAMES),
    )


def _make_typed_row(rng: random.Random) -> tuple:
    event_time = _random_timestamp(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1])
    )
    price = _maybe_edge_case(
        rng,
        rng.choice(["10.00", "20.00", "40.00", "99.99"]),
        ["0", "-30.00", "900.00", "7999.99", None],
    )
    discount = _maybe_edge_case(
        rng, rng.choice(["0", "0", "0.50"]), ["1.00", "1.50", None], 0.05
    )
    return (
        *_random_ids(rng),
        _maybe_edge_case(rng, event_time, EDGE_CASE_TIMESTAMPS, 0.04),
        price and Decimal(price),
        _maybe_edge_case(rng, rng.randint(1, 5), [0, -3, 299, None], 0.06),
        discount and Decimal(discount),
        _maybe_edge_case(rng, rng.choice(PRODUCT_NAMES), EDGE_CASE_PRODUCT_NAMES),
    )


def _make_declining_customer_rows() -> list[tuple]:
    """Build rows for a customer with declining monthly orders, plus two customers with no valid amount.

    One decline crosses a year boundary, and another runs up to the end of 2025.
    """
    orders_by_month = {
        (2024, 11): 4,
        (2024, 12): 3,
        (2025, 1): 2,
        (2025, 2): 1,
        (2025, 10): 2,
        (2025, 11): 1,
    }
    declining_rows = [
        (
            f"TXN_9{year}{month}{order_index}",
            "STD_900",
            datetime(year, month, 28),
            Decimal(5),
            1,
            Decimal(0),
            "Mug",
        )
        for (year, month), order_count in orders_by_month.items()
        for order_index in range(order_count)
    ]
    null_price_row = (
        "TXN_9000001",
        "STD_901",
        datetime(2024, 5, 5),
        None,
        1,
        Decimal(0),
        "Mug",
    )
    refund_row = (
        "TXN_9000002",
        "STD_902",
        datetime(2025, 5, 5),
        Decimal(-5),
        1,
        Decimal(0),
        "Mug",
    )
    return [*declining_rows, null_price_row, refund_row]


def _make_delivery_row(rng: random.Random, delivery_id: int) -> tuple:
    arrival_time = datetime(2026, 3, 5) + timedelta(
        days=rng.randrange(6), hours=rng.choice([0, 2, 23])
    )
    hour = timedelta(hours=1)
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delay = rng.choice(
        [
            -microsecond,
            timedelta(0),
            hour,
            hour + microsecond,
            week,
            week + microsecond,
            30 * week,
        ]
    )
    return delivery_id, arrival_time, *_make_raw_row(rng, arrival_time - delay)


def _make_file_rows(rng: random.Random) -> list[tuple]:
    headers = [
        TRANSACTION_COLUMNS,
        REQUIRED_COLUMNS,
        TRANSACTION_COLUMNS[::-1],
        ("till", *TRANSACTION_COLUMNS, "price"),
        REQUIRED_COLUMNS[:-1],
    ]
    contents = [
        _file(rng, headers[i % len(headers)], rng.choice([1, 3, 12, 60]))
        for i in range(15)
    ]
    contents += [
        "",
        "",
        "\r\n\n",
        ",".join(REQUIRED_COLUMNS),
        'a,,"b"\n1,2.5,2024-01-01\n9223372036854775808,NaN, \n',
    ]
    contents += [contents[0], contents[1], contents[0]]
    rng.shuffle(contents)
    return [(3 * i - 10, "export.csv", content) for i, content in enumerate(contents)]


def _file(rng: random.Random, header: tuple[str, ...], num_rows: int) -> str:
    lines = [list(header)]
    for _ in range(num_rows):
        values = dict(zip(TRANSACTION_COLUMNS, _make_raw_row(rng)), till="7")
        fields = [
            (values[name] or "").replace("\r", "").replace("\n", "") for name in header
        ]
        lines.append(
            _maybe_edge_case(
                rng, fields, [fields[:3], [*fields, "surplus"], [], list(header)]
            )
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(lines)
    return rng.choice(["", "\n"]) + buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
