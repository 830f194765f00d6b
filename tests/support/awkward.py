"""Edge-case rows for a test data lake. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from tests.support.rows import (
    CSV_HEADER,
    NOON,
    customer,
    make_csv_line_rows,
    order,
    order_line,
    product,
    update,
)
from tillhouse.sources.files import MIB

VALID_AMOUNTS = {
    "$12.3": 12.3,
    "12.3": 12.3,
    " $12.3 ": 12.3,
    "$ 12.3": 12.3,
    "$$12.3": 12.3,
    "1$2.3$": 12.3,
    "-$12.3": -12.3,
    "$-12.3": -12.3,
    "$+7": 7.0,
    "$1230E-2": 12.3,
    "$1e3": 1000.0,
    "$.5": 0.5,
    "$5.": 5.0,
    "$007": 7.0,
    "$0": 0.0,
    "$0.005": 0.005,
    "$1.005": 1.005,
    "$98765432.19": 98765432.19,
}
INVALID_AMOUNTS = (
    *(
        None,
        "",
        " ",
        "$",
        ".",
        "$-",
        "n/a",
        "$NaN",
        "$Infinity",
        "-inf",
        "$1e999",
        "$1e",
        "$1.2.3",
    ),
    *(
        "$1,204.50",
        "€12,30",
        "12.3 USD",
        "$12d",
        "$12f",
        "0x1p3",
        "$1 2",
        "$1_000",
        "\t12",
        "12\n",
        "١٢",
    ),
    "see note " * 500,
)
EDGE_CASE_NAMES = (
    *(
        None,
        "",
        " ",
        "  padded  ",
        "NA",
        "null",
        "#1 fan",
        "Ödön Žák 山田",
        "comma, inside",
        'say "hi"',
        '"',
    ),
    *(
        '""',
        "back\\slash",
        "ends in \\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "\n",
        "x" * 20_000,
    ),
)

# CSV metacharacters, plus some invisible characters.
SPECIAL_CHARACTERS = "aé ,#'\"\\\t" + "".join(
    map(chr, (0x0000, 0x00A0, 0xFEFF, 0xFFFF))
)

BIG_ID = 2**40
HOT_CUSTOMER_ID = 7

_DAYS = (
    date(2020, 2, 29),
    *(date(2024, 12, 26) + timedelta(days) for days in (0, 1, 3, 4, 6, 7, 14)),
    None,
)
_REGIONS = ("NA", "NA", "NA", "EU", "NA ", "na", "", None, "007", "a/b=c%41", "null")
_STATUSES = ("COMPLETED",) * 6 + (
    "RETURNED",
    "RETURNED",
    "CANCELLED",
    "PENDING",
    "completed",
    "COMPLETED ",
    "",
    None,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(20)
    orders = [
        order(order_id, **_random_order_values(rng))
        for order_id in (*range(-2, 500), BIG_ID, 2**63 - 1)
    ]
    duplicate_orders = [order(600, customer_id=3, product_id=2)] * 250
    return {
        "orders_raw": _shuffled(
            rng, orders + rng.sample(orders, 30) + duplicate_orders
        ),
        "customers_raw": _shuffled(rng, _make_customers(rng)),
        "products_raw": _make_products(rng),
        "order_updates": _shuffled(rng, _make_updates(rng)),
        "order_csv_lines": _shuffled(rng, _make_csv_lines()),
        "lake_files": _make_file_listing(rng),
        "employees": _make_employees(rng),
        "departments": [
            {"dept_id": dept_id, "dept_name": name}
            for dept_id, name in [
                (1, "IT"),
                (1, "IT"),
                (2, "HR"),
                (2, "People"),
                (3, None),
                (None, "Void"),
                (9, "Idle"),
            ]
        ],
        "dept_customers": [
            {
                "customer_id": customer_id,
                "customer_name": name,
                "dept_id": rng.choice([1, 2, 3, 4, None]),
            }
            for customer_id, name in enumerate(EDGE_CASE_NAMES)
        ],
        "student_marks": _make_student_marks(),
    }


def _random_order_values(rng: random.Random) -> dict:
    day = rng.choice(_DAYS)
    timestamp = day and datetime.combine(
        day, rng.choice([time.min, time(13, 5), time.max])
    )
    return {
        "customer_id": (
            HOT_CUSTOMER_ID
            if rng.random() < 0.4
            else rng.choice([*range(-1, 34), BIG_ID, None])
        ),
        "product_id": rng.choice([*range(30), BIG_ID, None]),
        "order_date": day,
        "order_ts": rng.choice([timestamp, timestamp, timestamp, NOON, None]),
        "region": rng.choice(_REGIONS),
        "channel": rng.choice(["web", "web", "store", "Web", "", None]),
        "payment_method": rng.choice(["cod", "wallet", "", None]),
        "status": rng.choice(_STATUSES),
        "quantity": rng.choice([1, 1, 2, 5, 6, 0, -3, 2**31 - 1, None]),
        "unit_price": rng.choice(
            [
                5.0,
                12.3,
                12.31,
                12.32,
                505.0,
                505.01,
                0.0,
                -0.0,
                math.nan,
                math.inf,
                None,
            ]
        ),
        "discount_pct": rng.choice([0.0, 0.0, 0.3, 0.31, -0.0, 15.0, math.nan, None]),
        "order_amount_raw": rng.choice([*VALID_AMOUNTS] * 3 + [*INVALID_AMOUNTS]),
    }


def _make_customers(rng: random.Random) -> list[dict]:
    emails = [
        None,
        "",
        "  ",
        "É@example.org",
        "é@example.org",
        " SHARED@example.org ",
        "shared@example.org",
    ]
    versions = [
        customer(
            customer_id,
            full_name=rng.choice(EDGE_CASE_NAMES),
            email=rng.choice(
                emails + [f"chain{index}@example.org" for index in range(25)]
            ),
            country=rng.choice(["NA", "na", "", None]),
            signup_date=rng.choice(
                [date(2019, 1, 31), date(2019, 1, 1), date(2025, 2, 3), None]
            ),
            segment=rng.choice(["VIP", "VIP", "Loyal", "vip", "VIP ", "", None]),
        )
        for customer_id in (
            *range(-1, 30),
            *range(0, 30, 3),
            HOT_CUSTOMER_ID,
            HOT_CUSTOMER_ID,
            BIG_ID,
        )
    ]
    return versions + rng.sample(versions, 8)


def _make_products(rng: random.Random) -> list[dict]:
    return [
        product(
            product_id,
            product_name=rng.choice(EDGE_CASE_NAMES),
            category=rng.choice(["Books"] * 5 + ["Home ", "", None]),
            brand=rng.choice(["House", "", None]),
            cost=rng.choice([6.0, 6.0, 0.125, 0.0, -1.5, math.nan, -math.inf, None]),
        )
        for product_id in (*range(27), BIG_ID)
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    order_ids = [rng.randrange(400, 560) for _ in range(100)] + [11] * 50
    versions = [
        update(
            update_id, order_id, minute=rng.randrange(3), **_random_order_values(rng)
        )
        for update_id, order_id in enumerate(_shuffled(rng, order_ids))
    ]
    return versions + rng.sample(versions, 20)


def _make_csv_lines() -> list[dict]:
    edge_case_values = {
        "customer_id": [
            "C-17",
            " 5",
            "5 ",
            "5.0",
            "9223372036854775808",
            "+5",
            "-9223372036854775808",
        ],
        "order_date": [
            "09/12/2024",
            "2023-02-29",
            "2024-02-29",
            "2024-3-4",
            "2024",
            "2024-03-04T00:00:00",
        ],
        "order_ts": [
            "2024-03-04 12:00:00",
            "2024-03-04T24:00:00",
            "2024-03-04T12:00:60",
            "2024-03-04T12:00:00Z",
        ],
        "quantity": ["2.5", "3000000000", "2147483647", "-2147483649", "", '""'],
        "unit_price": ["n/a", "NaN", "Infinity", "1e400", "1e2", "1d", ".5", "."],
        "region": ['"North, East"', '"say ""NA"""', " NA ", "back\\slash", "Zürich"],
        "order_amount_raw": ["$1,204.50", '"$1,204.50"', "", "a,b,c", ","],
    }
    all_quoted = ",".join(f'"{value}"' for value in order_line(3).split(","))
    edge_case_lines = [
        "",
        "   ",
        "\t",
        ",",
        "," * 12,
        "," * 13,
        "4,1,1",
        '4,"a,b,c,d,e,f,g,h,i,j,k,l,m"',
        "#note",
        CSV_HEADER,
    ]
    return make_csv_line_rows(
        {
            "plain.csv": [
                order_line(1),
                order_line(1),
                order_line(BIG_ID),
                order_line(""),
                all_quoted,
            ],
            "Plain.csv": [order_line(1)],
            "header only.csv": [],
            "shapes.csv": edge_case_lines,
            "values.csv": [
                order_line(2, **{name: text})
                for name, texts in edge_case_values.items()
                for text in texts
            ],
        }
    )


def _make_file_listing(rng: random.Random) -> list[dict]:
    sizes = {
        "no_folder.csv": 3,
        "/at_root.csv": 4,
        "/marker/_SUCCESS": 0,
        "/_odd/.hidden.crc": 8,
        "/_odd/lonely": 1,
        "/edges/": 0,
        **{
            f"/edges/{size}": size
            for threshold in (128, 512)
            for size in (threshold * MIB - 1, threshold * MIB, threshold * MIB + 1)
        },
        **{f"/empty/region=NA/{index}": 0 for index in range(4)},
        **{f"/crowded/ü{index}": rng.randrange(140 * MIB) for index in range(120)},
    }
    return [
        {"file_path": path, "size_bytes": size, "modified_at": NOON}
        for path, size in sizes.items()
    ]


def _make_employees(rng: random.Random) -> list[dict]:
    salaries = [
        None,
        -5,
        0,
        54_999,
        55_000,
        55_001,
        60_000,
        60_001,
        69_999,
        70_000,
        10**12,
    ]
    employees = [
        (dept, salary)
        for dept in ("IT", "it", "IT ", "Finance", "FINANCE", "", None)
        for salary in salaries
    ]
    employees += [("Unpaid", None), ("Borderline", 59_999), ("Borderline", 60_001)]
    return [
        {
            "employee_id": employee_id,
            "employee_name": rng.choice(EDGE_CASE_NAMES),
            "department": dept,
            "salary": salary,
        }
        for employee_id, (dept, salary) in enumerate(employees)
    ]


def _make_student_marks() -> list[dict]:
    marks_by_student = {
        "a": [60],
        "A": [59, 61, None],
        "A ": [70, 70],
        "b": [70, 71],
        "c": [None],
        "d": [0, 850],
        None: [1, 2],
    }
    return [
        {"student": student, "subject": None, "marks": mark}
        for student, marks in marks_by_student.items()
        for mark in marks
    ]


def _shuffled(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))
