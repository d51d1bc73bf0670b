"""Test datasets. All names, addresses, phone numbers, tokens and salts are synthetic."""

import hashlib
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saltveil.model import catalog, shop
from saltveil.model.tables import TableSpec
from saltveil.plans.frames import literal_frame

# Ode orders most often, Pim spends most, and Quil's only order was refunded. Rue never orders and has no salt.
SMALL_SHOP = {
    "customers": [
        (1, "Ode Farrow", "ode@shop.test", "North", date(2025, 1, 9), "+999 100 200"),
        (2, "Pim Valk", "pim@shop.test", "South", date(2025, 1, 30), None),
        (3, "Quil Marsh", "quil@shop.test", "North", date(2025, 3, 2), None),
        (4, "Rue Tansy", "rue@shop.test", "South", date(2025, 8, 1), None),
    ],
    "products": [
        (1, "Tea towel", "Kitchen", Decimal("4.50")),
        (2, "Kettle", "Kitchen", Decimal("35.00")),
        (3, "Tent", "Camping", Decimal("180.00")),
    ],
    "orders": [
        (1, 1, date(2025, 4, 30), "completed", "again"),
        (2, 1, date(2025, 5, 1), "completed", ""),
        (3, 1, date(2025, 5, 31), "pending", None),
        (4, 2, date(2025, 5, 12), "completed", "ask for PIM VALK"),
        (5, 3, date(2025, 6, 1), "refunded", "torn \U0001f3d5"),
    ],
    "order_items": [(1, 1, 1), (2, 1, 2), (4, 2, 1), (4, 3, 2), (5, 3, 1)],
    "salt_keys": [(1, "a" * 32), (2, "b" * 32), (3, "c" * 32)],
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_df(spark: SparkSession, spec: TableSpec, rows: Sequence[tuple]) -> DataFrame:
    return literal_frame(spark, rows, spec.ddl)


def order_record(record_id: int, order_id: int | None, **overrides: object) -> tuple:
    """Build a valid inbox record for customer 1 of SMALL_SHOP. `sent_at` increases with `record_id`."""
    record = {
        "record_id": record_id,
        "batch_id": 1,
        "sent_at": datetime(2026, 1, 1) + timedelta(seconds=record_id),
        "order_id": order_id,
        "customer_id": 1,
        "order_date": "2026-01-01",
        "status": "pending",
        "notes": None,
    }
    return tuple((record | overrides).values())


def customer_change(
    change_id: int, op: str, customer_id: int, email: str | None = None
) -> tuple:
    row = (
        (None,) * 5
        if op == "delete"
        else ("Sol Wick", email, "East", date(2026, 1, 1), "+999 300 400")
    )
    return (
        change_id,
        datetime(2026, 1, 1) + timedelta(seconds=change_id),
        op,
        customer_id,
        *row,
    )


def write_rows(path: Path, spec: TableSpec, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl))),
        path,
    )


LONG_EMAIL = "x" * 90 + "@long.test"
NAMES = [
    "Ada Finch",
    "ada finch",
    "Ada Finch ",
    "Zoë Lark",
    "Zoë Lark",
    "Ａ",
    "\U0001f600",
    "",
    "%_",
]
EMAILS = [
    "a@b.test",
    " A@B.test ",
    "Ä@b.test",
    "ä@b.test",
    "K@b.test",
    "k@b.test",
    "",
    "  ",
    LONG_EMAIL,
]
PHONES = [None, None, None, "", "n/a", "+999 1-2", "(999) 12", "١٢"]
REGIONS = ["North", "north", "North ", ""]
STATUSES = ["completed"] * 8 + [
    "refunded",
    "refunded",
    "pending",
    "Completed",
    "completed ",
    "",
]
BAD_DATES = [
    None,
    "",
    "2026-01",
    "2026-1-5",
    "2026-02-30",
    "0000-01-01",
    "2026-01-05\n",
    "\t2026-01-05",
    "05.01.2026",
]
GOOD_DATES = [
    "2026-01-05",
    " 2025-05-31  ",
    "2024-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
BAD_SALTS = ["", "A" * 32, "a" * 32 + "\n", "abc", "d" * 32, "d" * 32]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with ties, nulls, unusual text, orphaned foreign keys, duplicates, cycles and key skew.

    Dates, salts and hashes are corrupted on purpose. Only declared key and NOT NULL constraints are guaranteed.
    """
    rng = random.Random(seed)
    tables = _make_edge_case_shop(rng)
    return (
        tables
        | _make_edge_case_feeds(rng, tables)
        | _make_edge_case_catalogs(rng)
        | _make_edge_case_business_tables(rng, tables)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _pick_skewed_key(rng: random.Random, keys: Sequence) -> object:
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _random_date(rng: random.Random) -> date:
    return date(2025, 4, 25) + timedelta(days=rng.randrange(100))


def _make_edge_case_shop(rng: random.Random) -> dict[str, list[tuple]]:
    customer_ids = [1, 0, -5, 2**62, *range(2, 50)]
    customers = [
        (
            key,
            rng.choice([*NAMES, f"Person {key}"]),
            rng.choice(EMAILS) if rng.random() < 0.4 else f"p{key}@shop.test",
            _pick_skewed_key(rng, REGIONS),
            _random_date(rng),
            rng.choice([*PHONES, f"+999 {key // 2}"]),
        )
        for key in customer_ids
    ]
    salted_ids = [1, 0, -5, 2**62, *range(2, 40), 900, 901]
    salts = [
        (key, rng.choice(BAD_SALTS) if rng.random() < 0.3 else sha256(str(key))[:32])
        for key in salted_ids
    ]
    prices = [
        Decimal(price)
        for price in ("0.00", "0.01", "5.00", "5.00", "19.99", "99999999.99")
    ]
    products = [
        (key, rng.choice(["Lamp", "Mat"]), rng.choice(REGIONS), rng.choice(prices))
        for key in range(110)
    ]

    orders = []
    for key in range(400):
        customer = _pick_skewed_key(rng, customers)
        notes = [
            None,
            None,
            "",
            " ",
            "North",
            "y" * 9000 + customer[2].upper(),
            f"call {customer[1]}\n{customer[5]}",
        ]
        customer_id = customer[0] if rng.random() < 0.95 else 900
        status = "completed" if key < 4 else rng.choice(STATUSES)
        orders.append((key, customer_id, _random_date(rng), status, rng.choice(notes)))

    baskets = [rng.sample(range(115), 90) for _ in range(4)]
    baskets += [
        {_pick_skewed_key(rng, range(15)) for _ in range(rng.randrange(4))}
        for _ in range(406)
    ]
    order_items = [
        (order_id, product_id, rng.choice([1, 1, 2, 0, -3, 5000, 2**31 - 1]))
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    line_items = [
        (rng.randrange(30), rng.choice([None, *range(20)])) for _ in range(80)
    ]
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": order_items,
        "salt_keys": salts,
        "lineitem": line_items,
    }


def _make_edge_case_feeds(
    rng: random.Random, tables: Mapping[str, list[tuple]]
) -> dict[str, list[tuple]]:
    customers = tables["customers"]
    customer_ids = [customer[0] for customer in customers]

    def random_timestamp() -> datetime:
        return datetime(2025, 6, 29, 23, 59, 59) + timedelta(
            days=rng.randrange(4), seconds=rng.randrange(2)
        )

    def maybe_corrupt(value: object, bad_values: Sequence) -> object:
        return value if rng.random() < 0.94 else rng.choice(bad_values)

    inbox = [
        (
            3 * key,
            rng.randrange(160),
            random_timestamp(),
            maybe_corrupt(rng.randrange(1000, 1120), [None, *range(395, 405)]),
            maybe_corrupt(_pick_skewed_key(rng, customer_ids), [None, 900]),
            maybe_corrupt(rng.choice(GOOD_DATES), BAD_DATES),
            maybe_corrupt(rng.choice(STATUSES), [None]),
            rng.choice([None, "", "é\U0001f600"]),
        )
        for key in range(300)
    ]
    customer_changes = [
        (
            2 * key,
            random_timestamp(),
            rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            _pick_skewed_key(rng, [*customer_ids, 900, 950, 951]),
            *[maybe_corrupt(value, [None]) for value in rng.choice(customers)[1:]],
        )
        for key in range(120)
    ]
    tickets = []
    for key in range(200):
        customer_id, name, email, _, _, phone = _pick_skewed_key(rng, customers)
        digest = sha256(rng.choice([email, rng.choice(EMAILS), str(key)]))
        tickets.append(
            (
                key,
                rng.choice([customer_id] * 5 + [None, 900, 950]),
                random_timestamp(),
                rng.choice(["web", "mail", "", None]),
                rng.choice([email, email, email.upper(), rng.choice(EMAILS), None]),
                phone,
                rng.choice([None, -7, 2**62]),
                rng.choice(
                    [None, "", "R-1", name, email, phone, LONG_EMAIL[:-1], "d" * 32]
                ),
                rng.choice(
                    [
                        digest,
                        digest,
                        digest.upper(),
                        digest[:63] + "\n",
                        digest + "\n",
                        "",
                        None,
                    ]
                ),
                rng.choice([None, "", "\U0001f600"]),
                rng.choice([None, " ", "z" * 5000]),
                "made-up-token",
                rng.choice(
                    [None, {"street": "1 Nowhere Lane", "city": None, "postcode": "00"}]
                ),
                rng.choice([None, [], ["a", None, "a"]]),
            )
        )
    feeds = {
        "order_inbox": inbox,
        "customer_feed": customer_changes,
        "support_tickets": tickets,
    }
    return {name: _with_duplicates(rng, rows) for name, rows in feeds.items()}


def _make_edge_case_catalogs(rng: random.Random) -> dict[str, list[tuple]]:
    schemas = ["shop", "public", "ai_private", "ai_curated", "reporting"]
    tables = [
        (schema, table)
        for schema in schemas
        for table in ("customers", "orders", "Orders")
    ]
    column_names = ["name", "Name", "email", "notes", "id"]
    roles = [
        "ai_agent",
        "analyst_ro",
        "AI_AGENT",
        "PUBLIC",
        *[f"team_{number}" for number in range(6)],
    ]
    privileges = [
        "SELECT",
        "SELECT",
        "USAGE",
        "INSERT",
        "UPDATE",
        "DELETE",
        "TRUNCATE",
        "REFERENCES",
    ]

    columns, views, grants, members = [], [], [], []
    for database in range(1, 12):
        for schema, table in rng.sample(tables, 11) if database < 11 else []:
            table_type = (
                "BASE TABLE"
                if (schema in schemas[:3]) != (rng.random() < 0.1)
                else "VIEW"
            )
            for position, name in enumerate(rng.sample(column_names, 4), 1):
                label = rng.choice([None, "none", "none", "personal"])
                columns.append(
                    (database, schema, table, name, table_type, position, "text", label)
                )
        for _ in range(rng.choice([0, 8, 40])):
            view = rng.choice(tables[9:] + tables[:1])
            source = rng.choice(tables)
            treatment = rng.choice(["keep"] * 5 + ["hash", "length", "Keep"])
            views.append(
                (
                    database,
                    *view,
                    rng.choice(column_names),
                    *source,
                    rng.choice(column_names),
                    treatment,
                )
            )
        for _ in range(rng.choice([0, 50, 50])):
            schema, table = rng.choice(tables)
            target = (schema, rng.choice([table, table, None]))
            grants.append(
                (database, rng.choice(roles), *target, rng.choice(privileges))
            )
        members += [
            (database, rng.choice(roles), rng.choice(roles), rng.random() < 0.7)
            for _ in range(12)
        ]
    return {
        "catalog_columns": columns,
        "view_columns": _with_duplicates(rng, views),
        "role_grants": _with_duplicates(rng, grants),
        "role_members": _with_duplicates(rng, members),
    }


def _make_edge_case_business_tables(
    rng: random.Random, tables: Mapping[str, list[tuple]]
) -> dict[str, list[tuple]]:
    customer_ids = [*[customer[0] for customer in tables["customers"]], 900, 950]
    texts = [None, "", " ", "Zoë \U0001f600", "m" * 40_000]
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2025, 10, 26, 2, 30),
        datetime(1969, 12, 31, 0, 0, 0, 999),
    ]

    def pick_customer_id() -> int | None:
        return _pick_skewed_key(rng, [*customer_ids, None, None])

    invoice_numbers = [
        "INV-1",
        "inv-1",
        "INV-1 ",
        "O'Neil\\",
        "100%",
        "Ü-7",
        "",
        *[f"INV-{n}" for n in range(80)],
    ]
    amounts = [Decimal(amount) for amount in ("0.00", "-0.01", "12.34", "99999999.99")]
    invoices = [
        (
            key,
            number,
            pick_customer_id(),
            rng.choice(EMAILS),
            _random_date(rng),
            rng.choice(amounts),
            None,
            rng.choice(texts),
            "made-up",
        )
        for key, number in enumerate(invoice_numbers)
    ]
    referrals = [
        (
            key,
            sha256(str(key // 2))[:36],
            _pick_skewed_key(rng, customer_ids),
            pick_customer_id(),
            None,
            rng.choice(timestamps),
            rng.choice(texts),
        )
        for key in range(90)
    ]
    visits = [
        (
            _pick_skewed_key(rng, range(9)),
            pick_customer_id(),
            rng.choice(timestamps),
            "/",
            rng.choice(texts),
            None,
            n,
        )
        for n in range(60)
    ]
    return {
        "billing_invoices": invoices,
        "member_referrals": referrals,
        "site_visits": _with_duplicates(rng, visits),
    }
