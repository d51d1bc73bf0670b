"""Schemas and masking policies for the four shop tables and the shop's feeds."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from saltveil.model.policy import Policy
from saltveil.model.tables import TableSpec

# Valid order statuses.
COMPLETED = "completed"
REFUNDED = "refunded"
PENDING = "pending"
STATUSES = (COMPLETED, REFUNDED, PENDING)

CUSTOMERS = TableSpec(
    name="customers",
    extract="shop_customers",
    columns={
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "region": "string",
        "signup_date": "date",
        "phone": "string",
    },
    key=("customer_id",),
    nullable=("phone",),
    added_later=("phone",),
)

PRODUCTS = TableSpec(
    name="products",
    extract="shop_products",
    columns={
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "unit_price": "decimal(10,2)",
    },
    key=("product_id",),
)

ORDERS = TableSpec(
    name="orders",
    extract="shop_orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
        "notes": "string",
    },
    key=("order_id",),
    nullable=("notes",),
    parents={"customer_id": "customers"},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    extract="shop_order_items",
    columns={"order_id": "bigint", "product_id": "bigint", "quantity": "int"},
    key=("order_id", "product_id"),
    parents={"order_id": "orders", "product_id": "products"},
)

# In dependency order: parent tables come before their children.
SHOP_TABLES = {spec.name: spec for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

SALT_KEYS = TableSpec(
    name="salt_keys",
    columns={"customer_id": "bigint", "salt": "string"},
    key=("customer_id",),
)

# Feeds use at-least-once delivery, so rows with the same key are exact duplicates.
ORDER_INBOX = TableSpec(
    name="order_inbox",
    columns={
        "record_id": "bigint",
        "batch_id": "bigint",
        "sent_at": "timestamp_ntz",
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "string",
        "status": "string",
        "notes": "string",
    },
    key=("record_id",),
    nullable=("order_id", "customer_id", "order_date", "status", "notes"),
)

CUSTOMER_FEED = TableSpec(
    name="customer_feed",
    columns={
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        **CUSTOMERS.columns,
    },
    key=("change_id",),
    nullable=("name", "email", "region", "signup_date", "phone"),
    added_later=("phone",),
)
DELETE_OP = "delete"

_TICKET_DETAILS = {
    "channel": "string",
    "email": "string",
    "phone": "string",
    "login_id": "bigint",
    "order_ref": "string",
    "requester_hash": "string",
    "subject": "string",
    "body": "string",
    "session_token": "string",
    "ship_to": "struct<street:string,city:string,postcode:string>",
    "tags": "array<string>",
}
SUPPORT_TICKETS = TableSpec(
    name="support_tickets",
    columns={
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "opened_at": "timestamp_ntz",
        **_TICKET_DETAILS,
    },
    key=("ticket_id",),
    nullable=("customer_id", *_TICKET_DETAILS),
)

SHOP_POLICIES = {
    "customers": Policy(
        keep=["customer_id", "region", "signup_date"],
        hash=["email"],
        entity="customer_id",
        one_row_per_entity=True,
        required=["customer_id", "region", "signup_date", "email_hash"],
    ),
    "products": Policy(
        keep=["product_id", "name", "category", "unit_price"],
        required=PRODUCTS.required,
    ),
    "orders": Policy(
        keep=["order_id", "customer_id", "order_date", "status"],
        length=["notes"],
        required=ORDERS.required,
        cluster_by=["order_date", "order_id"],
    ),
    "order_items": Policy(
        keep=["order_id", "product_id", "quantity"], required=ORDER_ITEMS.required
    ),
}

TICKET_POLICY = Policy(
    keep=["ticket_id", "customer_id", "opened_at", "channel"],
    hash=["email"],
    length=["body"],
    entity="customer_id",
)

# Raw columns that must not appear in curated tables, as (table, column).
FORBIDDEN_COLUMNS = (("customers", "name"), ("customers", "email"), ("orders", "notes"))

# Customer columns that contain personally identifiable information (PII).
CONTACT_COLUMNS = ("name", "email", "phone")

# Ticket columns that look safe to publish unmasked but are populated by users or external systems.
MONITORED_TICKET_COLUMNS = ("channel", "order_ref", "requester_hash")


class Shop:
    """The four shop tables, raw or curated. ``loader`` lazily loads each table by name on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Shop":
        return cls(tables.__getitem__)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    def with_statuses(self, *statuses: str) -> "Shop":
        """Return a shop with orders filtered to ``statuses``, for queries that otherwise include all orders."""
        orders = self.orders.filter(self.orders["status"].isin(*statuses))
        return Shop(lambda name: orders if name == "orders" else self.table(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SHOP_TABLES}
