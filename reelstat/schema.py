"""The rental database schema as data: column types, nullability, keys and rules.

Each table is a list of ``(column, spark type, nullable)``; every check and export
is driven from these lists rather than from hand-written per-table code.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
BOOL = T.BooleanType()

COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "film": [
        ("film_id", LONG, False), ("title", STR, False), ("description", STR, True),
        ("release_year", INT, True), ("language_id", INT, False), ("original_language_id", INT, True),
        ("rental_duration", SHORT, False), ("rental_rate", T.DecimalType(4, 2), False),
        ("length", SHORT, True), ("replacement_cost", T.DecimalType(5, 2), False), ("rating", STR, True),
        ("special_features", T.ArrayType(STR), True), ("last_update", TS, False),
    ],
    "actor": [("actor_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False), ("last_update", TS, False)],
    "film_actor": [("actor_id", LONG, False), ("film_id", LONG, False), ("last_update", TS, False)],
    "film_category": [("film_id", LONG, False), ("category_id", INT, False), ("name", STR, False), ("last_update", TS, False)],
    "inventory": [("inventory_id", LONG, False), ("film_id", LONG, False), ("store_id", LONG, False), ("last_update", TS, False)],
    "address": [
        ("address_id", LONG, False), ("address", STR, False), ("address2", STR, True), ("district", STR, False),
        ("city_id", LONG, False), ("city", STR, False), ("country_id", LONG, False), ("country", STR, False),
        ("postal_code", STR, True), ("phone", STR, False), ("last_update", TS, False),
    ],
    "renter": [
        ("customer_id", LONG, False), ("store_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False),
        ("email", STR, True), ("address_id", LONG, False), ("activebool", BOOL, False), ("create_date", T.DateType(), False),
        ("last_update", TS, True), ("active", INT, True),
    ],
    "staff": [
        ("staff_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False), ("address_id", LONG, False),
        ("email", STR, True), ("store_id", LONG, False), ("active", BOOL, False), ("username", STR, False),
        ("password", STR, True), ("picture", T.BinaryType(), True), ("last_update", TS, False),
    ],
    "store": [("store_id", LONG, False), ("manager_staff_id", LONG, False), ("address_id", LONG, False), ("last_update", TS, False)],
    "rental": [
        ("rental_id", LONG, False), ("rental_date", TS, False), ("inventory_id", LONG, False), ("customer_id", LONG, False),
        ("return_date", TS, True), ("staff_id", LONG, False), ("last_update", TS, False),
    ],
    "payment": [
        ("payment_id", LONG, False), ("customer_id", LONG, False), ("staff_id", LONG, False), ("rental_id", LONG, False),
        ("amount", T.DecimalType(5, 2), False), ("payment_date", TS, False),
    ],
    "stock_feed": [
        ("response_id", LONG, False), ("shop_id", LONG, False), ("request_date", T.DateType(), False),
        ("fetched_at", TS, False), ("http_status", INT, True), ("body", STR, True),
    ],
    "feed_call": [
        ("call_id", LONG, False), ("shop_id", LONG, False), ("request_date", T.DateType(), False), ("endpoint", STR, False),
        ("auth_header", STR, True), ("answered_at", TS, False), ("http_status", INT, True), ("body", STR, True),
    ],
}

# The tables of the rental database proper (the feed is a separate source).
DATABASE_TABLES = ["film", "actor", "film_actor", "film_category", "inventory", "address", "renter", "staff", "store",
                   "rental", "payment"]


# The same tables with every parent before its children.
LOAD_ORDER = ["film", "actor", "address", "store", "film_actor", "film_category", "inventory", "staff", "renter", "rental", "payment"]


def struct_type(table: str) -> T.StructType:
    """Declared read schema of a table; every field is nullable on read so bad rows surface in checks, not as errors."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype, _ in COLUMNS[table]])


def column_names(table: str) -> list[str]:
    return [name for name, _, _ in COLUMNS[table]]


def not_null_columns(table: str) -> list[str]:
    return [name for name, _, nullable in COLUMNS[table] if not nullable]


# Primary keys and unique rules, as (table, columns).
UNIQUE_RULES: list[tuple[str, list[str]]] = [
    ("film", ["film_id"]), ("actor", ["actor_id"]), ("film_actor", ["actor_id", "film_id"]),
    ("film_category", ["film_id", "category_id"]), ("inventory", ["inventory_id"]), ("address", ["address_id"]),
    ("renter", ["customer_id"]), ("staff", ["staff_id"]), ("store", ["store_id"]), ("rental", ["rental_id"]),
    ("store", ["manager_staff_id"]), ("rental", ["rental_date", "inventory_id", "customer_id"]),
]

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("renter", "address_id", "address", "address_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "address_id", "address", "address_id"),
    ("staff", "store_id", "store", "store_id"),
    ("store", "address_id", "address", "address_id"),
]

# Children of film whose film_id follows a key change (ON UPDATE CASCADE) and refuses deletes (ON DELETE RESTRICT).
FILM_CHILDREN = ["film_actor", "film_category", "inventory"]

# References that follow a changed key of their parent, and those that refuse the change while they use it.
FOLLOWING_REFERENCES = [
    ("inventory", "store_id", "store"), ("renter", "store_id", "store"), ("rental", "staff_id", "staff"),
    ("rental", "customer_id", "renter"),
]
BLOCKING_REFERENCES = [
    ("staff", "store_id", "store"), ("payment", "staff_id", "staff"), ("payment", "customer_id", "renter"),
    ("payment", "rental_id", "rental"),
]

# The five film ratings, in declaration order.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

# Allowed release years (inclusive).
YEAR_MIN, YEAR_MAX = 1901, 2155

# Column defaults for inserted film rows.
FILM_DEFAULTS = {
    "rental_duration": ("3", SHORT),
    "rental_rate": ("4.99", T.DecimalType(4, 2)),
    "replacement_cost": ("19.99", T.DecimalType(5, 2)),
    "rating": ("G", STR),
}
