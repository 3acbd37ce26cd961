"""Declared hotel schema: columns, delivered types, stored types and integrity rules.

Every job in the library reads its tables through these specs, so the rules live in
one place: which columns are mandatory, how wide text may be, the value lists, the
formats, the ranges, the keys and the foreign keys.  Raw files arrive with money as
``decimal(12,2)``; the stored type keeps whole units only (``decimal(18,0)``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY_RAW = T.DecimalType(12, 2)
MONEY = T.DecimalType(18, 0)

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    # What deleting the parent does: "cascade" removes the child rows, "refuse"
    # blocks the delete, "set_null" clears the reference.
    on_delete: str = "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple] = field(default_factory=dict)
    patterns: dict[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    stored: bool = True
    # Delivered rows that agree on the key are identical copies, so a distinct
    # projection that keeps the key has one row per distinct delivered row.
    key_determines_row: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, MONEY if c in self.money else t, True) for c, t in self.columns]
        )

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    @property
    def mandatory(self) -> list[str]:
        return [c for c in self.names if c not in self.optional]


# Value lists of the declared CHECK constraints (exact, case-sensitive).
STATUSES = ("VIP", "Basic", "Regular")
GENDERS = ("male", "female", "another")
JOB_TITLES = ("Receptionist", "Cleaner", "Cook", "Guard", "Bellboy")
ACCESS_LEVELS = ("LOW", "MEDIUM", "HIGH")
RESERVED_FLAGS = (0, 1)
PAYMENT_METHODS = ("cash", "card")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed")
SERVICE_NAMES = ("Room Cleaning", "Breakfast", "Spa Access", "Gym Access", "Wi-Fi")

# Declared formats.  Digits and letters are ASCII only; ``\z`` is the true end of
# text, so a trailing newline does not slip through as it would with ``$``.
PHONE_PATTERN = r"^\+[0-9]{12}\z"
PASSPORT_PATTERN = r"^[0-9]{9}\z"
CITIZENSHIP_PATTERN = r"^[a-zA-Z]{2}\z"
ROOM_NUMBER_PATTERN = r"^[0-9]{3}"
CURRENCY_PATTERN = r"^[a-zA-Z]{3}"

# Fixed conversion rates to US dollars, keyed by the exact stored currency code;
# any other code converts at 1.
USD_RATES = {"usd": "1", "eur": "1.2", "gbp": "1.4"}


PERSONS = TableSpec(
    name="persons",
    key_determines_row=True,
    columns=(
        ("person_id", LONG),
        ("name", STR),
        ("surname", STR),
        ("contact_number", STR),
        ("age", INT),
        ("gender", STR),
        ("date_of_birth", DATE),
    ),
    key=("person_id",),
    widths={"name": 20, "surname": 30, "contact_number": 13, "gender": 8},
    domains={"gender": GENDERS},
    patterns={"contact_number": PHONE_PATTERN},
)

GUESTS = TableSpec(
    name="guests",
    key_determines_row=True,
    columns=(
        ("customer_id", LONG),
        ("pas_number", LONG),
        ("status", STR),
        ("citizenship", STR),
    ),
    key=("customer_id",),
    optional=("status",),
    widths={"status": 10, "citizenship": 2},
    domains={"status": STATUSES},
    patterns={"pas_number": PASSPORT_PATTERN, "citizenship": CITIZENSHIP_PATTERN},
    foreign_keys=(ForeignKey("customer_id", "persons", "person_id", "refuse"),),
    defaults={"status": "Basic"},
)

STAFF = TableSpec(
    name="staff",
    key_determines_row=True,
    columns=(("personnel_id", LONG), ("job_title", STR), ("access_level", STR)),
    key=("personnel_id",),
    optional=("access_level",),
    widths={"job_title": 20, "access_level": 20},
    domains={"job_title": JOB_TITLES, "access_level": ACCESS_LEVELS},
    foreign_keys=(ForeignKey("personnel_id", "persons", "person_id", "refuse"),),
    defaults={"access_level": "LOW"},
)

ROOM_TYPES = TableSpec(
    name="room_types",
    key_determines_row=True,
    columns=(
        ("type_id", LONG),
        ("name", STR),
        ("capacity", INT),
        ("pet_friendly", INT),
        ("smoke_friendly", INT),
        ("description", STR),
    ),
    key=("type_id",),
    optional=("description",),
    widths={"name": 20, "description": 100},
    defaults={"pet_friendly": 0, "smoke_friendly": 0},
)

ROOMS = TableSpec(
    name="rooms",
    columns=(
        ("room_number", LONG),
        ("floor", INT),
        ("cost", MONEY_RAW),
        ("is_reserved", INT),
        ("description", STR),
        ("room_type_id", LONG),
    ),
    key=("room_number",),
    optional=("description",),
    widths={"description": 100},
    domains={"is_reserved": RESERVED_FLAGS},
    patterns={"room_number": ROOM_NUMBER_PATTERN},
    foreign_keys=(ForeignKey("room_type_id", "room_types", "type_id", "set_null"),),
    defaults={"is_reserved": 0},
    money=("cost",),
)

PAYMENTS = TableSpec(
    name="payments",
    key_determines_row=True,
    columns=(
        ("payment_id", LONG),
        ("amount", MONEY_RAW),
        ("pay_time", TS),
        ("method", STR),
        ("status", STR),
        ("currency", STR),
        ("customer_id", LONG),
    ),
    key=("payment_id",),
    optional=("pay_time",),
    widths={"method": 4, "status": 10, "currency": 3},
    domains={"method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
    patterns={"currency": CURRENCY_PATTERN},
    foreign_keys=(ForeignKey("customer_id", "guests", "customer_id"),),
    money=("amount",),
)

SERVICES = TableSpec(
    name="services",
    key_determines_row=True,
    columns=(
        ("service_id", LONG),
        ("name", STR),
        ("price", MONEY_RAW),
        ("required_status", STR),
    ),
    key=("service_id",),
    optional=("required_status",),
    widths={"name": 20, "required_status": 10},
    domains={"name": SERVICE_NAMES, "required_status": STATUSES},
    defaults={"required_status": "Basic"},
    money=("price",),
)

SERVICE_ORDERS = TableSpec(
    name="service_orders",
    columns=(("service_id", LONG), ("customer_id", LONG)),
    key=("service_id", "customer_id"),
    foreign_keys=(
        ForeignKey("service_id", "services", "service_id"),
        ForeignKey("customer_id", "guests", "customer_id"),
    ),
)

STAFF_SERVICES = TableSpec(
    name="staff_services",
    columns=(("service_id", LONG), ("personnel_id", LONG)),
    key=("service_id", "personnel_id"),
    foreign_keys=(
        ForeignKey("service_id", "services", "service_id"),
        ForeignKey("personnel_id", "staff", "personnel_id"),
    ),
)

RESERVATIONS = TableSpec(
    name="reservations",
    key_determines_row=True,
    columns=(
        ("reservation_id", LONG),
        ("customer_id", LONG),
        ("arrival", DATE),
        ("departure", DATE),
        ("total", MONEY_RAW),
        ("people_amount", INT),
    ),
    key=("reservation_id",),
    foreign_keys=(ForeignKey("customer_id", "guests", "customer_id"),),
    money=("total",),
)

RESERVATION_ROOMS = TableSpec(
    name="reservation_rooms",
    columns=(("reservation_id", LONG), ("room_id", LONG)),
    key=("reservation_id", "room_id"),
    foreign_keys=(
        ForeignKey("reservation_id", "reservations", "reservation_id"),
        ForeignKey("room_id", "rooms", "room_number"),
    ),
)

BOOKING_REQUESTS = TableSpec(
    name="booking_requests",
    key_determines_row=True,
    columns=(
        ("request_id", LONG),
        ("customer_id", LONG),
        ("arrival", DATE),
        ("departure", DATE),
        ("people_amount", INT),
        ("room_number", LONG),
    ),
    key=("request_id",),
    stored=False,
)

# Requests with the time each was made: an input of one report, not part of the database.
TIMED_REQUESTS = TableSpec(
    name="timed_requests",
    key_determines_row=True,
    columns=(
        ("request_id", LONG),
        ("requested_at", TS),
        ("customer_id", LONG),
        ("arrival", DATE),
        ("departure", DATE),
        ("people_amount", INT),
        ("room_number", LONG),
    ),
    key=("request_id",),
    stored=False,
)

# Further payments in order of delivery; a payment may come again, as a new version.
PAYMENT_DELIVERIES = TableSpec(
    name="payment_deliveries",
    key_determines_row=True,
    columns=(("delivery_id", LONG), ("delivered_at", TS), *PAYMENTS.columns),
    key=("delivery_id",),
    money=("amount",),
    stored=False,
)

# Parents come before their children, so loading in this order settles every
# foreign key against tables that are already final.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        PERSONS,
        ROOM_TYPES,
        SERVICES,
        GUESTS,
        STAFF,
        ROOMS,
        PAYMENTS,
        RESERVATIONS,
        SERVICE_ORDERS,
        STAFF_SERVICES,
        RESERVATION_ROOMS,
        BOOKING_REQUESTS,
    )
}

STORED_TABLES = [n for n, s in SPECS.items() if s.stored]

# Lookup tables (room types, services) are fixed lists of a handful of rows; joins
# may broadcast them once a row count confirms the bound.
SMALL_TABLE_ROWS = 10_000
