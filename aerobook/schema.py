"""Declared schemas, limits and keys of the booking model.

Ids and references are BIGINT. Text columns are STRING with a declared
length limit in characters that the checks enforce; Spark itself does not.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = (
    "airports",
    "airlines",
    "planes",
    "flights",
    "passengers",
    "tickets",
    "baggage",
    "discounts",
    "audit_log",
)

# The seven tables that are loaded from files; discounts and audit_log are
# filled by the booking model itself.
LOADED_TABLES = TABLES[:7]

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


SCHEMAS: dict[str, T.StructType] = {
    "airports": T.StructType(
        [_f("id", _L, False), _f("name", _S, False), _f("city", _S, False), _f("country", _S, False)]
    ),
    "airlines": T.StructType([_f("id", _L, False), _f("name", _S, False)]),
    "planes": T.StructType(
        [
            _f("id", _L, False),
            _f("model", _S, False),
            _f("manufacturer", _S, False),
            _f("capacity", _I, False),
            _f("range_km", _I, False),
        ]
    ),
    "flights": T.StructType(
        [
            _f("plane_id", _L),
            _f("id", _L, False),
            _f("flight_number", _S, False),
            _f("airline_id", _L),
            _f("departure_airport", _L),
            _f("arrival_airport", _L),
            _f("departure_time", _TS),
            _f("arrival_time", _TS),
        ]
    ),
    "passengers": T.StructType(
        [
            _f("id", _L, False),
            _f("first_name", _S, False),
            _f("last_name", _S, False),
            _f("email", _S, False),
        ]
    ),
    "tickets": T.StructType(
        [
            _f("id", _L, False),
            _f("flight_id", _L),
            _f("passenger_id", _L),
            _f("seat_number", _S, False),
            _f("price", T.DecimalType(10, 2), False),
        ]
    ),
    "baggage": T.StructType(
        [_f("id", _L, False), _f("ticket_id", _L), _f("weight", T.DecimalType(5, 2), False)]
    ),
    "discounts": T.StructType(
        [_f("id", _L, False), _f("plane_id", _L), _f("discount", T.DecimalType(5, 2), False)]
    ),
    "audit_log": T.StructType(
        [
            _f("id", _L, False),
            _f("table_name", _S, False),
            _f("operation", _S, False),
            _f("operation_time", _TS),
            _f("user_name", _S),
            _f("old_values", _S),
            _f("new_values", _S),
        ]
    ),
}

# Declared VARCHAR limits, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "airports": {"name": 100, "city": 100, "country": 100},
    "airlines": {"name": 100},
    "planes": {"model": 100, "manufacturer": 100},
    "flights": {"flight_number": 20},
    "passengers": {"first_name": 50, "last_name": 50, "email": 100},
    "tickets": {"seat_number": 10},
    "baggage": {},
    "discounts": {},
    "audit_log": {"table_name": 100, "operation": 10, "user_name": 100},
}

# Columns declared NOT NULL, apart from the id.
REQUIRED: dict[str, tuple[str, ...]] = {
    "airports": ("name", "city", "country"),
    "airlines": ("name",),
    "planes": ("model", "manufacturer", "capacity", "range_km"),
    "flights": ("flight_number",),
    "passengers": ("first_name", "last_name", "email"),
    "tickets": ("seat_number", "price"),
    "baggage": ("weight",),
    "discounts": ("discount",),
    "audit_log": ("table_name", "operation"),
}

# (child table, reference column, parent table); every parent key is id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("flights", "plane_id", "planes"),
    ("flights", "airline_id", "airlines"),
    ("flights", "departure_airport", "airports"),
    ("flights", "arrival_airport", "airports"),
    ("tickets", "flight_id", "flights"),
    ("tickets", "passenger_id", "passengers"),
    ("baggage", "ticket_id", "tickets"),
    ("discounts", "plane_id", "planes"),
)

# DECIMAL(5,2) holds absolute values below 1000.
DECIMAL_5_2_BOUND = 1000

# Change-feed and request tables that replace the source's one-row calls.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "booking_requests": T.StructType(
        [
            _f("request_id", _L, False),
            _f("flight_id", _L),
            _f("passenger_id", _L),
            _f("seat_number", _S),
            _f("price", T.DecimalType(10, 2)),
            _f("requested_at", _TS),
        ]
    ),
    "airport_changes": T.StructType(
        [
            _f("seq", _L, False),
            _f("op", _S),
            _f("id", _L, False),
            _f("name", _S),
            _f("city", _S),
            _f("country", _S),
            _f("changed_by", _S),
            _f("changed_at", _TS),
        ]
    ),
    "flight_searches": T.StructType(
        [
            _f("search_id", _L, False),
            _f("passenger_id", _L),
            _f("flight_number", _S),
            _f("departure_name", _S),
            _f("arrival_name", _S),
            _f("searched_at", _TS),
        ]
    ),
}


def type_name(dtype: T.DataType) -> str:
    """SQL spelling of a type as reported by create_tables: BIGINT, DECIMAL(10,2), ..."""
    return dtype.simpleString().upper()


def relaxed(schema: T.StructType) -> T.StructType:
    """The same columns, all nullable: the shape of a raw, unchecked extract."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
