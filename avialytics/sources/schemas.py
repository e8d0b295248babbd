"""Declared schemas and keys of the eight airline tables and of the fuel suppliers' deliveries.

Times are local wall-clock values without a zone (``timestamp_ntz``); money is
``decimal(10,2)``.  Keys are the columns that identify a row; in the raw extract
rows sharing a key are expected to be exact copies, which ``ingest`` verifies.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "airports": _struct(
        ("airport_code", _S), ("airport_name", _S), ("city", _S),
        ("longitude", T.DoubleType()), ("latitude", T.DoubleType()), ("timezone", _S)),
    "aircrafts": _struct(
        ("aircraft_code", _S), ("model", _S), ("range", T.IntegerType())),
    "seats": _struct(
        ("aircraft_code", _S), ("seat_no", _S), ("fare_conditions", _S)),
    "flights": _struct(
        ("flight_id", T.LongType()), ("flight_no", _S),
        ("scheduled_departure", _TS), ("scheduled_arrival", _TS),
        ("departure_airport", _S), ("arrival_airport", _S), ("status", _S),
        ("aircraft_code", _S), ("actual_departure", _TS), ("actual_arrival", _TS)),
    "bookings": _struct(
        ("book_ref", _S), ("book_date", _TS), ("total_amount", _MONEY)),
    "tickets": _struct(
        ("ticket_no", _S), ("book_ref", _S), ("passenger_id", _S),
        ("passenger_name", _S), ("contact_data", _S)),
    "ticket_flights": _struct(
        ("ticket_no", _S), ("flight_id", T.LongType()), ("fare_conditions", _S),
        ("amount", _MONEY)),
    "boarding_passes": _struct(
        ("ticket_no", _S), ("flight_id", T.LongType()), ("boarding_no", T.IntegerType()),
        ("seat_no", _S)),
    "fuel_uplifts": _struct(
        ("uplift_id", T.LongType()), ("flight_id", T.LongType()), ("fuelled_at", _TS),
        ("litres", T.IntegerType()), ("amount", _MONEY)),
}

KEYS: dict[str, tuple[str, ...]] = {
    "airports": ("airport_code",),
    "aircrafts": ("aircraft_code",),
    "seats": ("aircraft_code", "seat_no"),
    "flights": ("flight_id",),
    "bookings": ("book_ref",),
    "tickets": ("ticket_no",),
    "ticket_flights": ("ticket_no", "flight_id"),
    "boarding_passes": ("ticket_no", "flight_id"),
}

# The tables of the booking database, which ingest and the key reports cover.
TABLE_NAMES: tuple[str, ...] = tuple(KEYS)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every declared column
    of table ``name`` with its declared type.  Nullability and extra columns are
    not checked."""
    found = {field.name: field.dataType for field in actual.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
