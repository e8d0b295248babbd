"""Data-quality reports over the raw extract: repeated keys, dangling references,
booking totals that disagree with their legs, and seats handed out twice.

Each report is a union of per-table aggregates; every aggregate pre-aggregates in
its tasks before the shuffle, so a key or flight holding a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avialytics.operators.relational import broadcast_if_small, unique_legs
from avialytics.sources.schemas import KEYS, TABLE_NAMES
from avialytics.sources.tables import AirlineTables


def key_text(columns: tuple[str, ...]):
    """Key columns as text joined by '|' (integers in plain digits)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns by name, which tells null from empty text."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def duplicate_key_report(t: AirlineTables) -> DataFrame:
    """Key values held by two or more rows of a raw table.

    ``copies`` counts the rows with the key, identical repeats included;
    ``identical`` is true when all of them are equal in every column.

    Each table is scanned once, and only keys and row digests are shuffled.  Copies
    are counted inside each task first, so a row repeated a million times costs one
    row per task.
    """
    parts = []
    for name in TABLE_NAMES:
        keys = list(KEYS[name])
        df = t.table(name)
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
        variants = (df.where(not_null).groupBy(*keys, row_digest(df).alias("_digest"))
                    .agg(F.count(F.lit(1)).alias("_rows")))
        per_key = variants.groupBy(*keys).agg(
            F.sum("_rows").alias("copies"), F.count(F.lit(1)).alias("_variants")).where(F.col("copies") >= 2)
        parts.append(per_key.select(
            F.lit(name).alias("table_name"), key_text(tuple(keys)).alias("key_value"),
            F.col("copies").cast("bigint").alias("copies"),
            (F.col("_variants") == 1).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement of the same result, over the tables as views.
DUPLICATE_KEY_REPORT_SQL = """
SELECT 'airports' AS table_name, CAST(airport_code AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM airports GROUP BY ALL) WHERE airport_code IS NOT NULL
GROUP BY airport_code HAVING sum(n) >= 2
UNION ALL
SELECT 'aircrafts' AS table_name, CAST(aircraft_code AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM aircrafts GROUP BY ALL) WHERE aircraft_code IS NOT NULL
GROUP BY aircraft_code HAVING sum(n) >= 2
UNION ALL
SELECT 'seats' AS table_name, CAST(aircraft_code AS VARCHAR) || '|' || CAST(seat_no AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM seats GROUP BY ALL) WHERE aircraft_code IS NOT NULL AND seat_no IS NOT NULL
GROUP BY aircraft_code, seat_no HAVING sum(n) >= 2
UNION ALL
SELECT 'flights' AS table_name, CAST(flight_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM flights GROUP BY ALL) WHERE flight_id IS NOT NULL
GROUP BY flight_id HAVING sum(n) >= 2
UNION ALL
SELECT 'bookings' AS table_name, CAST(book_ref AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM bookings GROUP BY ALL) WHERE book_ref IS NOT NULL
GROUP BY book_ref HAVING sum(n) >= 2
UNION ALL
SELECT 'tickets' AS table_name, CAST(ticket_no AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM tickets GROUP BY ALL) WHERE ticket_no IS NOT NULL
GROUP BY ticket_no HAVING sum(n) >= 2
UNION ALL
SELECT 'ticket_flights' AS table_name, CAST(ticket_no AS VARCHAR) || '|' || CAST(flight_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM ticket_flights GROUP BY ALL) WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL
GROUP BY ticket_no, flight_id HAVING sum(n) >= 2
UNION ALL
SELECT 'boarding_passes' AS table_name, CAST(ticket_no AS VARCHAR) || '|' || CAST(flight_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM boarding_passes GROUP BY ALL) WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL
GROUP BY ticket_no, flight_id HAVING sum(n) >= 2
"""


# (relation label, referring table, referring columns, referred table, referred key columns)
REFERENCES: tuple[tuple[str, str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("flights.departure_airport->airports", "flights", ("departure_airport",), "airports", ("airport_code",)),
    ("flights.arrival_airport->airports", "flights", ("arrival_airport",), "airports", ("airport_code",)),
    ("flights.aircraft_code->aircrafts", "flights", ("aircraft_code",), "aircrafts", ("aircraft_code",)),
    ("seats.aircraft_code->aircrafts", "seats", ("aircraft_code",), "aircrafts", ("aircraft_code",)),
    ("tickets.book_ref->bookings", "tickets", ("book_ref",), "bookings", ("book_ref",)),
    ("ticket_flights.ticket_no->tickets", "ticket_flights", ("ticket_no",), "tickets", ("ticket_no",)),
    ("ticket_flights.flight_id->flights", "ticket_flights", ("flight_id",), "flights", ("flight_id",)),
    ("boarding_passes.leg->ticket_flights", "boarding_passes", ("ticket_no", "flight_id"),
     "ticket_flights", ("ticket_no", "flight_id")),
)


def orphan_reference_report(t: AirlineTables) -> DataFrame:
    """Distinct rows of each referring table whose reference matches no key of the
    referred table (exact text; a null reference matches nothing), one row per
    reference, 0 where nothing dangles.

    The whole referring table contributes only its distinct reference values
    (partial aggregation absorbs a busy flight), which are anti-joined to the
    referred keys.  What dangles is measured and, while small, broadcast to find the
    rows that hold it; their digests are then counted, so few rows move.
    """
    parts = []
    for label, src, cols, dst, key_cols in REFERENCES:
        referring = t.table(src)
        referred = t.table(dst).select(*[F.col(k).alias(c) for k, c in zip(key_cols, cols)]).distinct()
        dangling = referring.select(*cols).distinct().join(referred, list(cols), "left_anti")
        dangling = dangling.select(*[F.col(c).alias(f"_dangling_{c}") for c in cols])
        dangling = broadcast_if_small(dangling)
        holds = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.col(f"_dangling_{c}")) for c in cols])
        orphans = referring.join(dangling, holds, "left_semi").select(row_digest(referring)).distinct()
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
            F.lit(label).alias("relation"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement of the same result, over the tables as views.
ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'flights.departure_airport->airports' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM flights) d WHERE NOT EXISTS (SELECT 1 FROM airports r WHERE r.airport_code = d.departure_airport)
UNION ALL
SELECT 'flights.arrival_airport->airports' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM flights) d WHERE NOT EXISTS (SELECT 1 FROM airports r WHERE r.airport_code = d.arrival_airport)
UNION ALL
SELECT 'flights.aircraft_code->aircrafts' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM flights) d WHERE NOT EXISTS (SELECT 1 FROM aircrafts r WHERE r.aircraft_code = d.aircraft_code)
UNION ALL
SELECT 'seats.aircraft_code->aircrafts' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM seats) d WHERE NOT EXISTS (SELECT 1 FROM aircrafts r WHERE r.aircraft_code = d.aircraft_code)
UNION ALL
SELECT 'tickets.book_ref->bookings' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM tickets) d WHERE NOT EXISTS (SELECT 1 FROM bookings r WHERE r.book_ref = d.book_ref)
UNION ALL
SELECT 'ticket_flights.ticket_no->tickets' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM ticket_flights) d WHERE NOT EXISTS (SELECT 1 FROM tickets r WHERE r.ticket_no = d.ticket_no)
UNION ALL
SELECT 'ticket_flights.flight_id->flights' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM ticket_flights) d WHERE NOT EXISTS (SELECT 1 FROM flights r WHERE r.flight_id = d.flight_id)
UNION ALL
SELECT 'boarding_passes.leg->ticket_flights' AS relation, count(*) AS orphan_rows FROM (SELECT DISTINCT * FROM boarding_passes) d WHERE NOT EXISTS (SELECT 1 FROM ticket_flights r WHERE r.ticket_no = d.ticket_no AND r.flight_id = d.flight_id)
"""


def booking_total_mismatches(t: AirlineTables) -> DataFrame:
    """Bookings whose recorded total differs from the summed fares of the distinct
    legs of their tickets (0 when none), by exact decimal comparison.

    Legs are summed per ticket before the join to tickets and per booking before
    the join to bookings, so each join sees at most one row per key.
    """
    per_ticket = unique_legs(t.ticket_flights).groupBy("ticket_no").agg(F.sum("amount").alias("_fares"))
    owners = t.tickets.select("ticket_no", "book_ref").distinct()
    per_booking = per_ticket.join(owners, "ticket_no").groupBy("book_ref").agg(
        F.sum("_fares").alias("_legs_total"))
    bookings = t.bookings.select("book_ref", "total_amount").distinct()
    zero = F.lit(0).cast("decimal(20,2)")
    joined = bookings.join(per_booking, "book_ref", "left").select(
        "book_ref", "total_amount",
        F.coalesce(F.col("_legs_total").cast("decimal(20,2)"), zero).alias("legs_total"))
    return joined.where(F.col("total_amount") != F.col("legs_total"))


# DuckDB statement of the same result, over the tables as views.
BOOKING_TOTAL_MISMATCHES_SQL = """
WITH b AS (SELECT DISTINCT book_ref, total_amount FROM bookings),
legs AS (SELECT DISTINCT * FROM ticket_flights),
owners AS (SELECT DISTINCT ticket_no, book_ref FROM tickets),
totals AS (SELECT o.book_ref, sum(l.amount) AS s FROM legs l JOIN owners o ON o.ticket_no = l.ticket_no GROUP BY o.book_ref)
SELECT b.book_ref, b.total_amount, CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS legs_total
FROM b LEFT JOIN totals t ON t.book_ref = b.book_ref
WHERE b.total_amount <> coalesce(t.s, 0)
"""


def seat_conflicts(t: AirlineTables) -> DataFrame:
    """Seats given to two or more distinct boarding passes of the same flight."""
    return (unique_legs(t.boarding_passes).groupBy("flight_id", "seat_no")
            .agg(F.count(F.lit(1)).alias("passes"))
            .where(F.col("passes") >= 2))


# DuckDB statement of the same result, over the tables as views.
SEAT_CONFLICTS_SQL = """
SELECT flight_id, seat_no, count(*) AS passes
FROM (SELECT DISTINCT ticket_no, flight_id, seat_no FROM boarding_passes)
GROUP BY flight_id, seat_no HAVING count(*) >= 2
"""
