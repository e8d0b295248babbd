"""Relational building blocks.

All are lazy DataFrame transformations except :func:`broadcast_if_small`, which
materialises a filtered side in the checkpoint folder to measure it.  Only that
function hints a join strategy.  Dimension sides (a city's airports, the aircraft
models, seat-map totals) are tiny, and Spark broadcasts them after checking their
size.  Facts with a very busy key are aggregated before a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ECONOMY = "Economy"
BUSINESS = "Business"
COMFORT = "Comfort"


def unique_flights(flights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``flight_id``, keeping ``columns`` (all by default; must include
    ``flight_id``).

    Repeated flight rows in the extract are exact copies, so a distinct over the
    kept columns is exact.  It runs as a hash aggregate that drops copies inside
    each task before the shuffle; projecting first keeps the shuffle narrow.
    """
    if columns is not None:
        flights = flights.select(*columns)
    return flights.distinct()


def unique_legs(legs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(ticket_no, flight_id)`` of ``ticket_flights`` or
    ``boarding_passes``; repeated rows are exact copies.

    The shuffle hashes on every kept column, ticket number included, so the legs
    of a very busy flight still spread over all tasks.
    """
    if columns is not None:
        legs = legs.select(*columns)
    return legs.distinct()


_BYTE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def parse_bytes(text: str) -> int:
    """A Spark size setting ('10485760b', '10MB', '-1') as a number of bytes."""
    value = text.strip().lower()
    digits = value.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = value[len(digits):] or "b"
    return int(float(digits) * _BYTE_UNITS[unit])


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast bound in bytes: the adaptive one if set, else
    ``spark.sql.autoBroadcastJoinThreshold``; negative means never broadcast."""
    conf = df.sparkSession.conf
    setting = conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) or conf.get(
        "spark.sql.autoBroadcastJoinThreshold", "10MB")
    return parse_bytes(setting)


# Bytes per value by column type: Spark's default sizes for its own estimates.
_TYPE_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
               T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
               T.TimestampNTZType: 8, T.StringType: 20, T.BinaryType: 100}


def column_width(dtype: T.DataType) -> int:
    """Estimated bytes of one value of ``dtype``; 8 or 16 for decimals, by precision."""
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return _TYPE_WIDTH.get(type(dtype), 20)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """``rows`` rows of ``df`` at the default width of each column type, plus a
    fixed cost per row."""
    width = sum(column_width(field.dataType) for field in df.schema.fields)
    return rows * (width + 8)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """The DataFrame of :func:`sized_side`, for joins that are safe either way."""
    return sized_side(df, max_bytes)[0]


def sized_side(df: DataFrame, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """``df`` checkpointed, and marked for broadcast when its estimated size is at
    most ``max_bytes`` (by default the session's broadcast threshold).

    Used for the small side of a join against a fact table (a city's winter
    flights, one passenger's tickets) whose size Spark cannot know before running:
    its static estimate is the size of the whole table it was filtered from, and
    waiting for adaptive execution would shuffle the big side first.  The
    checkpoint (reliable, in ``spark.checkpoint.dir``) computes the side once and
    cuts its lineage, and counting it gives an exact row count; the size bound
    is that count times the row width.  Above the bound the plain checkpointed
    DataFrame is returned and Spark picks a shuffled join.  The second value says whether
    it is broadcast: if not, a fact table with a very busy key must be aggregated before
    it is joined.

    In a session with no checkpoint folder the side is counted as it is, and the
    join recomputes it (a filtered scan), rather than writing anywhere local.
    """
    limit = broadcast_threshold(df) if max_bytes is None else max_bytes
    if df.sparkSession.sparkContext.getCheckpointDir():
        df = df.checkpoint(eager=True)
    if limit >= 0 and estimated_bytes(df, df.count()) <= limit:
        return F.broadcast(df), True
    return df, False


def city_airport_codes(airports: DataFrame, city: str, alias: str = "airport_code") -> DataFrame:
    """Codes of every airport whose ``city`` equals ``city`` exactly."""
    return airports.where(F.col("city") == city).select(F.col("airport_code").alias(alias))


def from_city(flights: DataFrame, airports: DataFrame, city: str,
              airport_column: str = "departure_airport") -> DataFrame:
    """Flights whose ``airport_column`` is any airport of ``city``.

    A city can have several airports, so this is a semi join to the city's codes,
    never an equality with one code; it cannot multiply rows.
    """
    codes = city_airport_codes(airports, city, airport_column)
    return flights.join(codes, airport_column, "left_semi")


def known_codes(dimension: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The key column of a dimension, renamed for a semi or anti join."""
    return dimension.select(F.col(key).alias(alias or key))


def not_in(column: str | Column, keys: DataFrame) -> Column:
    """SQL ``column NOT IN (SELECT key ...)`` with its null semantics.

    A null among ``keys`` rejects every row, and a null ``column`` survives only
    when ``keys`` is empty.  Used as a filter, Spark plans it as a null-aware
    broadcast anti join; ``keys`` must be one column.  The keys are
    broadcast whatever their number, so it is only for small dimensions.
    """
    c = F.col(column) if isinstance(column, str) else column
    return ~c.isin(keys)


def with_city(df: DataFrame, airports: DataFrame, airport_column: str, city_column: str,
              extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Attach the city (and optionally other airport columns) of ``airport_column``.

    Inner join: rows whose airport is unknown drop out.
    """
    cols = [F.col("airport_code").alias(airport_column), F.col("city").alias(city_column)]
    cols += [F.col(src).alias(dst) for src, dst in extra]
    return df.join(airports.select(*cols), airport_column, "inner")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1, distinct: bool = False) -> DataFrame:
    """First ``k`` rows under ``order``; no row on empty input.

    ``order`` must end in a unique tiebreak so the answer is deterministic.  Spark
    plans this as a per-partition top-k merged on one task, never a full sort.
    ``distinct`` removes repeated copies first; with ``k == 1`` copies cannot
    change the answer, so the extra shuffle is skipped.
    """
    if distinct and k > 1:
        df = df.distinct()
    return df.orderBy(*order).limit(k)


def fare_class_totals(legs: DataFrame, classes: Sequence[tuple[str, str]] = (
        (ECONOMY, "economy"), (BUSINESS, "business")), group: str = "flight_id") -> DataFrame:
    """Tickets sold and takings per ``group`` and fare class, as one row per group.

    For each ``(fare class, suffix)``: ``cnt_<suffix>`` legs of that class,
    ``avg_<suffix>`` the class's takings divided by *all* the group's legs (other
    classes count as free tickets, so it is not a mean fare) and ``pay_<suffix>``
    the takings, 0 when none were sold.  Classes not listed (Comfort) count in no
    class but do count in the denominators.  Plain aggregates, so each task
    pre-aggregates before the shuffle and a busy flight costs one row per task.
    """
    amount_type = legs.schema["amount"].dataType
    zero = F.lit(0).cast(amount_type)
    total = F.count(F.lit(1))
    aggs = []
    for fare, suffix in classes:
        is_class = F.col("fare_conditions") == fare
        pay = F.sum(F.when(is_class, F.col("amount")).otherwise(zero))
        aggs += [
            F.count_if(is_class).alias(f"cnt_{suffix}"),
            (pay.cast("double") / total).alias(f"avg_{suffix}"),
            pay.alias(f"pay_{suffix}"),
        ]
    return legs.groupBy(group).agg(*aggs)


def full_load(pay: Column, cnt: Column, seats: Column) -> Column:
    """Takings if every seat of a class sold at the mean fare paid: ``pay / cnt * seats``
    in double, null when nothing of the class was sold."""
    return F.when(cnt > 0, pay.cast("double") / cnt * seats)
