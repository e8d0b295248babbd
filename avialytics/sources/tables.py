"""Loading the airline tables as DataFrames.

``AirlineTables`` hands out one lazily-read DataFrame per table.  Each is checked
against its declared schema (from the Parquet footers, no data is read) and
projected to the declared columns, so later plans see stable column sets and the
scan reads only what a query uses.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from avialytics.sources.schemas import SCHEMAS, TABLE_NAMES, check_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and validate it against the declared schema.

    The schema comes from the Parquet footers on every read (a small Spark job), so a
    table that lost a column since an earlier read raises ``SchemaMismatch``.
    """
    return conform(name, spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def conform(name: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` as table ``name`` and keep the declared columns in order."""
    check_schema(name, df.schema)
    return df.select(*[field.name for field in SCHEMAS[name].fields])


class AirlineTables:
    """The airline tables, each read on first use.

    Build it from a folder with :func:`load_tables`, or from existing DataFrames
    with :meth:`from_frames` (any table not given is read from ``fallback``).
    """

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._reader = reader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame],
                    fallback: Callable[[str], DataFrame] | None = None) -> "AirlineTables":
        def reader(name: str) -> DataFrame:
            if name in frames:
                return conform(name, frames[name])
            if fallback is None:
                raise KeyError(f"table {name} was not given")
            return fallback(name)
        return cls(reader)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = self._reader(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @property
    def airports(self) -> DataFrame:
        return self.table("airports")

    @property
    def aircrafts(self) -> DataFrame:
        return self.table("aircrafts")

    @property
    def seats(self) -> DataFrame:
        return self.table("seats")

    @property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @property
    def ticket_flights(self) -> DataFrame:
        return self.table("ticket_flights")

    @property
    def boarding_passes(self) -> DataFrame:
        return self.table("boarding_passes")

    @property
    def fuel_uplifts(self) -> DataFrame:
        return self.table("fuel_uplifts")


def load_tables(spark: SparkSession, folder: str) -> AirlineTables:
    """Tables stored as ``{folder}/{name}.parquet``."""
    return AirlineTables(lambda name: read_table(spark, folder, name))


__all__ = ["AirlineTables", "load_tables", "read_table", "conform", "TABLE_NAMES"]
