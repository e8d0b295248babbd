"""Text helpers: regions from time-zone names and route labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_of(timezone: Column) -> Column:
    """First run of characters other than '/' in a time-zone name.

    'Asia/Omsk' gives 'Asia' and 'UTC' gives 'UTC'; a null name, or one made only of
    slashes, gives null.
    """
    return F.regexp_substr(timezone, F.lit("[^/]+"))


def route_label(departure: Column, arrival: Column) -> Column:
    """'DEP - ARR'; null when either code is null."""
    return F.concat(departure, F.lit(" - "), arrival)
