"""Great-circle distance between airports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius of 6,372,795 m plus 10,000 m of cruise altitude, in metres.
CRUISE_RADIUS_M = 6372795 + 10000


def _radians(deg: Column) -> Column:
    return deg * F.lit(math.pi) / 180


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_m: float = CRUISE_RADIUS_M) -> Column:
    """Distance in km by the spherical law of cosines, coordinates in degrees.

    Rounding can push the cosine of the central angle just past +-1, where
    ``acos`` is undefined; it is clamped, so the same point twice gives 0.  The
    clamp uses ``when`` rather than ``least``/``greatest`` so that a null
    coordinate still gives a null distance instead of 0.
    """
    cos_angle = (F.sin(_radians(lat1)) * F.sin(_radians(lat2))
                 + F.cos(_radians(lat1)) * F.cos(_radians(lat2))
                 * F.cos(_radians(F.abs(lon2 - lon1))))
    clamped = (F.when(cos_angle > 1, F.lit(1.0))
               .when(cos_angle < -1, F.lit(-1.0))
               .otherwise(cos_angle))
    return F.acos(clamped) * radius_m / 1000
