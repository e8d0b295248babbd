"""Small hand-made airline tables for edge-case tests."""

import datetime as dt
from decimal import Decimal

from avialytics.sources.schemas import SCHEMAS
from avialytics.sources.tables import AirlineTables


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def money(value):
    return Decimal(value).quantize(Decimal("0.01"))


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows):
    """AirlineTables with the given rows per table; tables not named are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return AirlineTables.from_frames(frames)


def airport(code, city, lat=50.0, lon=40.0, tz="Europe/Moscow"):
    return {"airport_code": code, "airport_name": f"{city} {code}", "city": city,
            "latitude": lat, "longitude": lon, "timezone": tz}


def flight(fid, dep="AAA", arr="BBB", status="Arrived", code="SU9",
           sched_dep="2017-01-10 10:00:00", sched_arr="2017-01-10 12:00:00",
           act_dep=None, act_arr=None):
    return {"flight_id": fid, "flight_no": f"KR{fid:04d}", "departure_airport": dep, "arrival_airport": arr,
            "status": status, "aircraft_code": code,
            "scheduled_departure": ts(sched_dep), "scheduled_arrival": ts(sched_arr),
            "actual_departure": ts(act_dep) if act_dep else None,
            "actual_arrival": ts(act_arr) if act_arr else None}


def leg(ticket, fid, fare, amount):
    return {"ticket_no": ticket, "flight_id": fid, "fare_conditions": fare, "amount": money(amount)}


def seat_map(code, economy=0, business=0, comfort=0):
    rows = []
    for fare, n in (("Business", business), ("Comfort", comfort), ("Economy", economy)):
        for _ in range(n):
            i = len(rows) + 1
            rows.append({"aircraft_code": code, "seat_no": f"{(i - 1) // 6 + 1}{'ABCDEF'[(i - 1) % 6]}",
                         "fare_conditions": fare})
    return rows


def aircraft(code, model, range_km=3000):
    return {"aircraft_code": code, "model": model, "range": range_km}
