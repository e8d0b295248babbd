"""What tickets say about the people who travel: which ids are one person, and which journeys many make."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avialytics.operators.components import connected_components
from avialytics.operators.relational import broadcast_if_small, unique_flights, unique_legs
from avialytics.sources.tables import AirlineTables


def plain_text(text: Column) -> Column:
    """``text`` without differences in letter case and without white space of any kind at its ends; a run of it inside
    becomes one space.  Null if nothing is left."""
    spaced = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.upper(F.lower(F.nullif(spaced, F.lit(""))))


def contact_text(contacts: Column, key: str) -> Column:
    """The text under ``key`` of a JSON object, alike but for letter case and white space at its ends; null if the key
    holds anything else or the text is blank."""
    value = F.try_variant_get(contacts, f"$.{key}", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(contacts, f"$.{key}", "string"))
    return F.upper(F.lower(F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), F.lit(""))))


def passenger_identities(t: AirlineTables) -> DataFrame:
    """Each ``passenger_id`` with its ``person_id``: the smallest id among those that belong to one person.

    Two ids belong together if they have tickets with the same name and also the same phone or the same e-mail
    address, directly or through other ids.

    Ids that share a name and a contact are all linked to the smallest of them, never to each other in pairs.
    """
    contacts = F.try_parse_json("contact_data")
    held = t.tickets.select("passenger_id", plain_text(F.col("passenger_name")).alias("name"), F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), contact_text(contacts, "phone").alias("value")),
        F.struct(F.lit("email").alias("kind"), contact_text(contacts, "email").alias("value")))).alias("contact"))
    traits = ["name", "kind", "value"]
    held = held.select("passenger_id", "name", "contact.*").where("name is not null and value is not null").distinct()
    shared = held.groupBy(*traits).agg(F.min("passenger_id").alias("left"), F.max("passenger_id").alias("last")).where("left <> last")
    links = held.join(broadcast_if_small(shared.drop("last")), traits).select("left", F.col("passenger_id").alias("right"))
    persons = connected_components(links).withColumnRenamed("node", "passenger_id")
    return t.tickets.select("passenger_id").distinct().join(persons, "passenger_id", "left").select(
        "passenger_id", F.coalesce("component", "passenger_id").alias("person_id"))


# DuckDB statement of the same result, over the tables as views.
PASSENGER_IDENTITIES_SQL = r"""
WITH RECURSIVE
contacts AS (SELECT DISTINCT passenger_id, regexp_replace(upper(passenger_name), '[\s\p{Z}]+', ' ', 'g') AS name,
               CASE WHEN json_valid(contact_data) THEN CAST(contact_data AS JSON) END AS data FROM tickets),
traits AS (SELECT DISTINCT passenger_id, trim(name) AS name, key, upper(regexp_replace(data ->> key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS value
           FROM contacts, (VALUES ('phone'), ('email')) keys(key)
           WHERE json_type(data) = 'OBJECT' AND json_type(data -> key) = 'VARCHAR'),
links AS (SELECT DISTINCT a.passenger_id AS one, b.passenger_id AS other FROM traits a JOIN traits b USING (name, key, value)
          WHERE name <> '' AND value <> ''),
reach AS (SELECT DISTINCT passenger_id AS one, passenger_id AS other FROM tickets
          UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT one AS passenger_id, min(other) AS person_id FROM reach GROUP BY one
"""


def itineraries(t: AirlineTables) -> DataFrame:
    """The ``airports`` of each journey in order, with the number of ``tickets`` that make it.

    A ticket's flights follow each other by scheduled departure, equal ones by ``flight_id``.  An airport
    directly after itself is listed once.  A ticket holds few flights, so its list is short.
    """
    flights = unique_flights(t.flights, ["flight_id", "scheduled_departure", "departure_airport", "arrival_airport"])
    legs = unique_legs(t.ticket_flights, ["ticket_no", "flight_id"]).join(broadcast_if_small(flights), "flight_id")
    flown = legs.groupBy("ticket_no").agg(F.sort_array(F.collect_list(
        F.struct("scheduled_departure", "flight_id", "departure_airport", "arrival_airport"))).alias("legs"))
    stops = F.flatten(F.transform("legs", lambda leg: F.array(leg["departure_airport"], leg["arrival_airport"])))
    return (flown.select(stops.alias("stops"))
            .select(F.filter("stops", lambda stop, i: (i == 0) | (stop != F.get("stops", i - 1))).alias("airports"))
            .groupBy("airports").agg(F.count(F.lit(1)).alias("tickets")))


def frequent_itineraries(t: AirlineTables, min_share: float = 0.005) -> DataFrame:
    """Sequences of two or more airports that at least ``min_share`` of all tickets visit in that order, whatever lies
    between, with the number of tickets.

    Frequent sequences grow by one airport a round.  A journey is followed only from where the frequent sequences it
    holds end first, so no others are ever listed.  Equal journeys are counted together before the first round.
    """
    journeys = itineraries(t).checkpoint()
    total = journeys.agg(F.sum("tickets")).first()[0] or 0
    least = max(1, math.ceil(Decimal(str(min_share)) * total))

    # ``rest`` is what a journey visits after the first place where ``sequence`` is complete.
    ends = journeys.select("tickets", F.array().cast("array<string>").alias("sequence"), F.col("airports").alias("rest"))
    found = []
    while True:
        grown = ends.select("tickets", "sequence", "rest", F.explode(F.array_distinct("rest")).alias("airport"))
        grown = grown.select("tickets", F.concat("sequence", F.array("airport")).alias("sequence"), F.expr(
            "slice(rest, cast(array_position(rest, airport) as int) + 1, size(rest))").alias("rest"))
        frequent = grown.groupBy("sequence").agg(F.sum("tickets").alias("number")).where(F.col("number") >= least).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        ends = (grown.where(F.size("rest") > 0).join(broadcast_if_small(frequent.select("sequence")), "sequence", "left_semi")
                .groupBy("sequence", "rest").agg(F.sum("tickets").alias("tickets")).checkpoint())
    every = found[0]
    for frequent in found[1:]:
        every = every.unionByName(frequent)
    return every.where(F.size("sequence") > 1).select(
        F.array_join("sequence", " - ").alias("itinerary"), F.size("sequence").alias("airports"), F.col("number").alias("tickets"))


# DuckDB statement of the same result, over the tables as views.  It lists every choice of each journey's stops.
FREQUENT_ITINERARIES_SQL = """
WITH legs AS (SELECT DISTINCT ticket_no, flight_id, scheduled_departure, departure_airport, arrival_airport
              FROM ticket_flights JOIN flights USING (flight_id)),
lists AS (SELECT ticket_no, flatten(list([departure_airport, arrival_airport] ORDER BY scheduled_departure, flight_id)) AS stops
          FROM legs GROUP BY ticket_no),
journeys AS (SELECT stops, count(*) AS tickets FROM (
    SELECT list_filter(stops, lambda stop, i: i = 1 OR stop <> stops[i - 1]) AS stops FROM lists) GROUP BY stops),
choices AS (SELECT DISTINCT stops, tickets, list_filter(stops, lambda stop, i: (choice >> (i - 1)) & 1 = 1) AS chosen
            FROM (SELECT *, unnest(range(1, 1 << len(stops))) AS choice FROM journeys))
SELECT array_to_string(chosen, ' - ') AS itinerary, CAST(len(chosen) AS INT) AS airports, CAST(sum(tickets) AS BIGINT) AS tickets
FROM choices WHERE len(chosen) > 1 GROUP BY chosen HAVING sum(tickets) >= 0.005 * (SELECT sum(tickets) FROM journeys)
"""
