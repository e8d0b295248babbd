"""Airline operations analytics on Spark.

The package turns the eight tables of an airline booking and flight-operations
database (airports, aircrafts, seats, flights, bookings, tickets, ticket_flights,
boarding_passes) into per-flight economics and operational answers.  Every job is a
lazy DataFrame plan built from Spark's own operators, so Catalyst prunes columns,
pushes filters into the Parquet scan and picks join strategies at run time.

Layout:

* ``sources``   declared schemas, validated loading and the cleaning/ingest job;
* ``functions`` column expressions (durations, distance, fuel, makers, regions);
* ``operators`` reusable relational building blocks (city scopes, top-k,
  null-aware ``NOT IN``, per-fare-class aggregates, de-duplication);
* ``plans``     the jobs themselves: flight economics, the operational questions,
  per-city breakdowns and data-quality reports;
* ``jobs``      one ``(spark, path)`` entry per job, reading the tables under a folder;
* ``llm``       operators that prepare language-model training text; nothing else uses them.

``python -m avialytics JOB SOURCE_DIR OUT_DIR`` runs any job from the command line
and writes its result.
"""

from avialytics.sources.tables import AirlineTables, load_tables

__all__ = ["AirlineTables", "load_tables"]
