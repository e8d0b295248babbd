"""Table schemas, validated loading and the ingest job for the airline tables."""
