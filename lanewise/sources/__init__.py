"""Read tables, CSV exports and GeoJSON, and persist tables to shared storage."""
