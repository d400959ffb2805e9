"""Roadside traffic-detector analytics on Apache Spark.

The packages build on each other in this order:

- ``functions``: column expressions for domain concepts such as start times, sites and failures.
- ``sources``: readers for tables, CSV exports and GeoJSON, and crash-safe table storage.
- ``operators``: DataFrame transformations for audits, trends, distributions and geospatial data.
- ``models``: regression, classification, clustering and sequence models.
- ``jobs`` and ``streaming``: restartable jobs that keep stored tables up to date.
- ``plans``: predefined reports, each a function that takes a session and a data folder.
"""

__version__ = "0.1.0"
