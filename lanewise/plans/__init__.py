"""Built-in reports. Each takes a SparkSession and a data directory (see ``sources.tables``).

Reports that can be expressed in SQL have a DuckDB reference query in the same module (for example,
``SITE_VOLUME_SQL`` for ``site_volume``), written for readability rather than scale. The tests
compare each report's output with its reference query.
"""
