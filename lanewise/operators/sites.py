"""Join readings to the site registry.

Site IDs in the registry may not be unique. As in any join, duplicate entries fan out the matching
readings; ``location_audit`` identifies the affected sites. Reports pre-aggregate both sides by
site before joining, so high-volume sites do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.devices import device_part, site_key
from lanewise.operators.joins import join_groups, lookup_join


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.expr("latitude between -90 and 90 and longitude between -180 and 180")


def with_site_key(readings: DataFrame) -> DataFrame:
    """Add the three device ID tokens and the ``site_key`` derived from the first two."""
    parts = {f"device_part_{index}": device_part(index) for index in range(3)}
    return readings.withColumns({**parts, "site_key": site_key()})


def join_locations(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join readings to the site registry, leaving nulls for unmatched readings."""
    return lookup_join(with_site_key(readings), locations, "site_key", "site_id")


def count_site_locations(locations: DataFrame) -> DataFrame:
    """Count registry entries per site and coordinate pair as ``n_listed``."""
    return locations.groupBy("site_id", "latitude", "longitude").agg(
        F.count("*").alias("n_listed")
    )


def join_site_volumes(
    readings: DataFrame, locations: DataFrame, site_entries: DataFrame
) -> DataFrame:
    """Join each site's ``total_count`` to ``site_entries``, multiplying it by ``n_listed``.

    ``site_entries`` is derived from ``locations``. An unmatched site appears once, with null entry
    columns. This avoids an outer join, where Spark could not split the skewed partition of a site
    with many entries.
    """
    site_totals = readings.groupBy(site_key().alias("site_id")).agg(
        F.sum("lane_count").alias("once")
    )
    registered_sites = locations.select("site_id").dropna().distinct()
    unmatched_totals = join_groups(site_totals, registered_sites, ["site_id"], "anti")
    return (
        join_groups(
            site_entries.filter("site_id is not null"), site_totals, ["site_id"]
        )
        .unionByName(unmatched_totals.drop("site_id"), allowMissingColumns=True)
        .withColumn("total_count", F.expr("once * coalesce(n_listed, 1)"))
        .drop("once")
    )


def site_volume(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum vehicle counts per site and location. Unregistered sites share one row with null keys."""
    return (
        join_site_volumes(readings, locations, count_site_locations(locations))
        .groupBy("site_id", "latitude", "longitude")
        .agg(F.sum("total_count").alias("total_count"))
    )


def location_audit(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Audit sites for absent readings and missing, invalid, duplicate or conflicting locations."""
    reading_counts = readings.groupBy(site_key().alias("site_id")).agg(
        F.count("*").alias("n_readings")
    )
    registry_counts = (
        count_site_locations(locations)
        .groupBy("site_id")
        .agg(
            F.sum("n_listed").alias("n_listed"),
            F.count_if(has_valid_coordinates()).alias("n_positions"),
        )
    )
    finding = F.expr("""case when n_listed = 0 then 'unlisted'
                when n_readings = 0 then 'silent'
                when n_positions = 0 then 'no_position'
                when n_positions > 1 then 'conflicting'
                when n_listed > 1 then 'repeated'
                else 'ok' end""")
    return (
        reading_counts.join(registry_counts, "site_id", "full")
        .filter("site_id is not null")
        .fillna(0)
        .withColumn("finding", finding)
    )
