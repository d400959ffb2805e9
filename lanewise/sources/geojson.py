"""Read county boundaries from GeoJSON FeatureCollections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.files import read_whole_files

# The feature property that holds the county name.
NAME_PROPERTY = "county_name"

# Features and coordinates are first parsed as strings, so one malformed feature cannot invalidate
# the others, and because the nesting depth of `coordinates` depends on the geometry type.
_COLLECTION_SCHEMA = "type string, features array<string>, _corrupt_record string"
_FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
_POLYGON_SCHEMA = "array<array<array<double>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _axis_coordinates(index: int) -> Column:
    return F.expr(f"transform(flatten(rings), position -> get(position, {index}))")


def parse_regions(
    documents: DataFrame, name_property: str = NAME_PROPERTY
) -> DataFrame:
    """Parse ``documents`` (``file_name``, ``content``) into one row per polygon.

    Each row includes the bounding box. ``rings`` holds the exterior ring followed by any holes, as
    ``[longitude, latitude]`` positions. Other geometry types and documents that are not
    FeatureCollections are skipped.
    """
    features = (
        documents.select(
            "file_name",
            F.inline(
                F.array(
                    F.from_json("content", _COLLECTION_SCHEMA, _STRICT_JSON_OPTIONS)
                )
            ),
        )
        .filter("type = 'FeatureCollection' and _corrupt_record is null")
        .select("file_name", F.posexplode("features").alias("feature_index", "feature"))
        .select(
            "file_name",
            "feature_index",
            F.inline(F.array(F.from_json("feature", _FEATURE_SCHEMA))),
        )
    )
    geometry_type = F.col("geometry.type")
    polygons = F.when(
        geometry_type == "Polygon",
        F.array(F.from_json("geometry.coordinates", _POLYGON_SCHEMA)),
    ).when(
        geometry_type == "MultiPolygon",
        F.from_json("geometry.coordinates", f"array<{_POLYGON_SCHEMA}>"),
    )
    return (
        features.select("*", F.posexplode(polygons).alias("part_index", "polygon"))
        .filter("size(flatten(polygon)) > 0")
        .select(
            "file_name",
            F.expr("feature_index + 1 as feature_no"),
            F.expr("part_index + 1 as part_no"),
            F.try_element_at("properties", F.lit(name_property)).alias("region_name"),
            F.expr(
                "transform(polygon, ring -> transform(ring, at -> slice(at, 1, 2))) as rings"
            ),
        )
        .withColumns(
            {
                "min_lon": F.array_min(_axis_coordinates(0)),
                "max_lon": F.array_max(_axis_coordinates(0)),
                "min_lat": F.array_min(_axis_coordinates(1)),
                "max_lat": F.array_max(_axis_coordinates(1)),
            }
        )
    )


def read_regions(
    spark: SparkSession, path: str, name_property: str = NAME_PROPERTY
) -> DataFrame:
    """Read the GeoJSON files at ``path`` and parse them with ``parse_regions``."""
    return parse_regions(read_whole_files(spark.read, path), name_property)
