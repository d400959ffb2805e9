"""Update the site register from survey sheets, producing one row per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.sites import has_valid_coordinates
from lanewise.sources.deliveries import parse_locations
from lanewise.sources.files import read_deliveries
from lanewise.sources.filesystem import Folder


def merge_register(register_df: DataFrame, surveys_df: DataFrame) -> DataFrame:
    """Return each site's coordinates and their ``source``.

    Use the latest valid ``survey`` record, falling back to the ``register`` if it has exactly one
    distinct valid position. Other sites are marked ``conflicting`` or ``no_position`` and get null
    coordinates.
    """
    locations_df = parse_locations(surveys_df, keep=["received_at"]).unionByName(
        register_df.select("site_id", "latitude", "longitude"), allowMissingColumns=True
    )
    is_survey = F.col("file_id").isNotNull()
    coord_cols = ("latitude", "longitude")
    recency_key = F.struct("received_at", "file_id", "line_no", *coord_cols)
    survey_record = F.when(has_valid_coordinates() & is_survey, recency_key)
    register_coords = F.when(
        has_valid_coordinates() & ~is_survey, F.struct(*coord_cols)
    )
    return (
        locations_df.filter("site_id is not null")
        .groupBy("site_id")
        .agg(
            F.max(survey_record).alias("survey"),
            F.min(register_coords).alias("low"),
            F.max(register_coords).alias("high"),
        )
        .selectExpr(
            "site_id",
            *(
                f"nvl(survey.{axis}, if(low = high, low.{axis}, null)) {axis}"
                for axis in coord_cols
            ),
            """case when survey is not null then 'survey'
                    when low = high then 'register'
                    when low is not null then 'conflicting'
                    else 'no_position' end as source""",
            "survey.received_at as surveyed_at",
        )
    )


def refresh_register(
    spark: SparkSession, register_path: str, surveys_path: str, data_dir: str
) -> DataFrame:
    """Write the result of ``merge_register`` to the ``site_locations`` table in ``data_dir``.

    ``register_path`` is a Parquet table, and ``surveys_path`` points to raw files or a table of
    them. The output table must not already exist, as an existing register is never overwritten.
    """
    folder = Folder(spark, data_dir)
    table_name = "site_locations.parquet"
    if folder.exists(table_name):
        raise FileExistsError(f"{folder.child(table_name)} exists already.")
    merged_df = merge_register(
        spark.read.parquet(register_path), read_deliveries(spark, surveys_path)
    )
    return folder.table(table_name, lambda: merged_df)
