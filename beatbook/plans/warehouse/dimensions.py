"""Build a star schema from the denormalized incident table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.concurrency import map_concurrently
from beatbook.operators.ranking import with_row_number
from beatbook.sources.catalog import Database

FACT_TABLE = "fact_incident"

# Surrogate key for null dimension values. Keys for non-null values start at 1.
UNKNOWN_MEMBER_ID = 0


class Dimension(NamedTuple):
    """A dimension table, its source column, and the surrogate key that replaces that column in the fact table."""

    table: str
    column: str
    id_column: str


DIMENSIONS = (
    Dimension("dim_category", "incident_category", "category_id"),
    Dimension("dim_district", "police_district", "district_id"),
    Dimension("dim_neighborhood", "analysis_neighborhood", "neighborhood_id"),
    Dimension("dim_resolution", "resolution", "resolution_id"),
)


def rebuild_star_schema(incidents_df: DataFrame, database: Database) -> None:
    """Rebuild the four dimension tables and the fact table, assigning surrogate keys in code point order.

    A single scan extracts the values of all dimensions. Facts are joined to the stored dimension tables so that
    Spark can use their actual size to decide whether to broadcast them.
    """
    values_df = incidents_df.unpivot(
        [], [dimension.column for dimension in DIMENSIONS], "dimension", "name"
    )
    members_df = with_row_number(
        values_df.dropna().distinct(), ["dimension"], ["name"], "id"
    )

    def write_dimension(dimension: Dimension) -> None:
        dim_df = members_df.where(F.col("dimension") == dimension.column)
        database.replace_table(
            dimension.table,
            dim_df.selectExpr(
                f"int(id) AS {dimension.id_column}", f"name AS {dimension.column}"
            ),
        )

    map_concurrently(database.spark, write_dimension, DIMENSIONS)

    fact_df = incidents_df
    for dimension in DIMENSIONS:
        fact_df = fact_df.join(
            database.read(dimension.table), dimension.column, "left"
        ).drop(dimension.column)
    database.replace_table(
        FACT_TABLE,
        fact_df.fillna(
            UNKNOWN_MEMBER_ID, [dimension.id_column for dimension in DIMENSIONS]
        ),
    )
