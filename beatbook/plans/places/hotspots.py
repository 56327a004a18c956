"""Spatial incident density and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.measures import is_resolved
from beatbook.operators.bounded import collect_bounded
from beatbook.operators.components import LOCAL_EDGE_THRESHOLD, with_components
from beatbook.operators.kmeans import Center, refine_centers
from beatbook.operators.polygons import join_points_to_polygons
from beatbook.schemas import BIGINT, DOUBLE, TEXT, schema_of
from beatbook.sources.literals import create_literal_df
from beatbook.sources.scratch import materialize

# Cells of about 200 metres, a few city blocks.
CELLS_PER_DEGREE = 500

KMEANS_ITERATIONS = 20
MAX_CENTERS = 10_000

_CENTERS_SCHEMA = schema_of(
    center=TEXT, latitude=DOUBLE, longitude=DOUBLE, incident_count=BIGINT
)

# Encode each cell as one integer ID that sorts by cell_y, then cell_x, so its neighbors are at fixed offsets.
_ROW_STRIDE = 2**32
_CELL_ID_EXPR = f"cell_y * {_ROW_STRIDE} + cell_x + {_ROW_STRIDE // 2}"
_FORWARD_NEIGHBOR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def _with_cell(clean_df: DataFrame) -> DataFrame:
    return clean_df.selectExpr(
        "*",
        f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_y",
        f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_x",
    )


def build_density_grid(clean_df: DataFrame) -> DataFrame:
    """Return the incident count, mean coordinates and most frequent category of each non-empty grid cell."""
    category_totals = (
        _with_cell(clean_df)
        .groupBy("cell_y", "cell_x", "incident_category")
        .agg(
            F.count("*").alias("rows"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    return category_totals.groupBy("cell_y", "cell_x").agg(
        F.sum("rows").alias("incident_count"),
        F.expr("sum(latitudes) / sum(rows) AS avg_lat"),
        F.expr("sum(longitudes) / sum(rows) AS avg_lon"),
        F.expr(
            "min_by(incident_category, struct(-rows, incident_category)) AS top_category"
        ),
        F.max("rows").alias("top_category_count"),
    )


def merge_dense_cells(
    clean_df: DataFrame, finish_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Assign each cell with at least the mean incident count to a hotspot, a connected component of such cells."""
    cells = (
        _with_cell(clean_df)
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("weight"))
    )
    cells = materialize(cells, "cells")
    dense_df = cells.where(
        F.col("weight") >= cells.agg(F.avg("weight")).scalar()
    ).withColumn("node", F.expr(_CELL_ID_EXPR))

    neighbor_exprs = ", ".join(
        f"node + {offset}" for offset in _FORWARD_NEIGHBOR_OFFSETS
    )
    candidate_edges = dense_df.selectExpr(
        "node AS a", f"explode(array({neighbor_exprs})) AS b"
    )
    edges = candidate_edges.join(dense_df.selectExpr("node AS b"), "b")
    return with_components(dense_df, edges, finish_edges).selectExpr(
        "cell_y",
        "cell_x",
        "weight AS incident_count",
        f"int((group_id - pmod(group_id, {_ROW_STRIDE})) DIV {_ROW_STRIDE}) AS hotspot_y",
        f"int(pmod(group_id, {_ROW_STRIDE}) - {_ROW_STRIDE // 2}) AS hotspot_x",
        "group_size AS hotspot_cells",
        "group_weight AS hotspot_incidents",
    )


def refine_centroids(
    clean_df: DataFrame, centroids: DataFrame, iterations: int = KMEANS_ITERATIONS
) -> DataFrame:
    """Run k-means initialized with the district centroids and return each center with its incident count."""
    initial_centers = centroids.select("police_district", "latitude", "longitude")
    centers = [
        Center(*row)
        for row in collect_bounded(initial_centers, MAX_CENTERS, "district centroids")
    ]
    return create_literal_df(
        clean_df.sparkSession,
        refine_centers(clean_df, centers, iterations),
        _CENTERS_SCHEMA,
    )


def count_in_zones(clean_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Count total and resolved incidents inside each zone's polygon. Zones may overlap.

    Incidents are snapped to intersections, so they are pre-aggregated by coordinates and each point is tested once.
    """
    point_counts = clean_df.groupBy("latitude", "longitude").agg(
        F.count("*").alias("incidents"), F.count_if(is_resolved()).alias("resolved")
    )
    zone_counts = (
        join_points_to_polygons(
            materialize(point_counts, "positions"),
            zones.select("zone_id", "ring"),
            "ring",
        )
        .groupBy("zone_id")
        .agg(
            F.sum("incidents").alias("incident_count"),
            F.sum("resolved").alias("resolved_count"),
        )
    )
    return (
        zones.select("zone_id", "zone_name")
        .join(zone_counts, "zone_id", "left")
        .fillna(0)
    )
