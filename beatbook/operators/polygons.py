"""A grid-indexed point-in-polygon join that tests each point only against nearby polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.skew import salted_join
from beatbook.sources.scratch import materialize

# Cells are 4 ** level degrees wide. Each polygon uses the level at which it spans between 6 and 24 cells.
_GRID_LEVEL_EXPR = (
    "int(ceil(log(4, greatest(_north - _south, _east - _west, 1e-9) / 24)))"
)
_CELL_KEYS = ["_level", "_row", "_column"]

_FINITE_VERTICES_EXPR = "filter({ring}, c -> abs(c.latitude) < double('Infinity') AND abs(c.longitude) < double('Infinity'))"
_EDGES_EXPR = """zip_with(_corners, concat(slice(_corners, 2, size(_corners)), slice(_corners, 1, 1)),
                     (p, q) -> struct(p.latitude AS y1, p.longitude AS x1, q.latitude AS y2, q.longitude AS x2))"""
_IS_INSIDE_EXPR = """aggregate(_edges, false, (inside, e) -> inside != if((e.y1 > latitude) != (e.y2 > latitude),
                          longitude < (e.x2 - e.x1) * (latitude - e.y1) / (e.y2 - e.y1) + e.x1, false))"""


def _cell_index_expr(coordinate_expr: str) -> str:
    return f"floor({coordinate_expr} / power(4, _level))"


def join_points_to_polygons(
    points_df: DataFrame, polygons_df: DataFrame, ring_col: str
) -> DataFrame:
    """Join each point to every polygon that contains it under the even-odd rule.

    Points have a latitude and a longitude. ``ring_col`` is an array of vertices with the same fields, open or closed,
    in either winding order. Null or non-finite vertices are skipped, and rings with fewer than three match nothing.

    Both sides are mapped to a grid and equi-joined on the cell. The cell size is chosen per polygon, so polygons of any
    size cover a bounded number of cells, and each point is looked up once per grid level in use. Ray casting runs only
    for points in cells that an edge may cross.
    """
    cells_df = materialize(
        _resolve_non_boundary_cells(_explode_polygon_cells(polygons_df, ring_col)),
        "outline-cells",
    )
    levels = [level for (level,) in cells_df.select("_level").distinct().collect()]
    indexed_df = points_df.withColumn(
        "_level", F.explode(F.lit(levels).cast("array<int>"))
    )
    indexed_df = indexed_df.selectExpr(
        "*",
        f"{_cell_index_expr('latitude')} AS _row",
        f"{_cell_index_expr('longitude')} AS _column",
    )
    return (
        salted_join(indexed_df, cells_df, _CELL_KEYS)
        .where(f"_edges IS NULL OR {_IS_INSIDE_EXPR}")
        .drop(*_CELL_KEYS, "_edges")
    )


def _explode_polygon_cells(polygons_df: DataFrame, ring_col: str) -> DataFrame:
    """Return one row per polygon and bounding-box cell, with the edges that a ray from that cell can cross."""
    attribute_cols = [name for name in polygons_df.columns if name != ring_col]
    bounds_df = (
        polygons_df.selectExpr(
            *attribute_cols,
            f"{_FINITE_VERTICES_EXPR.format(ring=ring_col)} AS _corners",
        )
        .where("size(_corners) >= 3")
        .selectExpr(
            *attribute_cols,
            f"{_EDGES_EXPR} AS _edges",
            "array_min(_corners.latitude) AS _south",
            "array_max(_corners.latitude) AS _north",
            "array_min(_corners.longitude) AS _west",
            "array_max(_corners.longitude) AS _east",
        )
        .withColumn("_level", F.expr(_GRID_LEVEL_EXPR))
    )
    overlaps_row = f"_row BETWEEN {_cell_index_expr('least(e.y1, e.y2)')} AND {_cell_index_expr('greatest(e.y1, e.y2)')}"
    ray_may_cross = f"_column <= {_cell_index_expr('greatest(e.x1, e.x2)')}"
    return (
        bounds_df.withColumn(
            "_row",
            F.expr(
                f"explode(sequence({_cell_index_expr('_south')}, {_cell_index_expr('_north')}))"
            ),
        )
        .withColumn("_edges", F.expr(f"filter(_edges, e -> {overlaps_row})"))
        .withColumn(
            "_column",
            F.expr(
                f"explode(sequence({_cell_index_expr('_west')}, {_cell_index_expr('_east')}))"
            ),
        )
        .selectExpr(
            *attribute_cols,
            *_CELL_KEYS,
            f"filter(_edges, e -> {ray_may_cross}) AS _edges",
        )
    )


def _resolve_non_boundary_cells(cells_df: DataFrame) -> DataFrame:
    """Drop exterior cells and set ``_edges`` to null for interior cells.

    A cell that no edge touches is entirely inside or outside the polygon, so testing its center is enough.
    """
    flagged_df = cells_df.selectExpr(
        "*",
        f"exists(_edges, e -> {_cell_index_expr('least(e.x1, e.x2)')} <= _column) AS _on_border",
        "(_row + 0.5D) * power(4, _level) AS latitude",
        "(_column + 0.5D) * power(4, _level) AS longitude",
    )
    covering_df = flagged_df.where(f"_on_border OR {_IS_INSIDE_EXPR}")
    return covering_df.withColumn(
        "_edges", F.expr("if(_on_border, _edges, NULL)")
    ).select(cells_df.columns)
