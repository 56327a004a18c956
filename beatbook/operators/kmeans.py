"""Lloyd's k-means in two dimensions with explicit initial centers, which Spark ML's estimator does not support."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.sources.literals import array_literal
from beatbook.sources.scratch import materialize


class Center(NamedTuple):
    """A cluster's name, position and number of points."""

    name: str
    latitude: float
    longitude: float
    size: int = 0


def refine_centers(
    points_df: DataFrame, centers: list[Center], max_iterations: int
) -> list[Center]:
    """Move each center to the mean of its assigned points until convergence or ``max_iterations``.

    Distance is in squared degrees, ties are broken by ascending name, and empty clusters keep their centers. Points are
    pre-aggregated by position once; each iteration is then a single aggregation that returns one row per center.
    """
    centers = sorted(centers)
    if not centers:
        return []
    positions_df = materialize(
        points_df.groupBy("latitude", "longitude").count(), "positions"
    )
    for _ in range(max_iterations):
        previous = centers
        centers = _update_centers(positions_df, centers)
        if centers == previous:
            break
    return centers


def _update_centers(positions_df: DataFrame, centers: list[Center]) -> list[Center]:
    # Passing the centers through explode makes them data rather than constants, so all iterations reuse one codegen stage.
    coordinates = [
        degrees for center in centers for degrees in (center.latitude, center.longitude)
    ]
    offset_exprs = [
        (f"(latitude - c[{2 * i}])", f"(longitude - c[{2 * i + 1}])")
        for i in range(len(centers))
    ]
    distance_exprs = ", ".join(f"{dy} * {dy} + {dx} * {dx}" for dy, dx in offset_exprs)
    means_df = (
        positions_df.withColumn(
            "c", F.explode(array_literal([coordinates], "array<double>"))
        )
        .selectExpr("*", f"array({distance_exprs}) AS distances")
        .groupBy(F.expr("array_position(distances, array_min(distances)) - 1"))
        .agg(
            F.expr("sum(latitude * count) / sum(count)"),
            F.expr("sum(longitude * count) / sum(count)"),
            F.expr("sum(count)"),
        )
    )
    updated_centers = [center._replace(size=0) for center in centers]
    for index, latitude, longitude, size in means_df.collect():
        updated_centers[index] = Center(centers[index].name, latitude, longitude, size)
    return updated_centers
