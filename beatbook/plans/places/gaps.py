"""Imputation of missing location fields, so that the affected incidents need not be dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.concurrency import map_concurrently
from beatbook.operators.neighbors import find_nearest_neighbors
from beatbook.operators.quantiles import compute_exact_medians
from beatbook.operators.skew import salted_join
from beatbook.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]
AREA_COLUMNS = ["police_district", "analysis_neighborhood"]

_MEDIAN_BUCKET_DEGREES = 1e-5


def impute_locations(raw_df: DataFrame) -> DataFrame:
    """Impute each incident's coordinates, district and neighborhood, listing imputed columns in ``filled_columns``.

    A missing coordinate is filled with its column's median. An incident with both coordinates takes a missing district
    or neighborhood from the nearest incidents that have one; distance ties go to the most frequent value.
    """
    locations = raw_df.select("row_id", *COORDINATE_COLUMNS, *AREA_COLUMNS)
    location_counts = materialize(
        locations.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(*COORDINATE_COLUMNS, *AREA_COLUMNS)
        .count(),
        "spots",
    )

    # Join only the few incidents that have both coordinates and a missing area.
    is_missing_area = F.expr(" OR ".join(f"{name} IS NULL" for name in AREA_COLUMNS))
    is_imputable = is_missing_area & F.isnotnull("latitude") & F.isnotnull("longitude")
    imputable_df = materialize(locations.where(is_imputable), "gaps")
    for area_lookup in map_concurrently(
        raw_df.sparkSession,
        lambda name: _impute_area_from_neighbors(location_counts, name),
        AREA_COLUMNS,
    ):
        imputable_df = salted_join(
            imputable_df, area_lookup, COORDINATE_COLUMNS, "left"
        )
    locations = imputable_df.unionByName(
        locations.where(~is_imputable), allowMissingColumns=True
    )

    value_counts = (
        raw_df.unpivot([], COORDINATE_COLUMNS, "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    medians = dict(
        compute_exact_medians(
            value_counts, "name", "value", _MEDIAN_BUCKET_DEGREES
        ).collect()
    )
    fill_values = {
        name: F.lit(medians.get(name)).cast("double") for name in COORDINATE_COLUMNS
    }
    fill_values |= {name: F.col(f"nearest_{name}") for name in AREA_COLUMNS}
    imputed_names = [
        F.when(F.isnull(name) & fill_values[name].isNotNull(), name)
        for name in sorted(fill_values)
    ]
    columns = [
        F.coalesce(name, fill_value).alias(name)
        for name, fill_value in fill_values.items()
    ]
    return locations.select(
        "row_id", *columns, F.concat_ws(",", *imputed_names).alias("filled_columns")
    )


def _impute_area_from_neighbors(location_counts: DataFrame, column: str) -> DataFrame:
    """Return each coordinate pair where ``column`` is null, with the most frequent value among its nearest neighbors."""

    def build_distinct_points(df: DataFrame) -> DataFrame:
        point_columns = {
            "id": F.monotonically_increasing_id(),
            "point": F.array(*COORDINATE_COLUMNS),
        }
        return materialize(
            df.select(COORDINATE_COLUMNS).distinct().withColumns(point_columns),
            "positions",
        )

    known_df = location_counts.dropna(subset=[column])
    queries = build_distinct_points(location_counts.where(F.isnull(column)))
    candidates = build_distinct_points(known_df)
    area_counts = candidates.join(known_df, COORDINATE_COLUMNS).selectExpr(
        "id AS candidate", column, "count"
    )
    votes = (
        find_nearest_neighbors(queries, candidates, 1)
        .join(area_counts, "candidate")
        .groupBy(F.col("query").alias("id"), column)
    )
    most_frequent_area = F.min_by(column, F.struct(-F.col("votes"), column)).alias(
        f"nearest_{column}"
    )
    imputed_areas = (
        votes.agg(F.sum("count").alias("votes")).groupBy("id").agg(most_frequent_area)
    )
    return materialize(queries.join(imputed_areas, "id").drop("id", "point"), "guesses")
