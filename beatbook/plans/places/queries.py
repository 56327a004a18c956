"""Named spatial queries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.places import corners, gaps, hotspots
from beatbook.plans.warehouse.clean import read_clean
from beatbook.sources.datasets import read_dataset


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fine-grained incident density grid with the top category of each cell."""
    return hotspots.build_density_grid(read_clean(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into hotspots of arbitrary shape."""
    return hotspots.merge_dense_cells(read_clean(spark, data_dir))


def hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident cluster centers, starting from the district centroids, to guide resource placement."""
    return hotspots.refine_centroids(
        read_clean(spark, data_dir), read_dataset(spark, data_dir, "district_centroids")
    )


def zone_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and resolved incidents in each externally defined zone."""
    return hotspots.count_in_zones(
        read_clean(spark, data_dir), read_dataset(spark, data_dir, "zone_boundaries")
    )


def top_intersections_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten intersections of each district and their share of its incidents."""
    return corners.get_top_intersections(read_clean(spark, data_dir))


def recent_incidents_at_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents at its intersection in the preceding week, to find repeat locations."""
    return corners.compute_recent_activity(
        read_dataset(spark, data_dir, "incidents_raw")
    )


def approx_busy_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter intersections with their approximate incident counts."""
    return corners.estimate_frequent_intersections(read_clean(spark, data_dir))


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident's location, imputing missing coordinates by median and areas by nearest neighbor."""
    return gaps.impute_locations(read_dataset(spark, data_dir, "incidents_raw"))
