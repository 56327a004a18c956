"""Readers for the named input datasets. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.sources import filesystem
from beatbook.sources.deliveries import Delivery

DATASETS = {
    "incident_csv_files": schemas.CSV_FILES,
    "incident_staging": schemas.STAGING,
    "incidents_typed": schemas.TYPED,
    "incidents_raw": schemas.RAW,
    "incidents_raw_text": schemas.RAW_TEXT,
    "incident_updates": schemas.UPDATES,
    "prediction_log": schemas.PREDICTION_LOG,
    "model_runs": schemas.MODEL_RUNS,
    "district_centroids": schemas.DISTRICT_CENTROIDS,
    "zone_boundaries": schemas.ZONES,
}

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 * 2**30


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` with its declared schema. Raises ``FileNotFoundError`` if it is missing."""
    return read_files(spark, dataset_path(data_dir, name), DATASETS[name])


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet file or directory at ``path``. Raises ``FileNotFoundError`` if it is missing."""
    return spark.read.schema(schema).parquet(filesystem.require_path(spark, path))


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read the CSV delivery stored in the ``incident_csv_files`` dataset."""
    return Delivery.from_contents(read_dataset(spark, data_dir, "incident_csv_files"))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` as a file stream with its declared schema."""
    filesystem.require_path(spark, dataset_path(data_dir, name))
    # The file stream source rejects a plain path to a single file; a glob pattern works for files and directories.
    return stream_files(spark, dataset_path(data_dir, f"{{{name}}}"), DATASETS[name])


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(path)
    )
