"""Test data builders. All incidents, places and texts are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.sources.datasets import DATASETS, dataset_path
from beatbook.sources.literals import create_literal_df


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    since_epoch = datetime.fromisoformat(timestamp).replace(
        tzinfo=UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(milliseconds=1)


def incident(row_id: int, **changes) -> dict:
    """Build an incident in the raw schema, with ``changes`` overriding the defaults."""
    return {
        "row_id": row_id,
        "incident_datetime": to_epoch_millis("2021-03-09 19:05:00"),
        "incident_date": to_epoch_millis("2021-03-09"),
        "incident_time": to_epoch_millis("1970-01-01 19:05:00"),
        "incident_year": 2021,
        "incident_day_of_week": "Tuesday",
        "report_datetime": to_epoch_millis("2021-03-10 08:00:00"),
        "incident_id": row_id,
        "incident_number": row_id,
        "cad_number": None,
        "report_type_code": "II",
        "report_type_description": "Initial",
        "filed_online": False,
        "incident_code": 6244,
        "incident_category": "Theft",
        "incident_subcategory": "Bicycle",
        "incident_description": "Taken from a rack",
        "resolution": "Open or Active",
        "intersection": "ELM ST \\ OAK ST",
        "cnn": 100,
        "police_district": "Harbor",
        "analysis_neighborhood": "Old Town",
        "supervisor_district": 3,
        "supervisor_district_2012": 4,
        "latitude": 37.7511,
        "longitude": -122.4211,
        "point": "POINT (-122.4211 37.7511)",
    } | changes


def typed_incident(row_id: int, **changes) -> dict:
    """Build an incident in the typed schema, with a timestamp that falls in a DST gap in some time zones."""
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 123_456)
    time_fields = {
        "incident_datetime": timestamp,
        "incident_date": timestamp.date(),
        "report_datetime": None,
    }
    return incident(row_id, incident_time="02:30:00", **time_fields) | changes


def update(update_id: int, row_id: int, **changes) -> dict:
    """Build a daily export row."""
    return {
        "update_id": update_id,
        "exported_at": datetime(2021, 3, 11),
        **incident(row_id),
    } | changes


def fields(row_id: object, **changes) -> dict:
    """Build the default incident as the 35 string fields of a CSV record."""
    string_fields = {
        name: None if value is None else str(value)
        for name, value in incident(1).items()
    }
    formatted_fields = {
        "row_id": None if row_id is None else str(row_id),
        "incident_datetime": "2021/03/09 07:05:00 PM",
        "incident_date": "2021/03/09",
        "incident_time": "19:05",
        "report_datetime": "2021/03/10 08:00:00 AM",
    }
    return (
        dict.fromkeys(schemas.CSV_FIELDS) | string_fields | formatted_fields | changes
    )


def staged_record(record_no: int, row_id: object, **changes) -> dict:
    """Build a staging table record with the given record number."""
    return {"record_no": record_no, **fields(row_id, **changes)}


def csv_text(records: Iterable[Iterable], line_terminator: str = "\n") -> str:
    """Render CSV text with the standard header. Each record is a sequence of values or a result of :func:`fields`."""
    lines = []
    for record in (schemas.CSV_FIELDS, *records):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            record.values() if isinstance(record, dict) else record
        )
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def create_df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return create_literal_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(ddl))


def write_parquet(path: Path | str, rows: Iterable[dict], schema: StructType) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a data folder with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in DATASETS.items():
        write_parquet(dataset_path(str(folder), name), tables.get(name, ()), schema)
    return str(folder)
