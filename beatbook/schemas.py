"""Explicit schemas for every layer. Nothing in the library infers a schema from data.

An incident passes through four layers::

    staging (35 string fields) -> typed (27 columns) -> raw (times as milliseconds) -> clean (rows with coordinates)
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types. The inverse of :func:`schema_of`."""
    return {field.name: field.dataType for field in schema}


def alter_schema(
    schema: StructType, *, drop: tuple[str, ...] = (), **changes: DataType
) -> StructType:
    """Copy ``schema``, retyping existing columns in position, appending new ones and removing those in ``drop``."""
    columns = columns_of(schema) | changes
    return schema_of(
        **{name: data_type for name, data_type in columns.items() if name not in drop}
    )


# The fields of the publisher's CSV files, in file order. The last eight are area codes that are dropped on load.
CSV_FIELDS = (
    "incident_datetime",
    "incident_date",
    "incident_time",
    "incident_year",
    "incident_day_of_week",
    "report_datetime",
    "row_id",
    "incident_id",
    "incident_number",
    "cad_number",
    "report_type_code",
    "report_type_description",
    "filed_online",
    "incident_code",
    "incident_category",
    "incident_subcategory",
    "incident_description",
    "resolution",
    "intersection",
    "cnn",
    "police_district",
    "analysis_neighborhood",
    "supervisor_district",
    "supervisor_district_2012",
    "latitude",
    "longitude",
    "point",
    "neighborhoods",
    "esncag_boundary",
    "central_market_boundary",
    "civic_center_boundary",
    "hsoc_zones",
    "iin_areas",
    "current_supervisor_dist",
    "current_police_dist",
)

CSV_RECORD = schema_of(**dict.fromkeys(CSV_FIELDS, TEXT))

CSV_FILES = schema_of(file_id=BIGINT, file_name=TEXT, content=TEXT)

STAGING = schema_of(record_no=BIGINT, **columns_of(CSV_RECORD))

TYPED = schema_of(
    row_id=BIGINT,
    incident_datetime=TIMESTAMP_NTZ,
    incident_date=DATE,
    incident_time=TEXT,
    incident_year=SMALLINT,
    incident_day_of_week=TEXT,
    report_datetime=TIMESTAMP_NTZ,
    incident_id=BIGINT,
    incident_number=BIGINT,
    cad_number=BIGINT,
    report_type_code=TEXT,
    report_type_description=TEXT,
    filed_online=BOOLEAN,
    incident_code=INT,
    incident_category=TEXT,
    incident_subcategory=TEXT,
    incident_description=TEXT,
    resolution=TEXT,
    intersection=TEXT,
    cnn=BIGINT,
    police_district=TEXT,
    analysis_neighborhood=TEXT,
    supervisor_district=SMALLINT,
    supervisor_district_2012=SMALLINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    point=TEXT,
)

# The typed schema as exported from a database, with SMALLINT columns widened to INT.
WIDENED = alter_schema(
    TYPED, incident_year=INT, supervisor_district=INT, supervisor_district_2012=INT
)

RAW = alter_schema(
    WIDENED,
    incident_datetime=BIGINT,
    incident_date=BIGINT,
    incident_time=BIGINT,
    report_datetime=BIGINT,
)

# Alternative export format that stores milliseconds and the online flag as strings.
RAW_TEXT = alter_schema(
    RAW,
    incident_datetime=TEXT,
    incident_date=TEXT,
    incident_time=TEXT,
    report_datetime=TEXT,
    filed_online=TEXT,
)

CLEAN = alter_schema(WIDENED, drop=("point",))

UPDATES = schema_of(update_id=BIGINT, exported_at=TIMESTAMP_NTZ, **columns_of(RAW))

# Input features shown alongside a prediction.
PREDICTION_CONTEXT = schema_of(
    hour=INT, day_of_week=INT, police_district=TEXT, latitude=DOUBLE, longitude=DOUBLE
)

PREDICTION_LOG = schema_of(
    run_id=BIGINT,
    model=TEXT,
    label=INT,
    prediction=INT,
    **columns_of(PREDICTION_CONTEXT)
)

SAMPLE_PREDICTIONS = schema_of(
    actual_category=TEXT, predicted_category=TEXT, **columns_of(PREDICTION_CONTEXT)
)

MODEL_RUNS = schema_of(
    run_id=BIGINT,
    finished_at=TIMESTAMP_NTZ,
    class_names=ArrayType(TEXT),
    metrics_json=TEXT,
)

DISTRICT_CENTROIDS = schema_of(police_district=TEXT, latitude=DOUBLE, longitude=DOUBLE)

ZONES = schema_of(
    zone_id=BIGINT,
    zone_name=TEXT,
    layer=TEXT,
    ring=ArrayType(schema_of(latitude=DOUBLE, longitude=DOUBLE)),
)
