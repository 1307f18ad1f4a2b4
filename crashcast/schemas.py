"""Schemas of the warehouse tables, the feed and the model table.

The warehouse tables are fixed: feed records are conformed to them (unknown
keys dropped, absent keys NULL) and the schema never evolves.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<DOUBLE>": T.ArrayType(T.DoubleType()),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """Builds a schema from ``name TYPE, ...`` without needing a session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip().upper()], True))
    return T.StructType(fields)


CRASHES = _struct(
    "collision_id BIGINT, crash_date DATE, crash_time STRING, borough STRING, zip_code STRING, "
    "latitude DOUBLE, longitude DOUBLE, on_street_name STRING, number_of_persons_injured BIGINT, "
    "number_of_persons_killed BIGINT, contributing_factor_vehicle_1 STRING, vehicle_type_code1 STRING"
)

PERSON = _struct(
    "unique_id BIGINT, collision_id BIGINT, crash_date DATE, crash_time STRING, person_id STRING, "
    "person_type STRING, person_injury STRING, vehicle_id BIGINT, person_age BIGINT, ejection STRING, "
    "emotional_status STRING, bodily_injury STRING, position_in_vehicle STRING, safety_equipment STRING, "
    "ped_location STRING, ped_action STRING, complaint STRING, ped_role STRING, "
    "contributing_factor_1 STRING, contributing_factor_2 STRING, person_sex STRING"
)

PREDICTIONS = _struct("cutoff DATE, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE")

FORECAST_ROW = _struct("ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE")

SERIES_POINTS = _struct("series STRING, ds DATE, y BIGINT")

SCORE_REQUESTS = _struct("request_id BIGINT, received_at TIMESTAMP, feature_1 STRING")

FEED_PAGES = _struct(
    "dataset STRING, request_day DATE, page INT, fetched_at TIMESTAMP, status INT, body STRING"
)

FEED_RECORD = _struct(
    "dataset STRING, request_day DATE, page INT, fetched_at TIMESTAMP, record_no INT, record STRING"
)

REJECTED_RECORD = _struct(
    "dataset STRING, request_day DATE, page INT, fetched_at TIMESTAMP, record_no INT, record STRING, "
    "failed_columns ARRAY<STRING>"
)

LOAD_REPORT = _struct(
    "request_day DATE, loaded BOOLEAN, rows_valid BIGINT, rows_rejected BIGINT, http_status INT"
)

# Daily figures of the dashboard; the stored table adds the month.
DASHBOARD_DAILY = _struct(
    "crash_date DATE, crashes BIGINT, people_involved BIGINT, yhat BIGINT, lower_bound DOUBLE, "
    "upper_bound DOUBLE, delta BIGINT"
)

# Model rows, one per series; the series key columns come first.
MODEL_FIELDS = _struct(
    "status STRING, n BIGINT, start DATE, span_days INT, y_scale DOUBLE, k DOUBLE, m DOUBLE, "
    "sigma DOUBLE, changepoints ARRAY<DOUBLE>, delta ARRAY<DOUBLE>, weekly ARRAY<DOUBLE>, "
    "yearly ARRAY<DOUBLE>"
)

# The target table of each feed dataset.
DATASET_SCHEMAS = {"crashes": CRASHES, "person": PERSON}

# The column that identifies a record of each feed dataset.
DATASET_KEYS = {"crashes": "collision_id", "person": "unique_id"}


def model_schema(keys: T.StructType | None = None) -> T.StructType:
    """Model row schema with the given key fields in front."""
    fields = list(keys.fields) if keys is not None else []
    return T.StructType(fields + list(MODEL_FIELDS.fields))
