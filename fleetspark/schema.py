"""Declared schemas and column names of the fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PINGS = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("gpsTime", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("deviceSpeed", T.DoubleType()),
    T.StructField("ignition", T.BooleanType()),
    T.StructField("orientation", T.DoubleType()),
    T.StructField("vehicleClass", T.IntegerType()),
    T.StructField("makerDescription", T.StringType()),
    T.StructField("modelDescription", T.StringType()),
    T.StructField("data_source", T.StringType()),
])

SITE_PINGS = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("gpsTime", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("deviceSpeed", T.DoubleType()),
])

FEATURE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("deviceSpeed", T.DoubleType()),
    T.StructField("orientation", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ignition", T.BooleanType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("state", T.StringType()),
])

POIS = T.StructType([
    T.StructField("poi_seq", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])

TARGETS = T.StructType([
    T.StructField("target_seq", T.LongType()),
    T.StructField("Target", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("capacity", T.StringType()),
    T.StructField("operating_hours", T.StringType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("deviceId", T.StringType()),
    T.StructField("unit_no", T.LongType()),
    T.StructField("gpsTime", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SCHEMAS = {
    "pings": PINGS,
    "site_pings": SITE_PINGS,
    "feature_rows": FEATURE_ROWS,
    "receipts": RECEIPTS,
    "pois": POIS,
    "targets": TARGETS,
}

# Order of pings within a device: time, then position and speed, so that
# equal timestamps still give one stable order.
TRACK_ORDER = ["gpsTime", "latitude", "longitude", "deviceSpeed"]

# Columns that only help the labelling and are dropped before publishing.
HELPER_COLUMNS = ["non_move", "state_group", "makerDescription", "modelDescription"]


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, when the plan is built, if required columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
