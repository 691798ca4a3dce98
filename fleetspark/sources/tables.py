"""Scans and sinks: Parquet tables, ping CSV files and daily file sets.

Every read declares its schema, so types never depend on inference, and
selects only what later stages need; Catalyst pushes the column list and the
filters into the file scan.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schema as S

DAILY_FILE_PATTERN = r"^gps_\d{8}\.csv$"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder with its declared schema."""
    declared = S.SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(tables_dir, name))


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def _csv_files(spark: SparkSession, paths, glob: str | None = None) -> list[str]:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return sorted(reader.text(paths).inputFiles())


def read_csv_by_header(spark: SparkSession, files: list[str], schema: T.StructType,
                       file_name_col: str | None = None) -> DataFrame:
    """Read CSV files with a header, binding columns by header name.

    A CSV scan applies one column order to every file, so files are grouped
    by their header line (read once per file, like a listing) and each group
    is scanned with the declared types in its own order.  Declared columns a
    group lacks become null, extra columns are dropped, and the groups are
    combined with ``unionByName``.  ``N/A`` stays text.  With
    ``file_name_col`` each row also carries the name of its file.
    """
    declared = {f.name: f for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        header = tuple(c.strip() for c in next(csv.reader([_first_line(spark, path)]), []))
        groups.setdefault(header, []).append(path)
    parts = []
    for header, paths in sorted(groups.items()):
        if not header:
            continue
        own = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header])
        df = spark.read.schema(own).option("header", True).option("mode", "PERMISSIVE").csv(paths)
        cols = [F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        if file_name_col:
            cols.append(F.col("_metadata.file_name").alias(file_name_col))
        parts.append(df.select(*cols))
    if not parts:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(file_name_col, F.lit(None).cast("string")) if file_name_col else empty
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_pings_csv(spark: SparkSession, paths, schema: T.StructType = S.PINGS) -> DataFrame:
    """Read ping CSV files (a file, folder or list) with the declared schema,
    binding columns by header name (see ``read_csv_by_header``)."""
    return read_csv_by_header(spark, _csv_files(spark, paths), schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a stage table or report as CSV with a header (overwrite by default)."""
    df.write.mode(mode).option("header", True).csv(path)


def daily_file_name(day: dt.date) -> str:
    return f"gps_{day:%Y%m%d}.csv"


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def select_days(pings: DataFrame, first_day=None, last_day=None, source_col: str = "data_source") -> DataFrame:
    """Keep rows whose daily file (``gps_YYYYMMDD.csv``) lies in an inclusive day range.

    Days without a file are simply absent.  File names sort like their dates,
    so the range is a plain string range that Parquet row-group statistics can
    prune.
    """
    first_day, last_day = _as_date(first_day), _as_date(last_day)
    src = F.col(source_col)
    cond = src.rlike(DAILY_FILE_PATTERN)
    if first_day is not None:
        cond = cond & (src >= F.lit(daily_file_name(first_day)))
    if last_day is not None:
        cond = cond & (src <= F.lit(daily_file_name(last_day)))
    return pings.where(cond)


def read_daily_csv_dir(spark: SparkSession, directory: str, first_day=None, last_day=None) -> DataFrame:
    """Read the daily ping CSV files of a folder for a day range (UNION ALL).

    Files are chosen by name (``gps_YYYYMMDD.csv``) before any is opened;
    columns bind by header name.  ``data_source`` is filled from the file
    name when the files do not carry it.
    """
    first_day, last_day = _as_date(first_day), _as_date(last_day)
    lo = daily_file_name(first_day) if first_day else None
    hi = daily_file_name(last_day) if last_day else None
    files = []
    for path in _csv_files(spark, directory, "gps_*.csv"):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if re.match(DAILY_FILE_PATTERN, name) and (lo is None or name >= lo) and (hi is None or name <= hi):
            files.append(path)
    df = read_csv_by_header(spark, files, S.PINGS, file_name_col="_file")
    return df.withColumn("data_source", F.coalesce(F.col("data_source"), F.col("_file"))).drop("_file")


def read_city_files(spark: SparkSession, directory: str, city: str, days: Collection[int] | None = None) -> DataFrame:
    """Read a city's ping files ``<city>_Day_<DD>.csv`` of the given days of the month (all by default).

    Missing files are skipped.
    """
    name = re.compile(rf"{re.escape(city)}_Day_(\d\d)\.csv$")
    found = {path: name.match(path.rsplit("/", 1)[-1]) for path in _csv_files(spark, directory, "*_Day_*.csv")}
    return read_csv_by_header(spark, [path for path, m in found.items() if m and (days is None or int(m[1]) in days)], S.PINGS)


def load_places(spark: SparkSession, tables_dir: str):
    """Points of interest (``poi_seq, lat, lng, type``) and targets
    (``target_seq, Target, latitude, longitude``); descriptive text is dropped."""
    pois = read_table(spark, tables_dir, "pois").select("poi_seq", "lat", "lng", "type")
    targets = read_table(spark, tables_dir, "targets").select("target_seq", "Target", "latitude", "longitude")
    return pois, targets


def day_range_of_names(names) -> tuple[dt.date, dt.date] | None:
    days = sorted(
        dt.date(int(m.group(1)[:4]), int(m.group(1)[4:6]), int(m.group(1)[6:]))
        for n in names if (m := re.match(r"^gps_(\d{8})\.csv$", n))
    )
    return (days[0], days[-1]) if days else None
