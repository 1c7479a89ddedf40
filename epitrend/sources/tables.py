"""Input tables of a release job.

Every table lives as Parquet under one root folder, ``<root>/<name>.parquet``
(a single file or a folder of part files).  Each table declares the columns
the jobs rely on; they are checked when the plan is analysed, so a missing
column fails before any data is read, and extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each job relies on, with their Spark types.
REQUIRED = {
    "run_metadata": {
        "path": "string",
        "job_id": "string",
        "task_id": "string",
        "disease": "string",
        "geo_value": "string",
        "production_date": "date",
        "report_date": "date",
        "run_at": "string",
        "created_at": "timestamp_ntz",
    },
    "samples": {
        "job_id": "string",
        "task_id": "string",
        "geo_value": "string",
        "disease": "string",
        "reference_date": "date",
        "time": "int",
        "_variable": "string",
        "_chain": "int",
        "_iteration": "int",
        "_draw": "int",
        "value": "double",
    },
    "summaries": {
        "job_id": "string",
        "task_id": "string",
        "geo_value": "string",
        "disease": "string",
        "_variable": "string",
        "time": "int",
        "reference_date": "date",
        "value": "double",
        "_lower": "double",
        "_upper": "double",
        "_width": "double",
    },
    "observations": {
        "report_date": "date",
        "reference_date": "date",
        "geo_value": "string",
        "disease": "string",
        "metric": "string",
        "facility_id": "bigint",
        "value": "bigint",
    },
    "index_versions": {
        "version": "string",
        "created_at": "timestamp_ntz",
        "release_date": "date",
        "run_date": "date",
    },
    "exclusions": {
        "exclusion_id": "bigint",
        "release_date": "date",
        "geo_value": "string",
        "disease": "string",
        "reference_date": "date",
        "entered_at": "timestamp_ntz",
    },
    "locations": {
        "location_id": "bigint",
        "geo_value": "string",
        "name": "string",
        "is_national": "boolean",
    },
}


def required_columns(name: str) -> dict[str, str]:
    return dict(REQUIRED[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table as it is now and check its required columns.

    Columns whose stored type differs from the declared one (for example a
    dictionary-encoded category, or an INT count) are cast at this boundary;
    everything else passes through unchanged.
    """
    return _read_checked(spark, table_path(root, name), name)


def _read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.parquet(path)
    want = REQUIRED.get(name)
    if not want:
        return df
    have = dict(df.dtypes)
    missing = [c for c in want if c not in have]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
    casts = {c: _convert(df[c], have[c], t) for c, t in want.items() if have[c] != t}
    return df.withColumns(casts) if casts else df


def _convert(col: Column, have: str, want: str) -> Column:
    """Cast a stored column to its declared type.

    An instant stored with a zone (``timestamp``) becomes its UTC wall-clock
    time, whatever the session's time zone.
    """
    if have == "timestamp" and want == "timestamp_ntz":
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)
    return col.cast(want)
