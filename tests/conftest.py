"""Shared Spark session and helpers for building small report tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pyspark.sql import types as T

from roadwatch.schema import POSITION_REPORT


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("roadwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


RUN_DAY = dt.datetime(2026, 3, 2)


def reports_df(spark, text: str, arrived_step_s: int = 1):
    """Report table from CSV lines of the eight fields; ``arrived`` follows line order."""
    rows = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        vals = [None if v == "" else int(v) for v in line.split(",")]
        rows.append((*vals, RUN_DAY + dt.timedelta(seconds=i * arrived_step_s)))
    schema = T.StructType([*POSITION_REPORT.fields, T.StructField("arrived", T.TimestampType())])
    return spark.createDataFrame(rows, schema)


def rows_of(df, cols=None):
    """Result rows as a sorted list of tuples, for multiset comparison."""
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def csv_rows(text: str, types):
    """Expected rows from CSV lines, converting each field with ``types``."""
    out = []
    for line in text.strip().splitlines():
        out.append(tuple(t(v) for t, v in zip(types, line.split(","))))
    return sorted(out)
