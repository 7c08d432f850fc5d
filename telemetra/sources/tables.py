"""Readers for the stored tables of a telemetry lake.

Every reader takes the folder that holds the tables and reads one Parquet
dataset from it, so filters and column selections written later in a query
reach the scan (`PushedFilters`, pruned `ReadSchema`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POINTS = "metric_points"
DEVICES = "device_points"
FRAMES = "mdt_frames"
CAPTURE = "capture_lines"
LOG = "receiver_log"
REGISTRY = "subscription_registry"
RULES = "alert_rules"
MODELS = "yang_sources"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POINTS)


def receiver_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY)


def alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RULES)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream a dataset that may be a single file.

    A file source streams a folder; a single landed file is streamed as its
    folder with a name filter, so new files of the same name pattern are
    picked up too.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None
