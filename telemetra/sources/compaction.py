"""Merging the small files of a day-partitioned table that is still written to.

Merged files go to a hidden folder inside the table, and one small file then lists
which files they replace. That file appears at once or not at all, so
`read_compacted` finds either the old files or the merged ones. Replaced files are
left in place for readers that began earlier, and for plain readers of the folder,
who keep seeing the rows as they were written. `replaced_files` names them, to be
removed by the table's retention rule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.sources.sinks import exists

_MERGED, _LIST = "_merged", "_replaced"


def _place(path: str | Column) -> Column:
    """A file's place below the table's folder, the same in whatever way the folder is written."""
    return F.regexp_extract(path, rf"((?:{_MERGED}/)?day=[^/]+/.*)$", 1)


def _name(path: str) -> Column:
    return F.substring_index(path, "day=", -1)


def replaced_files(spark: SparkSession, table: str) -> DataFrame:
    """Files that merged ones stand for: `file`, and the `batch` that replaced it."""
    schema = "file string, batch string"
    if not exists(spark, f"{table}/{_LIST}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{_LIST}")


def current_files(spark: SparkSession, table: str) -> DataFrame:
    """Data files that hold the table's rows now: day, file, size, merged and path."""
    table = table.rstrip("/")
    # the list is read before the folders, so that no merged file is met without what it replaces
    replaced = spark.createDataFrame(replaced_files(spark, table).toArrow())
    found = None
    for folder in (table, f"{table}/{_MERGED}"):
        if exists(spark, folder):
            # names and sizes only; the content is not read
            files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select(
                _place("path").alias("file"), F.col("length").alias("size"), "path")
            found = files if found is None else found.unionByName(files)
    batch = F.regexp_extract("file", r"/batch=([^/]+)/", 1)
    live = found.withColumn("batch", batch).join(replaced.select("file"), "file", "left_anti")
    known = replaced.select("batch").distinct().withColumn("_known", F.lit(True))
    return live.join(known, "batch", "left").where("batch = '' or _known").select(
        F.regexp_extract("file", "day=([^/]+)/", 1).cast("date").alias("day"), "file", "size", (F.col("batch") != "").alias("merged"), "path")


def read_compacted(spark: SparkSession, table: str, files: DataFrame | None = None) -> DataFrame:
    """The rows of a table whose files may have been merged; `files` restricts it to some of them."""
    table = table.rstrip("/")
    paths = (current_files(spark, table) if files is None else files).select("merged", "path").toArrow().to_pylist()
    plain, merged = ([f["path"] for f in paths if f["merged"] is kind] for kind in (False, True))
    parts = [spark.read.option("basePath", base).parquet(*found)
             for base, found in ((table, plain), (f"{table}/{_MERGED}", merged)) if found]
    rows = parts[0].drop("batch", "bin")
    return rows if len(parts) == 1 else rows.unionByName(parts[1].drop("batch", "bin"))


def merge_small_files(spark: SparkSession, table: str, target_bytes: int = 134_217_728) -> int:
    """Merge files of fewer than half of `target_bytes` until each day has at most one; returns how many were replaced.

    Small files of a day are put together in order of size until they reach the target, so
    no merged file is much larger. Rows that are appended meanwhile are not touched.
    """
    table, n_replaced = table.rstrip("/"), 0
    while True:
        of_day = Window.partitionBy("day")
        small = current_files(spark, table).where(F.col("size") < target_bytes / 2).withColumn("_n", F.count("*").over(of_day)).where("_n > 1")
        before = F.coalesce(F.sum("size").over(of_day.orderBy("size", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        bins = small.withColumn("bin", F.floor(before / target_bytes)).withColumn("_n", F.count("*").over(Window.partitionBy("day", "bin"))).where("_n > 1")
        chosen = spark.createDataFrame(bins.select("day", "file", "size", "merged", "path", "bin").toArrow())
        n = chosen.count()
        if not n:
            return n_replaced
        batch = uuid.uuid4().hex
        # the end of a file's place is enough to tell it from others, and cheap to cut out for every row
        rows = read_compacted(spark, table, chosen).withColumn("_name", _name("_metadata.file_path"))
        tasks = chosen.select(_name("file").alias("_name"), "bin", (F.dense_rank().over(Window.orderBy("day", "bin")) - 1).alias("_task"))
        n_bins = chosen.select("day", "bin").distinct().count()
        (rows.join(F.broadcast(tasks), "_name").withColumn("batch", F.lit(batch)).repartitionById(n_bins, F.col("_task"))
         .drop("_name", "_task").write.mode("append").partitionBy("day", "batch", "bin").parquet(f"{table}/{_MERGED}"))
        chosen.select("file", F.lit(batch).alias("batch")).coalesce(1).write.mode("append").parquet(f"{table}/{_LIST}")
        n_replaced += n
