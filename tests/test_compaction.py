"""Small files are merged without changing a row, also while the table is written to."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from telemetra.sources.compaction import current_files, merge_small_files, read_compacted, replaced_files


def _rows(df) -> Counter:
    return Counter(map(repr, df.select("day", "id", "value", "text").collect()))


def test_each_day_keeps_at_most_one_small_file(spark, scratch):
    table, target = f"{scratch}/table", 200_000
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 3).cast("int"))
    rows = spark.range(24_000).select("id", F.when(F.col("id") % 7 == 0, float("nan")).otherwise(F.col("id") / 2).alias("value"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("text"), day.alias("day"))
    rows = rows.unionByName(rows.where("id < 5"))
    append = lambda df: df.coalesce(1).write.mode("append").partitionBy("day").parquet(table)
    for n in range(8):
        append(rows.where(F.floor(F.col("id") / 3) % 8 == n))
    earlier = read_compacted(spark, table)
    assert merge_small_files(spark, table, target) >= 24
    assert _rows(read_compacted(spark, table)) == _rows(rows) == _rows(earlier) == _rows(spark.read.parquet(table))
    files = current_files(spark, table).collect()
    small = Counter(f.day for f in files if f.size < target / 2)
    assert len(files) > 3 and max(small.values(), default=0) <= 1 and max(f.size for f in files) <= 2 * target
    assert merge_small_files(spark, table, target) == 0

    more = rows.where("id < 30").withColumn("id", -F.col("id"))
    append(more)
    append(more)
    assert merge_small_files(spark, table, target) >= 6
    assert _rows(read_compacted(spark, table)) == _rows(rows.unionByName(more).unionByName(more))
    assert not {f.file for f in current_files(spark, table).collect()} & {f.file for f in replaced_files(spark, table).collect()}


def test_each_merged_file_has_a_task_of_its_own(spark, scratch):
    rows = spark.range(240).withColumn("day", F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 12).cast("int")))
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("day").parquet(f"{scratch}/table")
    assert merge_small_files(spark, f"{scratch}/table") == 24
    tasks = [re.search(r"/part-(\d+)", f.file)[1] for f in current_files(spark, f"{scratch}/table").collect()]
    assert len(tasks) == len(set(tasks)) == 12 and read_compacted(spark, f"{scratch}/table").count() == 480
