"""Streams with state per series equal their batch results, also with late points and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of
from telemetra.plans.alerts import state_transitions
from telemetra.streaming import series_state

# the order in which parts of the table land: by day, oldest last, each with some points of all other days
PARTS = ["ts >= '2026-11-06' OR frame_id % 7 = 0", "ts BETWEEN '2026-11-03' AND '2026-11-07'", "true"]


def test_transitions_with_late_points_and_restarts(spark, small, scratch):
    points = spark.read.parquet(f"{small}/metric_points.parquet").where("metric_name LIKE '%_info'")
    for i, part in enumerate(PARTS):
        points.where(part).repartition(2).write.parquet(f"{scratch}/src/{i}")
        series_state.run_state_transitions(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/ckpt", points.schema, keep_days=30, max_files_per_trigger=1)
    got = series_state.read_state_transitions(spark, f"{scratch}/out")
    assert rows_of(got.toPandas()) == rows_of(state_transitions(spark, small).toPandas())


def test_points_older_than_what_is_kept_change_nothing(spark, scratch):
    schema = ("ts timestamp, frame_id long, ordinal int, node_id string, encoding_path string, metric_name string, info_value string, "
              "keys array<struct<key:string,value:string>>")
    land = lambda i, rows: spark.createDataFrame([(None, f, 0, "n", "p", "state_info", text, []) for f, text in rows], schema).withColumn(
        "ts", F.timestamp_micros(F.col("frame_id") * 86_400_000_000)).write.parquet(f"{scratch}/src/{i}")
    seen = []
    for i, rows in enumerate([[(1, "a"), (2, "a"), (10, "b")], [(1, "a"), (3, None), (0, "x"), (11, "b")], [(9, "c"), (1, "z")]]):
        land(i, rows)
        series_state.run_state_transitions(spark, f"{scratch}/src/*", f"{scratch}/out", f"{scratch}/ckpt", spark.read.parquet(f"{scratch}/src/0").schema)
        seen.append(sorted((r.ts.day, r.from_state, r.to_state) for r in series_state.read_state_transitions(spark, f"{scratch}/out").collect()))
    # days count from 2 January; the point of day 2 is the last one before the three kept days
    assert seen == [[(11, "a", "b")], [(4, "a", None), (11, None, "b")], [(4, "a", None), (10, None, "c"), (11, "c", "b")]]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_outages_equal_their_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(series_state.switch_outages(spark, folder), duck(folder), series_state.SWITCH_OUTAGES_SQL)


def test_outages_with_late_points_and_restarts(spark, small, scratch):
    points = spark.read.parquet(f"{small}/metric_points.parquet", f"{small}/device_points.parquet")
    for i, part in enumerate(PARTS):
        points.where(part).repartition(2).write.parquet(f"{scratch}/src/{i}")
        series_state.run_switch_outages(spark, [f"{scratch}/src/*"], f"{scratch}/out", f"{scratch}/ckpt", points.schema, max_files_per_trigger=1)
    assert_same(series_state.read_switch_outages(spark, f"{scratch}/out"), duck(small), series_state.SWITCH_OUTAGES_SQL)
