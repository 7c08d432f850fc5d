"""Lists and keys of paths, and running counts over ranges, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telemetra.operators.catalog import ancestor_keys, match_lists, seed_leaves, seed_lists
from telemetra.operators.convert import annotate
from telemetra.operators.running import in_ranges
from telemetra.plans.health import active_connections

LISTS = [("m", "/a/b", ["outer"]), ("m", "/a/b/c/d", ["long"]), ("m", "/c/d", ["short"]), ("m", "/d", ["shortest"]), ("other", "/a/b/c", ["no"]),
         ("m", "/x", ["k1"]), ("m", "/x", ["k2"])]


def test_the_longest_list_wins(spark):
    lists = spark.createDataFrame(LISTS, "module string, list_path string, keys array<string>")
    paths = ["/a/b/c", "/a/b/c/d/e", "/top/c/d", "/ab/c", "/x/y", "/"]
    rows = [("m", p) for p in paths] + [("m", "/x/y"), (None, "/a/b")]
    got = {(r.module, r.path): (r.list_path, r["keys"]) for r in match_lists(spark.createDataFrame(rows, "module string, path string"), lists).collect()}
    assert got == {("m", "/a/b/c"): ("/a/b", ["outer"]), ("m", "/a/b/c/d/e"): ("/a/b/c/d", ["long"]), ("m", "/top/c/d"): ("/c/d", ["short"]),
                   ("m", "/ab/c"): ("/ab/c", []), ("m", "/x/y"): ("/x", ["k2"]), ("m", "/"): ("/", []), (None, "/a/b"): ("/a/b", [])}


def test_keys_of_all_lists_above(spark):
    lists = spark.createDataFrame(LISTS[:2], "module string, list_path string, keys array<string>")
    rows = [("m", "/a/b/c/d/e"), ("m", "/a/x"), ("unknown", "/neighbors/neighbor/count")]
    got = {r.path: (r.list_path, r["keys"]) for r in ancestor_keys(spark.createDataFrame(rows, "module string, path string"), lists).collect()}
    assert got == {"/a/b/c/d/e": ("/a/b/c/d", ["outer", "long"]), "/a/x": (None, []), "/neighbors/neighbor/count": ("/neighbors/neighbor", ["address"])}


def test_key_flags_with_and_without_a_module(spark):
    common = ["name", "id", "index", "interface-name", "neighbor-id", "router-id"]
    rows = [("a/b", n) for n in [*common, "keys.name", "names", "count"]] + [("m:a/b", "outer"), ("m:a/b", "name")]
    leaves = spark.createDataFrame([(p, n.split(".")[-1], n, "net." + n, "string") for p, n in rows],
                                   "encoding_path string, name string, path string, metric_name string, kind string")
    lists = spark.createDataFrame(LISTS[:1], "module string, list_path string, keys array<string>")
    got = annotate(leaves, lists, seed_leaves(spark)).where("is_key").select("encoding_path", "path").collect()
    assert sorted(map(tuple, got)) == sorted([("a/b", n) for n in common] + [("m:a/b", "outer")])


def test_numbers_of_every_module_have_a_type_and_the_class_they_are_stored_with(spark, small):
    columns = ["yang_module", "encoding_path", "metric_name", "kind", "info_value"]
    pts = spark.read.parquet(f"{small}/metric_points.parquet", f"{small}/device_points.parquet").select(*columns).where("info_value is null").distinct()
    leaves = pts.select("encoding_path", F.col("kind").alias("stored"), "metric_name", F.substring_index("metric_name", ".", -1).alias("name"),
                        F.lit("double").alias("kind"), F.col("metric_name").alias("path"))
    got = annotate(leaves, seed_lists(spark), seed_leaves(spark)).select("yang_module", "name", "data_type", "stored", "kind").distinct().collect()
    assert not [r for r in got if r.data_type and r.stored != r.kind]
    typed = {r.yang_module for r in got if r.data_type}
    assert len(typed) > 20 and {r.yang_module for r in got} - typed <= {"Netos-vlan-oper"}


def test_a_busy_hour_is_spread_over_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = spark.range(4000).select(
            F.timestamp_seconds(F.lit(1_000_000) + F.col("id") % 900).alias("ts"), F.when(F.col("id") % 2 == 0, "open").otherwise("close").alias("event"),
            F.concat(F.lit("10.0.0."), (F.col("id") % 4).cast("string")).alias("peer"))
        sizes = [r["count"] for r in in_ranges(log, ["ts", "peer"]).groupBy("range").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 1000
        log.write.parquet(f"{scratch}/receiver_log.parquet")
        got = sorted(active_connections(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total, by_peer = 0, {}
    rows = sorted((r.ts, r.peer, r.event) for r in log.collect())
    for n, (ts, peer, event) in enumerate(rows, 1):
        step = 1 if event == "open" else -1
        total, by_peer[peer] = total + step, by_peer.get(peer, 0) + step
        assert tuple(got[n - 1]) == (n, ts, peer, event, by_peer[peer], total)
    assert isinstance(got[0].ts, dt.datetime)
