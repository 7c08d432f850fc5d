"""Capture reading against a plain-Python walk of the same JSON lines."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from telemetra.plans.capture import capture_lines_from_points, read_capture_points, write_capture_jsonl
from telemetra.sources.capture import capture_file_lines, capture_points, skipped_lines


def _attr(v: dict):
    for k in ("stringValue", "intValue", "doubleValue", "boolValue"):
        if k in v and v[k] is not None:
            x = v[k]
            return ("true" if x else "false") if isinstance(x, bool) else str(x)
    return None


def brute_points(lines):
    out = []
    for r in lines:
        text = r["line"]
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        pos = 0
        for rm in doc.get("resourceMetrics") or []:
            res = {a["key"]: _attr(a.get("value") or {}) for a in ((rm.get("resource") or {}).get("attributes") or [])}
            for sm in rm.get("scopeMetrics") or []:
                for m in sm.get("metrics") or []:
                    for kind in ("gauge", "sum"):
                        for p in ((m.get(kind) or {}).get("dataPoints") or []):
                            v = p.get("asDouble")
                            if v is None and p.get("asInt") is not None:
                                v = float(int(p["asInt"]))
                            out.append((r["file_path"], r["line_no"], pos, res.get("net.node_id"),
                                        m.get("name") or "?", v))
                            pos += 1
    return sorted(out, key=repr)


def test_points_match_a_direct_walk(spark, small, odd):
    for folder in (small, odd):
        lines = spark.read.parquet(f"{folder}/capture_lines.parquet").collect()
        got = read_capture_points(spark, folder).select(
            "file_path", "line_no", "pos", "node_id", "metric_name", "value").collect()
        assert sorted(map(tuple, got), key=repr) == brute_points(lines)


def test_written_lines_read_back_as_the_same_points(spark, small):
    """Points nested into exporter lines and read back keep their metric, value and order."""
    pts = spark.read.parquet(f"{small}/metric_points.parquet").dropDuplicates(["frame_id", "ordinal"])
    pts = pts.filter(~F.isnan("value"))
    lines = capture_lines_from_points(pts)
    back = capture_points(lines.select(
        F.concat(F.lit("captures/x/"), F.col("subscription_id"), F.lit("/metrics.jsonl")).alias("file_path"),
        F.col("frame_id").alias("line_no"), "line"))
    got = back.select(F.col("line_no").alias("frame_id"), "pos", "metric_name", "value")
    want = pts.select("frame_id", (F.row_number().over(
        Window.partitionBy("frame_id").orderBy("ordinal")) - 1).alias("pos"), "metric_name", "value")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_line_with_text_after_its_object_is_skipped(spark):
    # lines made up for this test
    good = '{"resourceMetrics":[{"scopeMetrics":[{"metrics":[{"name":"m","gauge":{"dataPoints":[{"asInt":"1"}]}}]}]}]}'
    lines = [good, f" {good} ", f"{good} more", f"{good}}}", f"{good}{good}", f"{good},{good}", f'{good},"x":1', "[1]", "", None]
    rows = spark.createDataFrame([("captures/a/1/metrics.jsonl", i, x) for i, x in enumerate(lines)],
                                 "file_path string, line_no long, line string")
    assert sorted(r.line_no for r in capture_points(rows).collect()) == [0, 1]
    assert tuple(skipped_lines(rows).first())[1:] == (2, 6)


def test_files_read_in_splits_keep_their_line_numbers(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/capture_lines.parquet").orderBy("file_path", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_path, []).append(r.line or "")
    for name, texts in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("".join(x + "\n" for x in texts))
    (tmp_path / "notes.txt").write_text("no capture")
    assert max((tmp_path / name).stat().st_size for name in files) > 6_000
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = [(r.file_path.split(f"{tmp_path}/")[1], r.line_no, r.line) for r in capture_file_lines(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert sorted(got) == sorted((name, i, x) for name, texts in files.items() for i, x in enumerate(texts, 1))


def test_stored_lines_are_compressed(spark, small, scratch):
    stored = write_capture_jsonl(spark, small, f"{scratch}/lines")
    names = [n for _, _, files in os.walk(f"{scratch}/lines") for n in files if n.startswith("part-")]
    assert names and all(n.endswith(".txt.gz") for n in names)
    assert spark.read.text(f"{scratch}/lines").count() == stored.count()
