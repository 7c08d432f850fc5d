"""Capture profiling: catalog, samples, dimensions, attributes, summary, listing, export.

"First" always means file order: (file_path, line_no, position in line).
Every profile is a grouped aggregate with `min_by` over that order, so no
step depends on how lines are partitioned. Top-n per group uses
`row_number() <= n`, which Spark turns into a group limit applied before the
shuffle, so a metric with millions of entities never sorts them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.exprs import pairs_text
from telemetra.session import fresh_folder, stage, temporary_tables
from telemetra.sources.capture import (capture_points, metric_rows, parsed_lines, skipped_lines,
                                       sub_of, write_jsonl_by_sub, write_lines_by_sub)
from telemetra.sources.tables import CAPTURE, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CAPTURE)


def _points(spark: SparkSession, folder: str, pts: DataFrame | None) -> DataFrame:
    """Captured points: `pts` if a job has parsed them already."""
    return capture_points(_lines(spark, folder)) if pts is None else pts


def _order() -> F.Column:
    return F.struct("file_path", "line_no", "pos")


def read_capture_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per captured data point, with subscription, node, type, value, time and attributes."""
    return capture_points(_lines(spark, folder)).select(
        "file_path", "line_no", "pos", "sub", "node_id", "metric_name", "metric_type", "unit",
        "value", "ts", "attrs")


def capture_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Blank and malformed lines per capture file."""
    return skipped_lines(_lines(spark, folder))


def capture_metric_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription and metric: first-seen description, unit and type, short name, group."""
    m = metric_rows(_lines(spark, folder))
    m = m.filter((F.col("n_points") > 0) | (F.col("metric_type") == "?"))
    order = F.struct("file_path", "line_no", "mpos")
    cat = m.groupBy("sub", "metric_name").agg(
        F.min_by(F.struct("description", "unit", "metric_type"), order).alias("f"),
        F.sum("n_points").alias("n_points"))
    name = F.col("metric_name")
    grp = (F.when(name.contains(".keys."), "keys").when(name.contains(".content."), "content")
           .otherwise("other"))
    return cat.select("sub", "metric_name", F.col("f.description").alias("description"),
                      F.col("f.unit").alias("unit"), F.col("f.metric_type").alias("metric_type"),
                      F.substring_index(name, ".", -1).alias("short_name"), grp.alias("grp"),
                      "n_points")


def _entity_map():
    return F.map_filter("attrs", lambda k, v: ~k.startswith("yang.") & (k != "net.encoding_path"))


def entity_samples(pts: DataFrame, n: int = 5) -> DataFrame:
    """First point of each of the first n entities per (sub, metric), with the entity map."""
    pts = pts.withColumn("emap", _entity_map()).withColumn("entity", pairs_text(F.col("emap"), ","))
    first = pts.groupBy("sub", "metric_name", "entity").agg(
        F.min(_order()).alias("o"),
        F.min_by(F.struct("value", "ts", "emap"), _order()).alias("f"))
    w = Window.partitionBy("sub", "metric_name").orderBy("o")
    ranked = first.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("sub", "metric_name", "entity", F.col("rank").cast("int").alias("rank"),
                         F.col("f.value").alias("value"), F.col("f.ts").alias("ts"),
                         F.col("f.emap").alias("emap"))


def capture_entity_samples(spark: SparkSession, folder: str, n: int = 5, pts: DataFrame | None = None) -> DataFrame:
    """For each metric, the first point of each of its first n distinct entities."""
    return entity_samples(_points(spark, folder, pts), n).drop("emap")


def capture_dimension_profile(spark: SparkSession, folder: str, n: int = 5,
                              n_values: int = 5, pts: DataFrame | None = None) -> DataFrame:
    """Each entity key per subscription with its first distinct values (from the samples)."""
    s = entity_samples(_points(spark, folder, pts), n)
    kv = s.select("sub", F.explode("emap").alias("dim", "v"))
    g = kv.groupBy("sub", "dim").agg(F.array_sort(F.collect_set("v")).alias("all"))
    return g.select("sub", "dim", F.slice("all", 1, n_values).alias("values"),
                    F.size("all").cast("long").alias("n_distinct"))


def capture_attribute_inventory(spark: SparkSession, folder: str, pts: DataFrame | None = None) -> DataFrame:
    """All attribute names per subscription, and the first point's non-empty schema attributes."""
    pts = _points(spark, folder, pts)
    yang = F.map_filter("attrs", lambda k, v: k.startswith("yang."))
    pts = pts.withColumn("yang", F.when(F.size(yang) > 0, pairs_text(yang, ",")))
    return pts.groupBy("sub").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("attrs"))))).alias("attr_names"),
        F.min_by("yang", F.when(F.col("yang").isNotNull(), _order())).alias("yang_attrs"))


def capture_summary(spark: SparkSession, folder: str, pts: DataFrame | None = None) -> DataFrame:
    """Per subscription: first resource attributes, bytes, records, messages, metrics, points."""
    lines = parsed_lines(_lines(spark, folder)).withColumn("sub", sub_of(F.col("file_path")))
    from telemetra.sources.capture import attrs_map
    res = attrs_map(F.try_element_at(F.col("j.resourceMetrics"), F.lit(1))["resource"]["attributes"])
    per_line = lines.groupBy("sub").agg(
        F.sum(F.octet_length(F.coalesce("line", F.lit(""))) + 1).cast("long").alias("n_bytes"),
        F.count_if(~F.col("blank")).alias("n_records"),
        F.count_if("is_object").alias("n_messages"),
        F.min_by(pairs_text(res, ","), F.when(F.col("is_object"), F.struct("file_path", "line_no")))
        .alias("resource"))
    pts = _points(spark, folder, pts).groupBy("sub").agg(
        F.count_distinct("metric_name").alias("n_metrics"), F.count("*").alias("n_points"))
    out = per_line.join(pts, "sub").filter(F.col("n_metrics") > 0)
    return out.select("sub", F.coalesce(F.nullif(F.regexp_extract("sub", r"^(\d+)", 1), F.lit("")),
                                        F.col("sub")).alias("sub_id"),
                      "resource", "n_bytes", "n_records", "n_messages", "n_metrics", "n_points")


def shown_value(v) -> F.Column:
    """Thousands separators; two decimals unless the value is whole and below 1e15."""
    whole = (v == F.floor(v)) & (F.abs(v) < 1e15)
    return (F.when(v.isNull(), F.lit(""))
            .when(whole, F.format_number(v, 0)).otherwise(F.format_number(v, 2)))


def capture_metric_listing(spark: SparkSession, folder: str, pts: DataFrame | None = None) -> DataFrame:
    """Each point with its metric's point count, sorted labels and formatted value."""
    pts = _points(spark, folder, pts)
    counts = pts.groupBy("sub", "metric_name").agg(F.count("*").alias("n_metric_points"))
    labels = F.when(F.size("attrs") > 0, pairs_text(F.col("attrs"), ", ")).otherwise(F.lit("(global)"))
    return pts.join(counts, ["sub", "metric_name"]).select(
        "file_path", "line_no", "pos", "sub", "metric_name", "n_metric_points",
        labels.alias("labels"), shown_value(F.col("value")).alias("shown"))


def capture_flat_export(spark: SparkSession, folder: str, out: str | None = None, pts: DataFrame | None = None) -> DataFrame:
    """One flat record per captured point; written as JSON lines per subscription to `out` or a new shared folder."""
    pts = _points(spark, folder, pts)
    time_text = F.when(F.col("zero_time") | F.col("ts").isNull(), F.lit("")).otherwise(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss 'UTC'"))
    flat = stage(pts.select("file_path", "line_no", "pos", F.col("metric_name").alias("metric"), "value",
                      time_text.alias("time_text"), F.col("attrs").alias("attributes"),
                      F.col("resource")["net.node_id"].alias("node"), "sub"), "flat")
    write_jsonl_by_sub(flat.select("sub", "metric", "value", F.col("time_text").alias("timestamp"),
                                   "attributes", "node"), out or fresh_folder(spark, "flat-export"))
    return flat.drop("sub")


def capture_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole profiling job. Every profile is written as Parquet under `out` or a new shared folder.

    Returns the per-subscription summary as it was written.
    """
    base = (out or fresh_folder(spark, "capture-profile")).rstrip("/")
    with temporary_tables():
        pts = stage(capture_points(_lines(spark, folder)), "captured")
        profiles = {
            "metric_catalog": capture_metric_catalog(spark, folder),
            "entity_samples": capture_entity_samples(spark, folder, pts=pts),
            "dimension_profile": capture_dimension_profile(spark, folder, pts=pts),
            "attribute_inventory": capture_attribute_inventory(spark, folder, pts),
            "summary": capture_summary(spark, folder, pts),
            "metric_listing": capture_metric_listing(spark, folder, pts),
            "skipped_lines": capture_skipped_lines(spark, folder),
        }
        for name, df in profiles.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        capture_flat_export(spark, folder, f"{base}/flat", pts)
    return spark.read.parquet(f"{base}/summary")


# ------------------------------------------------------------ points -> capture lines

def capture_lines_from_points(pts: DataFrame) -> DataFrame:
    """Nest points back into one exporter JSON line per source message (frame_id).

    Data points keep ordinal order and carry metric name, value, the info
    text as attribute 'value', and the point's keys as attributes.
    """
    # one shuffle brings the points of a message together; copies are dropped where they meet
    pts = pts.repartition("frame_id").dropDuplicates(["frame_id", "ordinal"])
    kv = F.transform("keys", lambda k: F.struct(k["key"].alias("key"),
                                                F.struct(k["value"].alias("stringValue")).alias("value")))
    info = F.when(F.col("info_value").isNotNull(), F.array(F.struct(
        F.lit("value").alias("key"), F.struct(F.col("info_value").alias("stringValue")).alias("value"))
    )).otherwise(F.array())
    point = F.struct(
        (F.unix_micros("ts") * 1000).cast("string").alias("timeUnixNano"),
        F.col("value").alias("asDouble"),
        F.concat(kv, info).alias("attributes"))
    data = F.struct(F.array(point).alias("dataPoints"))
    is_sum = F.col("kind") == "sum"
    metric = F.struct(
        F.col("metric_name").alias("name"), F.col("unit").alias("unit"),
        F.when(~is_sum, data).alias("gauge"),
        F.when(is_sum, F.struct(F.lit(True).alias("isMonotonic"), F.array(point).alias("dataPoints")))
        .alias("sum"))
    rows = pts.select("frame_id", "ordinal", "node_id", "subscription_id", metric.alias("metric"))
    per_msg = rows.groupBy("frame_id").agg(
        F.first("node_id").alias("node_id"), F.first("subscription_id", ignorenulls=True).alias("sid"),
        F.count("*").alias("n_points"),
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "metric"))),
                    lambda x: x["metric"]).alias("metrics"))
    sub = F.coalesce(F.col("sid"), F.lit("unknown"))
    res_attrs = F.array(
        F.struct(F.lit("net.node_id").alias("key"), F.struct(F.col("node_id").alias("stringValue")).alias("value")),
        F.struct(F.lit("net.subscription_id").alias("key"), F.struct(sub.alias("stringValue")).alias("value")))
    doc = F.struct(F.array(F.struct(
        F.struct(res_attrs.alias("attributes")).alias("resource"),
        F.array(F.struct(F.struct(F.lit("telemetra").alias("name")).alias("scope"),
                         F.col("metrics").alias("metrics"))).alias("scopeMetrics"))).alias("resourceMetrics"))
    return per_msg.select("frame_id", sub.alias("subscription_id"), "n_points",
                          F.to_json(doc, {"ignoreNullFields": "true"}).alias("line"))


def write_capture_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored points as exporter JSON lines, one per message; gzip text files per subscription in `out` or a new shared folder."""
    from telemetra.sources.tables import points
    lines = stage(capture_lines_from_points(points(spark, folder)), "lines", compression="zstd")
    write_lines_by_sub(lines, out or fresh_folder(spark, "capture"))
    return lines
