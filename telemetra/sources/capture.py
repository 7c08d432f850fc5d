"""Exporter JSON lines (OTLP `resourceMetrics` objects): read, unnest, write.

Reading parses each line once with `from_json` and a fixed schema, then
flattens resource -> scope -> metric -> data point with higher-order array
functions inside the same projection, and explodes the flat array once. So
the per-line position of a point comes from `posexplode` and needs no
window or shuffle, and all work stays in the JVM.

Numbers that may be 64-bit integers (`timeUnixNano`, `asInt`) are read as
text, so quoted and unquoted forms both survive without precision loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATTRS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("stringValue", T.StringType()),
        T.StructField("intValue", T.StringType()),
        T.StructField("doubleValue", T.DoubleType()),
        T.StructField("boolValue", T.BooleanType()),
    ])),
]))
_POINT = T.StructType([
    T.StructField("timeUnixNano", T.StringType()),
    T.StructField("asDouble", T.DoubleType()),
    T.StructField("asInt", T.StringType()),
    T.StructField("attributes", _ATTRS),
])
_METRIC = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("gauge", T.StructType([T.StructField("dataPoints", T.ArrayType(_POINT))])),
    T.StructField("sum", T.StructType([T.StructField("isMonotonic", T.BooleanType()),
                                       T.StructField("dataPoints", T.ArrayType(_POINT))])),
])
LINE_SCHEMA = T.StructType([T.StructField("resourceMetrics", T.ArrayType(T.StructType([
    T.StructField("resource", T.StructType([T.StructField("attributes", _ATTRS)])),
    T.StructField("scopeMetrics", T.ArrayType(T.StructType([
        T.StructField("scope", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("metrics", T.ArrayType(_METRIC)),
    ]))),
])))])


def attr_text(a: Column) -> Column:
    """First present of stringValue, intValue, doubleValue, boolValue, as text."""
    v = a["value"]
    return F.coalesce(v["stringValue"], v["intValue"], v["doubleValue"].cast("string"),
                      F.when(v["boolValue"], F.lit("true")).when(~v["boolValue"], F.lit("false")))


def attrs_map(arr: Column) -> Column:
    """Attribute list to a string map; a repeated key keeps its last value."""
    arr = F.coalesce(arr, F.array().cast(_ATTRS))
    last = F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, i + 2, F.size(arr)),
                                                 lambda y: y["key"] == x["key"]))
    clean = F.filter(last, lambda x: x["key"].isNotNull())
    return F.map_from_entries(F.transform(clean, lambda x: F.struct(x["key"], attr_text(x))))


def sub_of(file_path: Column) -> Column:
    """Folder holding the capture file: `captures/<folder>/<sub>/metrics.jsonl` -> `<sub>`."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]*$", 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with `blank`, `is_object` and the parsed `j` struct (null unless an object).

    A JSON reader stops at the end of the first object. Whether the line ends there
    too shows when it is read as the first of two entries of an array.
    """
    blank = F.trim(F.coalesce(F.col("line"), F.lit(""))) == ""
    ends = F.get_json_object(F.concat(F.lit("["), "line", F.lit(',"end"]')), "$[1]").eqNullSafe("end")
    is_obj = ~blank & F.json_object_keys("line").isNotNull() & ends
    return lines.withColumns({"blank": blank, "is_object": is_obj,
                              "j": F.when(is_obj, F.from_json("line", LINE_SCHEMA))})


def _metric_entries(j: Column) -> Column:
    """Flat array of (resource attrs, metric) in document order for one line."""
    return F.flatten(F.transform(F.coalesce(j["resourceMetrics"], F.array()), lambda r: F.flatten(
        F.transform(F.coalesce(r["scopeMetrics"], F.array()), lambda s: F.transform(
            F.coalesce(s["metrics"], F.array()),
            lambda m: F.struct(r["resource"]["attributes"].alias("res"), m.alias("m")))))))


def metric_rows(lines: DataFrame) -> DataFrame:
    """One row per metric object (with or without points): type, order and point count."""
    p = parsed_lines(lines).filter("is_object")
    p = p.select("file_path", "line_no", F.posexplode(_metric_entries(F.col("j"))).alias("mpos", "e"))
    m = F.col("e.m")
    mtype = (F.when(m["gauge"].isNotNull(), "Gauge")
             .when(m["sum"].isNotNull(), F.when(m["sum"]["isMonotonic"], "Counter").otherwise("Sum"))
             .otherwise("?"))
    n_pts = (F.coalesce(F.size(m["gauge"]["dataPoints"]), F.lit(0)).cast("long")
             + F.coalesce(F.size(m["sum"]["dataPoints"]), F.lit(0)).cast("long"))
    return p.select("file_path", "line_no", "mpos", sub_of(F.col("file_path")).alias("sub"),
                    F.coalesce(m["name"], F.lit("?")).alias("metric_name"),
                    m["description"].alias("description"), m["unit"].alias("unit"),
                    mtype.alias("metric_type"), F.greatest(n_pts, F.lit(0)).alias("n_points"))


def _point_entries(j: Column) -> Column:
    def per_metric(r, m):
        def pt(kind: str):
            src = m[kind]["dataPoints"]
            mtype = F.lit("Gauge") if kind == "gauge" else F.when(
                m["sum"]["isMonotonic"], "Counter").otherwise("Sum")
            return F.transform(F.coalesce(src, F.array().cast(T.ArrayType(_POINT))), lambda p: F.struct(
                r["resource"]["attributes"].alias("res"), m["name"].alias("name"),
                m["description"].alias("description"), m["unit"].alias("unit"),
                mtype.alias("metric_type"), p.alias("p")))
        return F.concat(pt("gauge"), pt("sum"))
    return F.flatten(F.transform(F.coalesce(j["resourceMetrics"], F.array()), lambda r: F.flatten(
        F.transform(F.coalesce(r["scopeMetrics"], F.array()), lambda s: F.flatten(F.transform(
            F.coalesce(s["metrics"], F.array()), lambda m: per_metric(r, m)))))))


def _nanos_to_ts(ns: Column) -> Column:
    n = F.trim(ns).try_cast("decimal(38,0)")
    micros = F.floor(n / 1000).cast("long")
    return F.when(n != 0, F.timestamp_micros(micros))


def capture_points(lines: DataFrame) -> DataFrame:
    """One row per data point of every JSON-object line; blank and malformed lines are skipped."""
    p = parsed_lines(lines).filter("is_object")
    p = p.select("file_path", "line_no", F.posexplode(_point_entries(F.col("j"))).alias("pos", "e"))
    e = F.col("e")
    res = attrs_map(e["res"])
    value = F.coalesce(e["p"]["asDouble"], F.trim(e["p"]["asInt"]).try_cast("double"))
    return p.select(
        "file_path", "line_no", F.col("pos").cast("int").alias("pos"),
        sub_of(F.col("file_path")).alias("sub"), res["net.node_id"].alias("node_id"),
        F.coalesce(e["name"], F.lit("?")).alias("metric_name"), e["metric_type"].alias("metric_type"),
        e["unit"].alias("unit"), value.alias("value"), _nanos_to_ts(e["p"]["timeUnixNano"]).alias("ts"),
        attrs_map(e["p"]["attributes"]).alias("attrs"),
        e["description"].alias("description"), res.alias("resource"),
        (F.coalesce(F.trim(e["p"]["timeUnixNano"]), F.lit("0")).isin("0", "")).alias("zero_time"))


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Blank and malformed lines per capture file."""
    p = parsed_lines(lines)
    return p.groupBy("file_path").agg(F.count_if("blank").alias("n_blank"),
                                      F.count_if(~F.col("blank") & ~F.col("is_object")).alias("n_malformed"))


def capture_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, line_no (from 1) and line of all .jsonl files below a folder, to be read like the stored lines.

    Large files are read in splits. Rows are numbered inside their split, and a small
    table with the lines of each split tells how many come before it in the file.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.jsonl").text(folder))
    lines = text.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    splits = lines.groupBy("file_path", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(splits, ["file_path", "_split"]).select(
        "file_path", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def write_jsonl_by_sub(df: DataFrame, path: str, sub_col: str = "sub") -> None:
    """Write rows as JSON lines, one folder per subscription value."""
    df.write.mode("overwrite").partitionBy(sub_col).json(path)


def write_lines_by_sub(df: DataFrame, path: str, sub_col: str = "subscription_id",
                       line_col: str = "line") -> None:
    """Write a text column as lines, one folder per subscription value, in gzip files: lines repeat most of their text."""
    df.select(sub_col, line_col).write.mode("overwrite").partitionBy(sub_col).text(path, compression="gzip")
