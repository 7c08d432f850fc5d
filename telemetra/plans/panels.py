"""Dashboard queries over the stored points table.

Each function takes a session and the folder holding the tables, plus the
panel's own parameters with their dashboard defaults, and returns a lazy
DataFrame. The SQL constants beside them state the same results in plain SQL
over the same tables; the tests compare the two.

Metric names are `net.<path>` as written by the converter; `node` accepts
'*' wildcards and several patterns, like the dashboards' node picker.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.exprs import (CONTENT, key_value, latest_of, nan_to_null,
                                       point_order, time_bucket)
from telemetra.operators.points import (bucket_means, count_points, distinct_points, keep_top,
                                        latest_values, restrict)
from telemetra.sources.tables import POINTS, points, read_table

C = CONTENT
FIVE_MIN = 300


def _pts(spark: SparkSession, folder: str, metrics=None, node=None,
         tables: Sequence[str] = (POINTS,), start=None, end=None) -> DataFrame:
    """Selected points of one or more tables, which must have the same columns."""
    found = reduce(DataFrame.unionByName, [read_table(spark, folder, t) for t in tables])
    return restrict(found, metrics=metrics, node=node, start=start, end=end)


def _drop_names(df: DataFrame, col: str, words: Sequence[str]) -> DataFrame:
    """Drop rows whose key text is missing or contains any of `words` (case-sensitive)."""
    cond = F.col(col).isNotNull()
    for w in words:
        cond = cond & ~F.col(col).contains(w)
    return df.filter(cond)


# ---------------------------------------------------------------- switch list

def switch_list(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Switches that report five-second CPU, with their point counts."""
    pts = _pts(spark, folder, metrics=[C + "five-seconds"], start=start, end=end)
    return (pts.groupBy("node_id")
            .agg(F.count_distinct("frame_id", "ordinal").alias("n_points"))
            .orderBy("node_id"))


SWITCH_LIST_SQL = """
SELECT node_id, count(DISTINCT (frame_id, ordinal)) AS n_points
FROM metric_points WHERE metric_name = 'net.content.five-seconds'
GROUP BY node_id ORDER BY node_id
"""


# ------------------------------------------------------------ device overview

VERSION_INFO = C + "device-system-data.software-version_info"
REBOOT_INFO = C + "device-system-data.last-reboot-reason_info"


def _texts(metric: str):
    s = F.array_sort(F.collect_set(F.when(F.col("metric_name") == metric, F.col("info_value"))))
    return F.when(F.size(s) > 0, s)


def device_overview(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Per switch, every software version and reboot reason it reported."""
    pts = _pts(spark, folder, metrics=[VERSION_INFO, REBOOT_INFO], node=node, start=start, end=end)
    return pts.groupBy("node_id").agg(_texts(VERSION_INFO).alias("versions"),
                                      _texts(REBOOT_INFO).alias("reboot_reasons"))


DEVICE_OVERVIEW_SQL = """
SELECT node_id,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.device-system-data.software-version_info') > 0
       THEN list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.device-system-data.software-version_info'))) END AS versions,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.device-system-data.last-reboot-reason_info') > 0
       THEN list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.device-system-data.last-reboot-reason_info'))) END AS reboot_reasons
FROM metric_points
WHERE metric_name IN ('net.content.device-system-data.software-version_info',
                      'net.content.device-system-data.last-reboot-reason_info')
GROUP BY node_id
"""


# ------------------------------------------------------------------ CPU gauge

def cpu_gauge(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest five-second CPU and the five-minute bucket it falls in.

    The newest row overall lies in the newest bucket, so one global
    aggregate with `max_by` answers it; partial aggregation keeps the shuffle
    to one row per task.
    """
    pts = _pts(spark, folder, metrics=[C + "five-seconds"], node=node, start=start, end=end)
    out = pts.agg(F.max("ts").alias("_ts"), latest_of("value").alias("cpu_5sec"))
    return (out.filter(F.col("_ts").isNotNull())
            .select(time_bucket("_ts", FIVE_MIN).alias("bucket"), "cpu_5sec"))


CPU_GAUGE_SQL = """
SELECT make_timestamp((epoch_us(max(ts)) // 300000000) * 300000000) AS bucket,
       arg_max(value, (ts, frame_id, ordinal)) AS cpu_5sec
FROM metric_points WHERE metric_name = 'net.content.five-seconds'
HAVING count(*) > 0
"""


# ------------------------------------------------------------- memory gauges

MEMORY_PATH = "Netos-memory-oper:memory-statistics/memory-statistic"


def _pct(num, den, digits: int = 1):
    return F.when(den != 0, F.round(F.try_divide(num, den) * 100, digits))


def mem_gauge(spark: SparkSession, folder: str, node=None, pool: str = "Processor", start=None, end=None) -> DataFrame:
    """Use of one memory pool (default `Processor`) as a percentage."""
    pts = _pts(spark, folder, metrics=[C + "used-memory", C + "total-memory"], node=node, start=start, end=end)
    pts = pts.filter((F.col("encoding_path") == MEMORY_PATH) & (key_value("name") == pool))
    out = pts.agg(latest_of("value", F.col("metric_name") == C + "used-memory").alias("used"),
                  latest_of("value", F.col("metric_name") == C + "total-memory").alias("total"))
    return out.select(_pct(F.col("used"), F.col("total")).alias("pct"))


MEM_GAUGE_SQL = """
WITH p AS (
  SELECT * FROM metric_points
  WHERE encoding_path = 'Netos-memory-oper:memory-statistics/memory-statistic'
    AND metric_name IN ('net.content.used-memory', 'net.content.total-memory')
    AND (list_filter(keys, lambda k: k.key = 'name'))[1].value = 'Processor'),
l AS (
  SELECT arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.used-memory') AS used,
         arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.total-memory') AS total
  FROM p)
SELECT CASE WHEN total <> 0 THEN round(used / total * 100, 1) END AS pct FROM l
"""


# ----------------------------------------------------------------- PoE gauge

POE_CONSUMED = C + "consumed-poe-power"
POE_BUDGET = C + "power-budget"


def _poe_node_pct(consumed, budget):
    return F.when(budget > 0, F.round(F.try_divide(consumed, budget) * 100, 1)).otherwise(F.lit(0.0))


def poe_gauge(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Mean over switches of PoE power consumed as a share of budget."""
    per_node = latest_values(_pts(spark, folder, node=node, start=start, end=end), [POE_CONSUMED, POE_BUDGET],
                             ["node_id"], names=["consumed", "budget"])
    per_node = per_node.select(_poe_node_pct(F.col("consumed"), F.col("budget")).alias("p"))
    return per_node.agg(F.avg("p").alias("pct"))


POE_GAUGE_SQL = """
WITH n AS (
  SELECT node_id,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.consumed-poe-power') AS consumed,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.power-budget') AS budget
  FROM metric_points
  WHERE metric_name IN ('net.content.consumed-poe-power', 'net.content.power-budget')
  GROUP BY node_id)
SELECT avg(CASE WHEN budget > 0 THEN round(consumed / budget * 100, 1) ELSE 0 END) AS pct FROM n
"""


# ------------------------------------------------------------------ CPU trend

CPU_METRICS = [C + "five-seconds", C + "one-minute", C + "five-minutes"]


def cpu_trend(spark: SparkSession, folder: str, node=None, span_s: int = FIVE_MIN, start=None, end=None) -> DataFrame:
    """Mean device CPU (5 s, 1 min, 5 min) per switch and bucket."""
    df = bucket_means(_pts(spark, folder, node=node, start=start, end=end), CPU_METRICS, ["node_id"], span_s,
                      names=["sec5", "min1", "min5"])
    return df.select("node_id", "bucket", "sec5", "min1", "min5")


CPU_TREND_SQL = """
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) * FROM metric_points
           WHERE metric_name IN ('net.content.five-seconds', 'net.content.one-minute', 'net.content.five-minutes'))
SELECT node_id, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket,
  avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.five-seconds') AS sec5,
  avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.one-minute') AS min1,
  avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.five-minutes') AS min5
FROM p GROUP BY 1, 2
"""


# ---------------------------------------------------------- interface charts

IN_OCTETS = C + "statistics.in-octets"
OUT_OCTETS = C + "statistics.out-octets"
SKIP_INTF = ["Null0", "Loopback"]


def _by_name(pts: DataFrame) -> DataFrame:
    return pts.withColumn("name", key_value("name"))


def intf_throughput(spark: SparkSession, folder: str, node=None, row_cap: int | None = 200,
                    n_series: int = 10, start=None, end=None) -> DataFrame:
    """Mean raw octet counters per interface name and bucket, as the overview charts them.

    The chart keeps the first `row_cap` rows by the name's total input, then
    the `n_series` busiest names of those rows. Both cuts are bounded sorts
    (`TakeOrderedAndProject`), never a global sort of the whole table. Without a
    `row_cap` every bucket of the busiest names is kept.
    """
    pts = _drop_names(_by_name(_pts(spark, folder, metrics=[IN_OCTETS, OUT_OCTETS], node=node, start=start, end=end)),
                      "name", SKIP_INTF)
    means = bucket_means(pts, [IN_OCTETS, OUT_OCTETS], ["name"], FIVE_MIN,
                         names=["in_octets", "out_octets"])
    if row_cap is None:
        return keep_top(means, "name", "in_octets", n_series).select("bucket", "name", "in_octets", "out_octets")
    totals = means.groupBy("name").agg(F.sum("in_octets").alias("total_in"))
    ranked = means.join(totals, "name")
    cut = (ranked.orderBy(F.col("total_in").desc_nulls_last(), "name", "bucket")
           .limit(row_cap).drop("total_in"))
    return keep_top(cut, "name", "in_octets", n_series).select("bucket", "name", "in_octets",
                                                               "out_octets")


INTF_THROUGHPUT_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM metric_points WHERE metric_name IN ('net.content.statistics.in-octets', 'net.content.statistics.out-octets')),
m AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, name,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.in-octets') AS in_octets,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.out-octets') AS out_octets
  FROM p WHERE name IS NOT NULL AND name NOT LIKE '%Null0%' AND name NOT LIKE '%Loopback%'
  GROUP BY 1, 2),
t AS (SELECT *, sum(in_octets) OVER (PARTITION BY name) AS total_in FROM m),
c AS (SELECT * FROM t ORDER BY total_in DESC NULLS LAST, name, bucket LIMIT 200),
top AS (SELECT name FROM c GROUP BY name ORDER BY sum(in_octets) DESC NULLS LAST, name LIMIT 10)
SELECT bucket, name, in_octets, out_octets FROM c WHERE name IN (SELECT name FROM top)
"""


# ------------------------------------------------------- environment sensors

SENSOR_READING = C + "environment-sensor.current-reading"
SENSOR_STATE = C + "environment-sensor.state_info"


def env_temp(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest reading and state text per switch, sensor name and location."""
    pts = _pts(spark, folder, metrics=[SENSOR_READING, SENSOR_STATE], node=node, start=start, end=end)
    pts = pts.withColumns({"name": key_value("name"), "location": key_value("location")})
    pts = pts.filter(F.col("name").isNotNull() & (F.col("name") != "") & F.col("location").isNotNull())
    return (pts.groupBy("node_id", "location", "name")
            .agg(latest_of("value", F.col("metric_name") == SENSOR_READING).alias("reading"),
                 F.coalesce(latest_of("info_value", F.col("metric_name") == SENSOR_STATE),
                            F.lit("-")).alias("state")))


ENV_TEMP_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name,
            (list_filter(keys, lambda k: k.key = 'location'))[1].value AS location
  FROM metric_points
  WHERE metric_name IN ('net.content.environment-sensor.current-reading', 'net.content.environment-sensor.state_info'))
SELECT node_id, location, name,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.environment-sensor.current-reading') AS reading,
  coalesce(arg_max(info_value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.environment-sensor.state_info'), '-') AS state
FROM p WHERE name IS NOT NULL AND name <> '' AND location IS NOT NULL
GROUP BY node_id, location, name
"""


# ----------------------------------------------------------- process CPU

PROC_CPU = C + "cpu-usage-processes.cpu-usage-process.five-seconds"


def top_proc_cpu(spark: SparkSession, folder: str, node=None, n: int = 10, start=None, end=None) -> DataFrame:
    """The n processes (by name, across switches) with the highest latest 5 s CPU."""
    pts = _by_name(_pts(spark, folder, metrics=[PROC_CPU],
                        node=node, start=start, end=end)).filter(F.col("name").isNotNull())
    latest = pts.groupBy("name").agg(latest_of("value").alias("cpu"))
    top = latest.orderBy(nan_to_null("cpu").desc_nulls_last(), F.col("name").asc()).limit(n)
    # n rows: numbering them in one task is bounded by n, not by the data.
    w = Window.orderBy(nan_to_null("cpu").desc_nulls_last(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "cpu")


TOP_PROC_CPU_SQL = """
WITH l AS (
  SELECT (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name,
         arg_max(value, (ts, frame_id, ordinal)) AS cpu
  FROM metric_points WHERE metric_name = 'net.content.cpu-usage-processes.cpu-usage-process.five-seconds'
  GROUP BY 1 HAVING name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY cpu IS NULL OR (lower(cpu::VARCHAR) = 'nan'), cpu DESC, name) AS INTEGER) AS rank,
       name, cpu
FROM l ORDER BY rank LIMIT 10
"""


def proc_cpu_time(spark: SparkSession, folder: str, node=None, row_cap: int = 200,
                  n_series: int = 5, start=None, end=None) -> DataFrame:
    """Per-process CPU trend for the processes with the highest peak bucket mean."""
    pts = _by_name(_pts(spark, folder, metrics=[PROC_CPU],
                        node=node, start=start, end=end)).filter(F.col("name").isNotNull())
    means = bucket_means(pts, [PROC_CPU], ["name"], FIVE_MIN, names=["cpu"])
    peaks = means.groupBy("name").agg(F.max("cpu").alias("peak")).filter(F.col("peak") > 0)
    ranked = means.join(peaks, "name")
    cut = ranked.orderBy(F.col("peak").desc(), "name", "bucket").limit(row_cap).drop("peak")
    return keep_top(cut, "name", "cpu", n_series).select("bucket", "name", "cpu")


PROC_CPU_TIME_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM metric_points WHERE metric_name = 'net.content.cpu-usage-processes.cpu-usage-process.five-seconds'),
m AS (SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, name,
             avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS cpu
      FROM p WHERE name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, max(cpu) OVER (PARTITION BY name) AS peak FROM m),
c AS (SELECT * FROM t WHERE peak > 0 ORDER BY peak DESC, name, bucket LIMIT 200),
top AS (SELECT name FROM c GROUP BY name ORDER BY sum(cpu) DESC NULLS LAST, name LIMIT 5)
SELECT bucket, name, cpu FROM c WHERE name IN (SELECT name FROM top)
"""


# ---------------------------------------------------------------- memory pools

MEM_METRICS = [C + "total-memory", C + "used-memory", C + "free-memory", C + "lowest-usage"]


def mem_pool(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Memory pools per switch in MB, with used percent from the rounded MB."""
    pts = _pts(spark, folder, metrics=MEM_METRICS,
               node=node, start=start, end=end).withColumn("pool", key_value("name"))
    pts = pts.filter(F.col("pool").isNotNull())
    lat = latest_values(pts, MEM_METRICS, ["node_id", "pool"], names=["t", "u", "f", "l"])
    mb = {f"{n}_mb": F.round(F.col(s) / 1048576, 2)
          for n, s in (("total", "t"), ("used", "u"), ("free", "f"), ("lowest", "l"))}
    lat = lat.withColumns(mb)
    return lat.select("node_id", "pool", "total_mb", "used_mb", "free_mb", "lowest_mb",
                      _pct(F.col("used_mb"), F.col("total_mb")).alias("pct"))


MEM_POOL_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS pool FROM metric_points
  WHERE metric_name IN ('net.content.total-memory', 'net.content.used-memory', 'net.content.free-memory', 'net.content.lowest-usage')),
l AS (
  SELECT node_id, pool,
    round(arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.total-memory') / 1048576, 2) AS total_mb,
    round(arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.used-memory') / 1048576, 2) AS used_mb,
    round(arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.free-memory') / 1048576, 2) AS free_mb,
    round(arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.lowest-usage') / 1048576, 2) AS lowest_mb
  FROM p WHERE pool IS NOT NULL GROUP BY node_id, pool)
SELECT *, CASE WHEN total_mb <> 0 THEN round(used_mb / total_mb * 100, 1) END AS pct FROM l
"""


def mem_pool_names(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Every pool name text reported on memory paths, with the number of switches."""
    pts = _pts(spark, folder, metrics=["net.keys.name_info"], start=start, end=end)
    pts = pts.filter(F.col("encoding_path").contains("memory") & F.col("info_value").isNotNull())
    return pts.groupBy(F.col("info_value").alias("pool")).agg(F.count_distinct("node_id").alias("n_nodes"))


MEM_POOL_NAMES_SQL = """
SELECT info_value AS pool, count(DISTINCT node_id) AS n_nodes FROM metric_points
WHERE metric_name = 'net.keys.name_info' AND encoding_path LIKE '%memory%' AND info_value IS NOT NULL
GROUP BY 1
"""


def temp_chart(spark: SparkSession, folder: str, node=None, n_series: int = 10, start=None, end=None) -> DataFrame:
    """Mean temperature per bucket for the hottest temperature sensors (by name)."""
    pts = _by_name(_pts(spark, folder, metrics=[SENSOR_READING], node=node, start=start, end=end))
    pts = pts.filter(F.col("name").rlike("(?i)temp"))
    means = bucket_means(pts, [SENSOR_READING], ["name"], FIVE_MIN, names=["reading"])
    return keep_top(means, "name", "reading", n_series).select("bucket", "name", "reading")


TEMP_CHART_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM metric_points WHERE metric_name = 'net.content.environment-sensor.current-reading'),
m AS (SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, name,
             avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS reading
      FROM p WHERE regexp_matches(name, '(?i)temp') GROUP BY 1, 2),
top AS (SELECT name FROM m GROUP BY name ORDER BY sum(reading) DESC NULLS LAST, name LIMIT 10)
SELECT bucket, name, reading FROM m WHERE name IN (SELECT name FROM top)
"""


def psu_fan_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest power-supply and fan sensor readings per switch and location."""
    pts = _by_name(_pts(spark, folder, metrics=[SENSOR_READING], node=node, start=start, end=end))
    kind = (F.when(F.col("name").rlike("(?i)power supply"), "psu")
            .when(F.col("name").rlike("(?i)fan"), "fan"))
    pts = pts.withColumns({"kind": kind, "location": key_value("location")}).filter(F.col("kind").isNotNull())
    return pts.groupBy("kind", "node_id", "location").agg(latest_of("value").alias("reading"))


PSU_FAN_TABLE_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name,
            (list_filter(keys, lambda k: k.key = 'location'))[1].value AS location
  FROM metric_points WHERE metric_name = 'net.content.environment-sensor.current-reading'),
k AS (SELECT * EXCLUDE (kind), CASE WHEN regexp_matches(name, '(?i)power supply') THEN 'psu'
                     WHEN regexp_matches(name, '(?i)fan') THEN 'fan' END AS kind FROM p)
SELECT kind, node_id, location, arg_max(value, (ts, frame_id, ordinal)) AS reading
FROM k WHERE kind IS NOT NULL GROUP BY kind, node_id, location
"""


# ------------------------------------------------------------------ interfaces

INTF_ERR_METRICS = [C + "speed", C + "statistics.in-errors", C + "statistics.out-errors",
                    IN_OCTETS, OUT_OCTETS, C + "statistics.in-discards"]


def intf_errors(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest speed, error, discard and octet counters per interface name."""
    pts = _drop_names(_by_name(_pts(spark, folder, metrics=INTF_ERR_METRICS, node=node, start=start, end=end)),
                      "name", ["Null0", "Loopback", "Vlan"])
    return latest_values(pts, INTF_ERR_METRICS, ["name"],
                         names=["speed", "in_errors", "out_errors", "in_octets", "out_octets",
                                "in_discards"])


INTF_ERRORS_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name FROM metric_points
  WHERE metric_name IN ('net.content.speed', 'net.content.statistics.in-errors', 'net.content.statistics.out-errors',
                        'net.content.statistics.in-octets', 'net.content.statistics.out-octets', 'net.content.statistics.in-discards'))
SELECT name,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.speed') AS speed,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.statistics.in-errors') AS in_errors,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.statistics.out-errors') AS out_errors,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.statistics.in-octets') AS in_octets,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.statistics.out-octets') AS out_octets,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.statistics.in-discards') AS in_discards
FROM p WHERE name IS NOT NULL AND name NOT LIKE '%Null0%' AND name NOT LIKE '%Loopback%' AND name NOT LIKE '%Vlan%'
GROUP BY name
"""

RATE_METRICS = [C + "statistics.rx-kbps", C + "statistics.tx-kbps", C + "statistics.rx-pps",
                C + "statistics.tx-pps"]


def intf_rates(spark: SparkSession, folder: str, node=None, n_series: int = 10, start=None, end=None) -> DataFrame:
    """Mean kbps and pps per interface and bucket for the busiest interfaces."""
    pts = _drop_names(_by_name(_pts(spark, folder, metrics=RATE_METRICS,
                                    node=node, start=start, end=end)), "name", SKIP_INTF)
    means = bucket_means(pts, RATE_METRICS, ["name"], FIVE_MIN,
                         names=["rx_kbps", "tx_kbps", "rx_pps", "tx_pps"])
    means = means.filter((F.col("rx_kbps") > 0) | (F.col("tx_kbps") > 0))
    return keep_top(means, "name", "rx_kbps", n_series).select(
        "bucket", "name", "rx_kbps", "tx_kbps", "rx_pps", "tx_pps")


INTF_RATES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM metric_points WHERE metric_name IN ('net.content.statistics.rx-kbps', 'net.content.statistics.tx-kbps',
                                           'net.content.statistics.rx-pps', 'net.content.statistics.tx-pps')),
m AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, name,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.rx-kbps') AS rx_kbps,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.tx-kbps') AS tx_kbps,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.rx-pps') AS rx_pps,
    avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan') AND metric_name = 'net.content.statistics.tx-pps') AS tx_pps
  FROM p WHERE name IS NOT NULL AND name NOT LIKE '%Null0%' AND name NOT LIKE '%Loopback%'
  GROUP BY 1, 2),
k AS (SELECT * FROM m WHERE rx_kbps > 0 OR tx_kbps > 0),
top AS (SELECT name FROM k GROUP BY name ORDER BY sum(rx_kbps) DESC NULLS LAST, name LIMIT 10)
SELECT * FROM k WHERE name IN (SELECT name FROM top)
"""


def total_octets_trend(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Total input octets per bucket as the sum of per-interface means."""
    pts = _drop_names(_by_name(_pts(spark, folder, metrics=[IN_OCTETS],
                                    node=node, start=start, end=end)), "name", SKIP_INTF)
    means = bucket_means(pts, [IN_OCTETS], ["name"], FIVE_MIN, names=["m"])
    return means.groupBy("bucket").agg(F.sum("m").alias("total"))


TOTAL_OCTETS_TREND_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM metric_points WHERE metric_name = 'net.content.statistics.in-octets'),
m AS (SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, name,
             avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS mean_in
      FROM p WHERE name IS NOT NULL AND name NOT LIKE '%Null0%' AND name NOT LIKE '%Loopback%' GROUP BY 1, 2)
SELECT bucket, sum(mean_in) AS total FROM m GROUP BY bucket
"""


# --------------------------------------------------------------- spanning tree

STP_ROOT_COST = C + "stp-detail.root-cost"
STP_CHANGES = C + "stp-detail.topology-changes"


def stp_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest root cost and topology changes per switch and instance."""
    pts = _pts(spark, folder, metrics=[STP_ROOT_COST, STP_CHANGES], node=node, start=start, end=end)
    pts = pts.withColumn("instance", key_value("instance")).filter(F.col("instance").isNotNull())
    return latest_values(pts, [STP_ROOT_COST, STP_CHANGES], ["node_id", "instance"],
                         names=["root_cost", "topology_changes"])


STP_TABLE_SQL = """
WITH p AS (SELECT *, (list_filter(keys, lambda k: k.key = 'instance'))[1].value AS instance FROM metric_points
           WHERE metric_name IN ('net.content.stp-detail.root-cost', 'net.content.stp-detail.topology-changes'))
SELECT node_id, instance,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.root-cost') AS root_cost,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.topology-changes') AS topology_changes
FROM p WHERE instance IS NOT NULL GROUP BY node_id, instance
"""


# ------------------------------------------------------------------- MAC table

MAC_INFO = C + "matm-mac-entry.mac_info"


def _mac_rows(spark, folder, node, start, end):
    return _pts(spark, folder, metrics=[MAC_INFO], node=node, start=start, end=end)


def mac_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Distinct MAC addresses per switch and table type."""
    pts = _mac_rows(spark, folder, node, start, end).withColumn("table_type", key_value("table-type"))
    out = pts.groupBy("node_id", "table_type").agg(
        F.array_sort(F.collect_set("info_value")).alias("macs"))
    return out.withColumn("n_macs", F.size("macs").cast("long"))


MAC_TABLE_SQL = """
SELECT node_id, (list_filter(keys, lambda k: k.key = 'table-type'))[1].value AS table_type,
       list_sort(list_distinct(list(info_value))) AS macs,
       count(DISTINCT info_value) AS n_macs
FROM metric_points WHERE metric_name = 'net.content.matm-mac-entry.mac_info'
GROUP BY 1, 2
"""


def mac_count(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Distinct MACs over the selected switches, and the sum of per-switch counts."""
    pts = _mac_rows(spark, folder, node, start, end).filter(F.col("info_value").isNotNull())
    per_node = (pts.select("node_id", "info_value").distinct()
                .groupBy("info_value").agg(F.count("*").alias("n_nodes")))
    return per_node.agg(F.count("*").alias("n_distinct"),
                        F.coalesce(F.sum("n_nodes"), F.lit(0)).cast("long").alias("n_sum_per_node"))


MAC_COUNT_SQL = """
WITH p AS (SELECT * FROM metric_points WHERE metric_name = 'net.content.matm-mac-entry.mac_info')
SELECT (SELECT count(DISTINCT info_value) FROM p) AS n_distinct,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT info_value) AS c FROM p GROUP BY node_id)) AS n_sum_per_node
"""


# ------------------------------------------------------------------------ PoE

POE_PS_A = C + "ps-a"
POE_PS_B = C + "ps-b"


def poe_budget(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest PoE budget, consumption and power-supply B status per switch."""
    lat = latest_values(_pts(spark, folder,
                             node=node, start=start, end=end), [POE_PS_A, POE_PS_B, POE_BUDGET, POE_CONSUMED],
                        ["node_id"], names=["ps_a", "ps_b", "budget", "consumed"])
    return lat.select("node_id", "ps_a", "ps_b", "budget", "consumed",
                      F.when(F.col("ps_b") > 0, "Connected").otherwise("Not Installed").alias("psb_status"),
                      _poe_node_pct(F.col("consumed"), F.col("budget")).alias("pct"))


POE_BUDGET_SQL = """
WITH l AS (
  SELECT node_id,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.ps-a') AS ps_a,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.ps-b') AS ps_b,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.power-budget') AS budget,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.consumed-poe-power') AS consumed
  FROM metric_points
  WHERE metric_name IN ('net.content.ps-a', 'net.content.ps-b', 'net.content.power-budget', 'net.content.consumed-poe-power')
  GROUP BY node_id)
SELECT node_id, ps_a, ps_b, budget, consumed,
  CASE WHEN ps_b > 0 THEN 'Connected' ELSE 'Not Installed' END AS psb_status,
  CASE WHEN budget > 0 THEN round(consumed / budget * 100, 1) ELSE 0 END AS pct
FROM l
"""


def poe_headroom(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """PoE budget minus consumption, and the share consumed, per switch."""
    lat = latest_values(_pts(spark, folder, node=node, start=start, end=end), [POE_BUDGET, POE_CONSUMED], ["node_id"],
                        names=["budget", "consumed"])
    return lat.select("node_id", "budget", "consumed",
                      (F.col("budget") - F.col("consumed")).alias("headroom"),
                      F.when(F.col("budget") != 0, F.try_divide("consumed", "budget")).alias("share"))


POE_HEADROOM_SQL = """
WITH l AS (
  SELECT node_id,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.power-budget') AS budget,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.consumed-poe-power') AS consumed
  FROM metric_points WHERE metric_name IN ('net.content.power-budget', 'net.content.consumed-poe-power')
  GROUP BY node_id)
SELECT node_id, budget, consumed, budget - consumed AS headroom,
       CASE WHEN budget <> 0 THEN consumed / budget END AS share
FROM l
"""


# ------------------------------------------------------------------------ NTP

def ntp_status(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """NTP stratum and offset per switch, with a synchronized flag."""
    lat = latest_values(_pts(spark, folder,
                             node=node, start=start, end=end), [C + "stratum", C + "offset"], ["node_id"],
                        names=["stratum", "offset"])
    status = (F.when(F.col("stratum").isNull(), F.lit(None).cast("string"))
              .when(F.col("stratum") < 16, "Synchronized").otherwise("Unsynchronized"))
    return lat.withColumn("status", status)


NTP_STATUS_SQL = """
WITH l AS (
  SELECT node_id,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stratum') AS stratum,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.offset') AS "offset"
  FROM metric_points WHERE metric_name IN ('net.content.stratum', 'net.content.offset') GROUP BY node_id)
SELECT node_id, stratum, "offset",
  CASE WHEN stratum IS NULL THEN NULL WHEN stratum < 16 THEN 'Synchronized' ELSE 'Unsynchronized' END AS status
FROM l
"""


# --------------------------------------------------------- telemetry health

def sub_health(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct metric names per node, subscription and encoding path."""
    pts = _pts(spark, folder, start=start, end=end).filter(F.col("subscription_id").isNotNull())
    return (pts.groupBy("node_id", "subscription_id", "encoding_path")
            .agg(F.count_distinct("metric_name").alias("n_metrics"), F.max("ts").alias("last_ts")))


SUB_HEALTH_SQL = """
SELECT node_id, subscription_id, encoding_path, count(DISTINCT metric_name) AS n_metrics, max(ts) AS last_ts
FROM metric_points WHERE subscription_id IS NOT NULL GROUP BY 1, 2, 3
"""


def data_volume(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Series reporting and true point count per subscription and five-minute bucket.

    A series is one row per hour, with a bit for each bucket that it reported in.
    """
    from telemetra.functions.exprs import keys_text
    pts = _pts(spark, folder, start=start, end=end).filter(F.col("subscription_id").isNotNull()
                                       & F.col("metric_name").startswith(C))
    pts = pts.withColumns({"bucket": time_bucket("ts", FIVE_MIN), "hour": time_bucket("ts", 3600), "kt": keys_text()})
    series = ["node_id", "encoding_path", "metric_name", "kt"]
    span = FIVE_MIN * 1_000_000
    place = ((F.unix_micros("bucket") - F.unix_micros("hour")) / span).cast("int")
    hours = pts.withColumn("_place", place).groupBy("subscription_id", "hour", *series).agg(
        F.bit_or(F.expr("shiftleft(1, _place)")).alias("_bits"))
    reported = F.filter(F.array(*[F.lit(i) for i in range(3600 // FIVE_MIN)]), lambda i: F.getbit("_bits", i) == 1)
    n_series = hours.withColumn("_place", F.explode(reported)).groupBy(
        "subscription_id", F.timestamp_micros(F.unix_micros("hour") + F.col("_place").cast("long") * span).alias("bucket")).agg(
        F.count_if(F.concat(*series).isNotNull()).alias("n_series"))
    return n_series.join(count_points(pts, "subscription_id", "bucket"), ["subscription_id", "bucket"])


DATA_VOLUME_SQL = """
SELECT subscription_id, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket,
       count(DISTINCT (node_id, encoding_path, metric_name, list_sort(keys))) AS n_series,
       count(DISTINCT (frame_id, ordinal)) AS n_points
FROM metric_points WHERE subscription_id IS NOT NULL AND starts_with(metric_name, 'net.content.')
GROUP BY 1, 2
"""

SUBS_MAX = C + "mdt-system-status.subs-max-num"
SUBS_VALID = C + "mdt-system-status.subs-valid-num"


def subs_capacity(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Fleet maximum of each switch's latest configured and valid subscription counts."""
    lat = latest_values(_pts(spark, folder, start=start, end=end), [SUBS_MAX, SUBS_VALID], ["node_id"],
                        names=["mx", "vd"])
    return lat.agg(F.max(nan_to_null("mx")).alias("subs_max"), F.max(nan_to_null("vd")).alias("subs_valid"))


SUBS_CAPACITY_SQL = """
WITH l AS (
  SELECT node_id,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.mdt-system-status.subs-max-num') AS mx,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.mdt-system-status.subs-valid-num') AS vd
  FROM metric_points
  WHERE metric_name IN ('net.content.mdt-system-status.subs-max-num', 'net.content.mdt-system-status.subs-valid-num')
  GROUP BY node_id)
SELECT max(mx) FILTER (WHERE NOT (lower(mx::VARCHAR) = 'nan')) AS subs_max,
       max(vd) FILTER (WHERE NOT (lower(vd::VARCHAR) = 'nan')) AS subs_valid FROM l
"""


def sub_by_path(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct (path, node, metric) combinations per subscription, with its first path and node."""
    pts = _pts(spark, folder, start=start, end=end).filter(F.col("subscription_id").isNotNull())
    combo = ["encoding_path", "node_id", "metric_name"]
    combos = pts.select("subscription_id", *combo).distinct().groupBy("subscription_id").agg(
        F.count_if(F.concat(*combo).isNotNull()).alias("n_combos"),
        F.min("encoding_path").alias("first_path"), F.min("node_id").alias("first_node"))
    return combos.join(count_points(pts, "subscription_id"), "subscription_id").select(
        "subscription_id", "n_combos", "n_points", "first_path", "first_node")


SUB_BY_PATH_SQL = """
SELECT subscription_id, count(DISTINCT (encoding_path, node_id, metric_name)) AS n_combos,
       count(DISTINCT (frame_id, ordinal)) AS n_points, min(encoding_path) AS first_path, min(node_id) AS first_node
FROM metric_points WHERE subscription_id IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------- generic shapes

def latest_metric_table(spark: SparkSession, folder: str,
                        metrics: Sequence[str] = (C + "stratum", C + "offset"),
                        by: str | None = None, node=None, path: str | None = None,
                        tables: Sequence[str] = (POINTS,), start=None, end=None) -> DataFrame:
    """Latest value of several metrics per switch and optional entity key."""
    pts = _pts(spark, folder, metrics=list(metrics), node=node, tables=tables, start=start, end=end)
    if path is not None:
        pts = pts.filter(F.col("encoding_path") == path)
    if by is None:
        pts = pts.withColumn("key_value", F.lit(None).cast("string"))
    else:
        pts = pts.withColumn("key_value", key_value(by)).filter(F.col("key_value").isNotNull())
    return latest_values(pts, list(metrics), ["node_id", "key_value"])


LATEST_METRIC_TABLE_SQL = """
SELECT node_id, CAST(NULL AS VARCHAR) AS key_value,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stratum') AS m_1,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.offset') AS m_2
FROM metric_points WHERE metric_name IN ('net.content.stratum', 'net.content.offset') GROUP BY node_id
"""


def info_text_values(spark: SparkSession, folder: str, metric: str = VERSION_INFO,
                     by: str | None = None, node=None, pattern: str | None = None,
                     tables: Sequence[str] = (POINTS,), start=None, end=None) -> DataFrame:
    """Every distinct text an info metric took per switch (and key) in the range."""
    pts = _pts(spark, folder, metrics=[metric], node=node, tables=tables, start=start, end=end).filter(F.col("info_value").isNotNull())
    if pattern is not None:
        pts = pts.filter(F.col("info_value").rlike(pattern))
    kv = key_value(by) if by else F.lit(None).cast("string")
    pts = pts.withColumn("key_value", kv)
    if by:
        pts = pts.filter(F.col("key_value").isNotNull())
    return pts.groupBy("node_id", "key_value", "info_value").agg(
        F.count_distinct("frame_id", "ordinal").alias("n_points"), F.max("ts").alias("last_ts"))


INFO_TEXT_VALUES_SQL = """
SELECT node_id, CAST(NULL AS VARCHAR) AS key_value, info_value,
       count(DISTINCT (frame_id, ordinal)) AS n_points, max(ts) AS last_ts
FROM metric_points
WHERE metric_name = 'net.content.device-system-data.software-version_info' AND info_value IS NOT NULL
GROUP BY node_id, info_value
"""


def entity_stitch(spark: SparkSession, folder: str, numeric: Sequence[str] = (SENSOR_READING,),
                  info: Sequence[str] = (SENSOR_STATE,), by: Sequence[str] = ("name", "location"),
                  node=None,
                  tables: Sequence[str] = (POINTS,), start=None, end=None) -> DataFrame:
    """Numbers (latest) and texts (all seen) of one entity on one row."""
    from telemetra.operators.points import stitch
    pts = _pts(spark, folder, node=node, tables=tables, start=start, end=end)
    pts = pts.withColumn("by_values", F.array(*[key_value(k) for k in by]) if by
                         else F.array().cast("array<string>"))
    return stitch(pts, list(numeric), list(info), ["node_id", "by_values"])


ENTITY_STITCH_SQL = """
WITH p AS (
  SELECT *, [(list_filter(keys, lambda k: k.key = 'name'))[1].value,
             (list_filter(keys, lambda k: k.key = 'location'))[1].value] AS by_values
  FROM metric_points
  WHERE metric_name IN ('net.content.environment-sensor.current-reading', 'net.content.environment-sensor.state_info'))
SELECT node_id, by_values AS by_values,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.environment-sensor.current-reading') AS n_1,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.environment-sensor.state_info') > 0
       THEN list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.environment-sensor.state_info'))) END AS s_1
FROM p GROUP BY node_id, by_values
"""


def _bucket_stat(agg: str):
    if agg == "avg":
        return F.avg(nan_to_null("value"))
    if agg == "max":
        return F.max(nan_to_null("value"))
    if agg == "count":
        return F.count(nan_to_null("value")).cast("double")
    if agg == "latest":
        return latest_of("value", ~F.isnan("value"))
    raise ValueError(f"unknown aggregate {agg!r}")


def series_chart(spark: SparkSession, folder: str, metric: str = C + "statistics.rx-kbps",
                 agg: str = "avg", series: str = "name", span_s: int = FIVE_MIN, n: int = 10,
                 node=None, start=None, end=None) -> DataFrame:
    """Bucket aggregate per series, limited to the n series with the largest total."""
    pts = _pts(spark, folder, metrics=[metric], node=node, start=start, end=end)
    if agg != "latest":
        pts = distinct_points(pts)
    pts = pts.withColumns({"series": key_value(series), "bucket": time_bucket("ts", span_s)})
    pts = pts.filter(F.col("series").isNotNull())
    chart = pts.groupBy("bucket", "series").agg(_bucket_stat(agg).alias("measure"))
    return keep_top(chart, "series", "measure", n).select("bucket", "series", "measure")


SERIES_CHART_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS series
  FROM metric_points WHERE metric_name = 'net.content.statistics.rx-kbps'),
m AS (SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, series,
             avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS measure
      FROM p WHERE series IS NOT NULL GROUP BY 1, 2),
top AS (SELECT series FROM m GROUP BY series ORDER BY sum(measure) DESC NULLS LAST, series LIMIT 10)
SELECT * FROM m WHERE series IN (SELECT series FROM top)
"""


PROPERTY_METRIC = C + "platform-properties.platform-property.value.string_info"


def property_pivot(spark: SparkSession, folder: str, metric: str = PROPERTY_METRIC,
                   component: str = "cname", prop: str = "name",
                   names: Sequence[str] = ("speed",), numeric: bool = False,
                   node=None,
                   tables: Sequence[str] = (POINTS,), start=None, end=None) -> DataFrame:
    """Name/value property rows as one column per property and component."""
    pts = _pts(spark, folder, metrics=[metric], node=node, tables=tables, start=start, end=end)
    pts = pts.withColumns({"component": key_value(component), "prop": key_value(prop)})
    pts = pts.filter(F.col("prop").isin(list(names)))
    aggs = []
    for i, nm in enumerate(names):
        texts = F.array_sort(F.collect_set(F.when(F.col("prop") == nm, F.col("info_value"))))
        if numeric:
            one = F.when(F.size(texts) == 1, F.round(texts[0].try_cast("double"), 1))
            aggs.append(one.alias(f"p_{i + 1}"))
        else:
            aggs.append(texts.alias(f"p_{i + 1}"))
    return pts.groupBy("node_id", "component").agg(*aggs)


def bucketed_aggregate(spark: SparkSession, folder: str, metric: str = SENSOR_READING,
                       span_s: int = FIVE_MIN, by: str = "name", node=None, start=None, end=None) -> DataFrame:
    """Mean, max, count and latest of one metric per switch, entity and bucket."""
    pts = distinct_points(_pts(spark, folder, metrics=[metric], node=node, start=start, end=end))
    pts = pts.withColumns({"key_value": key_value(by), "bucket": time_bucket("ts", span_s)})
    pts = pts.filter(F.col("key_value").isNotNull())
    return pts.groupBy("node_id", "key_value", "bucket").agg(
        F.avg(nan_to_null("value")).alias("avg"), F.max(nan_to_null("value")).alias("max"),
        F.count("*").alias("count"), latest_of("value").alias("latest"))


BUCKETED_AGGREGATE_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS key_value
  FROM metric_points WHERE metric_name = 'net.content.environment-sensor.current-reading')
SELECT node_id, key_value, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket,
       avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS avg,
       max(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS max,
       count(*) AS count, arg_max(value, (ts, frame_id, ordinal)) AS latest
FROM p WHERE key_value IS NOT NULL GROUP BY 1, 2, 3
"""


def metadata_listing(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Distinct metric names, key names and paths per switch."""
    pts = _pts(spark, folder, start=start, end=end)
    return (pts.groupBy("node_id").agg(
        F.array_sort(F.collect_set("metric_name")).alias("metrics"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.transform("keys", lambda k: k["key"]))))).alias("key_names"),
        F.array_sort(F.collect_set("encoding_path")).alias("paths"))
        .select("node_id", "metrics", F.size("metrics").cast("long").alias("n_metrics"),
                "key_names", "paths"))


METADATA_LISTING_SQL = """
SELECT node_id, list_sort(list_distinct(list(metric_name))) AS metrics,
       count(DISTINCT metric_name) AS n_metrics,
       list_sort(list_distinct(flatten(list(list_transform(keys, lambda k: k.key))))) AS key_names,
       list_sort(list_distinct(list(encoding_path))) AS paths
FROM metric_points GROUP BY node_id
"""


def select_points(spark: SparkSession, folder: str, metrics=None, node=None, path=None,
                  dims=None, start=None, end=None) -> DataFrame:
    """Stored points matching metric, node, path and key patterns in [start, end)."""
    pts = restrict(points(spark, folder), metrics=metrics, node=node, path=path, dims=dims,
                   start=start, end=end)
    return distinct_points(pts).select("ts", "frame_id", "ordinal", "node_id", "metric_name",
                                       "value", "info_value")


SELECT_POINTS_SQL = """
SELECT DISTINCT ts, frame_id, ordinal, node_id, metric_name, value, info_value FROM metric_points
"""


def entity_census(spark: SparkSession, folder: str, metric: str = IN_OCTETS,
                  by: str = "node_id", start=None, end=None) -> DataFrame:
    """Distinct entities (key sets) per group among one metric's rows.

    `by` is a column of the points or, if there is none of that name, a key.
    """
    from telemetra.functions.exprs import keys_text
    pts = _pts(spark, folder, metrics=[metric], start=start, end=end)
    if by not in pts.columns:
        pts = pts.withColumn(by, key_value(by))
    return pts.groupBy(by).agg(F.count_distinct(keys_text()).alias("n_entities"),
                               F.count_distinct("frame_id", "ordinal").alias("n_points"))


ENTITY_CENSUS_SQL = """
SELECT node_id, count(DISTINCT list_sort(keys)) AS n_entities, count(DISTINCT (frame_id, ordinal)) AS n_points
FROM metric_points WHERE metric_name = 'net.content.statistics.in-octets' GROUP BY node_id
"""


def fleet_compliance(spark: SparkSession, folder: str,
                     allowed: Sequence[str] = ("17.12.1", "17.15.2"), as_of=None, start=None, end=None) -> DataFrame:
    """Latest software version, its compliance, and hours since each switch last reported."""
    pts = _pts(spark, folder, start=start, end=end)
    per_node = pts.groupBy("node_id").agg(
        latest_of("info_value", F.col("metric_name") == VERSION_INFO).alias("version"),
        F.max("ts").alias("last_seen"))
    if as_of is None:
        # One row per switch: the fleet-wide maximum is taken over the node table,
        # whose size is the fleet's, not the data's.
        ref = F.max("last_seen").over(Window.partitionBy())
    else:
        ref = F.lit(as_of).cast("timestamp")
    silent = (F.unix_micros(ref) - F.unix_micros(F.col("last_seen"))) / 3.6e9
    return per_node.select("node_id", "version",
                           F.coalesce(F.col("version").isin(list(allowed)), F.lit(False)).alias("compliant"),
                           "last_seen", silent.alias("silent_hours"))


FLEET_COMPLIANCE_SQL = """
WITH n AS (
  SELECT node_id,
    arg_max(info_value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.device-system-data.software-version_info') AS version,
    max(ts) AS last_seen
  FROM metric_points GROUP BY node_id)
SELECT node_id, version, coalesce(version IN ('17.12.1', '17.15.2'), false) AS compliant, last_seen,
       (epoch_us((SELECT max(ts) FROM metric_points)) - epoch_us(last_seen)) / 3.6e9 AS silent_hours
FROM n
"""


def severity_bands(spark: SparkSession, folder: str, pool: str = "Processor", start=None, end=None) -> DataFrame:
    """Latest CPU, memory and PoE use per switch placed into fixed bands."""
    pts = _pts(spark, folder, start=start, end=end)
    used, total = C + "used-memory", C + "total-memory"
    is_mem = ((F.col("encoding_path") == MEMORY_PATH) & F.col("metric_name").isin(used, total)
              & (key_value("name") == pool))
    is_other = F.col("metric_name").isin(C + "five-seconds", POE_CONSUMED, POE_BUDGET)
    pts = pts.filter(F.col("metric_name").isin(C + "five-seconds", POE_CONSUMED, POE_BUDGET, used, total))
    pts = pts.filter(is_other | F.coalesce(is_mem, F.lit(False)))
    m = F.col("metric_name")
    per = pts.groupBy("node_id").agg(
        latest_of("value", m == C + "five-seconds").alias("cpu"),
        latest_of("value", is_mem & (m == used)).alias("u"),
        latest_of("value", is_mem & (m == total)).alias("t"),
        latest_of("value", m == POE_CONSUMED).alias("pc"),
        latest_of("value", m == POE_BUDGET).alias("pb"),
        F.max(m.isin(POE_CONSUMED, POE_BUDGET)).alias("has_poe"))
    from telemetra.functions.exprs import band
    per = per.select("node_id", "cpu", _pct(F.col("u"), F.col("t")).alias("mem"),
                     F.when(F.col("has_poe"), _poe_node_pct(F.col("pc"), F.col("pb"))).alias("poe"))
    return per.select("node_id", "cpu", band("cpu", (50, 75, 90)).alias("cpu_band"),
                      "mem", band("mem", (60, 80, 95)).alias("mem_band"),
                      "poe", band("poe", (50, 75, 90)).alias("poe_band"))


# ------------------------------------------------------------ modules, subscriptions

def discovered_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Each module the fleet reported, once, with when and where it was first seen."""
    pts = points(spark, folder)
    return pts.groupBy("yang_module").agg(
        F.min("ts").alias("first_seen"), F.min_by("node_id", point_order()).alias("first_node"),
        F.count_distinct("node_id").alias("n_nodes"))


DISCOVERED_MODULES_SQL = """
SELECT yang_module, min(ts) AS first_seen, arg_min(node_id, (ts, frame_id, ordinal)) AS first_node,
       count(DISTINCT node_id) AS n_nodes
FROM metric_points GROUP BY yang_module
"""


def points_by_subscription(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Point, node and metric counts per subscription, with its registered name."""
    from telemetra.sources.tables import registry
    counts = _pts(spark, folder, start=start, end=end).groupBy("subscription_id").agg(
        F.count_distinct("frame_id", "ordinal").alias("n_points"),
        F.count_distinct("node_id").alias("n_nodes"),
        F.count_distinct("metric_name").alias("n_metrics"))
    names = registry(spark, folder).select("subscription_id", F.col("name").alias("_reg"))
    # The registry is a configuration table; Spark broadcasts it when its
    # measured size is under the broadcast threshold, else it sort-merge joins.
    out = counts.join(names, "subscription_id", "left")
    return out.select("subscription_id", F.coalesce("_reg", F.lit("Unknown")).alias("name"),
                      "n_points", "n_nodes", "n_metrics")


POINTS_BY_SUBSCRIPTION_SQL = """
WITH c AS (SELECT subscription_id, count(DISTINCT (frame_id, ordinal)) AS n_points,
                  count(DISTINCT node_id) AS n_nodes, count(DISTINCT metric_name) AS n_metrics
           FROM metric_points GROUP BY subscription_id)
SELECT c.subscription_id, coalesce(r.name, 'Unknown') AS name, n_points, n_nodes, n_metrics
FROM c LEFT JOIN subscription_registry r ON c.subscription_id = r.subscription_id
"""


def silent_subscriptions(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Registered subscriptions that never appear in the stored points."""
    from telemetra.sources.tables import registry
    seen = (_pts(spark, folder, start=start, end=end).filter(F.col("subscription_id").isNotNull())
            .select("subscription_id").distinct())
    return (registry(spark, folder).join(seen, "subscription_id", "left_anti")
            .select("subscription_id", "name", "xpath", "period_s"))


SILENT_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, name, xpath, period_s FROM subscription_registry r
WHERE NOT EXISTS (SELECT 1 FROM metric_points p WHERE p.subscription_id = r.subscription_id)
"""


# ------------------------------------------------------------ leaf semantics

TYPE_RULES = [  # substring lists in priority order, and the type they imply
    (("count", "total", "bytes", "packets", "errors", "drops"), "uint64"),
    (("rate", "pps", "bps", "usage", "utilization"), "uint32"),
    (("name", "description", "type", "status", "state"), "string"),
    (("time",), "yang:date-and-time"),
]


def _contains_any(c, words):
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def semantic_columns(seg):
    """Data type and counter/gauge/info class inferred from a path's last segment."""
    dtype = F.lit("string")
    for words, t in reversed(TYPE_RULES):
        dtype = F.when(_contains_any(seg, words), F.lit(t)).otherwise(dtype)
    first, second, third = (w for w, _ in TYPE_RULES[:3])
    cls = (F.when(_contains_any(seg, third + ("time",)), "info")
           .when(_contains_any(seg, second + ("load",)), "gauge")
           .when(_contains_any(seg, first + ("discards", "octets")), "counter")
           .otherwise("gauge"))
    return dtype, cls


def infer_leaf_semantics(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred data type and class for each observed metric, from its last segment."""
    names = points(spark, folder).select("metric_name").distinct()
    seg = F.regexp_replace(F.substring_index("metric_name", ".", -1), "_info$", "")
    names = names.withColumn("seg", seg)
    dtype, cls = semantic_columns(F.col("seg"))
    return names.select("metric_name", "seg", dtype.alias("data_type"), cls.alias("semantic_class"))


INFER_LEAF_SEMANTICS_SQL = """
WITH n AS (SELECT DISTINCT metric_name, regexp_replace(split_part(metric_name, '.', -1), '_info$', '') AS seg FROM metric_points)
SELECT metric_name, seg,
  CASE WHEN regexp_matches(seg, 'count|total|bytes|packets|errors|drops') THEN 'uint64'
       WHEN regexp_matches(seg, 'rate|pps|bps|usage|utilization') THEN 'uint32'
       WHEN regexp_matches(seg, 'name|description|type|status|state') THEN 'string'
       WHEN regexp_matches(seg, 'time') THEN 'yang:date-and-time' ELSE 'string' END AS data_type,
  CASE WHEN regexp_matches(seg, 'name|description|type|status|state|time') THEN 'info'
       WHEN regexp_matches(seg, 'rate|pps|bps|usage|utilization|load') THEN 'gauge'
       WHEN regexp_matches(seg, 'count|total|bytes|packets|errors|drops|discards|octets') THEN 'counter'
       ELSE 'gauge' END AS semantic_class
FROM n
"""
