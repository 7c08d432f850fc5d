"""Neighbours, hosts, data-plane tables and load of the fleet's switches.

These queries read the table of further device families, and some join it with
the main points table. All take the switches to show and a time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.exprs import CONTENT, key_value, keys_text, latest_of, point_order, time_bucket
from telemetra.operators.components import connected_components
from telemetra.operators.points import bucket_means, distinct_points, latest_values, restrict, stitch
from telemetra.session import fresh_folder
from telemetra.sources.tables import DEVICES, POINTS, alert_rules, read_table, registry

SERIES = ("node_id", "encoding_path", "metric_name", "keys_text")
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _rows(spark: SparkSession, folder: str, metrics: Sequence[str], node=None, start=None, end=None,
          path: str | None = None, table: str = DEVICES) -> DataFrame:
    return restrict(read_table(spark, folder, table), metrics=metrics, node=node, path=path, start=start, end=end)


def _texts(spark, folder, metric: str, name: str, node, start, end, path=None) -> DataFrame:
    """Distinct non-null texts of one metric per switch."""
    rows = _rows(spark, folder, [metric], node, start, end, path)
    return rows.where("info_value is not null").select("node_id", F.col("info_value").alias(name)).distinct()


def _percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.round(F.col(part) / F.col(whole) * 100, 1))


def cdp_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Network neighbours per switch with their names, ports, platforms and addresses."""
    metrics = [CONTENT + x for x in ("device-name_info", "local-intf-name_info", "port-id_info",
                                     "platform-name_info", "mgmt-address_info")]
    rows = _rows(spark, folder, metrics, node, start, end).withColumn("device_id", key_value("device-id"))
    return stitch(rows.where("device_id is not null"), (), metrics, ["node_id", "device_id"]).toDF(
        "node_id", "device_id", "device_names", "local_intfs", "remote_ports", "platforms", "mgmt_ips")


def tcam_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest TCAM and hash table use per switch, with percentages."""
    names = ["tcam-entries-used", "tcam-entries-max", "hash-entries-used", "hash-entries-max"]
    metrics = [CONTENT + n for n in names]
    latest = latest_values(_rows(spark, folder, metrics, node, start, end, "Netos-tcam-oper*"), metrics, ["node_id"],
                           ["tcam_used", "tcam_max", "hash_used", "hash_max"])
    return latest.select("node_id", "tcam_used", "tcam_max", _percent("tcam_used", "tcam_max").alias("tcam_pct"),
                         "hash_used", "hash_max", _percent("hash_used", "hash_max").alias("hash_pct"))


def tcam_names(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Names of the TCAM tables that each switch reports."""
    return _texts(spark, folder, "net.keys.name_info", "tcam_table", node, start, end, "Netos-tcam-oper*")


def dp_resources(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest data-plane resource use per switch."""
    metrics = [f"{CONTENT}instance-list.table-data.resource-usage.{n}"
               for n in ("percentage-used", "entries-used", "max-entries", "total-entries-free")]
    return latest_values(_rows(spark, folder, metrics, node, start, end), metrics, ["node_id"],
                         ["used_pct", "entries_used", "max_entries", "entries_free"])


def dp_features(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Features that share data-plane resources on each switch."""
    return _texts(spark, folder, CONTENT + "shared-ftr-list.ftr-info.feature_info", "feature", node, start, end)


def conn_state(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """State of each switch's own telemetry connections."""
    numbers = [CONTENT + "mdt-connections." + n for n in ("conn-id.port", "index")]
    texts = [CONTENT + "mdt-connections." + n for n in ("state_info", "peer-id_info", "conn-id.source-address_info")]
    return stitch(_rows(spark, folder, numbers + texts, node, start, end), numbers, texts, ["node_id"]).toDF(
        "node_id", "port", "conn_index", "states", "peer_ids", "source_ips")


def punt_inject(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Names of the CPU punt queues that each switch reports."""
    return _texts(spark, folder, CONTENT + "cpu-punt-queue-name_info", "queue", node, start, end)


def punt_drop_rate(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Packets sent to each switch's CPU, those dropped, and their share in percent."""
    metrics = [CONTENT + "rx-recv-cur", CONTENT + "rx-dropped-cur"]
    rows = distinct_points(_rows(spark, folder, metrics, node, start, end)).where(~F.isnan("value"))
    total = lambda metric: F.sum(F.when(F.col("metric_name") == metric, F.col("value")))
    share = F.when(F.col("received") > 0, F.round(F.col("dropped") / F.col("received") * 100, 4)).otherwise(0.0)
    return rows.groupBy("node_id").agg(total(metrics[0]).alias("received"), total(metrics[1]).alias("dropped")).select(
        "node_id", "received", "dropped", share.alias("drop_pct"))


def punt_trend(spark: SparkSession, folder: str, node=None, start=None, end=None, span_s: int = 300) -> DataFrame:
    """Packets sent to the CPUs and dropped there per bucket; every switch weighs the same."""
    metrics, names = [CONTENT + "rx-recv-cur", CONTENT + "rx-dropped-cur"], ["received", "dropped"]
    by_switch = bucket_means(_rows(spark, folder, metrics, node, start, end), metrics, ["node_id"], span_s, names)
    return by_switch.groupBy("bucket").agg(*[F.avg(n).alias(n) for n in names]).where("received is not null or dropped is not null")


def bgp_vrfs(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """VRFs in which each switch runs BGP, and the address families that it carries in any of them."""
    rows = _rows(spark, folder, [CONTENT + "bgp-route-vrfs.bgp-route-vrf.bgp-route-afs.bgp-route-af.afi-safi_info"], node, start, end)
    texts = lambda c: F.when(F.count(c) > 0, F.array_sort(F.collect_set(c)))
    return rows.groupBy("node_id").agg(texts(key_value("vrf")).alias("vrfs"), texts(F.col("info_value")).alias("address_families"))


def macsec_interfaces(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Names of the interfaces on which each switch reports MACsec."""
    rows = restrict(read_table(spark, folder, DEVICES).where("yang_module = 'Netos-macsec-oper'"), node=node, start=start, end=end)
    return rows.select("node_id", key_value("if-name").alias("interface")).where("interface <> ''").distinct()


def switchport_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest access and native VLAN of every switch port."""
    vlans = [CONTENT + "port-details.access-mode-id", CONTENT + "port-details.trunk-nat-mode-id"]
    metrics = ["net.keys.if-name_info", *vlans]
    rows = _rows(spark, folder, metrics, node, start, end, "Netos-switchport-oper*").withColumn("interface", key_value("if-name"))
    return latest_values(rows.where("interface is not null"), metrics, ["node_id", "interface"],
                         ["_name", "access_vlan", "native_vlan"]).drop("_name")


def component_temp_trend(spark: SparkSession, folder: str, node=None, start=None, end=None, span_s: int = 300) -> DataFrame:
    """Mean temperature per bucket of every platform component that is above zero."""
    rows = _rows(spark, folder, [CONTENT + "state.temp.temp-instant"], node, start, end)
    rows = distinct_points(rows).withColumns({"component": key_value("cname"), "bucket": time_bucket("ts", span_s)})
    return (rows.where(~F.isnan("value") & F.col("component").isNotNull())
            .groupBy("bucket", "component").agg(F.avg("value").alias("temp")).where("temp > 0"))


def component_slots(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Power-supply and fan slots per switch: what is inserted, and its power."""
    metrics = [CONTENT + "state." + n for n in ("empty", "removable", "alloc-pwr", "used-pwr")]
    rows = _rows(spark, folder, metrics, node, start, end).withColumn("slot", key_value("cname"))
    latest = latest_values(rows.where(F.col("slot").rlike("^(PowerSupply|Fan)[0-9]")), metrics, ["node_id", "slot"],
                           ["empty", "removable", "alloc_power", "used_power"])
    yes = lambda found: F.when(found, "Yes").otherwise("No")
    return latest.select("node_id", "slot", yes(F.col("empty") == 0).alias("inserted"),
                         yes(F.col("removable") == 1).alias("removable"), "alloc_power", "used_power")


def env_overview(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Sensor readings and states together with platform fan speeds, typed and with units."""
    reading, state = (CONTENT + "environment-sensor." + n for n in ("current-reading", "state_info"))
    speed = CONTENT + "platform-properties.platform-property.value.string_info"
    columns = ["node_id", "location", "name", "metric_name", "value", "info_value", "ts", "frame_id", "ordinal"]
    sensors = _rows(spark, folder, [reading, state], node, start, end, table=POINTS).withColumns(
        {"name": key_value("name"), "location": key_value("location")})
    fans = (_rows(spark, folder, [speed], node, start, end).where(key_value("name") == "speed")
            .withColumns({"name": key_value("cname"), "location": F.lit("Platform")}).where(F.col("name").startswith("Fan")))
    rows = sensors.where("name is not null and location is not null").select(*columns).unionByName(fans.select(*columns))
    is_speed = F.col("metric_name") == speed
    found = rows.groupBy("node_id", "location", "name").agg(
        latest_of("value", F.col("metric_name") == reading).alias("_reading"), latest_of("info_value", is_speed).alias("_speed"),
        F.max(is_speed).alias("_fan"),
        F.array_sort(F.collect_set(F.when(F.col("metric_name") == state, F.col("info_value")))).alias("_states"))
    number = F.when(F.col("_speed").rlike(_NUMBER), F.trim(F.col("_speed")).try_cast("double"))
    has = lambda word: F.lower("name").contains(word)
    kind = (F.when(has("temp"), "Temperature").when(has("fan"), "Fan").when(has("power"), "Power Supply").otherwise("Other"))
    units = F.when(F.col("type") == "Temperature", "°C").when(F.col("type") == "Fan", "RPM").otherwise("-")
    return found.withColumn("type", kind).select(
        "node_id", "location", "name", "type", F.when(F.col("_fan"), number).otherwise(F.col("_reading")).alias("reading"),
        units.alias("units"), F.when(F.size("_states") > 0, F.col("_states")).alias("states"))


def topology_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between devices from neighbour reports, with both ports and the island they belong to.

    A link that only one side reports takes both ports from that report.
    """
    local, remote = CONTENT + "local-intf-name_info", CONTENT + "port-id_info"
    name = lambda c: F.trim(F.lower(c))
    rows = _rows(spark, folder, [local, remote]).withColumns({"_from": name(F.col("node_id")), "_to": name(key_value("device-id"))})
    reports = latest_values(rows.where("_to <> '' and _from <> _to"), [local, remote], ["_from", "_to"],
                            ["_local", "_remote"], value="info_value")
    first = F.col("_from") < F.col("_to")
    side = lambda port, own: F.max(F.when(own, F.col(port)))
    links = reports.groupBy(F.least("_from", "_to").alias("device_a"), F.greatest("_from", "_to").alias("device_b")).agg(
        F.coalesce(side("_local", first), side("_remote", ~first)).alias("port_a"),
        F.coalesce(side("_local", ~first), side("_remote", first)).alias("port_b"), (F.count("*") == 2).alias("confirmed"))
    islands = connected_components(links, "device_a", "device_b")
    return links.join(islands, F.col("device_a") == F.col("node")).select(*links.columns, F.col("component").alias("island"))


def endpoint_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Where every host was last seen on a port that leads to no other device, and its addresses."""
    mac = lambda c: F.lower(F.regexp_replace(c, "[^0-9A-Fa-f]", ""))
    seen = _rows(spark, folder, [CONTENT + "matm-mac-entry.port_info"]).where("info_value is not null").select(
        mac(key_value("mac")).alias("mac"), "node_id", F.col("info_value").alias("port"),
        key_value("vlan-id-number").alias("vlan"), "ts", "frame_id", "ordinal").where(F.length("mac") == 12)
    uplinks = _texts(spark, folder, CONTENT + "local-intf-name_info", "port", None, None, None).withColumn("_uplink", F.lit(True))
    place = F.struct("node_id", "port", "vlan", "ts")
    hosts = seen.join(uplinks, ["node_id", "port"], "left").groupBy("mac").agg(
        latest_of(place, F.col("_uplink").isNull()).alias("_at"))
    addresses = (_rows(spark, folder, [CONTENT + "arp-entry.hardware_info"])
                 .select(mac(F.col("info_value")).alias("mac"), key_value("address").alias("ip"))
                 .groupBy("mac").agg(F.array_sort(F.collect_set("ip")).alias("_ips")))
    return hosts.join(addresses, "mac", "left").select(
        "mac", "_at.node_id", "_at.port", "_at.vlan", F.col("_at.ts").alias("last_seen"),
        F.coalesce("_ips", F.array().cast("array<string>")).alias("ips"))


def collection_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and arrived collections per switch and subscription, and the longest silence."""
    columns = ["node_id", "subscription_id", "ts"]
    every = read_table(spark, folder, POINTS).select(*columns).unionByName(read_table(spark, folder, DEVICES).select(*columns))
    periods = registry(spark, folder).where("period_s > 0").select("subscription_id", "period_s")
    last = F.broadcast(every.agg(F.max("ts").alias("_end")))
    seconds = lambda c: F.unix_micros(c) / 1_000_000
    slot = lambda c: F.floor(F.unix_micros(c) / (F.col("period_s") * 1_000_000))
    times = every.join(F.broadcast(periods), "subscription_id").distinct()
    following = F.lead("ts").over(Window.partitionBy("node_id", "subscription_id").orderBy("ts"))
    found = times.join(last).withColumn("_gap", seconds(F.coalesce(following, F.col("_end"))) - seconds(F.col("ts"))).groupBy(
        "node_id", "subscription_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        (F.max(slot(F.col("_end"))) - F.min(slot(F.col("ts"))) + 1).alias("expected"),
        F.count_distinct(slot(F.col("ts"))).alias("arrived"), F.max("_gap").alias("longest_gap_s"))
    return found.select("node_id", "subscription_id", "first_ts", "last_ts", "expected", "arrived",
                        (F.col("arrived") / F.col("expected") * 100).alias("pct"), "longest_gap_s")


def link_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, 95th percentile and peak load of every interface in percent of its latest speed."""
    rx, tx, speed = CONTENT + "statistics.rx-kbps", CONTENT + "statistics.tx-kbps", CONTENT + "speed"
    rows = distinct_points(_rows(spark, folder, [rx, tx, speed], table=POINTS)).withColumn("name", key_value("name"))
    rows = rows.where(~F.isnan("value") & F.col("name").isNotNull() & ~F.col("name").rlike("Null0|Loopback"))
    stats = [latest_of("value", F.col("metric_name") == speed).alias("speed")]
    for side, metric in (("rx", rx), ("tx", tx)):
        load = f"CASE WHEN metric_name = '{metric}' THEN value END"
        stats += [F.expr(f"avg({load})").alias(f"{side}_mean"),
                  F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {load})").alias(f"{side}_p95"),
                  F.expr(f"max({load})").alias(f"{side}_max")]
    loads = [f"{side}_{stat}" for side in ("rx", "tx") for stat in ("mean", "p95", "max")]
    return rows.groupBy("node_id", "name").agg(*stats).where("rx_max is not null or tx_max is not null").select(
        "node_id", "name", "speed", *[F.when(F.col("speed") > 0, F.col(c) * 1000 / F.col("speed") * 100).alias(c) for c in loads])


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a series kept breaking a threshold rule, with its worst value."""
    rules = alert_rules(spark, folder).where("threshold is not null and comparison in ('>', '>=', '<')")
    rules = F.broadcast(rules.select("rule_id", "severity", "metric_name", "comparison", "threshold"))
    rows = read_table(spark, folder, POINTS).join(rules, "metric_name").where(~F.isnan("value"))
    rows = rows.dropDuplicates(["rule_id", "frame_id", "ordinal"]).withColumn("keys_text", keys_text())
    series = ["rule_id", "severity", *SERIES]
    order = Window.partitionBy("rule_id", *SERIES).orderBy("ts", "frame_id", "ordinal")
    breaks = F.expr("CASE comparison WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold ELSE value < threshold END")
    marked = rows.withColumn("_breaks", breaks).withColumns({
        "_begins": (F.col("_breaks") & ~F.lag("_breaks", 1, False).over(order)).cast("long"), "_next": F.lead("ts").over(order)})
    runs = marked.withColumn("episode", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).where("_breaks")
    worst = F.when(F.first("comparison") == "<", F.min("value")).otherwise(F.max("value"))
    return runs.groupBy(*series, "episode").agg(
        F.min("ts").alias("start_ts"), F.max_by("_next", point_order()).alias("end_ts"),
        F.count("*").alias("n_points"), worst.alias("worst"))


def hour_summaries(pts: DataFrame) -> DataFrame:
    """One row per series and UTC hour, with the growth of counters since their previous point."""
    number = ~F.isnan("value")
    rows = pts.withColumns(
        {"keys_text": keys_text(), "hour": time_bucket("ts", 3600), "_counted": number & (F.col("kind") == "sum")})
    # copies of a point sit side by side in their series, so one shuffle serves all steps; the order begins
    # with the hour, so that the rows of each summary follow each other
    order = Window.partitionBy(*SERIES).orderBy("hour", "ts", "frame_id", "ordinal")
    copy = (F.lag("frame_id").over(order) == F.col("frame_id")) & (F.lag("ordinal").over(order) == F.col("ordinal"))
    before = F.last(F.when(F.col("_counted"), F.col("value")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    grown = F.when(F.col("_before").isNotNull() & F.col("_counted"), F.when(
        F.col("value") < F.col("_before"), F.col("value")).otherwise(F.col("value") - F.col("_before")))
    value = F.when(number, F.col("value"))
    rows = rows.withColumns({"_before": before, "_copy": F.coalesce(copy, F.lit(False))}).where("not _copy")
    return rows.groupBy(*SERIES, "hour").agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
        latest_of("value", number).alias("last"), latest_of("info_value").alias("last_text"), F.sum(grown).alias("increase"))


def points_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hourly summaries of every series, stored by day; a rerun replaces the days it covers.

    `out` defaults to a new folder beside the session's checkpoints.
    """
    out = out or fresh_folder(spark, "points-rollup")
    (hour_summaries(read_table(spark, folder, POINTS)).withColumn("day", F.to_date("hour")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.parquet(out).drop("day")


# ------------------------------------------------------------ the same results in SQL

CDP_TABLE_SQL = """
SELECT *
FROM (SELECT node_id, (list_filter(keys, lambda k: k.key = 'device-id'))[1].value AS device_id,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.device-name_info') > 0 THEN
    list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.device-name_info'))) END AS
    device_names,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.local-intf-name_info') > 0 THEN
    list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.local-intf-name_info'))) END AS
    local_intfs,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.port-id_info') > 0 THEN
    list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.port-id_info'))) END AS
    remote_ports,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.platform-name_info') > 0 THEN
    list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.platform-name_info'))) END AS
    platforms,
  CASE WHEN count(info_value) FILTER (WHERE metric_name = 'net.content.mgmt-address_info') > 0 THEN
    list_sort(list_distinct(list(info_value) FILTER (WHERE metric_name = 'net.content.mgmt-address_info'))) END AS
    mgmt_ips
FROM device_points
WHERE metric_name IN ('net.content.device-name_info', 'net.content.local-intf-name_info', 'net.content.port-id_info',
    'net.content.platform-name_info', 'net.content.mgmt-address_info')
GROUP BY ALL) WHERE device_id IS NOT NULL
"""

DP_RESOURCES_SQL = """
SELECT node_id,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name =
    'net.content.instance-list.table-data.resource-usage.percentage-used') AS used_pct,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name =
    'net.content.instance-list.table-data.resource-usage.entries-used') AS entries_used,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name =
    'net.content.instance-list.table-data.resource-usage.max-entries') AS max_entries,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name =
    'net.content.instance-list.table-data.resource-usage.total-entries-free') AS entries_free
FROM device_points WHERE starts_with(metric_name, 'net.content.instance-list.table-data.resource-usage.')
GROUP BY node_id
"""

PUNT_INJECT_SQL = """
SELECT DISTINCT node_id, info_value AS queue
FROM device_points WHERE metric_name = 'net.content.cpu-punt-queue-name_info' AND info_value IS NOT NULL
"""

PUNT_DROP_RATE_SQL = """
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) *
FROM device_points
WHERE metric_name IN ('net.content.rx-recv-cur', 'net.content.rx-dropped-cur') AND NOT isnan(value)),
s AS (SELECT node_id, sum(value) FILTER (WHERE metric_name = 'net.content.rx-recv-cur') AS received, sum(value) FILTER
    (WHERE metric_name = 'net.content.rx-dropped-cur') AS dropped
FROM p
GROUP BY node_id) SELECT *, CASE WHEN received > 0 THEN round(dropped / received * 100, 4) ELSE 0 END AS drop_pct
FROM s
"""

COLLECTION_COMPLETENESS_SQL = """
WITH a AS (SELECT node_id, subscription_id, ts
FROM metric_points UNION ALL SELECT node_id, subscription_id, ts
FROM device_points),
e AS (SELECT max(ts) AS last
FROM a),
p AS (SELECT DISTINCT a.*, period_s, last
FROM a JOIN subscription_registry USING (subscription_id),
e WHERE period_s > 0),
g AS (SELECT *, epoch_us(ts) // (period_s * 1000000) AS slot, (epoch_us(coalesce(lead(ts) OVER (PARTITION BY node_id,
    subscription_id ORDER BY ts),
last)) - epoch_us(ts)) / 1e6 AS gap
FROM p) SELECT node_id, subscription_id, min(ts) AS first_ts, max(ts) AS last_ts, max(epoch_us(last) // (period_s *
    1000000)) - min(slot) + 1 AS expected, count(DISTINCT slot) AS arrived, count(DISTINCT slot) / (max(epoch_us(last)
    // (period_s * 1000000)) - min(slot) + 1) * 100 AS pct, max(gap) AS longest_gap_s
FROM g
GROUP BY node_id, subscription_id
"""

PUNT_TREND_SQL = """
WITH p AS (SELECT DISTINCT ON (frame_id, ordinal) * FROM device_points
           WHERE metric_name IN ('net.content.rx-recv-cur', 'net.content.rx-dropped-cur') AND NOT isnan(value)),
s AS (SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket, node_id,
             avg(value) FILTER (WHERE metric_name = 'net.content.rx-recv-cur') AS received,
             avg(value) FILTER (WHERE metric_name = 'net.content.rx-dropped-cur') AS dropped
      FROM p GROUP BY 1, 2)
SELECT bucket, avg(received) AS received, avg(dropped) AS dropped FROM s GROUP BY bucket
"""

BGP_VRFS_SQL = """
WITH p AS (SELECT node_id, info_value, (list_filter(keys, lambda k: k.key = 'vrf'))[1].value AS vrf FROM device_points
           WHERE metric_name = 'net.content.bgp-route-vrfs.bgp-route-vrf.bgp-route-afs.bgp-route-af.afi-safi_info')
SELECT node_id, list_sort(list(DISTINCT vrf) FILTER (WHERE vrf IS NOT NULL)) AS vrfs,
       list_sort(list(DISTINCT info_value) FILTER (WHERE info_value IS NOT NULL)) AS address_families
FROM p GROUP BY node_id
"""

MACSEC_INTERFACES_SQL = """
SELECT DISTINCT node_id, (list_filter(keys, lambda k: k.key = 'if-name'))[1].value AS interface
FROM device_points WHERE yang_module = 'Netos-macsec-oper' AND (list_filter(keys, lambda k: k.key = 'if-name'))[1].value <> ''
"""
