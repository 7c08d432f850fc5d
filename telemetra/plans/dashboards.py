"""The remaining dashboard panels, each one call of the generic query shapes.

Every panel reads the stored points table through `telemetra.plans.panels`
(latest table, observed texts, entity stitch, bucket aggregates, property
pivot), so each inherits their pushdown and single-aggregate plans. Panels
whose metric family a fleet does not send return no rows.

Metric names are `net.content.<path>` as the converter writes them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.exprs import CONTENT, key_value, time_bucket
from telemetra.operators.points import bucket_means, latest_values, restrict
from telemetra.plans import panels
from telemetra.plans.panels import FIVE_MIN, SENSOR_STATE
from telemetra.sources.tables import DEVICES, POINTS, read_table

C = CONTENT
# Panels show families of either table of stored points.
_BOTH = (POINTS, DEVICES)
latest_metric_table = partial(panels.latest_metric_table, tables=_BOTH)
info_text_values = partial(panels.info_text_values, tables=_BOTH)
entity_stitch = partial(panels.entity_stitch, tables=_BOTH)
property_pivot = partial(panels.property_pivot, tables=_BOTH)


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POINTS).unionByName(read_table(spark, folder, DEVICES))

MB = 1024 * 1024
GB_FROM_KB = 1024 * 1024
GB = 1024 ** 3


def _c(*names: str) -> list[str]:
    return [C + n for n in names]


def _renamed(df: DataFrame, names: list[str], prefix: str = "m_") -> DataFrame:
    """Give the m_1, m_2... columns of a latest table the metrics' short names."""
    return df.withColumnsRenamed({f"{prefix}{i + 1}": n for i, n in enumerate(names)})


def _latest(spark, folder, names, by=None, node=None, start=None, end=None) -> DataFrame:
    return _renamed(latest_metric_table(spark, folder, _c(*names), by=by, node=node, start=start, end=end),
                    [n.replace(".", "_").replace("-", "_") for n in names])


def _bucket_means(spark, folder, names, by: str | None, span_s: int = FIVE_MIN, node=None,
                  start=None, end=None) -> DataFrame:
    pts = restrict(points(spark, folder), metrics=_c(*names), node=node, start=start, end=end)
    group = ["node_id"]
    if by:
        pts = pts.withColumn("key_value", key_value(by)).filter(F.col("key_value").isNotNull())
        group.append("key_value")
    return bucket_means(pts, _c(*names), group, span_s,
                        names=[n.replace(".", "_").replace("-", "_") for n in names])


# ------------------------------------------------------------ infrastructure

def top_proc_mem(spark: SparkSession, folder: str, node=None, n: int = 10, start=None, end=None) -> DataFrame:
    """The n processes with the most memory held (latest, on any switch), in MB with 2 decimals."""
    pts = restrict(points(spark, folder), metrics=_c("holding-memory"), node=node, start=start, end=end)
    pts = pts.withColumn("name", key_value("name")).filter(F.col("name").isNotNull())
    t = latest_values(pts, _c("holding-memory"), ["name"])
    return (t.select("name", F.round(F.col("m_1") / MB, 2).alias("holding_mb"))
            .orderBy(F.desc_nulls_last("holding_mb"), "name").limit(n))


TOP_PROC_MEM_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name
  FROM (SELECT * FROM metric_points UNION ALL SELECT * FROM device_points)
  WHERE metric_name = 'net.content.holding-memory')
SELECT name, round(arg_max(value, (ts, frame_id, ordinal)) / 1048576, 2) AS holding_mb
FROM p WHERE name IS NOT NULL GROUP BY name ORDER BY holding_mb DESC NULLS LAST, name LIMIT 10
"""


def proc_mem_time(spark: SparkSession, folder: str, node=None, span_s: int = FIVE_MIN,
                  start=None, end=None) -> DataFrame:
    """Latest allocated and freed memory in GB per process and bucket, on any switch."""
    metrics = _c("allocated-memory", "freed-memory")
    pts = restrict(points(spark, folder), metrics=metrics, node=node, start=start, end=end)
    pts = pts.withColumns({"name": key_value("name"), "bucket": time_bucket("ts", span_s)})
    t = latest_values(pts.filter(F.col("name").isNotNull()), metrics, ["name", "bucket"])
    return t.select("name", "bucket", (F.col("m_1") / GB).alias("allocated_gb"), (F.col("m_2") / GB).alias("freed_gb"))


PROC_MEM_TIME_SQL = """
WITH p AS (
  SELECT *, (list_filter(keys, lambda k: k.key = 'name'))[1].value AS name,
         make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket
  FROM (SELECT * FROM metric_points UNION ALL SELECT * FROM device_points)
  WHERE metric_name IN ('net.content.allocated-memory', 'net.content.freed-memory'))
SELECT name, bucket,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.allocated-memory')
    / 1073741824 AS allocated_gb,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.freed-memory')
    / 1073741824 AS freed_gb
FROM p WHERE name IS NOT NULL GROUP BY name, bucket
"""


def dram_pct(spark: SparkSession, folder: str, node=None, span_s: int = FIVE_MIN,
             start=None, end=None) -> DataFrame:
    """Mean DRAM used and free percent per switch and bucket."""
    return _bucket_means(spark, folder, ["memory-stats.used-percent", "memory-stats.free-percent"],
                         None, span_s, node, start, end)


def dram_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """DRAM total, used and free in GB with used and committed percent, per switch and FRU."""
    t = latest_metric_table(spark, folder, _c("memory-stats.total", "memory-stats.used-number",
                                              "memory-stats.free-number", "memory-stats.committed-percent"),
                            by="fru", node=node, start=start, end=end)
    used_pct = F.when(F.col("m_1") > 0, F.round(F.col("m_2") * 100 / F.col("m_1"), 1))
    return t.select("node_id", F.col("key_value").alias("fru"),
                    F.round(F.col("m_1") / GB_FROM_KB, 2).alias("total_gb"),
                    F.round(F.col("m_2") / GB_FROM_KB, 2).alias("used_gb"),
                    F.round(F.col("m_3") / GB_FROM_KB, 2).alias("free_gb"),
                    used_pct.alias("used_pct"), F.col("m_4").alias("committed_pct"))


def stack_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest stack member chassis number, latency, MTU and MAC persistency wait."""
    return _latest(spark, folder, ["stack-node.chassis-number", "stack-node.latency",
                                   "stack-node.interface-mtu", "stack-node.mac-persistency-wait-time"],
                   by="chassis-number", node=node, start=start, end=end)


def stack_keepalive(spark: SparkSession, folder: str, node=None, span_s: int = FIVE_MIN,
                    start=None, end=None) -> DataFrame:
    """Mean stack keepalives sent, received and failed per chassis and bucket."""
    return _bucket_means(spark, folder, ["stack-node.keepalive-counters.sent",
                                         "stack-node.keepalive-counters.received",
                                         "stack-node.keepalive-counters.sent-failure"],
                         "chassis-number", span_s, node, start, end)


def hw_inventory(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Hardware description, part and serial numbers per switch, type and index."""
    return entity_stitch(spark, folder, numeric=(),
                         info=_c("device-inventory.hw-description_info", "device-inventory.part-number_info",
                                 "device-inventory.serial-number_info"),
                         by=("hw-type", "hw-dev-index"), node=node, start=start, end=end)


def install_version(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Every installed software version text per switch."""
    return info_text_values(spark, folder, C + "install-location-information.install-version-info.version_info",
                            node=node, start=start, end=end)


def ha_state(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """High-availability flags, switchover counts, state and last switchover reason per switch."""
    return entity_stitch(spark, folder, numeric=_c("ha-enabled", "switchover-count", "standby-failure-count"),
                         info=_c("ha-state_info", "last-switchover-reason_info"), by=(),
                         node=node, start=start, end=end)


# ------------------------------------------------------------------ network

def vlan_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest VLAN sub-interface per switch and VLAN id."""
    return _latest(spark, folder, ["vlan-interfaces.subinterface"], by="id", node=node, start=start, end=end)


def stp_changes(spark: SparkSession, folder: str, node=None, span_s: int = FIVE_MIN,
                start=None, end=None) -> DataFrame:
    """Mean spanning-tree topology changes per instance and bucket, over all switches."""
    changes = _c("stp-detail.topology-changes")
    pts = restrict(points(spark, folder), metrics=changes, node=node, start=start, end=end)
    pts = pts.withColumn("instance", key_value("instance")).filter(F.col("instance").isNotNull())
    means = bucket_means(pts, changes, ["instance"], span_s, names=["topology_changes"])
    return means.select("instance", "bucket", "topology_changes")


STP_CHANGES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (frame_id, ordinal) ts, value, (list_filter(keys, lambda k: k.key = 'instance'))[1].value AS instance
  FROM (SELECT * FROM metric_points UNION ALL SELECT * FROM device_points)
  WHERE metric_name = 'net.content.stp-detail.topology-changes')
SELECT instance, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket,
       avg(value) FILTER (WHERE NOT (lower(value::VARCHAR) = 'nan')) AS topology_changes
FROM p WHERE instance IS NOT NULL GROUP BY 1, 2
"""


def stp_root(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest root cost, designated root priority, topology changes and bridge priority."""
    return _latest(spark, folder, ["stp-detail.root-cost", "stp-detail.designated-root-priority",
                                   "stp-detail.topology-changes", "stp-detail.bridge-priority"],
                   by="instance", node=node, start=start, end=end)


STP_ROOT_SQL = """
SELECT node_id, (list_filter(keys, lambda k: k.key = 'instance'))[1].value AS key_value,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.root-cost') AS stp_detail_root_cost,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.designated-root-priority')
    AS stp_detail_designated_root_priority,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.topology-changes')
    AS stp_detail_topology_changes,
  arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.stp-detail.bridge-priority')
    AS stp_detail_bridge_priority
FROM metric_points
WHERE metric_name IN ('net.content.stp-detail.root-cost', 'net.content.stp-detail.designated-root-priority',
                      'net.content.stp-detail.topology-changes', 'net.content.stp-detail.bridge-priority')
  AND (list_filter(keys, lambda k: k.key = 'instance'))[1].value IS NOT NULL
GROUP BY 1, 2
"""


def arp_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """ARP addresses, hardware addresses and interfaces seen per switch and VRF."""
    return entity_stitch(spark, folder, numeric=(),
                         info=_c("arp-entry.address_info", "arp-entry.hardware_info", "arp-entry.interface_info"),
                         by=("vrf",), node=node, start=start, end=end)


def lldp_status(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest LLDP enabled flag and frame counters per switch."""
    return _latest(spark, folder, ["lldp-state-details.enabled", "lldp-state-details.frame-in",
                                   "lldp-state-details.frame-out", "lldp-state-details.entries-aged-out",
                                   "lldp-state-details.frame-error-in"], node=node, start=start, end=end)


def lldp_intfs(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Interfaces running LLDP per switch."""
    return info_text_values(spark, folder, C + "lldp-intf-details.if-name_info", node=node, start=start, end=end)


def switchport_pie(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Number of switches per switchport operating mode text."""
    t = info_text_values(spark, folder, C + "port-details.oper-mode_info", node=node, start=start, end=end)
    return t.groupBy(F.col("info_value").alias("oper_mode")).agg(F.count_distinct("node_id").alias("n_switches"))


def bgp_afi(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """BGP address families seen per switch."""
    return info_text_values(spark, folder,
                            C + "bgp-route-vrfs.bgp-route-vrf.bgp-route-afs.bgp-route-af.afi-safi_info",
                            node=node, start=start, end=end)


def bgp_rd(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """BGP route distinguishers seen per switch."""
    return info_text_values(spark, folder, C + "bgp-route-rds.bgp-route-rd.rd-value_info",
                            node=node, start=start, end=end)


def ospf_state(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """OSPF operating modes seen per switch."""
    return info_text_values(spark, folder, C + "ospf-state.op-mode_info", node=node, start=start, end=end)


def rib_counts(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest IPv4 and IPv6 routing table sizes per switch."""
    return _latest(spark, folder, ["rib-ipv4-ni.num-entries", "rib-ipv6-ni.num-entries"],
                   node=node, start=start, end=end)


def fib_summary(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest forwarding table prefix counts per switch."""
    return _latest(spark, folder, ["fib-ni-entry.num-pfx", "fib-ni-entry.num-pfx-fwd",
                                   "fib-ni-entry.num-pfx-non-fwd"], node=node, start=start, end=end)


def fib_vrf(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Forwarding instances seen per switch."""
    return info_text_values(spark, folder, C + "fib-ni-entry.instance-name_info", node=node, start=start, end=end)


def adjacency(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest adjacency table counts per switch."""
    return _latest(spark, folder, ["adjacency-table.num-adjacencies", "adjacency-table.num-complete-adjacencies",
                                   "adjacency-table.num-incomplete-adjacencies"], node=node, start=start, end=end)


def ipv4_routes(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Forwarding entries whose address has no colon (IPv4) per switch."""
    return info_text_values(spark, folder, C + "fib-ni-entry.fib-entries.ip-addr_info", node=node, start=start, end=end,
                            pattern="^[^:]*$")


def ipv6_routes(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Forwarding entries whose address has a colon (IPv6) per switch."""
    return info_text_values(spark, folder, C + "fib-ni-entry.fib-entries.ip-addr_info", node=node, start=start, end=end,
                            pattern=":")


def vrf_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Address families configured per switch, and the interfaces in its routing instances."""
    t = entity_stitch(spark, folder, numeric=(), info=_c("address-family-entry.address-family_info", "interface_info"),
                      by=(), node=node, start=start, end=end)
    return t.select("node_id", F.col("s_1").alias("address_families"), F.col("s_2").alias("interfaces")).where(
        "address_families is not null or interfaces is not null")


VRF_TABLE_SQL = """
WITH p AS (
  SELECT node_id, info_value, metric_name = 'net.content.interface_info' AS is_interface
  FROM (SELECT * FROM metric_points UNION ALL SELECT * FROM device_points)
  WHERE metric_name IN ('net.content.address-family-entry.address-family_info', 'net.content.interface_info')
    AND info_value IS NOT NULL)
SELECT node_id,
  CASE WHEN count(*) FILTER (WHERE NOT is_interface) > 0
       THEN list_sort(list_distinct(list(info_value) FILTER (WHERE NOT is_interface))) END AS address_families,
  CASE WHEN count(*) FILTER (WHERE is_interface) > 0
       THEN list_sort(list_distinct(list(info_value) FILTER (WHERE is_interface))) END AS interfaces
FROM p GROUP BY node_id
"""


def dhcp_stats(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest DHCPv6 relay binding counts per switch."""
    return _latest(spark, folder, ["dhcpv6-relay-binding-stats.bndg-cnt", "dhcpv6-relay-binding-stats.iana-bndg-cnt",
                                   "dhcpv6-relay-binding-stats.iapd-bndg-cnt",
                                   "dhcpv6-relay-binding-stats.bulk-lq-bndg-cnt"], node=node, start=start, end=end)


def ntp_peers(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest NTP association figures per switch and association id."""
    return _latest(spark, folder, ["ntp-associations.peer-stratum", "ntp-associations.delay",
                                   "ntp-associations.jitter", "ntp-associations.offset",
                                   "ntp-associations.poll", "ntp-associations.peer-reach"],
                   by="assoc-id", node=node, start=start, end=end)


# -------------------------------------------------------------------- power

def poe_summary(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest PoE power figures and power-supply count per switch."""
    return _latest(spark, folder, ["consumed-poe-power", "power-budget", "unused-power", "total-power",
                                   "rsvd-power", "alloc-power", "num-ps"], node=node, start=start, end=end)


def psu_budget(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Power supplies and budget per switch; B is Connected when it reports power."""
    t = _latest(spark, folder, ["ps-a", "ps-b", "power-budget", "consumed-poe-power",
                                "poe-switch.consumed-system-power", "poe-switch.available-power"],
                                node=node, start=start, end=end)
    return t.withColumn("ps_b_status", F.when(F.col("ps_b") > 0, "Connected").otherwise("Not Installed"))


PSU_BUDGET_SQL = """
WITH l AS (
  SELECT node_id, CAST(NULL AS VARCHAR) AS key_value,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.ps-a') AS ps_a,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.ps-b') AS ps_b,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.power-budget') AS power_budget,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.consumed-poe-power') AS consumed_poe_power,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.poe-switch.consumed-system-power')
      AS poe_switch_consumed_system_power,
    arg_max(value, (ts, frame_id, ordinal)) FILTER (WHERE metric_name = 'net.content.poe-switch.available-power')
      AS poe_switch_available_power
  FROM metric_points
  WHERE metric_name IN ('net.content.ps-a', 'net.content.ps-b', 'net.content.power-budget',
                        'net.content.consumed-poe-power', 'net.content.poe-switch.consumed-system-power',
                        'net.content.poe-switch.available-power')
  GROUP BY node_id)
SELECT *, CASE WHEN ps_b > 0 THEN 'Connected' ELSE 'Not Installed' END AS ps_b_status FROM l
"""


def poe_module(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest PoE module power and port counts per switch."""
    return _latest(spark, folder, ["poe-module.available-power", "poe-module.used-power",
                                   "poe-module.remaining-power", "poe-module.num-ports",
                                   "poe-module.used-ports", "poe-module.free-ports"], node=node, start=start, end=end)


def poe_ports(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Per PoE port: latest operating and used power, and its state texts."""
    return entity_stitch(spark, folder, numeric=_c("poe-port-detail.oper-power", "poe-port-detail.power-used"),
                         info=_c("poe-port-detail.oper-state_info"), by=("intf-name",), node=node, start=start, end=end)


def _components(df: DataFrame, pattern: str) -> DataFrame:
    return df.filter(F.col("component").rlike(pattern))


def psu_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Type and capacity properties of each power supply component."""
    return _components(property_pivot(spark, folder, names=("type", "capacity"),
                                      node=node, start=start, end=end), "^PowerSupply")


def fan_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Speed property of each fan component."""
    return _components(property_pivot(spark, folder, names=("speed",), node=node, start=start, end=end), "^Fan")


def psu_detail(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Input and output voltage, current and power of each power supply, as numbers."""
    names = ("input-voltage", "input-current", "input-power", "output-voltage", "output-current",
             "output-power", "power-factor")
    return _components(property_pivot(spark, folder, names=names, numeric=True,
                                      node=node, start=start, end=end), "^PowerSupply")


def _sensor_states(spark, folder, pattern: str, node=None, start=None, end=None) -> DataFrame:
    t = entity_stitch(spark, folder, numeric=(), info=(SENSOR_STATE,), by=("name", "location"),
                      node=node, start=start, end=end)
    return t.filter(F.col("by_values")[0].rlike(pattern))


def psu_platform(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """State texts of power-supply sensors per switch, name and location."""
    return _sensor_states(spark, folder, "(?i)power supply", node, start, end)


def fan_platform(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """State texts of fan sensors per switch, name and location."""
    return _sensor_states(spark, folder, "(?i)fan", node, start, end)


# ----------------------------------------------------------------- security

def eapol_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest 802.1X EAPOL frame counters per switch."""
    return _latest(spark, folder, ["dot1x-global-stats.eapol-rx", "dot1x-global-stats.eapol-tx",
                                   "dot1x-global-stats.eapol-rx-start", "dot1x-global-stats.eapol-rx-logoff",
                                   "dot1x-global-stats.eapol-rx-resp-id", "dot1x-global-stats.eapol-rx-resp",
                                   "dot1x-global-stats.eapol-rx-invalid"], node=node, start=start, end=end)


def trustsec_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """TrustSec device tag, lifetime, server count and status texts per switch."""
    return entity_stitch(spark, folder,
                         numeric=_c("cts-env-data.device-sgt", "cts-env-data.life-time",
                                    "cts-env-data.total-num-servers"),
                         info=_c("cts-env-data.status_info", "cts-env-data.last-updated-time_info"),
                         by=(), node=node, start=start, end=end)


def acl_types(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Access list types seen per switch."""
    return info_text_values(spark, folder, C + "access-control-list-type_info", node=node, start=start, end=end)


def macsec_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest MACsec packet counters per switch."""
    return _latest(spark, folder, ["rx-badtag-pkts", "rx-nosci-pkts", "tx-encrypted-pkts", "tx-protected-pkts"],
                   node=node, start=start, end=end)


def mka_table(spark: SparkSession, folder: str, node=None, start=None, end=None) -> DataFrame:
    """Latest MKA protocol data unit counters per switch."""
    return _latest(spark, folder, ["mkpdu-stats-rx", "mkpdu-stats-rx-distcak", "mkpdu-stats-tx-distcak"],
                   node=node, start=start, end=end)

