"""Schema catalog: list keys and leaf types for observed encoding paths.

Three sources, in the order the converter trusts them:
1. a seed catalog of the operational modules switches stream (below);
2. catalogs built from a release's model files (`telemetra.plans.models`);
3. inference from path segment names for modules with neither.

All lookups run on the small table of *distinct* paths observed in the data
and are joined back to points afterwards, so the work per point is one join,
whatever the number of catalog rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seed catalog, lists: (module, list path, key leaf names in key order).
SEED_LISTS = [
    ("Netos-interfaces-oper", "/interfaces/interface", ["name"]),
    ("Netos-process-cpu-oper", "/cpu-usage/cpu-utilization/cpu-usage-processes/cpu-usage-process", ["pid", "name"]),
    ("Netos-memory-oper", "/memory-statistics/memory-statistic", ["name"]),
    ("Netos-environment-oper", "/environment-sensors/environment-sensor", ["name", "location"]),
    ("Netos-spanning-tree-oper", "/stp-details/stp-detail", ["instance"]),
    ("Netos-spanning-tree-oper", "/stp-details/stp-detail/interfaces/interface", ["name"]),
    ("Netos-bgp-oper", "/bgp-state-data/neighbors/neighbor", ["neighbor-id"]),
    ("Netos-ospf-oper", "/ospf-oper-data/ospf-state/ospf-instance", ["router-id"]),
    ("Netos-device-hardware-oper", "/device-hardware-data/device-hardware/device-inventory", ["hw-type", "hw-dev-index"]),
    ("Netos-matm-oper", "/matm-oper-data/matm-table", ["table-type"]),
    ("Netos-matm-oper", "/matm-oper-data/matm-table/matm-mac-entry", ["mac"]),
    ("Netos-acl-oper", "/access-lists/access-list", ["access-control-list-name"]),
    ("Netos-acl-oper", "/access-lists/access-list/access-list-entries/access-list-entry", ["rule-name"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-port-detail", ["intf-name"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-module", ["module"]),
    ("Netos-process-memory-oper", "/memory-usage-processes/memory-usage-process", ["pid", "name"]),
    ("Netos-platform-software-oper", "/platform-software/control-processes/control-process", ["fru"]),
    ("Netos-platform-oper", "/components/component", ["cname"]),
    ("Netos-platform-oper", "/components/component/platform-properties", ["name"]),
    ("Netos-stack-oper", "/stack-oper-data/stack-node", ["chassis-number"]),
    ("Netos-vlan-oper", "/vlans/vlan", ["id"]),
    ("Netos-switchport-oper", "/switchport-oper-data/switchport-intf", ["if-name"]),
    ("Netos-arp-oper", "/arp-data/arp-vrf", ["vrf"]),
    ("Netos-arp-oper", "/arp-data/arp-vrf/arp-entry", ["address"]),
    ("Netos-cdp-oper", "/cdp-neighbor-details/cdp-neighbor-detail", ["device-id"]),
    ("Netos-lldp-oper", "/lldp-entries/lldp-intf-details", ["if-name"]),
    ("Netos-bgp-route-oper", "/bgp-route-vrfs/bgp-route-vrf", ["vrf"]),
    ("Netos-rib-oper", "/rib-oper-data", ["instance-name"]),
    ("Netos-fib-oper", "/fib-oper-data/fib-ni-entry", ["instance-name"]),
    ("Netos-vrf-oper", "/vrf-oper-data/vrf-entry", ["vrf-name"]),
    ("Netos-ntp-oper", "/ntp-oper-data/ntp-associations", ["assoc-id"]),
    ("Netos-macsec-oper", "/macsec-oper-data/macsec-statistics", ["if-name"]),
    ("Netos-mka-oper", "/mka-oper-data/mka-statistics", ["if-name"]),
    ("Netos-tcam-oper", "/tcam-details/tcam-detail", ["name"]),
    ("Netos-dataplane-resource-oper", "/dataplane-resources/instance-list", ["asic", "table-name"]),
    ("Netos-dataplane-resource-oper", "/dataplane-resources/shared-ftr-list", ["ftr-id"]),
    ("Netos-mdt-oper", "/mdt-oper-data/mdt-connections", ["address", "port"]),
    ("Netos-punt-inject-oper", "/punt-inject-oper-data/cpuq-stats", ["queue-id"]),
]

# Seed catalog, typed leaves: (module, leaf path, YANG type, units, description).
SEED_LEAVES = [
    ("Netos-interfaces-oper", "/interfaces/interface/name", "string", None, "interface name"),
    ("Netos-interfaces-oper", "/interfaces/interface/speed", "uint64", None, "link speed"),
    ("Netos-interfaces-oper", "/interfaces/interface/mtu", "uint32", "bytes", "largest frame size"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/in-octets", "uint64", "bytes", "octets received"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/out-octets", "uint64", "bytes", "octets sent"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/in-errors", "uint32", "errors", "receive errors"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/out-errors", "uint32", "errors", "send errors"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/in-discards", "uint32", "discards", "receive discards"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/rx-kbps", "uint64", "kbps", "receive rate"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/tx-kbps", "uint64", "kbps", "send rate"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/rx-pps", "uint64", "pps", "receive packet rate"),
    ("Netos-interfaces-oper", "/interfaces/interface/statistics/tx-pps", "uint64", "pps", "send packet rate"),
    ("Netos-process-cpu-oper", "/cpu-usage/cpu-utilization/five-seconds", "uint8", "percent", "CPU busy, last 5 s"),
    ("Netos-process-cpu-oper", "/cpu-usage/cpu-utilization/one-minute", "uint8", "percent", "CPU busy, last minute"),
    ("Netos-process-cpu-oper", "/cpu-usage/cpu-utilization/five-minutes", "uint8", "percent", "CPU busy, last 5 min"),
    ("Netos-memory-oper", "/memory-statistics/memory-statistic/total-memory", "uint64", "bytes", "pool memory size"),
    ("Netos-memory-oper", "/memory-statistics/memory-statistic/used-memory", "uint64", "bytes", "pool memory in use"),
    ("Netos-memory-oper", "/memory-statistics/memory-statistic/free-memory", "uint64", "bytes", "pool memory free"),
    ("Netos-memory-oper", "/memory-statistics/memory-statistic/lowest-usage", "uint64", "bytes", "lowest free memory seen"),
    ("Netos-environment-oper", "/environment-sensors/environment-sensor/current-reading", "int32", None, "sensor reading"),
    ("Netos-environment-oper", "/environment-sensors/environment-sensor/state", "string", None, "sensor state"),
    ("Netos-spanning-tree-oper", "/stp-details/stp-detail/root-cost", "uint32", None, "path cost to the root"),
    ("Netos-spanning-tree-oper", "/stp-details/stp-detail/topology-changes", "uint32", "count", "topology changes"),
    ("Netos-acl-oper", "/access-lists/access-list/access-list-entries/access-list-entry/match-counter", "uint64", "packets", "packets matched"),
]

# Seed catalog, leaves that share a place, type and units: (module, path, YANG type, units, leaf names).
SEED_LEAF_GROUPS = [
    ("Netos-process-cpu-oper", "/cpu-usage/cpu-utilization/cpu-usage-processes/cpu-usage-process", "uint8", "percent",
     ["five-seconds", "one-minute", "five-minutes"]),
    ("Netos-process-memory-oper", "/memory-usage-processes/memory-usage-process", "uint64", "bytes",
     ["allocated-memory", "freed-memory", "holding-memory"]),
    ("Netos-platform-software-oper", "/platform-software/control-processes/control-process", "uint64", "kilobytes",
     ["total", "used-number", "free-number"]),
    ("Netos-platform-software-oper", "/platform-software/control-processes/control-process", "uint8", "percent",
     ["used-percent", "free-percent", "committed-percent"]),
    ("Netos-platform-oper", "/components/component", "uint32", "watts", ["alloc-pwr", "used-pwr"]),
    ("Netos-platform-oper", "/components/component", "decimal64", "celsius", ["temp-instant"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-switch", "uint32", None, ["power-budget", "consumed-poe-power", "ps-a", "ps-b"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-module", "decimal64", "watts", ["available-power", "used-power", "remaining-power"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-module", "uint32", None, ["num-ports", "used-ports", "free-ports"]),
    ("Netos-poe-oper", "/poe-oper-data/poe-port-detail", "uint32", "milliwatts", ["oper-power", "power-used"]),
    ("Netos-stack-oper", "/stack-oper-data/stack-node", "uint32", "packets", ["sent", "received", "sent-failure"]),
    ("Netos-stack-oper", "/stack-oper-data/stack-node", "uint32", None, ["chassis-number", "latency", "interface-mtu"]),
    ("Netos-switchport-oper", "/switchport-oper-data/switchport-intf", "uint16", None, ["access-mode-id", "trunk-nat-mode-id"]),
    ("Netos-arp-oper", "/arp-data/arp-vrf/arp-entry", "string", None, ["address", "hardware", "interface"]),
    ("Netos-cdp-oper", "/cdp-neighbor-details/cdp-neighbor-detail", "string", None,
     ["device-name", "local-intf-name", "port-id", "platform-name", "mgmt-address"]),
    ("Netos-lldp-oper", "/lldp-entries/lldp-state-details", "uint64", "packets",
     ["frame-in", "frame-out", "frame-error-in", "entries-aged-out"]),
    ("Netos-dot1x-oper", "/dot1x-data/dot1x-global-stats", "uint32", "packets",
     ["eapol-rx-start", "eapol-rx-logoff", "eapol-rx-resp", "eapol-rx-resp-id", "eapol-rx-invalid"]),
    ("Netos-macsec-oper", "/macsec-oper-data/macsec-statistics", "uint64", "packets",
     ["tx-encrypted-pkts", "tx-protected-pkts", "rx-badtag-pkts", "rx-nosci-pkts"]),
    ("Netos-mka-oper", "/mka-oper-data/mka-statistics", "uint32", "packets",
     ["mkpdu-stats-tx", "mkpdu-stats-rx", "mkpdu-stats-tx-distcak", "mkpdu-stats-rx-distcak"]),
    ("Netos-adjacency-oper", "/adjacency-oper-data/adjacency-table", "uint32", None,
     ["num-adjacencies", "num-complete-adjacencies", "num-incomplete-adjacencies"]),
    ("Netos-fib-oper", "/fib-oper-data/fib-ni-entry", "uint32", None, ["num-pfx", "num-pfx-fwd", "num-pfx-non-fwd"]),
    ("Netos-rib-oper", "/rib-oper-data", "uint32", None, ["num-entries"]),
    ("Netos-ha-oper", "/ha-oper-data", "uint32", None, ["switchover-count", "standby-failure-count"]),
    ("Netos-dhcp-oper", "/dhcp-oper-data/dhcpv6-relay-binding-stats", "uint32", None,
     ["bndg-cnt", "iana-bndg-cnt", "iapd-bndg-cnt", "bulk-lq-bndg-cnt"]),
    ("Netos-ntp-oper", "/ntp-oper-data/ntp-status-info", "uint8", None, ["stratum"]),
    ("Netos-ntp-oper", "/ntp-oper-data/ntp-status-info", "decimal64", None, ["offset"]),
    ("Netos-ntp-oper", "/ntp-oper-data/ntp-associations", "decimal64", None, ["delay", "jitter", "offset"]),
    ("Netos-ntp-oper", "/ntp-oper-data/ntp-associations", "uint8", None, ["peer-reach", "peer-stratum", "poll"]),
    ("Netos-tcam-oper", "/tcam-details/tcam-detail", "uint32", None,
     ["tcam-entries-used", "tcam-entries-max", "hash-entries-used", "hash-entries-max"]),
    ("Netos-dataplane-resource-oper", "/dataplane-resources/instance-list", "uint32", None,
     ["entries-used", "max-entries", "total-entries-free"]),
    ("Netos-dataplane-resource-oper", "/dataplane-resources/instance-list", "decimal64", "percent", ["percentage-used"]),
    ("Netos-trustsec-oper", "/trustsec-state/cts-env-data", "uint32", None, ["device-sgt", "life-time", "total-num-servers"]),
    ("Netos-mdt-oper", "/mdt-oper-data/mdt-system-status", "uint32", None, ["subs-max-num", "subs-valid-num"]),
    # levels of the current interval, not running totals
    ("Netos-punt-inject-oper", "/punt-inject-oper-data/cpuq-stats", "gauge64", "packets", ["rx-recv-cur", "rx-dropped-cur"]),
]

GAUGE_UNIT_WORDS = ["percent", "per-second", "pps", "bps", "kbps", "mbps", "gbps", "utilization",
                    "rate", "current", "level"]
COUNTER_UNITS = ["bytes", "packets", "count", "errors", "discards"]

# Segment-name inference for modules without a catalog entry.
LIST_PATTERNS = ["interface", "interfaces", "interface-state", "neighbor", "neighbors", "peer",
                 "peers", "route", "routes", "entry", "entries", "session", "sessions",
                 "connection", "connections", "policy", "policies", "rule", "rules",
                 "memory-statistic", "cpu-usage", "process"]
INFERRED_KEYS = [("interface", ["name"]), ("interfaces", ["name"]), ("interface-state", ["name"]),
                 ("neighbor", ["address"]), ("neighbors", ["address"]), ("peer", ["id", "address"]),
                 ("peers", ["id", "address"]), ("route", ["prefix"]), ("routes", ["prefix"]),
                 ("memory-statistic", ["name"]), ("cpu-usage", ["id"]), ("process", ["pid", "name"]),
                 ("session", ["id"]), ("entry", ["id"])]


# Leaves that count as keys when the path of their message names no module.
COMMON_KEYS = ["name", "id", "index", "interface-name", "neighbor-id", "router-id"]


def seed_lists(spark: SparkSession) -> DataFrame:
    schema = "module string, list_path string, keys array<string>"
    return spark.createDataFrame(SEED_LISTS, schema).withColumn("origin", F.lit("builtin"))


def seed_leaves(spark: SparkSession) -> DataFrame:
    schema = "module string, leaf_path string, data_type string, units string, description string"
    grouped = [(module, f"{path}/{name}", data_type, units, name.replace("-", " "))
               for module, path, data_type, units, names in SEED_LEAF_GROUPS for name in names]
    return spark.createDataFrame([*SEED_LEAVES, *grouped], schema)


def split_path(path: Column) -> tuple[Column, Column]:
    """(module, '/'-rooted path) of an encoding path; module is null without ':'."""
    module = F.when(path.contains(":"), F.substring_index(path, ":", 1))
    rest = F.when(path.contains(":"), F.regexp_extract(path, r"^[^:]*:(.*)$", 1)).otherwise(path)
    rooted = F.concat(F.lit("/"), F.regexp_replace(rest, r"^/+", ""))
    return module, rooted


def _prefixes(df: DataFrame, path_col: str) -> DataFrame:
    """One row per non-empty prefix of a '/'-rooted path, with its depth from 1."""
    segs = F.filter(F.split(F.col(path_col), "/"), lambda s: s != "")
    df = df.withColumn("_segs", segs)
    df = df.select("*", F.posexplode("_segs").alias("_d0", "_seg"))
    prefix = F.concat(F.lit("/"), F.array_join(F.slice("_segs", 1, F.col("_d0") + 1), "/"))
    return df.withColumns({"prefix": prefix, "pdepth": F.col("_d0") + 1})


def match_lists(paths: DataFrame, lists: DataFrame) -> DataFrame:
    """Longest list prefix of each (module, path): list_path and keys.

    `paths` has module and path ('/'-rooted). A prefix matches a catalog list
    of the same module when it equals, or ends with, the list path. Of several
    lists that end at the same depth the longest counts, and of several entries for
    that list the one whose keys come last in order. Without a match the list path
    is the whole path and there are no keys.
    """
    paths = paths.select("module", "path").distinct()
    # every run of whole segments, so that paths and lists meet by equality
    runs = _prefixes(paths, "path").select(
        "module", "path", "pdepth", F.explode(F.sequence(F.lit(1), "pdepth")).alias("_from"), "_segs").withColumn(
        "list_path", F.concat(F.lit("/"), F.array_join(F.slice("_segs", F.col("_from"), F.col("pdepth") - F.col("_from") + 1), "/")))
    best = runs.join(lists.select("module", "list_path", "keys"), ["module", "list_path"]).groupBy("module", "path").agg(
        F.max_by(F.struct("list_path", "keys"), F.struct("pdepth", -F.col("_from"), "keys")).alias("m"))
    out = paths.join(best, ["module", "path"], "left")
    return out.select("module", "path", F.coalesce(F.col("m.list_path"), F.col("path")).alias("list_path"),
                      F.coalesce(F.col("m.keys"), F.array().cast("array<string>")).alias("keys"))


def _inferred_keys(seg: Column) -> Column:
    """Keys of a segment treated as a list: the longest matching pattern wins, then name order."""
    rules = sorted(INFERRED_KEYS, key=lambda r: (-len(r[0]), r[0]))
    out = F.array(F.lit("name"))
    for pattern, keys in reversed(rules):
        out = F.when(F.lower(seg).contains(pattern), F.array(*[F.lit(k) for k in keys])).otherwise(out)
    return out


def _is_list(seg: Column, nxt: Column) -> Column:
    low = F.lower(seg)
    cond = F.lit(False)
    for p in LIST_PATTERNS:
        cond = cond | low.contains(p)
    nlow = F.lower(F.coalesce(nxt, F.lit("")))
    return cond | nlow.contains("statistic") | nlow.contains("state") | nlow.contains("status")


def ancestor_keys(paths: DataFrame, lists: DataFrame) -> DataFrame:
    """Keys of every list along each (module, path), outermost first, with inference for unmodelled paths.

    Modules present in `lists` use its list paths; other modules infer lists
    and keys from segment names. Returns module, path, list_path (deepest
    list) and keys (distinct, outermost first).
    """
    base = paths.select("module", "path").distinct()
    known = lists.select("module").distinct().withColumn("_known", F.lit(True))
    pre = _prefixes(base, "path").join(known, "module", "left")
    nxt = F.try_element_at(F.col("_segs"), F.col("_d0") + 2)
    pre = pre.withColumn("_next", nxt)
    model = (pre.filter(F.col("_known"))
             .join(lists.select("module", F.col("list_path").alias("prefix"), "keys"), ["module", "prefix"])
             .select("module", "path", "pdepth", F.col("prefix").alias("list_path"), "keys"))
    inferred = (pre.filter(F.col("_known").isNull() & F.col("module").isNotNull()
                           & _is_list(F.col("_seg"), F.col("_next")))
                .select("module", "path", "pdepth", F.col("prefix").alias("list_path"),
                        _inferred_keys(F.col("_seg")).alias("keys")))
    hits = model.unionByName(inferred)
    agg = hits.groupBy("module", "path").agg(
        F.sort_array(F.collect_list(F.struct("pdepth", "keys", "list_path"))).alias("_l"))
    agg = agg.select("module", "path",
                     F.element_at(F.col("_l"), -1)["list_path"].alias("list_path"),
                     F.array_distinct(F.flatten(F.transform("_l", lambda x: x["keys"]))).alias("keys"))
    out = base.join(agg, ["module", "path"], "left")
    return out.select("module", "path", "list_path",
                      F.coalesce("keys", F.array().cast("array<string>")).alias("keys"))


def key_names(paths: DataFrame, lists: DataFrame) -> DataFrame:
    """Key names usable at each (module, path): deepest-list keys united with ancestor keys."""
    a = match_lists(paths, lists).select("module", "path", F.col("keys").alias("k1"))
    b = ancestor_keys(paths, lists).select("module", "path", F.col("keys").alias("k2"))
    return a.join(b, ["module", "path"]).select(
        "module", "path", F.array_union("k1", "k2").alias("key_names"))


def classify(data_type: Column, units: Column, description: Column) -> Column:
    """'counter' or 'gauge' from catalog type and units (null when untyped)."""
    u = F.lower(F.coalesce(units, F.lit("")))
    gauge = F.lit(False)
    for w in GAUGE_UNIT_WORDS:
        gauge = gauge | u.contains(w)
    counter = (F.coalesce(data_type, F.lit("")).startswith("uint") & u.isin(COUNTER_UNITS)
               & ~((u == "bytes") & F.lower(F.coalesce(description, F.lit(""))).contains("memory")))
    return (F.when(data_type.isNull(), F.lit(None).cast("string"))
            .when(gauge, "gauge").when(counter, "counter").otherwise("gauge"))


LIST_SCHEMA = T.StructType([T.StructField("module", T.StringType()),
                            T.StructField("list_path", T.StringType()),
                            T.StructField("keys", T.ArrayType(T.StringType()))])
