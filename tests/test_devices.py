"""Device queries and dashboard panels on the stored tables and on points made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetra.operators.points import or_placeholder
from telemetra.plans import dashboards, devices, panels

ROWS_EXPECTED = ["tcam_table", "tcam_names", "dp_features", "conn_state", "switchport_table", "component_temp_trend",
                 "component_slots", "env_overview", "topology_links", "endpoint_locations", "link_utilization", "points_rollup"]
PANELS = ["dram_pct", "dram_table", "stack_table", "stack_keepalive", "hw_inventory", "install_version", "ha_state", "vlan_table",
          "arp_table", "lldp_status", "lldp_intfs", "switchport_pie", "bgp_afi", "bgp_rd", "ospf_state", "rib_counts",
          "fib_summary", "fib_vrf", "adjacency", "ipv4_routes", "ipv6_routes", "vrf_table", "dhcp_stats", "ntp_peers", "poe_module",
          "poe_ports", "psu_table", "fan_table", "psu_detail", "eapol_table", "trustsec_table", "acl_types", "macsec_table",
          "mka_table", "top_proc_mem", "proc_mem_time"]


@pytest.mark.parametrize("name", ROWS_EXPECTED)
def test_has_rows(spark, small, name):
    assert getattr(devices, name)(spark, small).count() > 0


def test_dashboard_panels_have_rows(spark, small):
    empty = [name for name in PANELS if getattr(dashboards, name)(spark, small).isEmpty()]
    assert not empty


T0 = dt.datetime(2026, 1, 1)
SCHEMA = ("ts timestamp, frame_id long, ordinal int, node_id string, subscription_id string, encoding_path string, "
          "metric_name string, kind string, value double, info_value string, keys array<struct<key:string,value:string>>")


def _store(spark, folder, table, rows):
    """Points made up for the test: (minute, node, metric, value, text, keys)."""
    full = [(T0 + dt.timedelta(minutes=m), i, 0, node, "1", "p:q", "net.content." + metric, "sum" if value is not None else "gauge",
             value if value is not None else 1.0, text, list(keys.items())) for i, (m, node, metric, value, text, keys) in enumerate(rows)]
    spark.createDataFrame(full + full[:1], SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def test_topology_and_hosts(spark, scratch):
    to = lambda name: {"device-id": name}
    _store(spark, scratch, "device_points", [
        (0, "A", "local-intf-name_info", None, "old", to("b ")), (1, "A", "local-intf-name_info", None, "Gi1", to("B")),
        (1, "A", "port-id_info", None, "Gi9", to("B")), (2, "b", "local-intf-name_info", None, "Gi2", to("a")),
        (2, "b", "port-id_info", None, "p", to("C")), (2, "x", "port-id_info", None, "q", to("y")), (2, "x", "port-id_info", None, "q", to(" ")),
        (3, "A", "matm-mac-entry.port_info", None, "Gi7", {"mac": "00:11:22:33:44:AA", "vlan-id-number": "5"}),
        (4, "A", "matm-mac-entry.port_info", None, "Gi1", {"mac": "0011.2233.44aa"}),
        (4, "A", "matm-mac-entry.port_info", None, "Gi1", {"mac": "0011.2233.44bb"}),
        (5, "b", "arp-entry.hardware_info", None, "0011.2233.44aa", {"address": "10.0.0.2"})])
    links = {(r.device_a, r.device_b): tuple(r)[2:] for r in devices.topology_links(spark, scratch).collect()}
    assert links == {("a", "b"): ("Gi1", "Gi2", True, "a"), ("b", "c"): (None, "p", False, "a"), ("x", "y"): (None, "q", False, "x")}
    hosts = {r.mac: (r.node_id, r.port, r.vlan, r.ips) for r in devices.endpoint_locations(spark, scratch).collect()}
    assert hosts == {"0011223344aa": ("A", "Gi7", "5", ["10.0.0.2"]), "0011223344bb": (None, None, None, [])}


def test_alert_periods_load_and_rollup(spark, scratch):
    values = [(0, 5.0), (1, 91.0), (2, 95.0), (3, 10.0), (70, 99.0)]
    _store(spark, scratch, "metric_points", [(m, "n", "cpu", v, None, {}) for m, v in values] + [
        (m, "n", "statistics.rx-kbps", float(m), None, {"name": "Gi1"}) for m in range(1, 21)] + [
        (1, "n", "speed", 100_000.0, None, {"name": "Gi1"})])
    spark.createDataFrame([(1, "net.content.cpu", ">", 90.0, "high"), (2, "net.content.cpu", "<", 6.0, "low")],
                          "rule_id long, metric_name string, comparison string, threshold double, severity string"
                          ).write.parquet(f"{scratch}/alert_rules.parquet")
    minute = lambda t: t and (t - T0).seconds // 60
    runs = sorted((r.rule_id, r.episode, minute(r.start_ts), minute(r.end_ts), r.n_points, r.worst)
                  for r in devices.alert_history(spark, scratch).collect())
    assert runs == [(1, 1, 1, 3, 2, 95.0), (1, 2, 70, None, 1, 99.0), (2, 1, 0, 1, 1, 5.0)]
    load = devices.link_utilization(spark, scratch).first()
    assert (round(load.rx_mean, 6), load.rx_p95, load.rx_max, load.tx_max) == (10.5, 19.0, 20.0, None)
    hours = {r.hour.hour: (r.n, r.last, r.increase) for r in devices.points_rollup(spark, scratch, f"{scratch}/out").where(
        "metric_name = 'net.content.cpu'").collect()}
    assert hours == {0: (4, 10.0, 86.0 + 4.0 + 10.0), 1: (1, 99.0, 89.0)}
    assert devices.points_rollup(spark, scratch, f"{scratch}/out").count() == 4


def test_bgp_macsec_punts_and_uncapped_throughput(spark, scratch):
    afi = "bgp-route-vrfs.bgp-route-vrf.bgp-route-afs.bgp-route-af.afi-safi_info"
    _store(spark, scratch, "device_points", [
        (0, "a", "rx-recv-cur", 10.0, None, {"q": "1"}), (1, "a", "rx-recv-cur", 30.0, None, {"q": "2"}), (2, "b", "rx-recv-cur", 100.0, None, {}),
        (2, "b", "rx-dropped-cur", 4.0, None, {}), (6, "a", "rx-dropped-cur", float("nan"), None, {}), (11, "a", "rx-dropped-cur", 1.0, None, {}),
        (0, "a", afi, None, "ipv4", {"vrf": "red"}), (1, "a", afi, None, "ipv6", {"vrf": "blue"}), (1, "b", afi, None, None, {})])
    minute = lambda t: (t - T0).seconds // 60
    assert sorted((minute(r.bucket), r.received, r.dropped) for r in devices.punt_trend(spark, scratch).collect()) == [(0, 60.0, 4.0), (10, None, 1.0)]
    assert sorted(map(tuple, devices.bgp_vrfs(spark, scratch).collect())) == [("a", ["blue", "red"], ["ipv4", "ipv6"]), ("b", None, None)]
    _store(spark, scratch, "metric_points", [(5 * m, "a", "statistics.in-octets", float(n), None, {"name": f"Gi{n}"}) for m in range(30) for n in range(1, 13)])
    every = panels.intf_throughput(spark, scratch, row_cap=None).collect()
    assert len(every) == 300 and {r.name for r in every} == {f"Gi{n}" for n in range(3, 13)}
    assert panels.intf_throughput(spark, scratch).count() == 200


def test_an_empty_result_can_show_a_placeholder(spark):
    rows = spark.createDataFrame([("a", 1)], "name string, n int")
    assert or_placeholder(rows, name="none").collect() == [("a", 1)]
    assert or_placeholder(rows.where("n > 1"), name="none").collect() == [("none", None)]


def test_hour_summaries_shuffle_the_points_once(spark, small, capsys):
    devices.hour_summaries(spark.read.parquet(f"{small}/metric_points.parquet")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
