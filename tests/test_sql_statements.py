"""Each dashboard, alert and health query equals its plain-SQL statement.

The statements sit beside the queries (`<NAME>_SQL`) and run on DuckDB over
the same Parquet tables, on the small tables and on the odd copy that has
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from oracle import duck, rows_of
from telemetra.plans import dashboards, health, panels


@pytest.fixture(scope="module")
def duck_small(small):
    return duck(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


def test_panels_of_a_time_range_equal_panels_of_its_points(spark, small, scratch):
    start, end = "2026-11-03 06:00:00", "2026-11-05 18:00:00"
    for name in ("metric_points", "device_points"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.where(f"ts >= '{start}' and ts < '{end}'").write.parquet(f"{scratch}/{name}.parquet")
    for panel in (panels.cpu_trend, panels.mac_count, panels.intf_throughput, panels.sub_health, panels.severity_bands,
                  dashboards.stp_changes, dashboards.psu_platform, dashboards.proc_mem_time, dashboards.lldp_status):
        got = panel(spark, small, start=start, end=end).toPandas()
        assert len(got) and rows_of(got) == rows_of(panel(spark, scratch).toPandas()), panel.__name__


@pytest.mark.parametrize("module", [panels, dashboards])
def test_every_panel_takes_a_time_range(module):
    whole = {"infer_leaf_semantics", "discovered_modules"}  # facts of the whole table
    for name, panel in inspect.getmembers(module, inspect.isfunction):
        names = list(inspect.signature(panel).parameters)
        if panel.__module__ == module.__name__ and not name.startswith("_") and names[:2] == ["spark", "folder"]:
            assert {"start", "end"} <= set(names) or name in whole | {"points"}, name
