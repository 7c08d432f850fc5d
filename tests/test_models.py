"""Schema catalog jobs on small model files whose trees and types are known."""

from __future__ import annotations

import pytest

from telemetra.plans import models

# Model files made up for these tests.
BASE = """module base { prefix b; namespace "urn:" + 'base';
  typedef level { type percent; units "percent"; }
  typedef percent { type uint8 { range "0..100 | 255"; } }
  typedef state { type enumeration { enum up { value 1; } enum down; } }
  typedef ring { type chain; }  typedef chain { type ring; }
  grouping inner { leaf depth { type uint32; units "packets"; } }
  grouping shared { container box { uses inner; choice way { case one { leaf left { type b:state; } } } } }
}"""
USER = """module user { prefix u; import base { prefix x; } description "a"+"b";
  container top { config false;
    list row { key "id  slot"; leaf id { type x:level; } uses x:shared { augment "box" { leaf more { type string; } } } } }
  container settings { leaf wanted { type x:level { range "5..10"; } units "steps"; } leaf round { type x:ring; } }
  grouping own { uses own; leaf once { type boolean; } }
  container loop { uses own; }
  augment "/u:top/u:row/" { leaf added { type x:state; } }
}"""
OTHER = """module other { prefix o; import user { prefix p; }
  augment "/p:top" { container extra { leaf far { type int8; } } }
}"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models"))
    files = {"base": BASE, "user": USER, "other": OTHER, "cut": BASE[:200]}
    spark.createDataFrame([(f"models/{n}.yang", t) for n, t in files.items()], "file_path string, text string") \
        .write.parquet(f"{path}/yang_sources.parquet")
    return path


def test_quoted_parts_are_joined_with_and_without_spaces(spark, folder):
    rows = models.parse_model_statements(spark, folder)
    assert rows.columns == ["file_path", "module", "stmt_id", "parent_id", "depth", "keyword", "argument"]
    found = {(r.module, r.keyword): r.argument for r in rows.collect()}
    assert found["base", "namespace"] == "urn:base" and found["user", "description"] == "ab"
    assert tuple(models.model_load_report(spark, folder).first()) == (4, 3, 1, 0)


def test_tree_follows_imported_groupings_and_augments(spark, folder):
    rows = {(r.module, r.path): r for r in models.expand_schema_tree(spark, folder).collect()}
    state = ["/top", "/top/row", "/top/row/id", "/top/row/box", "/top/row/box/depth", "/top/row/box/left",
             "/top/row/box/more", "/top/row/added"]
    config = ["/settings", "/settings/wanted", "/settings/round", "/loop", "/loop/once"]
    want = {("user", p): False for p in state} | {("user", p): True for p in config}
    want |= {("other", p): False for p in ("/top/extra", "/top/extra/far")}
    assert {k: r.is_config for k, r in rows.items()} == want
    assert rows["user", "/top/row"]["keys"] == ["id", "slot"]


def test_types_pass_on_what_typedefs_of_other_modules_say(spark, folder):
    got = {r.path: (r.base_type, r.units, r.first_range, r.enum_values, r.semantic_class)
           for r in models.classify_model_leaves(spark, folder).collect()}
    state = {"up": 1, "down": None}
    assert got == {
        "/top/row/id": ("uint8", "percent", "0..100", None, "gauge"),
        "/top/row/box/depth": ("uint32", "packets", None, None, "counter"),
        "/top/row/box/left": ("enumeration", None, None, state, "info"),
        "/top/row/box/more": ("string", None, None, None, "info"),
        "/top/row/added": ("enumeration", None, None, state, "info"),
        "/settings/wanted": ("uint8", "steps", "5..10", None, "info"),
        "/settings/round": (None, None, None, None, None),
        "/loop/once": ("boolean", None, None, None, "info"),
        "/top/extra/far": ("int8", None, None, None, "info"),
    }


# Made up as well: changes to nodes that are defined elsewhere.
PLANT = """module plant { prefix p;
  grouping port { leaf speed { type uint32; } leaf mode { type string; } }
  grouping card { container slot { uses port { refine speed { config false; } refine mode { config true; } } } }
  container top {
    choice way { case one { leaf left { type string; } } container right { leaf hand { type string; } } }
    uses card { refine "slot/mode" { config false; } }
    container old { leaf dust { type string; } }
    container state { config false; leaf seen { type string; } } }
}"""
PATCH = """module patch { prefix x; import plant { prefix p; }
  augment /p:top/p:way/p:one { choice more { leaf added { type string; } } }
  augment /p:top/p:way/p:one/x:more/x:added { leaf never { type string; } }
  augment /p:top/p:way/p:right/p:right { leaf foot { type string; } }
  augment /p:top/p:way { case two { leaf third { type string; } } }
  deviation /p:top/p:old { deviate not-supported; }
  deviation /p:top/p:way/p:one/p:left { deviate replace { config false; } }
}"""


def test_choices_refinements_and_deviations(spark, tmp_path):
    spark.createDataFrame([("m/plant.yang", PLANT), ("m/patch.yang", PATCH)], "file_path string, text string") \
        .write.parquet(f"{tmp_path}/yang_sources.parquet")
    got = {r.path: r.is_config for r in models.expand_schema_tree(spark, str(tmp_path)).collect()}
    assert got == {
        "/top": True, "/top/left": False, "/top/right": True, "/top/right/hand": True, "/top/right/foot": True,
        "/top/added": True, "/top/never": True, "/top/third": True, "/top/slot": True, "/top/slot/speed": False,
        "/top/slot/mode": False, "/top/state": False, "/top/state/seen": False}
