"""Kv trees to metric points: stamp list keys, flatten, annotate with the catalog.

Input is the decoded frame table of `telemetra.sources.frames.decode` with
leaves: one row per frame, its valued leaves nested in pre-order, and the
entries of its tree that hold key candidates (fields with text or integer
values). Each leaf lists the entries above it that hold candidates.

Key stamping needs one fact per candidate: is its name a key of the list
its entry belongs to? That depends only on (module, schema path of the
entry), so it is answered on the small table of *distinct* entry paths
(`key_names`, built from the catalog) and brought back to the frames in one
of two ways:

- when that table is small (it is bounded by the schema, not by traffic) it
  is broadcast, and one Arrow pass over the frames gives every leaf the
  keys of the entries above it, with no shuffle;
- past `BROADCAST_MAX_ROWS` the candidates are exploded and joined by
  (module, path) and by (frame, entry), then grouped back per leaf.

Per key name the deepest entry wins, and within one entry the later field
wins. Keys never cross to sibling subtrees, because a leaf only sees its
own ancestors. Annotation joins the points with the small table of distinct
(module, path, leaf name) facts, broadcast when small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from telemetra.functions.exprs import METRIC_PREFIX
from telemetra.operators.catalog import COMMON_KEYS, classify, key_names, match_lists, split_path
from telemetra.session import keep
from telemetra.sources.frames import in_slices

KEY_SCHEMA = "array<struct<key:string,value:string>>"

# Largest lookup table (rows) that is broadcast; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 200_000

ENVELOPE_COLUMNS = ["frame_id", "node_id", "subscription_id", "encoding_path", "msg_ts_ms"]


def explode_leaves(frames: DataFrame) -> DataFrame:
    """One row per valued leaf of the accepted frames, with its frame's envelope."""
    return frames.select(*ENVELOPE_COLUMNS, F.inline("leaves"))


def flatten(leaves: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Metric name, time, value and info text of each leaf row.

    Numbers and bools become doubles named prefix+path; strings become
    prefix+path+'_info' with value 1.0 and the text as info_value.
    """
    is_text = F.col("kind") == "string"
    name = F.concat(F.lit(prefix), F.col("path"), F.when(is_text, F.lit("_info")).otherwise(F.lit("")))
    return leaves.withColumns({
        "ts": F.timestamp_millis("msg_ts_ms"),
        "metric_name": name,
        "info_value": F.when(is_text, F.col("text")),
    })


def _entry_path(rooted: Column, rel: Column) -> Column:
    """Schema path of an entry: the message path plus the entry's path below it."""
    return F.when(rel == "", rooted).otherwise(
        F.concat(F.regexp_replace(rooted, "/$", ""), F.lit("/"), rel))


def entry_paths(frames: DataFrame) -> DataFrame:
    """Distinct (module, path) of every entry that holds key candidates."""
    module, rooted = split_path(F.col("encoding_path"))
    ents = frames.select(module.alias("module"), rooted.alias("_rooted"), F.explode("entries").alias("e"))
    return ents.select("module", _entry_path(F.col("_rooted"), F.col("e.rel")).alias("path")).distinct()


def _small(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


_LEAF_ROW = T.StructType([T.StructField(c, T.LongType() if c in ("frame_id", "msg_ts_ms") else T.StringType())
                          for c in ENVELOPE_COLUMNS] + [
    T.StructField("ordinal", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                    T.StructField("value", T.StringType())])))])


def _module_and_root(encoding_path: str | None) -> tuple[str | None, str]:
    """Python twin of `split_path` for one path (used inside the keying pass)."""
    path = encoding_path or ""
    if ":" in path:
        module, rest = path.split(":", 1)
    else:
        module, rest = None, path
    return module, "/" + rest.lstrip("/")


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Offsets (from 0) and flat values of a list column, without Python objects."""
    off = lists.offsets.to_numpy()
    return off - off[0], lists.flatten()


def _keying_batches(valid: Broadcast):
    """Arrow pass: explode each frame's leaves, each with the keys of the entries above it.

    Leaf and envelope columns move as Arrow arrays (zero-copy or one `take`);
    only the flat id and name columns needed to pick keys become Python lists.
    """
    key_struct = pa.struct([("key", pa.string()), ("value", pa.string())])

    def run(batches):
        table = valid.value
        for batch in in_slices(batches):
            loff, leaves = _flat(batch.column("leaves"))
            eoff, ents = _flat(batch.column("entries"))
            coff, cands = _flat(ents.field("cands"))
            ooff, owners = _flat(leaves.field("owners"))
            paths = batch.column("encoding_path").to_pylist()
            e_nid, e_depth, e_rel = (ents.field(n).to_pylist() for n in ("nid", "depth", "rel"))
            c_key, c_kv, c_nid = (cands.field(n).to_pylist() for n in ("key", "kv", "nid"))
            own = owners.to_pylist()
            k_off, k_key, k_val = [0], [], []
            for f in range(batch.num_rows):
                module, rooted = _module_and_root(paths[f])
                base = rooted.rstrip("/")
                ok = {}
                for e in range(eoff[f], eoff[f + 1]):
                    names = table.get((module, rooted if e_rel[e] == "" else f"{base}/{e_rel[e]}"))
                    if names:
                        cs = [(c_key[c], c_kv[c], c_nid[c]) for c in range(coff[e], coff[e + 1])
                              if c_key[c] in names]
                        if cs:
                            ok[e_nid[e]] = (e_depth[e], cs)
                above, keys, values = None, [], []
                for leaf in range(loff[f], loff[f + 1]):
                    if ok:
                        owners = own[ooff[leaf]:ooff[leaf + 1]]
                        if owners != above:  # the leaves of one entry follow each other and have the same keys
                            above = owners
                            best: dict[str, tuple[int, int, str]] = {}
                            for o in owners:
                                hit = ok.get(o)
                                if hit:
                                    for key, kv, nid in hit[1]:
                                        rank = (hit[0], nid, kv)
                                        if key not in best or rank > best[key]:
                                            best[key] = rank
                            keys = sorted(best)
                            values = [best[key][2] for key in keys]
                        k_key += keys
                        k_val += values
                    k_off.append(len(k_key))
            frame_of = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(loff)))
            keys = pa.ListArray.from_arrays(pa.array(k_off, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(k_key, pa.string()), pa.array(k_val, pa.string())], fields=list(key_struct)))
            cols = [batch.column(c).take(frame_of) for c in ENVELOPE_COLUMNS]
            cols += [leaves.field(n) for n in ("ordinal", "name", "path", "kind", "value", "text")]
            yield pa.RecordBatch.from_arrays(cols + [keys], schema=to_arrow_schema(_LEAF_ROW))
    return run


def _keys_by_join(frames: DataFrame, names: DataFrame) -> DataFrame:
    """Leaf rows with keys, by joins: for key tables too large to broadcast."""
    module, rooted = split_path(F.col("encoding_path"))
    ents = frames.select("frame_id", module.alias("module"), rooted.alias("_rooted"),
                         F.explode("entries").alias("e"))
    ents = ents.withColumn("path", _entry_path(F.col("_rooted"), F.col("e.rel")))
    valid = (ents.join(names, ["module", "path"])
             .select("frame_id", F.col("e.nid").alias("owner"), F.col("e.depth").alias("depth"),
                     "key_names", F.explode("e.cands").alias("c"))
             .filter(F.array_contains("key_names", F.col("c.key")))
             .select("frame_id", "owner", "depth", F.col("c.key").alias("key"),
                     F.col("c.kv").alias("kv"), F.col("c.nid").alias("key_nid")))
    leaves = explode_leaves(frames)
    up = leaves.select("frame_id", "ordinal", F.explode("owners").alias("owner"))
    best = (up.join(valid, ["frame_id", "owner"])
            .groupBy("frame_id", "ordinal", "key")
            .agg(F.max_by("kv", F.struct("depth", "key_nid", "kv")).alias("kv")))
    keys = best.groupBy("frame_id", "ordinal").agg(
        F.array_sort(F.collect_list(F.struct(F.col("key"), F.col("kv").alias("value")))).alias("keys"))
    out = leaves.join(keys, ["frame_id", "ordinal"], "left")
    return out.withColumn("keys", F.coalesce("keys", F.array().cast(KEY_SCHEMA))).drop("owners")


def keyed_leaves(frames: DataFrame, names: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per leaf with `keys` from the candidates the catalog lists as keys."""
    if not _small(names, limit):
        return _keys_by_join(frames, names)
    spark = frames.sparkSession
    table = {(r["module"], r["path"]): frozenset(r["key_names"])
             for r in names.toLocalIterator() if r["key_names"]}
    valid = spark.sparkContext.broadcast(table)
    cols = [*ENVELOPE_COLUMNS, "leaves", "entries"]
    return frames.select(*cols).mapInArrow(_keying_batches(valid), _LEAF_ROW)


def propagate_keys(frames: DataFrame, lists: DataFrame, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Leaf rows of decoded frames, with `keys` from their enclosing list entries."""
    # the distinct paths are tiny; caching them keeps the catalog joins from re-reading the frames
    return keyed_leaves(frames, key_names(keep(entry_paths(frames)), lists), limit)


def annotations(leaves: DataFrame, lists: DataFrame, leaf_types: DataFrame) -> DataFrame:
    """Catalog facts per distinct (module, message path, leaf name).

    The list path is the longest catalog list prefix of the message path;
    the leaf type is looked up at <list path>/<leaf>, then
    <list path>/statistics/<leaf>, then under the leaf's name alone.
    """
    module, rooted = split_path(F.col("encoding_path"))
    trip = keep(leaves.select(module.alias("yang_module"), rooted.alias("_path"), "name").distinct())
    paths = trip.select(F.col("yang_module").alias("module"), F.col("_path").alias("path")).distinct()
    lp = match_lists(paths, lists).select(F.col("module").alias("yang_module"),
                                          F.col("path").alias("_path"), "list_path",
                                          F.col("keys").alias("_list_keys"))
    trip = trip.join(lp, ["yang_module", "_path"], "left")
    cands = trip.select("yang_module", "list_path", "name").distinct().select("*", F.posexplode(F.array(
        F.concat_ws("/", "list_path", "name"),
        F.concat_ws("/", "list_path", F.lit("statistics"), "name"), F.col("name"))).alias("prio", "leaf_path"))
    typed = cands.join(leaf_types.withColumnRenamed("module", "yang_module"), ["yang_module", "leaf_path"])
    best = typed.groupBy("yang_module", "list_path", "name").agg(
        F.min_by(F.struct("data_type", "units", "description"), "prio").alias("t"))
    return trip.join(best, ["yang_module", "list_path", "name"], "left")


def annotate(leaves: DataFrame, lists: DataFrame, leaf_types: DataFrame,
             limit: int = BROADCAST_MAX_ROWS, seen: DataFrame | None = None) -> DataFrame:
    """Add module, list path, catalog type, units, class and key flag; set kind and unit.

    `seen` gives the (encoding_path, name) pairs to look up, when they can be
    read more cheaply than from `leaves` itself.
    """
    module, rooted = split_path(F.col("encoding_path"))
    pts = leaves.withColumns({"yang_module": module, "_path": rooted})
    ann = keep(annotations(leaves if seen is None else seen, lists, leaf_types))
    if _small(ann, limit):
        ann = F.broadcast(ann)
    pts = pts.join(ann, ["yang_module", "_path", "name"], "left")
    cls = classify(F.col("t.data_type"), F.col("t.units"), F.col("t.description"))
    is_text = F.col("kind") == "string"
    semantic = F.when(is_text, "info").otherwise(cls)
    of_list = F.exists(F.coalesce("_list_keys", F.array().cast("array<string>")),
                       lambda k: F.col("metric_name").contains(k))
    is_key = F.when(F.col("yang_module").isNull(), F.col("path").isin(COMMON_KEYS)).otherwise(of_list)
    return pts.withColumns({
        "kind": F.when(~is_text & (cls == "counter"), "sum").otherwise("gauge"),
        "unit": F.when(is_text, F.lit("1")).otherwise(F.coalesce(F.col("t.units"), F.lit("1"))),
        "description": F.coalesce(F.col("t.description"), F.concat(
            F.when(is_text, F.lit("Telemetry info metric from ")).otherwise(F.lit("Telemetry metric from ")),
            F.col("encoding_path"))),
        "data_type": F.col("t.data_type"),
        "semantic_type": semantic,
        "is_key": is_key,
    }).drop("t", "_path", "_list_keys")


POINT_COLUMNS = ["ts", "frame_id", "ordinal", "node_id", "subscription_id", "encoding_path",
                 "yang_module", "metric_name", "kind", "value", "info_value", "unit", "keys"]


def to_points(accepted: DataFrame, lists: DataFrame, leaf_types: DataFrame,
              prefix: str = METRIC_PREFIX, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Full conversion of accepted decoded frames to the stored points layout."""
    keyed = flatten(propagate_keys(accepted, lists, limit), prefix)
    seen = explode_leaves(accepted).select("encoding_path", "name")
    return annotate(keyed, lists, leaf_types, limit, seen).select(*POINT_COLUMNS)
