"""Schema catalog built from a release's model files, as Spark jobs.

    yang_sources -> split_statements (per file) -> statements, each with its
                  place in the tree of its module, grouping or augment
    statements -> expand_schema (trees of groupings put where `uses` names them)
               -> schema nodes with full paths
    typedefs -> their chains followed once, on the small table of typedefs
    leaves -> resolve_types -> classify (counter / gauge / info)
    lists + leaves -> catalog tables used to annotate points

Names with a prefix are looked up in the module that the file imports under
that prefix. The expansion repeats once per level of groupings inside groupings,
however deep the models themselves are; levels are staged as tables in the
session's checkpoint folder so that the plan does not grow.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import fresh_folder, stage
from telemetra.sources.models import DATA_NODES, is_model_file, split_statements
from telemetra.sources.tables import MODELS, read_table

BUILTIN_TYPES = ["int8", "int16", "int32", "int64", "uint8", "uint16", "uint32", "uint64",
                 "decimal64", "string", "boolean", "enumeration", "bits", "binary", "leafref",
                 "identityref", "empty", "union", "instance-identifier"]
#: Statements that group alternatives in the schema, and those that change nodes defined elsewhere.
_CHOICES, _CHANGES = ["choice", "case"], ["refine", "deviate"]
_LOG = logging.getLogger(__name__)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODELS)


def _raw_statements(spark: SparkSession, folder: str) -> DataFrame:
    return split_statements(_files(spark, folder).filter(is_model_file()))


def statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows of every model file that parses, with module name and place in the schema."""
    raw = _raw_statements(spark, folder).filter("ok")
    mods = raw.filter(F.col("parent_id").isNull()).select("file_path", F.col("argument").alias("module"))
    return raw.join(mods, "file_path").select("file_path", "module", "stmt_id", "parent_id", "depth",
                                              "keyword", "argument", "tree_id", "tree_path")


def staged_statements(spark: SparkSession, folder: str) -> DataFrame:
    """`statements`, parsed once and staged, for the iterative jobs that read them at every level."""
    return stage(statements(spark, folder), "model-statements")


def parse_model_statements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per statement of every top-level model file that parses, comments removed."""
    return statements(spark, folder).drop("tree_id", "tree_path")


def model_modules(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per parsed model file: prefix, namespace, imports, features, revisions."""
    st = staged_statements(spark, folder)
    top = st.filter(F.col("depth") == 1)
    kw = F.col("keyword")

    def first(k):
        return F.min_by("argument", F.when(kw == k, F.col("stmt_id"))).alias(k.replace("-", "_"))

    def ordered(k):
        return F.transform(F.array_sort(F.collect_list(F.when(kw == k, F.struct("stmt_id", "argument")))),
                           lambda x: x["argument"])
    head = top.groupBy("file_path").agg(
        first("prefix"), first("namespace"), first("yang-version"),
        ordered("import").alias("imports"), ordered("feature").alias("features"),
        F.reverse(F.array_sort(F.collect_list(F.when(kw == "revision", F.col("argument"))))).alias("revisions"))
    counts = st.groupBy("file_path", "module").agg(F.count("*").cast("int").alias("n_statements"))
    out = counts.join(head, "file_path", "left")
    empty = F.array().cast("array<string>")
    return out.select("file_path", "module", "prefix", "namespace", "yang_version",
                      F.coalesce("imports", empty).alias("imports"),
                      F.coalesce("features", empty).alias("features"),
                      F.coalesce("revisions", empty).alias("revisions"),
                      F.try_element_at(F.coalesce("revisions", empty), F.lit(1)).alias("latest_revision"),
                      "n_statements")


def model_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Model files found, loaded and failed, and other files skipped, as the loader logs them."""
    files = _files(spark, folder).select("file_path", is_model_file().alias("is_model"))
    parsed = (_raw_statements(spark, folder).select("file_path", "ok").distinct()
              .groupBy("file_path").agg(F.min(F.col("ok").cast("int")).alias("ok")))
    f = files.join(parsed, "file_path", "left")
    out = f.agg(F.count_if("is_model").alias("n_found"),
                F.count_if(F.col("is_model") & (F.col("ok") == 1)).alias("n_loaded"),
                F.count_if(~F.col("is_model")).alias("n_skipped"))
    return out.select("n_found", "n_loaded", (F.col("n_found") - F.col("n_loaded")).alias("n_failed"),
                      "n_skipped")


# ------------------------------------------------------------- schema expansion

def _homes(st: DataFrame) -> DataFrame:
    """(file_path, home): the module a file's definitions belong to; for a submodule that is its parent."""
    parent = F.min(F.when((F.col("keyword") == "belongs-to") & (F.col("depth") == 1), F.col("argument")))
    return st.groupBy("file_path").agg(F.coalesce(parent, F.min("module")).alias("home"))


def _prefixes(st: DataFrame) -> DataFrame:
    """(file_path, prefix, imported): the module that a prefix means in a file."""
    owner = st.select("file_path", F.col("stmt_id").alias("parent_id"), F.col("keyword").alias("_of"),
                      F.col("argument").alias("_name"))
    return (st.where("keyword = 'prefix'").join(owner, ["file_path", "parent_id"]).join(_homes(st), "file_path")
            .groupBy("file_path", F.col("argument").alias("prefix"))
            .agg(F.min(F.when(F.col("_of") == "import", F.col("_name")).otherwise(F.col("home"))).alias("imported")))


def resolve_names(st: DataFrame, used: DataFrame, keyword: str) -> DataFrame:
    """Add to_file and to_id, the `keyword` statement that `name` means in a file; null if there is none.

    A module's own names are looked up in the same file first, then in the other
    files of the module. Of equal names the outermost definition counts.
    """
    outermost = F.min_by(F.struct("file_path", "stmt_id"), F.struct("depth", "file_path", "stmt_id"))
    made = st.where(F.col("keyword") == keyword).join(_homes(st), "file_path")
    same_file = made.groupBy("file_path", F.col("argument").alias("_local")).agg(outermost.alias("_here"))
    anywhere = made.groupBy(F.col("home").alias("_module"), F.col("argument").alias("_local")).agg(
        outermost.alias("_there"))
    parts = F.split("name", ":")
    found = (used.withColumns({"_local": F.element_at(parts, -1), "prefix": F.when(F.size(parts) > 1, parts[0])})
             .join(_homes(st), "file_path").join(_prefixes(st), ["file_path", "prefix"], "left")
             .withColumn("_module", F.when(F.col("prefix").isNull(), F.col("home")).otherwise(F.col("imported")))
             .join(same_file, ["file_path", "_local"], "left").join(anywhere, ["_module", "_local"], "left"))
    to = F.coalesce(F.when(F.col("_module") == F.col("home"), F.col("_here")), F.col("_there"))
    return found.select(*used.columns, to["file_path"].alias("to_file"), to["stmt_id"].alias("to_id"))


def expand_schema(st: DataFrame) -> DataFrame:
    """Schema data nodes with full path; def_file and stmt_id name the statement that defines a node.

    tree_module is the module in whose tree a node stands, which differs from
    `module` for what an augment adds to another module. A grouping that uses
    itself is expanded once, and its file is logged. Rows with the keyword `refine`
    or `deviate` are changes to the node at their path; `nesting` counts the
    groupings that a row came through.
    """
    patches = F.col("keyword").isin("augment", "deviation")
    trees = st.where((F.col("stmt_id") == 0) | (patches & (F.col("depth") == 1)))
    target = F.when(patches, F.col("argument"))
    first_prefix = F.nullif(F.regexp_extract(F.coalesce(target, F.lit("")), "^/?([^/:]+):", 1), F.lit(""))
    level = (trees.withColumn("prefix", first_prefix).join(_homes(st), "file_path")
             .join(_prefixes(st), ["file_path", "prefix"], "left").select(
                 "file_path", "module", F.coalesce("imported", "home").alias("tree_module"),
                 F.regexp_replace(F.regexp_replace(F.coalesce(target, F.lit("")), "[^/:]+:", ""), "/$", "").alias("_base"),
                 F.col("file_path").alias("def_file"), F.col("stmt_id").alias("tree_id"),
                 F.array().cast("array<struct<file:string,id:int>>").alias("_within")))
    uses = st.where("keyword = 'uses'").select("file_path", "stmt_id", F.col("argument").alias("name"))
    uses = resolve_names(st, uses, "grouping").where("to_id is not null").select(
        F.col("file_path").alias("def_file"), "stmt_id", "to_file", "to_id")
    parts = (st.where(F.col("keyword").isin(*DATA_NODES, *_CHOICES, *_CHANGES, "uses")).join(
        uses.withColumnRenamed("def_file", "file_path"), ["file_path", "stmt_id"], "left").select(
        F.col("file_path").alias("def_file"), "tree_id", "tree_path", "stmt_id", "keyword", "argument", "to_file", "to_id"))
    parts = stage(parts, "model-parts")
    nodes: DataFrame | None = None
    while True:
        found = stage(level.join(parts, ["def_file", "tree_id"]).withColumn(
            "path", F.concat("_base", "tree_path")), "model-level")
        new = found.where("keyword <> 'uses'").select(
            "file_path", "module", "tree_module", "path", "keyword", "argument", "def_file", "stmt_id",
            F.size("_within").alias("nesting"))
        nodes = new if nodes is None else nodes.unionByName(new)
        grouping = F.struct(F.col("to_file").alias("file"), F.col("to_id").alias("id"))
        used = found.where("to_id is not null").withColumn("_again", F.array_contains("_within", grouping))
        state = used.agg(F.count_if(~F.col("_again")).alias("n"),
                         F.collect_set(F.when(F.col("_again"), F.col("to_file"))).alias("files")).first()
        if state.files:
            _LOG.warning("groupings that use themselves in %s", ", ".join(sorted(state.files)))
        if not state.n:
            return _without_choices(nodes)
        level = used.where("not _again").select(
            "file_path", "module", "tree_module", F.col("path").alias("_base"), F.col("to_file").alias("def_file"),
            F.col("to_id").alias("tree_id"), F.array_append("_within", grouping).alias("_within"))


def _prefixes_of(path: str) -> Column:
    """The path of every step down to the node itself."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))


def _without_choices(nodes: DataFrame) -> DataFrame:
    """Nodes with the paths of their data, which have no steps for choices and cases.

    Where a choice is defined its steps are in brackets; what augments, refines or
    deviates a node inside names them like any other step. So a step is left out if
    any path has it in brackets.
    """
    nodes = nodes.withColumn("_plain", F.translate("path", "()", ""))
    hidden = F.translate(F.regexp_extract("path", r"^(.*/\([^/]*\))(/[^/]*)?$", 1), "()", "")
    hidden = nodes.select("tree_module", hidden.alias("_step")).where("_step <> ''").distinct()
    steps = nodes.select("tree_module", "_plain").distinct().select(
        "*", F.posexplode(_prefixes_of("_plain")).alias("_at", "_step"))
    shown = steps.join(hidden, ["tree_module", "_step"], "left_anti").groupBy("tree_module", "_plain").agg(
        F.array_sort(F.collect_list(F.struct("_at", F.substring_index("_step", "/", -1).alias("name")))).alias("_shown"))
    return (nodes.where(~F.col("keyword").isin(_CHOICES)).join(shown, ["tree_module", "_plain"])
            .withColumn("path", F.concat(F.lit("/"), F.array_join("_shown.name", "/"))).drop("_plain", "_shown"))


def _children(st: DataFrame, keyword: str, alias: str) -> DataFrame:
    """First `keyword` child argument of each statement."""
    return (st.filter(F.col("keyword") == keyword)
            .groupBy("file_path", F.col("parent_id").alias("stmt_id"))
            .agg(F.min_by("argument", "stmt_id").alias(alias)))


def schema_tree(st: DataFrame) -> DataFrame:
    """Data nodes of the expanded schema with list keys and config flag, from statement rows.

    A node under a `config false` node is no configuration either, also when an
    augment or a grouping put it there. What a `refine` says about `config` counts
    before the grouping, that of an outer `uses` before an inner one, and a deviation
    before both. Nodes that a deviation calls not supported are left out with all
    below them. Other changes by refinements and deviations are not applied.
    """
    own = _children(st, "config", "_config").withColumnRenamed("file_path", "def_file")
    keys = _children(st, "key", "key_arg").withColumnRenamed("file_path", "def_file")
    nodes = stage(expand_schema(st).join(own, ["def_file", "stmt_id"], "left")
                  .join(keys, ["def_file", "stmt_id"], "left"), "model-nodes")
    kind = F.col("keyword")
    says = F.struct(kind == "deviate", kind == "refine", -F.col("nesting"), F.col("_config") == "false")
    marks = nodes.groupBy("tree_module", F.col("path").alias("_above")).agg(
        F.coalesce(F.max_by("_config", F.when(F.col("_config").isNotNull(), says)) == "false", F.lit(False)).alias("_state"),
        F.max((kind == "deviate") & (F.col("argument") == "not-supported")).alias("_gone")).where("_state or _gone")
    marked = (nodes.select("tree_module", "path").distinct().withColumn("_above", F.explode(_prefixes_of("path")))
              .join(marks, ["tree_module", "_above"]).groupBy("tree_module", "path")
              .agg(F.max("_state").alias("_state"), F.max("_gone").alias("_gone")))
    key_list = F.when(kind == "list",
                      F.filter(F.split(F.trim(F.coalesce("key_arg", F.lit(""))), r"\s+"), lambda s: s != ""))
    return nodes.where(~kind.isin(_CHANGES)).join(marked, ["tree_module", "path"], "left").where("_gone is not true").select(
        "file_path", "module", "path", "keyword", F.col("argument").alias("name"), key_list.alias("keys"),
        (~F.coalesce("_state", F.lit(False))).alias("is_config"), "tree_module", "def_file", "stmt_id")


def expand_schema_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every data node of every model with its full schema path, list keys and config flag."""
    return schema_tree(staged_statements(spark, folder))


def model_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(module, list_path, keys) of every list in the models."""
    t = expand_schema_tree(spark, folder)
    return t.filter(F.col("keyword") == "list").select("module", F.col("path").alias("list_path"), "keys") \
        .dropDuplicates(["module", "list_path"])


# ------------------------------------------------------------- type resolution

_TYPE_FACTS = ["units", "fd", "rng", "enum_values"]


def _typed(st: DataFrame) -> DataFrame:
    """Every leaf and typedef with its type's name and what it says itself about units, digits, range and enums.

    to_file and to_id name the typedef that the type is; null for built-in types.
    """
    of_type = lambda keyword, alias: _children(st, keyword, alias).withColumnRenamed("stmt_id", "tid")
    types = (st.where("keyword = 'type'").groupBy("file_path", F.col("parent_id").alias("stmt_id"))
             .agg(F.min_by(F.struct(F.col("stmt_id").alias("tid"), F.col("argument").alias("name")), "stmt_id").alias("t"))
             .select("file_path", "stmt_id", "t.tid", "t.name"))
    values = _children(st, "value", "_value")
    enums = (st.where("keyword = 'enum'").join(values, ["file_path", "stmt_id"], "left")
             .groupBy("file_path", F.col("parent_id").alias("tid"))
             .agg(F.map_from_entries(F.array_sort(F.collect_set(F.struct(
                 "argument", F.col("_value").try_cast("long"))))).alias("enum_values")))
    owners = st.where(F.col("keyword").isin("leaf", "leaf-list", "typedef")).select("file_path", "stmt_id", "keyword")
    facts = (types.join(owners, ["file_path", "stmt_id"]).join(_children(st, "units", "units"), ["file_path", "stmt_id"], "left")
             .join(of_type("fraction-digits", "fd"), ["file_path", "tid"], "left")
             .join(of_type("range", "rng"), ["file_path", "tid"], "left").join(enums, ["file_path", "tid"], "left"))
    named = resolve_names(st, facts.where(~F.col("name").isin(BUILTIN_TYPES)), "typedef")
    return named.unionByName(facts.where(F.col("name").isin(BUILTIN_TYPES)), allowMissingColumns=True)


def _follow(rows: DataFrame, typedefs: DataFrame) -> DataFrame:
    """Replace a reference to a typedef by what that one refers to; facts already known stay."""
    there = typedefs.select(F.col("file_path").alias("to_file"), F.col("stmt_id").alias("to_id"),
                            F.struct("name", "to_file", "to_id", *_TYPE_FACTS).alias("_t"))
    known = F.col("_t").isNotNull()
    return rows.join(there, ["to_file", "to_id"], "left").withColumns(
        {c: F.coalesce(c, f"_t.{c}") for c in _TYPE_FACTS}
        | {c: F.when(known, F.col(f"_t.{c}")).otherwise(F.col(c)) for c in ("name", "to_file", "to_id")}).drop("_t")


def resolve_types(st: DataFrame, leaves: DataFrame) -> DataFrame:
    """Base type, units, digits, range and enum values of each leaf, its own before those of its typedefs.

    Each pass over the typedefs doubles how far along their chains they point, so
    that few passes do. Typedefs that refer to each other in a circle keep no base type.
    """
    typed = stage(_typed(st), "model-types")
    typedefs = typed.where("keyword = 'typedef'")
    reach, n = 1, typedefs.count()
    while reach <= n and not typedefs.where("to_id is not null").isEmpty():
        typedefs, reach = stage(_follow(typedefs, typedefs), "model-typedefs"), 2 * reach
    own = typed.where("keyword <> 'typedef'").withColumn("declared_type", F.col("name")).drop("keyword")
    types = _follow(own, typedefs).withColumnsRenamed({"file_path": "def_file", "name": "resolved_type"})
    return leaves.join(types, ["def_file", "stmt_id"], "left").select(
        "file_path", "module", "path", "keyword", "name", "declared_type",
        F.when(F.col("resolved_type").isin(BUILTIN_TYPES), F.col("resolved_type")).alias("base_type"),
        "resolved_type", "units", F.col("fd").try_cast("int").alias("fraction_digits"),
        F.nullif(F.trim(F.split(F.coalesce("rng", F.lit("")), r"\|")[0]), F.lit("")).alias("first_range"),
        "enum_values", "is_config")


def _leaf_types(st: DataFrame, tree: DataFrame) -> DataFrame:
    return resolve_types(st, tree.filter(F.col("keyword").isin("leaf", "leaf-list")))


def resolve_leaf_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every model leaf with its base type, units, fraction digits, first range and enum values."""
    st = staged_statements(spark, folder)
    return _leaf_types(st, stage(schema_tree(st), "model-tree"))


COUNTER_WORDS = ["bytes", "octets", "packets", "count", "total", "errors", "discards", "drops"]
GAUGE_WORDS = ["percent", "per-second", "pps", "bps", "kbps", "mbps", "gbps", "utilization", "rate",
               "current", "level", "temperature", "voltage", "frequency", "load", "usage"]
RATE_WORDS = ["per-second", "rate", "pps", "bps"]


def classify_leaf(base_type: F.Column, units: F.Column) -> F.Column:
    """Model leaf class from base type and units (case-insensitive); null when unresolved."""
    u = F.lower(F.coalesce(units, F.lit("")))

    def any_of(words):
        c = F.lit(False)
        for w in words:
            c = c | u.contains(w)
        return c
    counter = F.coalesce(base_type, F.lit("")).startswith("uint") & ~any_of(RATE_WORDS) & any_of(COUNTER_WORDS)
    return (F.when(base_type.isNull(), F.lit(None).cast("string"))
            .when(counter, "counter").when(any_of(GAUGE_WORDS), "gauge").otherwise("info"))


def classify_model_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved model leaves classed as counter, gauge or info."""
    return _classified(resolve_leaf_types(spark, folder))


def _classified(t: DataFrame) -> DataFrame:
    return t.withColumn("semantic_class", classify_leaf(F.col("base_type"), F.col("units")))


def build_schema_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole catalog job: model lists and classified leaves, plus the seed catalog.

    Writes `schema_lists` and `schema_leaves` as Parquet to `out` or a new shared folder.
    Returns the leaves table.
    """
    from telemetra.operators.catalog import seed_leaves, seed_lists
    st = staged_statements(spark, folder)
    tree = stage(schema_tree(st), "model-tree")
    lists = (tree.filter(F.col("keyword") == "list")
             .select(F.lit("model").alias("origin"), "module", F.col("path").alias("list_path"), "keys")
             .dropDuplicates(["module", "list_path"])
             .unionByName(seed_lists(spark).select("origin", "module", "list_path", "keys")))
    leaves = _classified(_leaf_types(st, tree)).select(
        F.lit("model").alias("origin"), "module", F.col("path").alias("leaf_path"), "declared_type",
        "base_type", "units", "fraction_digits", "first_range", "enum_values", "is_config",
        "semantic_class")
    seed = seed_leaves(spark).select(
        F.lit("builtin").alias("origin"), "module", "leaf_path", F.col("data_type").alias("declared_type"),
        F.col("data_type").alias("base_type"), "units")
    leaves = leaves.unionByName(seed, allowMissingColumns=True)
    base = (out or fresh_folder(spark, "schema-catalog")).rstrip("/")
    lists.write.mode("overwrite").parquet(f"{base}/schema_lists")
    leaves.write.mode("overwrite").parquet(f"{base}/schema_leaves")
    return spark.read.parquet(f"{base}/schema_leaves")
