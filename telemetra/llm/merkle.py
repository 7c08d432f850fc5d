"""A Merkle tree over the rows of a table, so that one digest vouches for all of them.

Every row's digest is a leaf. The leaves of a group, in order, are hashed in runs
of eight; the results are hashed in runs again until one digest stands for the
group, and the groups' digests give the root in the same way. On each level a
window over blocks of whole runs looks at fixed distances before and after a node
to find its siblings, and the first row of a run hashes it to the parent. A row
with its siblings on all levels can be checked against the root without any
other row. No window holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.operators.running import running_sums
from telemetra.session import stage

#: Nodes that are hashed together, and nodes in a window.
RUN, BLOCK = 8, 4096
_PATH = "array<struct<before:binary,after:binary>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of some columns of a row, in lower-case hex.

    A value counts as its length in UTF-8 bytes, a colon and its text; null as a dash.
    """
    text = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns]), 256)


def _text(digests: Column) -> Column:
    """Digests in a row as hex text. They are kept as bytes until they are hashed or returned."""
    return F.lower(F.hex(digests))


def proof_digest(path: str = "path") -> Column:
    """One digest of all siblings of a row, from its leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def root_from(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf and its siblings on every level."""
    return F.aggregate(path, F.col(leaf), lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their place `_at` (from 0) and the number of rows `_n` in their `_group`."""
    # copies of a row are told apart, so that no range of the order is too large for one task
    rows = rows.withColumn("_copy", F.monotonically_increasing_id())
    ranges = stage(rows.repartitionByRange("_group", *order, "_copy").withColumn("_part", F.spark_partition_id()), "leaves")
    sizes = ranges.groupBy("_group").agg(F.count("*").alias("_n"))
    placed = running_sums(ranges, {"_at": F.lit(1).cast("long")}, [*order, "_copy"], F.col("_part"), ["_group"])
    return placed.withColumn("_at", F.col("_at") - 1).join(sizes, "_group").drop("_copy", "_part")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests `before` and `after` them in their run of eight."""
    block = Window.partitionBy("_group", F.floor(F.col("_at") / BLOCK)).orderBy("_at")
    slot = F.col("_at") % RUN
    length = F.least(F.lit(RUN), F.col("_n") - F.col("_at") + slot)
    near = lambda found, inside: F.when(inside, found).otherwise(F.lit(b""))
    return nodes.withColumns({
        "before": F.concat(*[near(F.lag("_node", k).over(block), slot >= k) for k in range(RUN - 1, 0, -1)]),
        "after": F.concat(*[near(F.lead("_node", k).over(block), slot + k < length) for k in range(1, RUN)])})


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash every group of numbered nodes to its top.

    Returns the nodes with their `path`, `_top` being the digest of their group,
    and the tops: _group and _node.
    """
    levels = [stage(_with_siblings(nodes), "level")]
    largest = levels[0].agg(F.max("_n")).first()[0] or 1
    while largest > 1:
        above = levels[-1].where(f"_n > 1 and _at % {RUN} = 0").select(
            "_group", F.floor(F.col("_at") / RUN).alias("_at"), F.ceil(F.col("_n") / RUN).alias("_n"),
            F.unhex(F.sha2(_text(F.concat("_node", "after")), 256)).alias("_node"))
        levels.append(stage(_with_siblings(above), "level"))
        largest = -(-largest // RUN)
    tops = reduce(DataFrame.unionByName, [x.where("_n = 1").select("_group", "_node") for x in levels])
    own = F.when(F.col("_n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(_PATH))
    found = levels.pop().withColumns({"path": own, "_top": F.col("_node")}).drop("before", "after")
    while levels:
        up = found.select("_group", F.col("_at").alias("_run"), F.col("path").alias("_up"), F.col("_top").alias("_high"))
        below = levels.pop().withColumn("_run", F.floor(F.col("_at") / RUN))
        # the top of a group with one node has no level above
        found = below.join(up, ["_group", "_run"], "left").withColumns({
            "path": F.when(F.col("_n") > 1, F.concat(own, "_up")).otherwise(own),
            "_top": F.when(F.col("_n") > 1, F.col("_high")).otherwise(F.col("_node"))}).drop("before", "after", "_run", "_up", "_high")
    return found, tops


def hash_tree(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add to each row the `subroot` of its group, the `root` of all, and its `path`.

    `rows` has digests in column `leaf`; its other columns stay, except those with
    the names of new ones. `path` has the digests before and after the row's node
    in its run for every level on which nodes were hashed. Groups come in byte
    order of their text, null first. Rows that are equal in `order`, nulls first,
    come in the order of their leaves. An empty table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "path")
    # null sorts before any text
    keyed = rows.withColumns({"_group": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")),
                              "_node": F.unhex(leaf)})
    leaves, subroots = _trees(_numbered(keyed, [*order, "_node"]))
    above, root = _trees(_numbered(subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_node"), ["_name"]))
    groups = above.select(F.col("_name").alias("_group"), F.col("path").alias("_up"), F.col("_top").alias("root"))
    path = F.transform(F.concat("path", "_up"), lambda x: F.struct(_text(x["before"]).alias("before"), _text(x["after"]).alias("after")))
    return leaves.join(groups, "_group").select(*rows.columns, _text(F.col("_top")).alias("subroot"), _text(F.col("root")).alias("root"), path.alias("path"))


#: The columns of a document that its digest covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest, siblings and roots of every document, grouped by language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return hash_tree(docs.select("doc_id", "lang", row_digest(DOCUMENT).alias("leaf")), "lang", ["doc_id"]).drop("lang")
