"""The tree against one built node by node, and what a changed row does to it."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from telemetra.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, _at int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The top of some nodes, and for each node its siblings, level by level."""
    proofs = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 8, len(nodes)))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        members = [[x for i in run for x in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """doc_id, leaf, subroot, root and digest of the proof of every row."""
    order = lambda r: (r[2] is not None, (r[2] or "").encode())
    groups = [(key, sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r[:1] + r[3:4] + r[2:3] + r[4:5] + r[1:2]))))
              for key, found in groupby(sorted(rows, key=order), key=order)]
    leaves = [[plain_leaf((r[0], r[3], r[2], r[4], r[1])) for r in found] for _, found in groups]
    trees = [plain_tree(x) for x in leaves]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((r[0] or -1, leaf, top, root, digest(*proof, *up)) for (_, found), hashes, (top, proofs), up in zip(groups, leaves, trees, above)
                  for r, leaf, proof in zip(found, hashes, proofs))


@pytest.mark.parametrize("count", [1, 75, 600])
def test_equals_a_tree_built_node_by_node(spark, count):
    langs = [None, "de", "en", "en", "en", "Ä"]
    rows = [(i * 7 % 601, ["Übung", "", None, "a b" * 50][i % 4], langs[i % 6], ["s", None][i % 2], [i, None][i % 3 == 0], "clash", 1)
            for i in range(count)]
    rows += rows[:3] + [(None, "no id", "en", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest(merkle.DOCUMENT))
    got = merkle.hash_tree(docs, "lang", ["doc_id"])
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_at", "leaf", "subroot", "root", "path"]
    found = got.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(), merkle.root_from("leaf")).collect()
    assert sorted((r[0] or -1, *r[1:5]) for r in found) == plain_manifest(rows)
    assert all(r[5] == r.root for r in found)


def test_blocks_and_long_groups(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 16)
    rows = [(i, f"text {i}", "en" if i % 10 else "fr", "s", i) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = merkle.hash_tree(docs.repartition(9).withColumn("leaf", merkle.row_digest(merkle.DOCUMENT)), "lang", ["doc_id"])
    found = got.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest()).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in found) == plain_manifest(rows)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = merkle.hash_tree(docs, "lang", ["doc_id"]).withColumn("other", F.sha2("leaf", 256))
    assert got.where(merkle.root_from("leaf") != F.col("root")).isEmpty()
    assert got.where(merkle.root_from("other") == F.col("root")).isEmpty()


def test_an_empty_table_has_no_tree(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.hash_tree(docs, "lang", ["doc_id"]).collect() == []
