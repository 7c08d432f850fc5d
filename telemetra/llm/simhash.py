"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each text becomes a 64-bit fingerprint of its word shingles. Fingerprints are
cut into three segments. Four differing bits leave two segments of which one is
equal and the other has at most two errors, or both have one; so some pair of
segments agrees in hash keys that tolerate such errors (see `golay`). Joining on
these keys finds every link, the true distance is checked in the join, and each
link is emitted under one kind of key. Documents with equal fingerprints are one
row throughout, so groups of copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import golay
from telemetra.operators.components import connected_components
from telemetra.session import stage

#: The largest distance that the keys are built for.
MAX_BITS = 4
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Kinds of key: one segment equal and one with up to two errors, or two with one each.
_EQUAL_AND_NEAR = [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
_BOTH_NEAR = [(0, 1), (0, 2), (1, 2)]


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(begins, ends)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and the fingerprint of the whole text as a signed 64-bit number.

    A-Z count as a-z; words stand between ASCII white space; a bit is set if more
    than half of all shingles' XXH64 hashes have it. A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(x or b"", shingle_words, seed)
                     for x in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        hash_texts, f"doc_id {id_type}, fingerprint long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (key, own, fingerprint); own marks keys of the nearest codewords only."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            value = batch.column(0).slice(at, 2048).to_numpy(zero_copy_only=False)
            part = [(value >> np.int64(first)) & ((1 << width) - 1) for first, width in SEGMENTS]
            near = [golay.nearby(x, width) for x, (_, width) in zip(part, SEGMENTS)]
            keys, own, valid = [], [], []
            for kind, (a, b) in enumerate(_EQUAL_AND_NEAR):
                keys.append((kind << 40) + (part[a][:, None] << 12) + near[b])
                valid.append(near[b] >= 0)
                own.append(np.arange(golay.KEYS) == 0)
            for kind, (a, b) in enumerate(_BOTH_NEAR, len(_EQUAL_AND_NEAR)):
                both = (near[a][:, :, None] >= 0) & (near[b][:, None, :] >= 0)
                keys.append(((kind << 40) + (near[a][:, :, None] << 12) + near[b][:, None, :]).reshape(len(value), -1))
                valid.append(both.reshape(len(value), -1))
                own.append(np.arange(golay.KEYS ** 2) == 0)
            valid = np.concatenate(valid, axis=1)
            rows = np.nonzero(valid)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(keys, axis=1)[valid]), pa.array(np.concatenate(own)[rows[1]]),
                pa.array(value[rows[0]])], names=["key", "own", "fingerprint"])


def _kind_of_link(different: Column) -> tuple[Column, Column]:
    """The kind of key that reports a link, and whether the near segment has two errors."""
    errors = [F.bit_count(different.bitwiseAND(F.lit(((1 << width) - 1) << first if first + width < 64 else
                                                     -(1 << first)))) for first, width in SEGMENTS]
    kind, far = F.lit(-1), F.lit(False)
    for number, (a, b) in reversed(list(enumerate(_BOTH_NEAR, len(_EQUAL_AND_NEAR)))):
        kind = F.when((errors[a] <= 1) & (errors[b] <= 1), number).otherwise(kind)
    for number, (a, b) in reversed(list(enumerate(_EQUAL_AND_NEAR))):
        found = (errors[a] == 0) & (errors[b] <= 2)
        kind, far = F.when(found, number).otherwise(kind), F.when(found, errors[b] == 2).otherwise(far)
    return kind, far


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b), a < b, of different fingerprints at `max_bits` or fewer differing bits.

    `values` has distinct, non-null fingerprints. Links that differ in two bits of
    a segment may come up to a few times.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits")
    keys = values.select("fingerprint").mapInArrow(_keys, "key long, own boolean, fingerprint long")
    left = keys.select("key", F.col("fingerprint").alias("a"))
    right = keys.where(F.col("own") | (F.shiftright("key", 40) < len(_EQUAL_AND_NEAR))).select(
        F.col("key").alias("_key"), "own", F.col("fingerprint").alias("b"))
    different = F.col("a").bitwiseXOR(F.col("b"))
    kind, far = _kind_of_link(different)
    # a fingerprint has dozens of keys, which Spark's size estimate misses, so the keys must not be broadcast
    return left.join(right.hint("merge"), (F.col("key") == F.col("_key")) & (F.col("a") < F.col("b"))
                     & (F.bit_count(different) <= max_bits)
                     & (F.shiftright("key", 40) == kind) & (F.col("own") | far)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest doc_id reachable over links.

    Null and empty texts share fingerprint 0 and so one component. Documents with a
    null doc_id take no part. Repeated rows come out as often as they went in.
    All joins merge sorted partitions: their tables grow with the documents, so none
    may pass through the driver to be broadcast.
    """
    marks = stage(fingerprints(docs.where("doc_id is not null"), shingle_words, seed), "fingerprints")
    groups = stage(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "groups")
    links = fingerprint_links(groups, max_bits)
    first = lambda side: groups.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id"))
    found = connected_components(links.join(first("a").hint("merge"), "a").join(first("b").hint("merge"), "b"), "a_id", "b_id")
    named = groups.join(found.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marks.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Drop every document that has a near duplicate with a smaller doc_id in its group.

    Documents with a null doc_id stay; of repeated rows with one doc_id, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra")).distinct()
    kept = docs.join(extra.hint("merge"), F.col("doc_id") == F.col("_extra"), "left_anti")
    again = found.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again"))
    repeated = kept.join(again, F.col("doc_id") == F.col("_again"), "left_semi").dropDuplicates(["doc_id"])
    return kept.join(again, F.col("doc_id") == F.col("_again"), "left_anti").unionByName(repeated)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near duplicates it is in."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
