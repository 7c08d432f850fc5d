"""Finding passages of benchmark items in documents.

Items are cut into overlapping windows of some words. A text that contains a
window contains each of its shingles, also the one that is rarest in the corpus,
so documents and windows are joined on that shingle alone. Where it stands in the
window tells where the window would begin in the text; it has to fit in there,
and then its words are compared one by one. Windows with a shingle that no
document has drop out before the join. What tasks hold of the items is a filter of
a fixed number of bits, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.key_filter import key_filter
from telemetra.llm.words import Words, split_words
from telemetra.session import stage

#: Words in a window and in a shingle; a shorter item is one window, a shorter window one shingle.
WINDOW_WORDS, SHINGLE_WORDS = 10, 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: Words, size: int) -> np.ndarray:
    """A hash for the `size` words from each word on, across the ends of texts too."""
    from xxhash import xxh64_intdigest

    by_word = np.array([xxh64_intdigest(w) for w in words.distinct], dtype=np.uint64)
    each = np.concatenate([by_word[words.codes] if len(by_word) else by_word, np.zeros(size, dtype=np.uint64)])
    found = np.full(len(words.codes), size, dtype=np.uint64)
    for i in range(size):
        found = (found ^ each[i:len(found) + i]) * _FACTOR
        found ^= found >> np.uint64(29)
    return found


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """item_id, `window` (its words, space-joined), `n` (how many) and the hashes of its `shingles`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1))
            hashes = {size: _shingles(words, size).view(np.int64) for size in range(1, SHINGLE_WORDS + 1)}
            row, text, count, shingles = [], [], [], []
            for i, (a, b) in enumerate(zip(words.starts[:-1].tolist(), words.starts[1:].tolist())):
                n = min(window_words, b - a)
                size = min(SHINGLE_WORDS, n)
                for at in range(a, b - n + 1 if n else a):
                    row.append(i)
                    text.append(" ".join(words.distinct[c] for c in words.codes[at:at + n]))
                    count.append(n)
                    shingles.append(hashes[size][at:at + n - size + 1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(text, pa.string()), pa.array(count, pa.int32()),
                pa.array(shingles, pa.list_(pa.int64()))], names=["item_id", "window", "n", "shingles"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string")).mapInArrow(
        cut, f"item_id {id_type}, window string, n int, shingles array<long>")


def _found(words: Words, sizes: list[int], passes: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of shingles in texts that pass a filter."""
    room = words.room()
    for size in sizes:
        hashes = _shingles(words, size)
        at = np.flatnonzero(passes(hashes) & (room >= size))
        yield at, hashes[at].view(np.int64)


def _shingle_counts(docs: DataFrame, sizes: list[int], passes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """How often all texts have each shingle that passes: key and `count`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes in _found(split_words(batch.column(0)), sizes, passes):
                key, often = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(often)], names=["key", "count"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _candidates(docs: DataFrame, sizes: list[int], passes: Callable[[np.ndarray], np.ndarray], reach: int) -> DataFrame:
    """All documents with n_words and the `places` of shingles that pass, each with the words around it."""
    place = pa.struct([("key", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("around", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(2))
            begins, ends = words.starts[:-1], words.starts[1:]
            found = [(np.concatenate(x) if x else np.zeros(0, dtype=np.int64)) for x in zip(*_found(words, sizes, passes))] or [np.zeros(0, dtype=np.int64)] * 2
            order = np.argsort(found[0], kind="stable")
            at, key = found[0][order], found[1][order]
            doc = np.searchsorted(ends, at, side="right")
            first, last = np.maximum(begins[doc], at - reach), np.minimum(ends[doc], at + reach)
            around = [" ".join(map(words.distinct.__getitem__, words.codes[a:b].tolist())) for a, b in zip(first.tolist(), last.tolist())]
            each = pa.StructArray.from_arrays([pa.array(key), pa.array(at - begins[doc]), pa.array(first - begins[doc]),
                                               pa.array(around, pa.string())], fields=list(place))
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ends - begins), pa.ListArray.from_arrays(pa.array(bounds), each)],
                                             names=["_row", "doc_id", "n_words", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.col("text").cast("string")).mapInArrow(
        search, f"_row long, doc_id {id_type}, n_words long, places array<struct<key:long,at:long,first:long,around:string>>")


def benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """For every document, where it repeats windows of items, and of which.

    Returns doc_id, n_words, `spans` (struct of `start` and `stop` in words from 0;
    apart from each other and in order) and `items` (distinct ids in order), both
    empty for a clean document. An item with fewer words than a window is one
    window; one without words, or a null text, matches nothing. Every row of `docs`
    gives a row, also repeated ones and those without id. Items without id are left out.
    """
    windows = stage(_windows(items.where("item_id is not null"), window_words), "windows")
    sizes = [r[0] for r in windows.select(F.least("n", F.lit(SHINGLE_WORDS))).distinct().collect()]
    single = windows.groupBy("window").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    shingles = single.select("window", "n", F.posexplode("shingles").alias("offset", "key"))
    counts = _shingle_counts(docs, sizes, key_filter(shingles))
    ranked = shingles.join(counts, "key", "left").groupBy("window", "n").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")).alias("rarest"))
    prefixes = stage(ranked.where("rarest.count > 0").select("window", "n", "rarest.key", "rarest.offset"), "prefixes")

    found = stage(_candidates(docs, sizes, key_filter(prefixes), window_words), "candidates")
    places = found.select("_row", "n_words", F.inline("places"))
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("n") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("around", " "), (start - F.col("first") + 1).cast("int"), F.col("n")), " ") == F.col("window")
    hits = stage(places.join(prefixes, "key").where(inside).where(same).select("_row", "window", start.alias("start"), (start + F.col("n")).alias("stop")), "hits")

    before = Window.partitionBy("_row").orderBy("start", "stop")
    opens = F.col("start") > F.coalesce(F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = (hits.select("_row", "start", "stop").withColumn("_opens", opens.cast("int"))
             .withColumn("_span", F.sum("_opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("_row", "_span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
             .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    matched = (hits.select("_row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
               .groupBy("_row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    out = found.select("_row", "doc_id", "n_words").join(spans, "_row", "left").join(matched, "_row", "left")
    empty = lambda c: F.coalesce(c, F.array().cast(out.schema[c].dataType))
    return out.select("doc_id", "n_words", empty("spans").alias("spans"), empty("items").alias("items"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages, and a digest of the items' ids."""
    found = benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
