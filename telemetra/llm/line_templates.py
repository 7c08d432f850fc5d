"""Removing lines that recur across documents, also when parts of them vary.

A long line that two documents have word for word is shared text. Lines that
differ in some words are parsed like log messages: first by their number of words,
then by their leading words, numbers reduced to a placeholder. Among the lines of
such a group, documents are counted for each word at each position. A template
keeps the words of a line that are frequent at their positions and leaves the
others open, up to a bound; a line has one template for each frequency that its
words have. What the open words say may be found nowhere else, so a template takes
more documents to count as boilerplate, and so do short lines. The first document
that has a line or template keeps all its lines, later ones lose them. Only hashes
are shuffled, and the words of lines whose group is in enough documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.key_filter import key_filter
from telemetra.llm.words import Words, split_words
from telemetra.session import stage

#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF])"
#: Shorter lines also recur by chance.
MIN_WORDS, MIN_CHARS = 5, 10
LEADING_WORDS = 2
#: Words that a template may leave open: a share of the line, and a number.
OPEN_SHARE, OPEN_WORDS = 1 / 3, 20
#: Documents that make a long line boilerplate when it is the same in all of them.
SAME_DOCS = 2
#: The same for templates with open words, lines of few words, and lines of few characters: a number, and a share of all documents.
OPEN_DOCS, SHORT_DOCS, TINY_DOCS = (10, 0.0001), (10, 0.001), (100, 0.01)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _enough(n_docs: int, least: int) -> Column:
    """Whether `_docs` documents are enough for the fixed words of a line or template and their characters."""
    of = lambda bound: max(bound[0], int(bound[1] * n_docs))
    return F.col("_docs") >= F.when(F.col("_letters") < MIN_CHARS, of(TINY_DOCS)).when(F.col("_fixed") < MIN_WORDS, of(SHORT_DOCS)).otherwise(least)


class _Lines:
    """The lines of a batch of texts that have enough in them, with hashes as unsigned numbers."""

    def __init__(self, texts: pa.StringArray) -> None:
        import regex
        from xxhash import xxh64_intdigest

        parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        lines, ends = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
        spaced = lines
        if (lines.buffers()[2] or b"") and np.frombuffer(lines.buffers()[2], np.uint8).max(initial=0) >= 0xE0:
            spaced = pa.array([regex.sub(_UNSPACED, r" \1 ", x) for x in lines.to_pylist()], pa.string())
        self.words: Words = split_words(spaced, None)
        size, distinct = np.diff(self.words.starts), self.words.distinct
        first = self.words.starts[:-1]
        letters = self._sums(np.array([len(w) for w in distinct], dtype=np.int64))
        self.hashes = np.array([xxh64_intdigest(w) for w in distinct], dtype=np.uint64)
        leading = [first[size > i] + i for i in range(LEADING_WORDS)]
        masked, number = self.hashes.copy(), regex.compile("[0-9]+")
        for code in np.unique(self.words.codes[np.concatenate(leading)]).tolist():
            if not distinct[code].isalpha():
                masked[code] = xxh64_intdigest(number.sub("0", distinct[code]))
        place = np.arange(len(self.words.codes)) - np.repeat(first, size)
        with np.errstate(over="ignore"):
            mixed = (self.hashes[self.words.codes] if len(distinct) else self.hashes) * (2 * place.astype(np.uint64) + _FACTOR)
            mixed ^= mixed >> np.uint64(31)
            whole = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * _FACTOR, dtype=np.uint64)])[self.words.starts])
            group = size.astype(np.uint64)
            for i, at in enumerate(leading):
                group = group * _FACTOR
                group[size > i] ^= masked[self.words.codes[at]]
                group ^= group >> np.uint64(29)
        #: places of the lines in the batch, and for each its text, number in there, and facts
        enough, short = size >= MIN_WORDS, np.flatnonzero(size < MIN_WORDS)
        enough[short] = pc.match_substring_regex(lines.take(pa.array(short)), r"\pL").to_numpy(zero_copy_only=False)
        self.kept = np.flatnonzero(enough)
        self.text = np.searchsorted(ends, self.kept, side="right") - 1
        self.at = self.kept - ends[self.text]
        self.chars = pc.utf8_length(lines).to_numpy()[self.kept]
        self.size, self.letters, self.line, self.group = (x[self.kept] for x in (size, letters, whole, group))

    def _sums(self, by_word: np.ndarray) -> np.ndarray:
        """Sums over the words of each line."""
        found = by_word[self.words.codes] if len(by_word) else by_word
        return np.diff(np.concatenate([[0], np.cumsum(found)])[self.words.starts])


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its document, place, characters, and hashes of its words and its group."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _Lines(batch.column(3))
            numbers = {"_at": x.at.astype(np.int32), "_chars": x.chars, "_line": x.line.view(np.int64), "_group": x.group.view(np.int64),
                       "_fixed": x.size.astype(np.int32), "_letters": x.letters.astype(np.int32)}
            yield pa.RecordBatch.from_arrays([*[batch.column(i).take(pa.array(x.text)) for i in range(3)], *map(pa.array, numbers.values())],
                                             names=["doc_id", "text_hash", "_size", *numbers])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text"), F.length("text"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id {id_type}, text_hash long, _size int, _at int, _chars int, _line long, _group long, _fixed int, _letters int")


def _words(docs: DataFrame, passes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The words of lines whose group passes: _line, _group, their number `_n`, and hashes of all with their positions."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _Lines(batch.column(0))
            some = np.unique(np.where(passes(x.group), x.line, 0), return_index=True)[1]
            some = some[passes(x.group[some]) & (x.size[some] >= MIN_WORDS)]
            begin, size = x.words.starts[x.kept[some]] + LEADING_WORDS, x.size[some] - LEADING_WORDS
            ends = np.concatenate([[0], np.cumsum(size)])
            place = np.arange(ends[-1]) - np.repeat(ends[:-1], size)
            with np.errstate(over="ignore"):
                word = (x.hashes[x.words.codes[place + np.repeat(begin, size)]] if ends[-1] else x.hashes[:0]) + np.repeat(x.group[some], size)
                word = (word ^ (word >> np.uint64(32))) * (2 * place.astype(np.uint64) + _FACTOR)
            yield pa.RecordBatch.from_arrays([
                pa.array(x.line[some].view(np.int64)), pa.array(size.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(word.view(np.int64)))], names=["_line", "_n", "_words"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(find, "_line long, _n int, _words array<long>")
    return found.groupBy("_line").agg(F.first("_n").alias("_n"), F.first("_words").alias("_words"))


def _open_templates(words: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """Templates with open words: _line, _template and the number of words `_fixed`."""
    each = words.join(places.select("_line", "_docs"), "_line").select("_line", "_n", "_docs", F.explode("_words").alias("_word"))
    often = each.groupBy("_word").agg(F.sum("_docs").alias("_often")).where(F.col("_often") >= least)
    most_open = F.least(F.floor((F.col("_n") + LEADING_WORDS) * OPEN_SHARE), F.lit(OPEN_WORDS))
    found = (each.join(often, "_word").groupBy("_line", "_n").agg(F.sort_array(F.collect_list(F.struct("_often", "_word")), False).alias("_found"))
             .where(F.size("_found") >= F.col("_n") - most_open))
    # from the fewest words that may be fixed to all, each time with all words of the same frequency
    fewest = F.greatest(F.col("_n") - most_open, F.lit(1)).cast("int")
    levels = F.array_distinct(F.slice("_found._often", fewest, F.size("_found")))
    fixed = F.transform(levels, lambda n: F.filter("_found", lambda x: x["_often"] >= n)["_word"])
    return found.select("_line", F.explode(fixed).alias("_fixed")).select(
        "_line", F.xxhash64(F.sort_array("_fixed")).alias("_template"), (F.size("_fixed") + LEADING_WORDS).alias("_fixed"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines that earlier documents have: doc_id, text_hash and `sources`.

    Each source stands for the document that had some of the lines first: `chars`
    they have together, the `size` of the longer of both texts, and the numbers of
    the `lines` (from 0). Documents are told apart by id and text, so a repeated row
    is not a second document.
    """
    n_docs = docs.count()
    least = max(OPEN_DOCS[0], int(OPEN_DOCS[1] * n_docs))
    doc = F.struct("doc_id", "text_hash", "_size")
    lines = stage(_lines(docs), "lines")
    places = stage(lines.groupBy("_line", "doc_id", "text_hash", "_size").agg(*[F.first(c).alias(c) for c in ("_group", "_fixed", "_letters")])
                   .groupBy("_line").agg(F.min(doc).alias("_first"), F.count("*").alias("_docs"),
                                         *[F.first(c).alias(c) for c in ("_group", "_fixed", "_letters")]), "places")
    groups = places.where(F.col("_fixed") >= MIN_WORDS).groupBy("_group").agg(F.count("*").alias("_n"), F.sum("_docs").alias("_docs"))
    mixed = key_filter(groups.where((F.col("_n") > 1) & (F.col("_docs") >= least)).select(F.col("_group").alias("key")))
    members = stage(_open_templates(stage(_words(docs, mixed), "words"), places, least).join(
        places.select("_line", "_first", "_docs", (F.col("_letters") / F.col("_fixed")).alias("_per_word")), "_line"), "templates")
    # different lines of one document count once
    shared = members.groupBy("_template").agg(
        F.min("_first").alias("_first"), F.first("_fixed").alias("_fixed"), F.max(F.col("_per_word") * F.col("_fixed")).alias("_letters"),
        F.greatest(F.max("_docs"), F.count_distinct("_first")).alias("_docs"))
    alike = members.select("_line", "_template").join(
        shared.where(_enough(n_docs, least)).select("_template", "_first"), "_template").select("_line", "_first")
    same = places.where(_enough(n_docs, SAME_DOCS)).select("_line", "_first")
    first = same.unionByName(alike).groupBy("_line").agg(F.min("_first").alias("_first"))
    found = lines.select("doc_id", "text_hash", "_size", "_at", "_chars", "_line").join(first, "_line").where(~doc.eqNullSafe(F.col("_first")))
    return (found.groupBy("doc_id", "text_hash", "_first")
            .agg(F.sum("_chars").alias("chars"), F.max(F.greatest("_size", "_first._size")).alias("size"), F.collect_list("_at").alias("lines"))
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("chars", "size", "lines")).alias("sources")))


def drop_recurring_lines(docs: DataFrame, copy_share: float = 1.0) -> DataFrame:
    """The documents without lines that an earlier document has, word for word or by their template.

    Documents come in the order of their ids, null first. Adds n_lines_dropped and
    replaces a column of that name; n_chars, if present, follows the text. Every row
    stays, even when no line is left. Two documents with more than `copy_share` of
    the longer one's text in common are copies rather than pages with the same
    boilerplate. The later one keeps what it shares with the earlier one, so that a
    deduplication of documents finds both alike; lines from elsewhere are dropped
    from both. Null and empty texts stay as they are.
    """
    docs = docs.drop("n_lines_dropped")
    found = recurring_lines(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.flatten(F.filter("sources", lambda x: x["chars"] <= copy_share * x["size"])["lines"]).alias("_drop"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    joined = joined.withColumn("_lines", F.when(F.size("_drop") > 0, F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drop")
    kept = F.transform(left, lambda at: F.get("_lines", at))
    dropped = F.coalesce(F.size("_drop"), F.lit(0))
    out = joined.withColumns({
        "text": F.when(dropped <= 0, F.col("text")).otherwise(F.array_join(kept, "\n")),
        "n_lines_dropped": F.greatest(dropped, F.lit(0))})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return out.select(*docs.columns, "n_lines_dropped")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with recurring lines removed."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
