"""Quality rules: fixed checks, and a decision list learned from labelled documents.

A pass over the texts computes a few statistics per document. From a bounded
sample of labelled ones, sequential covering learns rules for bad documents:
each rule grows by adding the threshold that helps most, is pruned on rows it
has not seen, and then takes the documents it covers out of the sample. The
result is an ordered list of readable conditions, which Spark evaluates as one
conditional expression over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import stage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the rules may test, each a share or a mean so that length alone decides little.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "mean_word_chars": "word_chars / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "capitals_per_word": "n_capitals / n_words",
    "marks_per_word": "n_marks / n_words",
    "digits_per_word": "n_digits / n_words",
}
_SYMBOLS, _MARKS, _DIGITS = b"#*$%&|<>", b"!?", b"0123456789"
_CAPITALS = bytes(range(65, 91))
#: Bytes that don't start a character, and white space: what is left counts a text's word characters.
_NOT_CHARS = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\f"


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # keep the triple's number within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(n - 2, dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n, dtype=bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum())


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    removed = lambda what: len(text) - len(text.translate(None, what))
    return (len(words), len(text.translate(None, _NOT_CHARS)), removed(_SYMBOLS),
            len(lines) - len(set(lines)), repeated_window_words(words),
            removed(_CAPITALS), removed(_MARKS), removed(_DIGITS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, characters, symbols, repeated lines and word windows.

    A null text counts as empty. Rows come out one for one.
    """
    names = [*COUNTS, "n_capitals", "n_marks", "n_digits"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_count(x or b"") for x in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *names])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        measure, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (measure, above, threshold); documents that meet all are bad."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        found = F.lit(True)
        for name, above, limit in self.tests:
            found = found & (F.col(name) > limit if above else F.col(name) <= limit)
        return found

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        found = np.ones(len(next(iter(rows.values()))), dtype=bool)
        for name, above, limit in self.tests:
            found &= rows[name] > limit if above else rows[name] <= limit
        return found


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, thresholds: dict[str, np.ndarray], most: int) -> Rule:
    """Add the test with the largest information gain until only bad rows are covered."""
    tests: tuple[tuple[str, bool, float], ...] = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(tests) < most and (inside & ~bad).any():
        p, n = (inside & bad).sum(), inside.sum()
        best, choice = 1e-9, None
        for name, limits in thresholds.items():
            # rows above each limit, counted from one histogram
            slot = np.searchsorted(limits, rows[name][inside], side="left")
            all_above = np.cumsum(np.bincount(slot, minlength=len(limits) + 1)[::-1])[::-1][1:]
            bad_above = np.cumsum(np.bincount(slot[bad[inside]], minlength=len(limits) + 1)[::-1])[::-1][1:]
            for above, hit, total in ((True, bad_above, all_above), (False, p - bad_above, n - all_above)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log(hit / np.maximum(total, 1)) - np.log(p / n)), 0)
                at = int(np.argmax(gain)) if len(gain) else 0
                if len(gain) and gain[at] > best and 0 < total[at] < n:
                    best, choice = gain[at], (name, above, float(limits[at]))
        if choice is None:
            break
        name, above, limit = choice
        value = rows[name][inside]
        # halfway between the rows on either side, so that the rule has room for error
        limit = (value[value <= limit].max(initial=limit) + value[value > limit].min(initial=np.inf)) / 2
        tests += ((name, above, float(limit)),)
        inside = Rule(tests).covers(rows)
    return Rule(tests)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                max_rules: int = 12, max_tests: int = 4, min_covered: int = 3) -> list[Rule]:
    """Ordered rules for bad rows by sequential covering; deterministic for the same rows.

    Two thirds of the rows grow rules, the others prune them and decide whether a
    rule is exact enough to keep. Without bad or good rows there are no rules.
    """
    rules: list[Rule] = []
    if not bad.any() or bad.all():
        return rules
    thresholds = {name: np.unique(np.quantile(x, np.linspace(0, 1, 65)[:-1])) for name, x in rows.items()}
    prune = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < max_rules and (left & bad & ~prune).any():
        part = left & ~prune
        rule = _grow({k: v[part] for k, v in rows.items()}, bad[part], thresholds, max_tests)
        if not rule.tests:
            break

        def worth(candidate: Rule) -> float:
            hit = candidate.covers(rows) & left & prune
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

        while len(rule.tests) > 1 and worth(Rule(rule.tests[:-1])) >= worth(rule):
            rule = Rule(rule.tests[:-1])
        hit = rule.covers(rows) & left
        if hit.sum() < min_covered or (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from the statistics of labelled documents (quality 0 is bad).

    At most about `max_labelled` rows, chosen by a hash of their id, come to the
    driver. Documents without words and labels that are null take no part.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (statistics.where("n_words > 0").join(chosen, "doc_id")
              .select("doc_id", "quality", *[F.expr(m).alias(n) for n, m in MEASURES.items()])
              .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    return learn_rules({n: sample[n].to_numpy(dtype=float) for n in MEASURES}, sample["quality"].to_numpy() == 0)


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that a document meets, or null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.column(), number).otherwise(found)
    return found


def judge_quality(statistics: DataFrame, rules: list[Rule], min_words: int = 50,
                  max_repeated_percent: int = 50) -> DataFrame:
    """Add base_failed, failed_rule and kept to a table of text statistics.

    Too few words or too many repeated ones fail a document in any case; the
    learned rules, tried in order, decide on the others.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    some = statistics.withColumns({n: F.when(F.col("n_words") > 0, F.expr(m)) for n, m in MEASURES.items()})
    return (some.withColumns({"base_failed": failed, "failed_rule": first_rule(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .select(*statistics.columns, "base_failed", "failed_rule", "kept"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is kept."""
    statistics = stage(text_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")), "statistics")
    rules = fit_quality_rules(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(statistics, rules).select("doc_id", *COUNTS, "base_failed", "kept", "failed_rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed checks and the rules learned from `labels`."""
    statistics = stage(text_statistics(docs), "statistics")
    rules = fit_quality_rules(statistics, labels)
    rejected = judge_quality(statistics, rules).where("not kept").select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_bad")), "left_anti")
