"""Mixing sources to target weights, measured in words.

Every document gets a random but repeatable key from its id. Within a source,
documents are taken in key order until the source's budget is spent; a source
whose budget exceeds its size is taken whole as often as that goes in full, and
the last round is cut. The prefix sums that find the cut are computed over
ranges of the key first, and then only inside the one range where the budget
runs out, so even a source with most of the corpus never passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import stage

_SPACE, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"
#: Leading bits of the key that name its range: 4096 ranges per source.
_RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Words to take from each source so that shares follow the weights.

    `sizes` has one row per source with its source_size. Sources in code-point
    order, null last, weigh `weights` in turn and together get as many words as
    there are. No source gets more than `max_repeats` times its size; what it
    cannot take goes to the others by weight. With sources sorted by the level
    at which they are full, one pass finds the common level of all others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.lit(float(max_repeats)) * F.col("source_size")
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = (sizes.withColumn("_weight", weigh).withColumn("_full_at", full / F.col("_weight"))
              .withColumns({
                  "_words_left": F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0)),
                  "_weight_left": F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))})
              .withColumns({"_level": F.col("_words_left") / F.col("_weight_left"),
                            "_nth": F.row_number().over(filling)}))
    first = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_nth", "_level"))).over(everything)
    level = first["_level"]
    return levels.withColumn("target", F.least(full, F.coalesce(level * F.col("_weight"), full))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add source_size, target and taken to documents that have doc_id, source and size.

    `taken` is how many of the document's words the mix takes, counting repeats.
    The table is read three times, so `size` should be stored or cheap. Columns of
    the new names are replaced; all rows stay, also those of which nothing is
    taken. Repeated rows have the same key and share their fate.
    """
    docs = docs.drop("source_size", "target", "taken")
    key = F.xxhash64("doc_id")
    keyed = docs.select("source", "doc_id", "size", key.alias("_key"),
                        F.shiftrightunsigned(key, 64 - _RANGE_BITS).alias("_range"))
    ranges = stage(keyed.groupBy("source", "_range").agg(F.sum("size").alias("_sum")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, max_repeats)
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_rounds", rounds).withColumn(
        "_rest", budget - F.col("_rounds") * F.col("source_size"))

    def spent(by_source: list[str], order: list[str], value: str) -> Column:
        window = Window.partitionBy(*by_source).orderBy(*order)
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    crossing = (F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_sum"))
    t = targets.withColumnRenamed("source", "_s")
    last_range = (ranges.withColumn("_before", spent(["source"], ["_range"], "_sum"))
                  .join(t, F.col("source").eqNullSafe(F.col("_s"))).where(crossing)
                  .select("_s", F.col("_range").alias("_last"), "_before", "_rest"))
    last_doc = (keyed.join(last_range, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_last")))
                .withColumn("_before", F.col("_before") + spent(["source"], ["_key", "doc_id", "size"], "size"))
                .withColumn("_sum", F.col("size")).where(crossing)
                .groupBy(F.col("_s").alias("_t")).agg(F.min(F.struct(
                    "_range", "_key", "doc_id", "size", (F.col("_rest") - F.col("_before")).alias("part"))).alias("_cut")))
    plan = stage(t.join(last_doc, F.col("_s").eqNullSafe(F.col("_t")), "left").drop("_t", "_rest"), "targets")

    place = F.struct(F.shiftrightunsigned(key, 64 - _RANGE_BITS).alias("_range"), key.alias("_key"), "doc_id", "size")
    cut = F.struct(*[F.col(f"_cut.{c}").alias(c) for c in ("_range", "_key", "doc_id", "size")])
    last_round = (F.when(F.col("_cut").isNull(), 0).when(place < cut, F.col("size"))
                  .when(place == cut, F.col("_cut.part")).otherwise(0))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("taken", (F.col("_rounds") * F.col("size") + last_round).cast("long"))
            .select(*docs.columns, "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix themselves, repeated and cut as it takes them.

    A document taken twice is two rows; one at the end of a budget keeps only its
    first words. Returns the columns of `docs`; n_chars, if present, follows the text.
    """
    taken = mix_sources(docs.withColumn("size", word_count()), weights, max_repeats).where("taken > 0")
    copy = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))).alias("_copy")
    left = F.least(F.col("taken") - F.col("_copy") * F.col("size"), F.col("size")).cast("int")
    words = F.split(F.regexp_replace("text", f"^{_SPACE}+", ""), f"(?<={_SPACE})(?=[^\\x20\\x09-\\x0D])")
    text = F.when(left == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, left), ""))
    rows = taken.select("*", copy).withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(stage(docs.select("doc_id", "source", word_count().alias("size")), "sizes")).select(
        "doc_id", "size", "source_size", "target", "taken")
