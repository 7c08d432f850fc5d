"""Exact histogram of document lengths in tokens, and what it answers.

One aggregate turns the corpus into a row per distinct length. Sums over all
longer documents then give, for any context limit, how many documents exceed
it and how many tokens remain once every document is cut there, with no
second look at the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tokens import token_lengths
from telemetra.operators.running import running_sums
from telemetra.session import stage

#: Distinct lengths that are summed together in one task.
_LENGTHS_PER_CHUNK = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per encoded length `n_tokens` that documents have.

    n_docs; docs_at_least and tokens_at_least over documents of that length or
    more; share_up_to, the part of documents of at most that length; and
    tokens_if_cut, the total when every document is cut to n_tokens. A null or
    empty text has length 0; repeated rows count each time; no documents, no rows.
    """
    counts = stage(token_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths")
    sums = running_sums(counts, {"docs_at_least": F.col("n_docs"),
                                 "tokens_at_least": F.col("n_docs") * F.col("n_tokens")},
                        [F.desc("n_tokens")], -F.floor(F.col("n_tokens") / _LENGTHS_PER_CHUNK))
    whole = counts.agg(F.sum("n_docs").alias("_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("_tokens"))
    return sums.join(F.broadcast(whole)).select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        ((F.col("_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("_docs")).alias("share_up_to"),
        (F.col("_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least"))
        .alias("tokens_if_cut"))


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: documents above it, and all tokens once cut there."""
    wanted = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit long")
    above = F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)
    return (histogram.join(F.broadcast(wanted)).groupBy("context_limit")
            .agg(F.sum(above).alias("docs_above"),
                 F.sum(F.least("n_tokens", "context_limit") * F.col("n_docs")).alias("n_tokens")))


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each share: the smallest length that at least this part of documents stays within."""
    wanted = histogram.sparkSession.createDataFrame([(float(x),) for x in shares], "share double")
    return (histogram.join(F.broadcast(wanted), F.col("share_up_to") >= F.col("share"))
            .groupBy("share").agg(F.min("n_tokens").alias("n_tokens")))


def document_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length histogram of all documents with its suffix sums."""
    return length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"))
