"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with single gaps; each run of one to
three characters is hashed into a fixed number of buckets. Counts per language
from a bounded sample of labelled documents give a matrix of log-probabilities,
which goes to all workers. They score whole batches of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNKNOWN = "und"
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_CHARS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log-probabilities: one row per bucket, the last one for the prior."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text; none if it has no letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    codes = np.concatenate([codes[:1] * 0, codes, codes[:1] * 0])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])] if len(codes) else codes
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    one = (codes + np.uint32(1)) * _MULTIPLIERS[0]
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * _MULTIPLIERS[1] + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * _MULTIPLIERS[2] + codes[2:]
    grams = np.concatenate([one[1:-1], two * _MULTIPLIERS[2], three * _MULTIPLIERS[0]])
    return (grams >> np.uint32(17)).astype(np.int64)


def fit_language_model(docs: DataFrame, max_per_language: int = 2000) -> LanguageModel:
    """Learn from text and lang of `docs`; rows where either is null are left out.

    At most about `max_per_language` documents of each language, chosen by a hash
    of their text, are counted. Without any, the model knows no language.
    """
    docs = docs.where("text is not null and lang is not null").select("lang", "text")
    totals = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), dtype=np.float32))
    languages = tuple(sorted(totals))
    shares = F.create_map(*[F.lit(x) for lang in languages
                            for x in (lang, int(min(1.0, max_per_language / totals[lang]) * 1_000_000))])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.bincount(_buckets(text), minlength=BUCKETS)
                sums[lang] = sums[lang] + found if lang in sums else found
        for lang, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                             names=["lang", "bucket", "n"])

    rows = (sample.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), 0.1)
    counts[rows["bucket"].to_numpy(dtype=np.int64),
           [languages.index(x) for x in rows["lang"]]] += rows["n"].to_numpy(dtype=float)
    prior = np.array([[totals[x] for x in languages]], dtype=float)
    matrix = np.concatenate([np.log(counts / counts.sum(axis=0)), np.log(prior / prior.sum())])
    return LanguageModel(languages, matrix.astype(np.float32))


def _score(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for text in texts:
        total, n = model.log_probabilities[-1].astype(float), 0
        for at in range(0, len(text), _CHARS_AT_ONCE):
            grams = _buckets(text[at:at + _CHARS_AT_ONCE])
            n += len(grams)
            total = total + np.bincount(grams, minlength=BUCKETS) @ model.log_probabilities[:-1] if len(
                grams) > 4 * BUCKETS else total + model.log_probabilities[grams].sum(axis=0, dtype=float)
        if not n or not model.languages:
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        best = int(np.argmax(total))
        names.append(model.languages[best])
        scores.append(float(1 / np.exp(total - total[best]).sum()))
    return names, scores


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score, the probability of that language given the whole text.

    A null text or one without letters is `und` with score 0. Rows come out one for one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _score([x or "" for x in batch.column(1).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document's id falls into one of `folds` parts by its checksum; false for null."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_model(docs.where(~in_fold(4, 2)))
    return identify_language(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")
