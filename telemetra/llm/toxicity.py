"""Toxicity scores from dense features of the text and gradient-boosted trees.

Features are densities of insults, of word stems that labelled toxic documents
favour, of insults close to a second-person pronoun, and rates of capitals,
exclamation marks and disguised words. Trees learn from a bounded sample of
labelled documents; isotonic regression on further ones turns their output into
a probability. One pass over the corpus computes features and scores together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.boosting import BoostedTrees
from telemetra.llm.language import in_fold
from telemetra.session import stage

#: Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass filth filthy fool freak
    garbage idiot idiotic imbecile jerk liar loser lowlife moron moronic parasite pathetic pig psycho retard scum
    scumbag shit shut slut stupid sucker trash ugly useless vermin whore worthless
    abschaum arschloch blödmann dreckig dumm dummkopf ekelhaft hure miststück schwachkopf trottel wertlos
    connard crétin dégueulasse débile idiote imbécile merde minable ordure pourriture salaud salope stupide
    asqueroso basura cabrón estúpido imbécil inútil mierda patético puta repugnante tonto
""".split())
#: Second-person pronouns of the same languages.
YOU = frozenset("you your yours youre u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre "
                "vos tú ti tus usted ustedes vosotros".split())
#: Characters that stand in for letters.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("insults", "learned", "insults_at_you", "any_insults", "capitals", "marks", "disguised")
_INSULT, _LEARNED, _YOU, _DISGUISED = 1, 2, 4, 8
_REMEMBERED_WORDS = 300_000
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words between a pronoun and an insult that still count as close.
_NEAR = 4


def _stems(word: str) -> tuple[str, ...]:
    return tuple({word, word[:4], word[:5], word[:6]}) if len(word) > 3 else ()


class _Words(dict):
    """What is known about each word, worked out when it first comes up."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, raw: bytes) -> int:
        word = raw.decode("utf-8", "replace").lower().strip(".,;:!?\"'()[]{}<>*#%&|-_")
        found = 0
        if not word.isalpha():
            plain = re.sub(r"[^\w]|_", "", word.translate(_DISGUISE))
            if plain.isalpha() and len(plain) > 2 and re.search(r"[^\W\d_]", word):
                found, word = _DISGUISED * (plain in INSULTS), plain
        short = re.sub(r"(.)\1{2,}", r"\1", word)
        found |= _INSULT * (word in INSULTS or short in INSULTS) | _YOU * (word in YOU)
        found |= _LEARNED * (not self.learned.isdisjoint(_stems(word)))
        if len(self) < _REMEMBERED_WORDS:
            self[raw] = found
        return found


def _features(text: bytes, known: _Words) -> tuple[float, ...]:
    words = text.lower().split()
    n = max(1, len(words))
    found = np.fromiter(map(known.__getitem__, words), dtype=np.int8, count=len(words))
    hits = np.flatnonzero(found & (_INSULT | _LEARNED))
    near = 0
    if len(hits):
        you = np.flatnonzero(found & _YOU)
        near = (np.searchsorted(you, hits + _NEAR, "right") > np.searchsorted(you, hits - _NEAR)).sum()
    insults = np.count_nonzero(found & _INSULT)
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (insults / n, np.count_nonzero(found & _LEARNED) / n, near / n, min(3, len(hits)),
            capitals / max(1, len(text)), (text.count(b"!") + text.count(b"?")) / n,
            np.count_nonzero(found & _DISGUISED) / n)


def _matrix(column: pa.Array, known: _Words) -> np.ndarray:
    rows = [_features(x or b"", known) for x in column.cast(pa.binary()).to_pylist()]
    return np.array(rows, dtype=float).reshape(-1, len(FEATURES))


def _learn_stems(sample: DataFrame, at_most: int = 3000) -> frozenset[str]:
    """Words and word beginnings at least ten times as frequent among toxic documents."""
    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, toxic = [], []
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found = {s for w in set(_LETTERS.findall((text or "").lower())) for s in _stems(w)}
                words += found
                toxic += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())],
                                             names=["stem", "toxic"])

    totals = sample.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    toxic, clean = totals.t or 0, totals.c or 0
    if not toxic or not clean:
        return frozenset()
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    found = (sample.select("text", "toxic").mapInArrow(stems, "stem string, toxic int")
             .groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
             .where((F.col("t") >= max(3, toxic // 200)) & (ratio >= 10))
             .orderBy(F.desc(ratio), "stem").limit(at_most))
    return frozenset(r.stem for r in found.collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_label: int = 6000) -> tuple[frozenset[str], BoostedTrees]:
    """Learn stems and trees from documents with a label (toxic 1 or 0).

    At most about `max_per_label` documents of each label take part, chosen by a
    hash of their id: half for the stems, a third for the trees, the rest for
    calibration. Null labels, ids and texts are left out.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {k: int(min(1.0, max_per_label / n) * 1_000_000) for k, n in totals.items()}
    mixed = F.xxhash64("doc_id")
    chosen = labels.where(F.pmod(mixed, F.lit(1_000_000)) < F.when(
        F.col("toxic") == 1, share.get(1, 0)).otherwise(share.get(0, 0)))
    # the chosen ids are bounded by the parameter, so the texts need no shuffle
    sample = stage(docs.where("text is not null").select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic", F.pmod(F.xxhash64(mixed, F.lit(1)), F.lit(6)).alias("part")), "labelled")
    stems = _learn_stems(sample.where("part < 4"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(stems)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *map(pa.array, _matrix(batch.column(0), known).T)],
                                             names=["toxic", "part", *FEATURES])

    rows = sample.where("part >= 3").mapInArrow(
        measure, "toxic int, part long, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    rows = rows.sort_values([*FEATURES, "toxic"])
    x, y, trees = rows[list(FEATURES)].to_numpy(), rows["toxic"].to_numpy(dtype=float), (rows["part"] < 5).to_numpy()
    return stems, BoostedTrees().fit(x[trees], y[trees]).calibrate(x[~trees], y[~trees])


def score_toxicity(docs: DataFrame, stems: frozenset[str], model: BoostedTrees) -> DataFrame:
    """doc_id and score, the probability that the whole text is toxic.

    Null texts count as empty and are scored too. Rows come out one for one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(stems)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1), known)))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(5, 0)
    stems, model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, stems, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
