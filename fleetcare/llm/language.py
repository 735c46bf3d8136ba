"""Language of whole texts: the family first, then pairwise linear SVMs among its languages.

All classifiers read one vector: how often each hashed three-byte sequence occurs in the
text.  Closely related languages are only told apart from each other, so those models spend
their weights on what differs within the family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare

BUCKETS = 4096
UNKNOWN = "und"
# Families of language codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32
_LOWER[:65] = 32


@dataclass(frozen=True)
class PairVotes:
    """One linear classifier for each pair of classes; a positive score speaks for the first."""
    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    families: PairVotes
    languages: dict[str, PairVotes]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three-byte sequence (a-z lower-cased, other ASCII as one), and the text bounds."""
    data, offsets = words.utf8(texts)
    low = np.concatenate([_LOWER[data], [32, 32]])
    return (low[:-2] * 961 + low[1:-1] * 31 + low[2:] * 7919) % BUCKETS, offsets


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole, "text"):
            buckets, offsets = _sequences(batch.column("text"))
            shares = [np.bincount(buckets[low:high], minlength=BUCKETS) * (100.0 / max(1, high - low))
                      for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), words.ragged(shares, pa.float64())], names=["lang", "shares"])


def _fit_pairs(rows: DataFrame, label: str, classes: list[str]) -> PairVotes:
    pairs, weights, biases = list(combinations(range(len(classes)), 2)), [], []
    for one, two in pairs:
        own = rows.where(F.col(label).isin(classes[one], classes[two])).select(
            "features", (F.col(label) == classes[one]).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=25, regParam=0.001, standardization=False).fit(own)
        weights.append(fitted.coefficients.toArray() * 100)
        biases.append(fitted.intercept)
    return PairVotes(tuple(classes), tuple(pairs), np.array(weights).reshape(len(pairs), BUCKETS), np.array(biases))


def train_language_model(docs: DataFrame, rows_per_language: int = 1000,
                         families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Fit on at most `rows_per_language` texts of each language, those with the least hashes of doc_id.

    docs: doc_id, text, lang; rows without text or lang are ignored.  Without any others,
    the model finds every text's language unknown.
    """
    prepare(docs.sparkSession)
    family_of = {lang: name for name, langs in (families or FAMILIES).items() for lang in langs}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= rows_per_language)
    rows = (known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
            .select("lang", "text").mapInArrow(_vectors, "lang string, shares array<double>")
            .select("lang", array_to_vector("shares").alias("features")))
    names = sorted(row["lang"] for row in chosen.select("lang").distinct().collect())
    if not names:
        return LanguageModel(PairVotes((), (), np.zeros((0, BUCKETS)), np.zeros(0)), {})
    groups: dict[str, list[str]] = {}
    for lang in names:
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    family = F.element_at(F.create_map(*(F.lit(part) for lang in names for part in (lang, family_of.get(lang, lang)))),
                          F.col("lang"))
    rows = rows.withColumn("family", family).repartition(6).checkpoint()
    return LanguageModel(_fit_pairs(rows, "family", sorted(groups)),
                         {name: _fit_pairs(rows, "lang", langs) for name, langs in groups.items()})


def _vote(votes: PairVotes, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class with most won pairs (margins settle ties), and how sure its closest pair is."""
    size = len(scores)
    won, least = np.zeros((size, len(votes.classes))), np.full((size, len(votes.classes)), np.inf)
    for at, (one, two) in enumerate(votes.pairs):
        margin = scores[:, at]
        for side, own in ((one, margin), (two, -margin)):
            won[:, side] += (own > 0) + 0.5 * np.tanh(own) / len(votes.pairs)
            least[:, side] = np.minimum(least[:, side], own)
    best = won.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * np.clip(least[np.arange(size), best], -20, 20)))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score (0 to 1); `und` and 0 for a text that is null or has no letter."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    levels = [model.families, *model.languages.values()]
    table = np.concatenate([level.weights for level in levels]).T.astype(np.float32).copy()
    biases = np.concatenate([level.biases for level in levels])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        def margins(part: pa.Array) -> np.ndarray:
            buckets, offsets = _sequences(part)
            counts = np.diff(offsets)
            sums = np.zeros((len(part), len(biases)))
            for at in range(len(biases)):
                running = np.concatenate([[0.0], np.cumsum(table[:, at][buckets], dtype=np.float64)])
                sums[:, at] = running[offsets[1:]] - running[offsets[:-1]]
            return sums / np.maximum(counts, 1)[:, None] + biases

        scores = np.concatenate([np.zeros((0, len(biases))), *words.in_slices(texts, margins)])
        at = len(model.families.pairs)
        family, sure = _vote(model.families, scores[:, :at])
        names = np.empty(len(scores), object)
        for name, votes in model.languages.items():
            own = np.flatnonzero(family == model.families.classes.index(name))
            best, closest = _vote(votes, scores[own, at:at + len(votes.pairs)])
            names[own] = np.array(votes.classes, object)[best]
            sure[own] *= closest
            at += len(votes.pairs)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure)], ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)
