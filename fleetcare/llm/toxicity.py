"""Toxicity scores from a counterfactual-regularised linear classifier.

The model is a logistic regression on which words and word beginnings a text holds.  Each
labelled text that mentions a group of people is also read with the mention swapped for
another of its list, and the squared change of the score is part of the loss.  A mention as
such then moves no score, and neutral sentences about a group are not taken for toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare

FEATURE_BITS = 22
BEGINNING_BYTES = (4, 5)
# Mentions of people that may stand for each other in a sentence, by kind and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("black", "white", "asian", "latino"),
    ("immigrants", "citizens", "refugees"), ("deaf", "blind", "disabled"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features (sorted hashed ids) that matter, and the bias."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, words.Words]:
    """Hashed word and word-beginning features, and each one's text.

    Leading and trailing punctuation is not told apart from letters here; word beginnings
    cover words that punctuation follows.
    """
    found = words.split_words(texts, lower=True)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    shift, kinds, owners = np.uint64(64 - FEATURE_BITS), [found.hashes], [text]
    data = np.concatenate([found.data, np.zeros(max(BEGINNING_BYTES), np.uint8)])
    capital = (data >= 65) & (data <= 90)
    data = np.where(capital, data + 32, data)
    for size in BEGINNING_BYTES:
        long = np.flatnonzero(found.ends - found.starts >= size)
        start, packed = found.starts[long], np.full(len(long), size, np.uint64)
        for step in range(size):
            packed = (packed << np.uint64(8)) | data[start + step]
        kinds.append(words.mix(packed))
        owners.append(text[long])
    return (np.concatenate(kinds) >> shift).astype(np.int32), np.concatenate(owners), found


def _word_ids(terms: list[str]) -> list[np.ndarray]:
    ids, owner, _ = _features(pa.array(terms))
    return [np.unique(ids[owner == at]) for at in range(len(terms))]


def _read_labelled(groups: tuple[tuple[str, ...], ...]):
    """Features of each labelled text, and which of them a swap of mentions takes out and puts in."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = [term for group in groups for term in group]
        swaps = [group[(at + 1) % len(group)] for group in groups for at in range(len(group))]
        out_ids, in_ids = _word_ids(terms), _word_ids(swaps)
        named = words.split_words(pa.array(terms)).hashes
        for whole in batches:
            for batch in words.slices(whole, "text"):
                ids, owner, found = _features(batch.column("text"))
                keys = np.unique((owner.astype(np.int64) << FEATURE_BITS) | ids)
                edges = np.searchsorted(keys, np.arange(batch.num_rows + 1, dtype=np.int64) << FEATURE_BITS)
                own = np.split((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), edges[1:-1])
                gone = [np.zeros(0, np.int32)] * batch.num_rows
                come = list(gone)
                for spot in np.flatnonzero(np.isin(found.hashes, named)).tolist():
                    row = int(np.searchsorted(found.bounds, spot, side="right")) - 1
                    term = int(np.flatnonzero(named == found.hashes[spot])[0])
                    gone[row] = np.union1d(gone[row], out_ids[term]).astype(np.int32)
                    come[row] = np.union1d(come[row], in_ids[term]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), words.ragged(own, pa.int32()), words.ragged(gone, pa.int32()),
                     words.ragged(come, pa.int32())], names=["toxic", "features", "gone", "come"])
    return read


def _fit(rows: list, features: np.ndarray, pairing: float, decay: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise log loss + pairing * (score change under swaps)**2 by accelerated gradient descent."""
    def sparse(lists: list) -> tuple[np.ndarray, np.ndarray]:
        spots = [np.searchsorted(features, own) for own in lists]
        return np.concatenate(spots), np.repeat(np.arange(len(lists)), [len(own) for own in spots])

    label = np.array([row["toxic"] for row in rows], float)
    column, row_of = sparse([row["features"] for row in rows])
    gone, gone_of = sparse([row["gone"] for row in rows])
    come, come_of = sparse([row["come"] for row in rows])
    size, count = len(features), len(rows)
    # Both labels weigh the same in the loss, whatever their shares.
    weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    weights, bias = np.zeros(size), 0.0
    speed, moment = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row_of, weights[column], count)
        error = weight * (1 / (1 + np.exp(-np.clip(score, -40, 40))) - label)
        change = np.bincount(come_of, weights[come], count) - np.bincount(gone_of, weights[gone], count)
        pull = 2 * pairing * change / count
        slope = (np.bincount(column, error[row_of], size) + decay * weights
                 + np.bincount(come, pull[come_of], size) - np.bincount(gone, pull[gone_of], size))
        slope = np.append(slope, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_features: int = 4096,
                         pairing: float = 1.0, decay: float = 1e-4, steps: int = 300,
                         identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most `most_rows` labelled documents, those with the least hashes of doc_id.

    docs: doc_id, text; labels: doc_id, toxic (0 or 1; others are ignored).  The features
    kept, at most `most_features`, are those whose presence depends most on the label.
    Without labelled texts the model scores everything 0.
    """
    spark = docs.sparkSession
    prepare(spark)
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    read = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .select("toxic", "text").mapInArrow(words.returning_memory(_read_labelled(identity_terms)),
                    "toxic int, features array<int>, gone array<int>, come array<int>").checkpoint())
    total = read.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["n"]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -50.0)
    n, toxic = float(total["n"]), float(total["toxic"])
    held = F.col("held").cast("double")
    gap = F.col("hits") / F.lit(max(toxic, 1.0)) - (held - F.col("hits")) / F.lit(max(n - toxic, 1.0))
    spread = held / n * (1 - held / n) + 1.0 / n
    telling = (read.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count("*").alias("held"), F.sum("toxic").alias("hits")).where("held >= 3")
               .orderBy(F.desc(gap * gap / spread), "feature").limit(most_features))
    mentions = np.concatenate(_word_ids([term for group in identity_terms for term in group])) \
        if identity_terms else np.zeros(0, np.int32)
    features = np.unique(np.concatenate([[row["feature"] for row in telling.select("feature").collect()], mentions]))
    features = features.astype(np.int64)
    known = F.array(*[F.lit(0)]) if not len(features) else F.lit(features.tolist()).cast("array<int>")
    rows = read.select("toxic", *(F.array_intersect(name, known).alias(name)
                                  for name in ("features", "gone", "come"))).collect()
    return ToxicityModel(features, *_fit(rows, features, pairing, decay, steps))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1; a null text is scored as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = np.append(model.features, 1 << FEATURE_BITS)
        weights = np.append(model.weights, 0.0)

        def total(part: pa.Array) -> np.ndarray:
            ids, owner, _ = _features(part)
            place = np.searchsorted(known, ids)
            telling = np.flatnonzero(known[place] == ids)
            keys = np.unique(owner[telling] * len(known) + place[telling])
            return np.bincount(keys // len(known), weights[keys % len(known)], len(part))

        sums = np.concatenate([np.zeros(0), *words.in_slices(texts, total)])
        words.give_back()
        return pa.array(1 / (1 + np.exp(-np.clip(model.bias + sums, -40, 40))))

    return score(text)
