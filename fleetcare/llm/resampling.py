"""Draw the documents that look most like a target corpus, by importance resampling.

A text's features are its words and word pairs, each counted in one of a fixed number of
buckets.  A bucket gains from being more common in the target than in the whole corpus, and a
document weighs as much as its features gain on average.  Random noise on top of the weights
(the Gumbel trick) turns the highest scores into a draw without replacement, in which a
document's chance follows its weight.

Buckets are CRC-32 checksums.  A batch's distinct features are grouped by length into
two-dimensional byte arrays, and all checksums of an array are updated column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare
from fleetcare.operators.ordering import number_rows

BUCKETS = 10_000
# Bytes other than digits, letters and parts of characters beyond ASCII.
BREAKS = np.ones(256, bool)
BREAKS[0x30:0x3A] = BREAKS[0x41:0x5B] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False
# Features of more bytes are rare, and each length would need an array of its own.
LONGEST_COLUMNWISE = 64


def _crc_steps() -> np.ndarray:
    """Change of a CRC-32 for each value of its low byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0))
    return steps


CRC_STEPS = _crc_steps()


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each range of bytes, those of one size together."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows, size = order[low:high], int(sizes[order[low]])
        if size > LONGEST_COLUMNWISE:
            out[rows] = [zlib.crc32(data[start:start + size]) for start in starts[rows].tolist()]
            continue
        matrix = data[starts[rows][:, None] + np.arange(size)]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in range(size):
            crc = CRC_STEPS[(crc ^ matrix[:, column]) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _spaced(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case with one space after each, and where each word starts."""
    sizes = found.ends - found.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    data[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = \
        found.data[words.spread(found.starts, sizes)]
    capital = (data >= 65) & (data <= 90)
    data[capital] += 32
    return data, starts


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every word and pair of consecutive words, and each text's word count."""
    found = words.split_words(texts, lower=True, breaks=BREAKS)
    counts = np.diff(found.bounds)
    if not len(found.hashes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), counts
    text = np.repeat(np.arange(len(counts)), counts)
    pairs, whole = words.windows(found, 2)
    pair = np.flatnonzero(whole)
    data, starts = _spaced(found)
    sizes = found.ends - found.starts
    first, spot = words.distinct(np.concatenate([found.hashes, pairs[pair]]))
    starts = np.concatenate([starts, starts[pair]])
    sizes = np.concatenate([sizes, sizes[pair] + 1 + sizes[pair + 1]])
    buckets = checksums(data, starts[first], sizes[first]) % np.uint32(BUCKETS)
    return buckets[spot], np.concatenate([text, text[pair]]), counts


def bucket_counts(table: DataFrame) -> np.ndarray:
    """How many features of all texts of `table` fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for whole in batches:
            for batch in words.slices(whole, "text"):
                total += np.bincount(feature_buckets(batch.column("text"))[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    prepare(table.sparkSession)
    out = np.zeros(BUCKETS, np.int64)
    rows = table.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # one row a bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, one added to each count."""
    odds = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each document; weight is the floored mean gain, 0 without features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                buckets, text, n_words = feature_buckets(batch.column("text"))
                features = np.bincount(text, minlength=batch.num_rows)
                # Sums of whole numbers, exact in doubles.
                total = np.bincount(text, gains[buckets], batch.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, (n_words, features, total // np.maximum(features, 1)))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, from a hash of the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Rank the `percent` of all documents of `least_words` or more that a weighted draw takes.

    docs: doc_id, text; target: text.  Returns doc_id, n_words, n_features, weight, score and
    rank (from 1; null if not drawn) for every row.  A null text is an empty one, with weight 0.
    Ties in score go to the smaller doc_id; repeated rows take part each by itself.  Rows
    without an id share one noise and come last in ties.  An empty target favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = with_weights(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    long = F.col("n_words") >= least_words
    drawn = scored.where(long).count() * percent // 100
    order = [F.desc(long.cast("int")), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight")]
    return number_rows(scored, order, "_place").withColumn(
        "rank", F.when(long & (F.col("_place") <= drawn), F.col("_place"))).drop("_place")
