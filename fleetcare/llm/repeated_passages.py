"""Remove passages that occur more than once anywhere in a corpus, by seed and extend.

1. Seeds: winnowing picks anchors, the least hash of SEED_WORDS words in every stretch of
   starting places.  Stretch and seed together span the shortest passage looked for, so
   every repeated passage has an anchor at the same place in each of its copies.
2. A join finds the anchors that occur more than once, and where.
3. Extension both ways: the stretch around such an anchor in which every window of the wanted
   length holds it either occurs again as a whole, and is then settled at once, or its windows
   are compared one by one.  One copy of each settled stretch takes part in that comparison,
   for texts that share only some of it.  All comparing is by hashes, counted with map-side
   combining.  Windows that touch or overlap form the maximal repeats.
No pair of occurrences is ever formed, so a passage shared by a third of all documents costs
as much for each of them as one shared by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare
from fleetcare.sources.storage import run_folder, write_and_reload

RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def anchors(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Places of the least hash of every `stretch` consecutive ones, the last of equal ones."""
    if len(hashes) < stretch:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes[::-1], stretch)
    from_end = np.unique(np.argmin(least, axis=1) + np.arange(len(least)))
    return (len(hashes) - 1 - from_end)[::-1]


def _seeds(length: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = words.split_words(batch.column("text"))
                hashes, _ = words.windows(found, seed)
                places, sizes = [], []
                for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
                    own = anchors(hashes[low:max(low, high - seed + 1)], length - seed + 1) + low
                    places.append(own)
                    sizes.append(len(own))
                flat = np.concatenate(places)
                row = np.repeat(np.arange(batch.num_rows), sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[flat].view(np.int64)), batch.column("key").take(pa.array(row)),
                    pa.array(flat - found.bounds[row], pa.int32())], names=["anchor", "key", "place"])
    return find


def _stretches(length: int, seed: int):
    """Hash of all words in reach of a window with the anchor, for each repeated anchor of a text.

    Where the text begins or ends before the stretch does, the stretch is not whole and gets a
    number of its own instead, which no other has.
    """
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = words.split_words(batch.column("text"))
                hashes, inside = words.windows(found, 2 * length - seed)
                places = batch.column("places")
                row = np.repeat(np.arange(batch.num_rows), _lengths(places))
                first = np.asarray(places.flatten(), np.int64) + found.bounds[row] - (length - seed)
                fits = first >= found.bounds[row]
                fits[fits] = inside[first[fits]]
                key = batch.column("key").take(pa.array(row))
                alone = words.mix(words.mix(np.array(key).view(np.uint64)) + np.array(places.flatten()).astype(np.uint64))
                stretch = np.where(fits, hashes[np.maximum(first, 0)], alone)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretch.view(np.int64)), pa.array(fits), key, places.flatten()],
                    names=["stretch", "whole", "key", "place"])
    return reach


def _extend(length: int, seed: int):
    """Hashes of all windows of `length` words that hold one of a text's repeated anchors."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = words.split_words(batch.column("text"))
                hashes, inside = words.windows(found, length)
                wanted = np.zeros(len(hashes) + 1, np.int64)
                places = batch.column("places")
                row = np.repeat(np.arange(batch.num_rows), _lengths(places))
                at = np.asarray(places.flatten(), np.int64) + found.bounds[row]
                np.add.at(wanted, np.maximum(at - (length - seed), found.bounds[row]), 1)
                np.add.at(wanted, at + 1, -1)
                flat = np.flatnonzero((np.cumsum(wanted)[:-1] > 0) & inside)
                row = np.searchsorted(found.bounds, flat, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[flat].view(np.int64)), batch.column("key").take(pa.array(row)),
                    pa.array(flat - found.bounds[row], pa.int32())], names=["window", "key", "place"])
    return extend


def _lengths(lists: pa.Array) -> np.ndarray:
    return np.array(pc.list_value_length(lists).fill_null(0))


def _cut(length: int):
    """Take out the words that repeated windows cover and join the others with one space."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = words.split_words(batch.column("text"))
                places = batch.column("places")
                row = np.repeat(np.arange(batch.num_rows), _lengths(places))
                at = np.asarray(places.flatten(), np.int64) + found.bounds[row]
                cover = np.zeros(len(found.hashes) + length + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
                kept = np.cumsum(cover)[:len(found.hashes)] == 0
                data, texts, sums, removed = found.data.tobytes(), [], [], []
                for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
                    if kept[low:high].all():
                        left = b" ".join(data[found.starts[low]:found.ends[high - 1]].split()) if high > low else b""
                    else:
                        stay = np.flatnonzero(kept[low:high]) + low
                        left = b" ".join([data[a:b] for a, b in zip(
                            found.starts[stay].tolist(), found.ends[stay].tolist())])
                    texts.append(left)
                    sums.append(hashlib.sha256(left).hexdigest())
                    removed.append(high - low - int(kept[low:high].sum()))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(np.diff(found.bounds), pa.int64()),
                    pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(sums)], names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 35, seed: int = 20) -> DataFrame:
    """Cut every word covered by a window of `length` words that also starts anywhere else.

    Takes doc_id and text; other columns are ignored.  Returns for each row doc_id, n_words,
    n_removed, kept_text (the words left, unchanged, joined by one space) and kept_sha256 (its
    lower-case hex digest).  Elsewhere includes other places of the same text and rows that
    repeat it; windows are judged on the input.  Null and empty texts have no words.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text")).repartition("key")
    own = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                      F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).alias("key"))
    seeds = write_and_reload(own.select("key", "text").mapInArrow(
        _seeds(length, seed), "anchor long, key long, place int"), run_folder(docs.sparkSession, "passage-seeds"))
    again = seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    near = seeds.join(again, "anchor").groupBy("key").agg(F.collect_set("place").alias("places"))
    # Stretches and windows are hashed twice rather than stored.  Each time, and for the cut below,
    # Spark reads the one shuffle of the texts; for that, every step takes the same columns of it.
    stretches = texts.join(near, "key").select("doc_id", "key", "text", "places").mapInArrow(
        _stretches(length, seed), "stretch long, whole boolean, key long, place int")
    shared = stretches.where("whole").groupBy("stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("model")).where("n > 1").select("stretch", "model")
    is_model = F.coalesce(F.struct("key", "place") == F.col("model"), F.lit(True))
    judged = stretches.join(shared, "stretch", "left").groupBy("key").agg(
        F.collect_set(F.when(F.col("model").isNotNull(), F.col("place"))).alias("settled"),
        F.collect_set(F.when(is_model, F.col("place"))).alias("open"))
    windows = (texts.join(judged, "key").where(F.size("open") > 0)
               .select("doc_id", "settled", "key", "text", F.col("open").alias("places"))
               .mapInArrow(_extend(length, seed), "window long, key long, place int"))
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    covered = windows.join(repeated, "window").groupBy("key").agg(F.collect_set("place").alias("places"))
    # The first and the last window of a settled stretch cover it.
    ends = F.concat("settled", F.transform("settled", lambda place: place - (length - seed)))
    none = F.array().cast("array<int>")
    places = F.concat(F.coalesce(ends, none), F.coalesce("places", none))
    return (texts.join(judged, "key", "left").join(covered, "key", "left")
            .select("doc_id", "text", places.alias("places")).mapInArrow(_cut(length), RESULT))
