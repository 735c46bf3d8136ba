"""Bottom-k sketches of documents: the k least hashes among a text's word shingles.

Sketches of parts merge into the sketch of the whole.  Two sketches estimate resemblance
(Jaccard similarity), containment, and the number of distinct shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare

K = 128
HASH_BITS = 48


def sketches(texts: pa.Array, k: int, width: int) -> pa.Array:
    """Sorted k least shingle hashes of each text; equal texts are read once."""
    def least(part: pa.Array) -> list[np.ndarray]:
        return [np.unique(own[:k + 8] >> np.uint64(64 - HASH_BITS))[:k].astype(np.int64)
                for own in words.shingle_sets(part, width)]

    coded = texts.cast(pa.large_string()).fill_null("").dictionary_encode()
    distinct = [own for part in words.in_slices(coded.dictionary, least) for own in part]
    return words.ragged([distinct[at] for at in coded.indices.to_pylist()], pa.int64())


def with_sketches(docs: DataFrame, columns: dict[str, str], k: int = K, width: int = 5) -> DataFrame:
    """Add the sketch (array of long) of each text column: `columns` maps its name to the new one.

    All other columns stay.  Null and empty texts have an empty sketch; a text of fewer than
    `width` words has one hash, that of its whole sequence.  Equal texts have equal sketches.
    """
    prepare(docs.sparkSession)
    names, fields = list(columns), list(columns.values())

    @F.arrow_udf(", ".join(f"{name} array<long>" for name in fields))
    def sketch(*texts: pa.Array) -> pa.Array:
        size = len(texts[0])
        both = sketches(pa.concat_arrays([text.cast(pa.large_string()) for text in texts]), k, width)
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([both.slice(at * size, size)]) for at in range(len(texts))], names=fields)

    return docs.withColumn("_sketches", sketch(*names)).select(*docs.columns, "_sketches.*")


def resemblance(one: Column, two: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two sketched texts; 1 if both are empty."""
    least = F.slice(F.sort_array(F.array_union(one, two)), 1, k)
    shared = F.size(F.array_intersect(F.array_intersect(least, one), two))
    return F.when(F.size(least) == 0, 1.0).otherwise(shared / F.size(least))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    spread = (k - 1) * float(2**HASH_BITS) / F.element_at(sketch, -1)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(spread)


def containment(one: Column, two: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first."""
    union = distinct_shingles(F.slice(F.sort_array(F.array_union(one, two)), 1, k), k)
    share = resemblance(one, two, k) * union / distinct_shingles(one, k)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def merge_sketches(sketched: DataFrame, key: str, sketch: str, k: int = K) -> DataFrame:
    """(key, sketch) of each group's texts taken together.

    Each task keeps no more than k hashes of a group before the shuffle, however large it is.
    Groups with only empty sketches have no row.
    """
    least = Window.partitionBy(key).orderBy("hash")
    return (sketched.select(key, F.explode(sketch).alias("hash"))
            .withColumn("rank", F.dense_rank().over(least)).where(F.col("rank") <= k)
            .groupBy(key).agg(F.sort_array(F.collect_set("hash")).alias(sketch)))
