"""Pack token sequences of bounded length with bulk-synchronous best fit.

Texts longer than a sequence are cut into full pieces and a rest; nothing else is cut.
Lengths are whole numbers up to the capacity, so the range-sorted pieces and gaps are runs
of equal ones, at most one per length.  Longest first, each sweep matches a run of pieces
with its successor, the run of smallest gaps that hold it.  Ranks settle who gets which gap:
the first pieces fill the first gaps, each as often as it fits, what is left goes on to the
next run of gaps or opens new sequences, and the gaps are updated before the next sweep.
The result is that of placing the pieces one at a time, best fit, longest first.

Spark counts the lengths and ranks the pieces of each length; only the counts, one number a
length, are swept on the driver, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare
from fleetcare.operators.ordering import number_rows

END_OF_TEXT = 0

PLACES = T.StructType([T.StructField(name, T.LongType()) for name in
                       ("length", "from_rank", "to_rank", "first_sequence", "per_sequence", "base")])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, place: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every text's pieces of at most `capacity` tokens.

    place: a whole-number column of `docs` that each piece keeps.
    """
    carried = [place] if place else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from fleetcare.llm.tokens import WordEncoder
        # A task has one core, and each thread of the tokenizer would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Made anew in each task, so that idle Python workers hold no vocabulary.
        encoder = WordEncoder(tokenizer)
        for whole in batches:
            for batch in words.slices(whole, "text", 1 << 20):
                stream, bounds = encoder.encode(batch.column("text"), END_OF_TEXT)
                counts = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(len(counts)), counts)
                piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[row] - start, capacity)
                at, raw = (bounds[row] + start) * 4, memoryview(stream.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[low:low + size]) for low, size in zip(at.tolist(), (length * 4).tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(sums, pa.int64()),
                    *(batch.column(name).take(pa.array(row)) for name in carried),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32", *carried])

    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text", *(F.col(name).cast("long") for name in carried)).mapInArrow(
        words.returning_memory(cut), ", ".join(["doc_id long, piece int, start long, length long, ids_crc32 long", *(f"{name} long" for name in carried)]))


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: runs of ranks, and the run of sequences they fill.

    counts: number of pieces by length.  Piece r of a run (length, from_rank, to_rank,
    first_sequence, per_sequence, base) goes to sequence first + (r - from) // per at offset
    base + length * ((r - from) % per).
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    places, opened = [], 0

    def free(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                heapq.heappush(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, end, passed = 0, counts[length], []
        while rank < end:
            while sizes and (sizes[0] < length or not gaps[sizes[0]]):
                gap = heapq.heappop(sizes)
                if gaps[gap]:
                    passed.append(gap)
                else:
                    del gaps[gap]
            if sizes:
                gap = sizes[0]
                first, count = gaps[gap].pop()
            else:
                gap, first = capacity, opened
                count = -(-(end - rank) // (capacity // length))
                opened += count
            fits = gap // length
            used = min(count, -(-(end - rank) // fits))
            placed = min(end - rank, used * fits)
            places.append((length, rank, rank + placed, first, fits, capacity - gap))
            full, rest = divmod(placed, fits)
            free(gap - fits * length, first, full)
            free(gap - rest * length, first + full, 1 if rest else 0)
            free(gap, first + used, count - used)
            rank += placed
        for gap in passed:
            heapq.heappush(sizes, gap)
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and an offset there; sequences fill without holes from 0.

    pieces: any table with a whole-number `length` from 1 to `capacity`; it keeps its columns
    and rows.  Equal lengths are interchangeable, so which of them shares a sequence with
    which piece is not defined.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    prepare(spark)
    part = F.spark_partition_id()
    kept = pieces.withColumns({"_part": part, "_id": F.monotonically_increasing_id()}).checkpoint()
    counts = kept.groupBy("length", "_part").agg(F.count("*").alias("n")).checkpoint()
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit_runs(totals, capacity), PLACES)

    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))
    starts = counts.select("length", "_part", F.coalesce(ahead, F.lit(0)).alias("_ahead"))
    local = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_id")) - 1
    ranked = (kept.withColumn("_local", local).join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_ahead") + F.col("_local")))
    nth = F.col("_rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"])
                        & (F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .select(*(kept[name] for name in pieces.columns),
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("base") + kept["length"] * (nth % F.col("per_sequence"))).alias("offset")))


def in_order(packed: DataFrame, place: str) -> DataFrame:
    """Number the sequences anew, from 0, by the least `place` among each one's pieces."""
    first = packed.groupBy("sequence_id").agg(F.min(place).alias("_least"))
    numbers = number_rows(first, [F.col("_least"), F.col("sequence_id")], "_number").select("sequence_id", "_number")
    return packed.join(numbers, "sequence_id").withColumn("sequence_id", F.col("_number") - 1).select(packed.columns)
