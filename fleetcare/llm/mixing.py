"""Mix the sources of a corpus to target weights by Pfair scheduling.

Each source is read as one stream, over and over, and the stream is cut into blocks of equal
size: a long document fills several blocks, and a short source comes several times in one.  A
source of weight `w` (of 1 for all together) gives its i-th block (from 0) a release time
floor(i / w) and a deadline ceil((i + 1) / w), and each slot takes the released block with the
earliest deadline.  Every block then keeps its window, so at any point of the mixture each
source is less than one block from its target.  Only blocks are scheduled, and their number is
bounded; all rows find their slots by a join.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare

POOLED = "(other sources)"
# Sources of fewer blocks share slots: filling up a last block of their own would add too much.
OWN_BLOCKS = 8
# A corpus has at least so many blocks, or small ones would be read again and again to fill one.
LEAST_BLOCKS = 100
# A larger corpus has larger blocks, so that its schedule stays small.
MOST_BLOCKS = 250_000
# Up to this many slots are sent to all tasks; more are joined.
SENT_SLOTS = 2_000_000
# Up to this many sources are sent to all tasks; more are joined.
SENT_SOURCES = 200_000


def schedule(weights: dict[str, float], end: int) -> dict[str, list[int]]:
    """Slots of each source's blocks among the first `end`, earliest deadline first."""
    # Whole numbers that sum to 2**40, so that shares such as a half stay exact.
    unit = sum(weights.values()) / 2**40
    whole = {name: max(1, int(weight / unit)) for name, weight in weights.items()}
    behind = sorted(weights, key=lambda name: (whole[name] - weights[name] / unit, name))
    for name in behind[:max(0, 2**40 - sum(whole.values()))]:
        whole[name] += 1
    total, slots = sum(whole.values()), {name: [] for name in weights}
    window = lambda name, at: (at * total // whole[name], -(-(at + 1) * total // whole[name]), name)
    coming, ready = [window(name, 0) for name in weights], []
    heapq.heapify(coming)
    for slot in range(end):
        while coming and coming[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(coming)[1:])
        _, name = heapq.heappop(ready)
        slots[name].append(slot)
        heapq.heappush(coming, window(name, len(slots[name])))
    return slots


def mix(docs: DataFrame, size: Column, weights: dict[str, float] | None = None, power: float = 0.7,
        block_size: int = 200_000, most_sources: int = 1000) -> DataFrame:
    """Order documents so that every stretch of the mixture holds the sources in their target weights.

    docs: any table with doc_id and source; size: what weights are measured in, such as text
    length.  weights: by source; sources that are not named are pooled under POOLED, whose
    weight counts for all of them together (by default what their size is in proportion).
    Without weights each source weighs its size ** power, which gives small sources more room.
    The largest, at most `most_sources`, have slots of their own.  All others share the slots of
    POOLED, which weighs what they weigh together; each slot there holds an equal stretch of
    every one's stream, so each keeps its own weight.

    Every document is in the result at least once: the mixture ends when the last source has
    been read through, and sources read through before are read again.  The columns added are
    mix_slot (position of the block that the row starts in), mix_epoch (0 for the first
    reading) and mix_source.  A row longer than a block also fills its source's next slots,
    where no other row starts.  A block is `block_size`, but no less than a
    250,000th of the corpus and no more than a hundredth.  A null source is the source "".  Rows of one slot are in no set
    order.
    """
    spark = docs.sparkSession
    prepare(spark)
    named = docs.withColumns({"_source": F.coalesce("source", F.lit("")),
                              "_size": F.coalesce(size, F.lit(0)).cast("long") + 1})
    sizes = named.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("size")).checkpoint()
    volume = sizes.agg(F.sum("size")).first()[0] or 0
    block_size = max(1, min(max(block_size, volume // MOST_BLOCKS), volume // LEAST_BLOCKS))
    if weights is None:
        large = sizes.where((F.col("size") >= OWN_BLOCKS * block_size) & (F.col("source") != POOLED))
        own = [row["source"] for row in large.orderBy(F.desc("size"), "source").limit(most_sources).collect()]
        weight = F.col("size").cast("double") ** power
    else:
        own, weight = [name for name in weights if name != POOLED], F.col("size").cast("double")
    stream = F.when(F.col("source").isin(own), F.col("source")).otherwise(POOLED)
    weighed = sizes.withColumns({"mix_source": stream, "weight": weight})
    # A source's stream is stretched by its pace to the length of the stream it shares.  Sources
    # that share one start at different places, so that their first documents don't meet.
    together = weighed.groupBy("mix_source").agg(F.sum("weight").alias("_together"))
    known = weighed.join(F.broadcast(together), "mix_source").select(
        F.col("source").alias("_source"), "mix_source", F.col("size").alias("_volume"), "_together",
        (F.col("_together") / F.col("weight")).alias("_pace"),
        F.when(F.col("mix_source") == POOLED, F.pmod(F.xxhash64("source"), "size")).otherwise(0).alias("_skipped")).checkpoint()
    streams = known.groupBy("mix_source").agg(
        F.first("_together").alias("weight"), F.sum("_volume").alias("size"), F.count("*").alias("sources"),
        F.max(F.col("_volume") * F.col("_pace")).alias("length")).collect()
    lengths = {row["mix_source"]: row["length"] for row in streams}
    if not lengths:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_epoch": F.lit(0).cast("long"),
                                 "mix_source": F.lit("")})
    if weights is None:
        weights = {row["mix_source"]: row["weight"] for row in streams}
    elif POOLED in lengths and POOLED not in weights:
        volume = {row["mix_source"]: row["size"] for row in streams}
        named_volume = sum(volume.values()) - volume[POOLED]
        weights = weights | {POOLED: sum(weights.values()) * volume[POOLED] / max(1, named_volume)}
    unit = sum(weights[name] for name in lengths)
    shares = {name: weights[name] / unit for name in lengths}
    end = math.ceil(max(length / shares[name] for name, length in lengths.items()) / block_size)
    slots = schedule(shares, end)
    # What a source still lacks then is less than a block.
    for name in sorted(name for name, own in slots.items() if len(own) * block_size < lengths[name]):
        slots[name].append(end)
        end += 1
    # A source's last block ends where its share does, or where it has been read through.
    sources = spark.createDataFrame(
        [(name, len(own), float(min(len(own) * block_size, max(lengths[name], shares[name] * end * block_size))))
         for name, own in slots.items()], "mix_source string, _shown long, _length double")
    places = spark.createDataFrame(pa.table({
        "mix_source": pa.array([name for name, own in slots.items() for _ in own], pa.string()),
        "_block": pa.array([at for own in slots.values() for at in range(len(own))], pa.int64()),
        "mix_slot": pa.array([slot for own in slots.values() for slot in own], pa.int64())}))
    places = F.broadcast(places) if sum(map(len, slots.values())) <= SENT_SLOTS else places

    # Rows find their position within parts of a source of about 32 blocks each, so a source of
    # any size is spread over many tasks.
    few = sum(row["sources"] for row in streams) <= SENT_SOURCES
    parts = named.join(F.broadcast(known) if few else known, "_source").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("_volume") / (32 * block_size)))
    ).repartition("_source", "_part")
    before = lambda window: F.coalesce(F.sum("_size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = parts.groupBy("_source", "_part").agg(F.sum("_size").alias("_size")).select(
        "_source", "_part", before(Window.partitionBy("_source").orderBy("_part")).alias("_ahead"))
    within = before(Window.partitionBy("_source", "_part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    placed = parts.withColumn("_within", within).join(ahead, ["_source", "_part"]).withColumn(
        "_start", F.pmod(F.col("_ahead") + F.col("_within") - F.col("_skipped"), "_volume"))

    # Readings follow each other without a gap, and a row goes to the block that it starts in.
    last = F.ceil((F.col("_length") / F.col("_pace") - F.col("_start")) / F.col("_volume")) - 1
    block = F.floor((F.col("mix_epoch") * F.col("_volume") + F.col("_start")) * F.col("_pace") / block_size)
    return (placed.join(F.broadcast(sources), "mix_source")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(last, F.lit(0)))))
            .withColumn("_block", F.least(block, F.col("_shown") - 1)).join(places, ["mix_source", "_block"])
            .select(*docs.columns, "mix_slot", "mix_epoch", "mix_source"))
