"""Exact top-k inner products over a bit-sliced index.

Vectors are indexed in blocks of rows.  A block holds a few top bits of every component as
slices: bitmaps with one bit for each row.  A query adds the slices of all components, each
as often as its own rounded component says, with bitmap arithmetic, which gives the slices of
a rounded score of all rows at once.  The top rows are then selected from the most
significant slice downward.  Rounding moves a score by no more than a bound known for the
block, so the rows that could reach the k-th score are few; they are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare

ROW_BITS, QUERY_BITS = 7, 6
SCALE = 1024
_FULL = np.uint64(2**64 - 1)


def _shift(span: int, bits: int) -> int:
    return max(0, int(span).bit_length() - bits)


class SlicedBlock:
    """Bit-sliced index of the rows of a whole-number matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.count = rows.astype(np.int64), len(rows)
        self.low = int(self.rows.min())
        self.shift = _shift(int(self.rows.max()) - self.low, ROW_BITS)
        coarse = (self.rows - self.low) >> self.shift
        self.offset = self.low + ((1 << self.shift) - 1) / 2
        self.middle = (1 << ROW_BITS) / 2
        self.rest = np.sqrt(((self.rows - self.offset - (coarse << self.shift)) ** 2.0).sum(axis=1).max())
        self.spread = np.sqrt(((coarse - self.middle) ** 2.0).sum(axis=1).max())
        padded = np.zeros((-(-self.count // 64) * 64, rows.shape[1]), np.uint8)
        padded[:self.count] = coarse
        bits = [np.packbits((padded >> bit) & 1, axis=0, bitorder="little") for bit in range(ROW_BITS)]
        self.slices = np.stack([np.ascontiguousarray(part.T).view(np.uint64) for part in bits], axis=1)
        self.real = np.packbits(np.arange(len(padded)) < self.count, bitorder="little").view(np.uint64)

    def _sum(self, query: np.ndarray) -> tuple[np.ndarray, float, float, float]:
        """Slices of every row's rounded score, then factor, constant and error bound to read them."""
        step = 1 << _shift(int(np.abs(query).max()), QUERY_BITS)
        times = np.rint(query / step).astype(np.int64)
        width = int(np.abs(times).sum() * ((1 << ROW_BITS) - 1)).bit_length() + 1
        total = np.zeros((width, self.slices.shape[2]), np.uint64)
        for component in np.flatnonzero(times).tolist():
            own, weight = self.slices[component], abs(int(times[component]))
            if times[component] < 0:
                own = own ^ _FULL
            place = 0
            while weight:
                if weight & 1:
                    carry = None
                    for bit in range(place, width):
                        one = total[bit]
                        two = own[bit - place] if bit - place < ROW_BITS else None
                        if two is None:
                            if carry is None or not carry.any():
                                break
                            total[bit], carry = one ^ carry, one & carry
                        elif carry is None:
                            total[bit], carry = one ^ two, one & two
                        else:
                            half = one ^ two
                            total[bit], carry = half ^ carry, (one & two) | (half & carry)
                weight >>= 1
                place += 1
        factor, rest = float(step << self.shift), query - times * step
        constant = (query.sum() * self.offset + rest.sum() * self.middle * (1 << self.shift)
                    + factor * times[times < 0].sum() * ((1 << ROW_BITS) - 1))
        error = (1 << self.shift) * np.linalg.norm(rest) * self.spread + np.linalg.norm(query) * self.rest
        return total, factor, constant, error * (1 + 1e-9) + 1

    def _top(self, total: np.ndarray, k: int) -> np.ndarray:
        """k rows with the highest sums: those above the last kept slice value, and some that tie."""
        sure, open_rows = np.zeros_like(self.real), self.real
        for part in total[::-1]:
            reached = sure | (open_rows & part)
            if int(np.bitwise_count(reached).sum()) > k:
                open_rows = open_rows & part
            else:
                sure, open_rows = reached, open_rows & ~part
        return np.concatenate([self._places(sure), self._places(open_rows)])[:k]

    def _at_least(self, total: np.ndarray, least: int) -> np.ndarray:
        """Rows with a sum of `least` or more, compared slice by slice from the top."""
        if least <= 0:
            return np.arange(self.count)
        if least >> len(total):
            return np.zeros(0, np.int64)
        above, equal = np.zeros_like(self.real), self.real
        for bit in range(len(total) - 1, -1, -1):
            if least >> bit & 1:
                equal = equal & total[bit]
            else:
                above, equal = above | (equal & total[bit]), equal & ~total[bit]
        return self._places(above | equal)

    def _places(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def search(self, query: np.ndarray, ids: np.ndarray, k: int, leave_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the query's k best rows, less the rows with id `leave_out`."""
        total, factor, constant, error = self._sum(query)
        enough = k + int(np.count_nonzero(ids == leave_out))
        first = self._top(total, enough)
        reached = (self.rows[first] @ query).min() if len(first) == enough else -np.inf
        least = int(np.ceil((reached - error - constant) / factor)) if np.isfinite(reached) else 0
        close = self._at_least(total, least)
        close = close[ids[close] != leave_out]
        scores = self.rows[close] @ query
        best = np.lexsort((ids[close], -scores))[:k]
        return close[best], scores[best]


def whole_components(vector: Column) -> Column:
    """floor(1024 * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(F.forall(vector, fine), F.lit(False))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, rows_per_block: int = 16_384,
                 queries_per_block: int = 1024) -> DataFrame:
    """The k rows of `vectors` with the highest whole-number inner product with each query.

    Both tables: vec_id, embedding (array of float or double).  Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id, and a row is never its own query's answer.
    Rows without an id or a usable vector take no part, and only vectors of equal length are
    compared.  Of rows of `vectors` that repeat a vec_id and score, each counts.  A query that is
    repeated is answered once; different vectors under one query id each get k rows.  Components must stay below
    2**20 in size.  Every query meets every row, block by block; only each block's k best leave it.
    """
    prepare(vectors.sparkSession)
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), whole_components(F.col("embedding")).alias("vector"))
    index, asked = clean(vectors), clean(queries).distinct()
    blocks = max(1, -(-vectors.count() // rows_per_block))
    groups = max(1, -(-queries.count() // queries_per_block))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    cells = (index.select("id", "vector", F.lit(False).alias("query"), own(blocks).alias("block"), every(groups).alias("group"))
             .union(asked.select("id", "vector", F.lit(True), every(blocks).alias("block"), own(groups))))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks, ids = np.array(cell.column("query")), np.array(cell.column("id"))
        size = len(cell.column("vector")[0])
        matrix = np.asarray(pc.list_flatten(cell.column("vector")).combine_chunks()).reshape(-1, size)
        keys, out = np.array(cell.column("key")), [[], [], [], []]
        if asks.any() and not asks.all():
            block, names = SlicedBlock(matrix[~asks]), ids[~asks]
            for name, key, query in zip(ids[asks].tolist(), keys[asks].tolist(), matrix[asks]):
                places, scores = block.search(query, names, k, name)
                for column, values in zip(out, ([name] * len(places), [key] * len(places), names[places].tolist(), scores.tolist())):
                    column += values
        return pa.table([pa.array(column, pa.int64()) for column in out], names=["query_id", "key", "vec_id", "score"])

    best = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("key", F.when(F.col("query"), F.xxhash64("vector")).otherwise(0)).groupBy("group", "block", F.size("vector").alias("size"))
            .applyInArrow(search, "query_id long, key long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
