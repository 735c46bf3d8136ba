"""Compress vectors to a few bytes: the nearest codebook entry of each part of a vector.

Codebooks are trained by k-means, all vectors in every round.  Most distances are never
computed.  Each part of a vector keeps, for every group of entries, a lower bound of its
distance to them and the round in which the bound was measured.  All earlier codebooks are
kept too, so a bound is lowered by how far the group's entries are now from where they were in
that round.  This net displacement is never more than the sum of their moves since, which it
replaces.  Only groups whose bound doesn't exceed the distance to the part's own entry are
searched again, exactly.

Vectors are whole numbers, so distances, means and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare
from fleetcare.llm.vector_search import usable, whole_components

GROUPS = 8
# Components beyond this would make squared distances inexact in doubles.
LARGEST = 1 << 21


def entry_groups(codebook: np.ndarray, count: int = GROUPS) -> list[np.ndarray]:
    """Entries in `count` groups of near ones: halved again and again along their widest component."""
    groups = [np.arange(len(codebook))]
    while len(groups) < count:
        halves = []
        for group in groups:
            own = codebook[group]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0))) if len(own) else 0
            halves += np.array_split(group[np.argsort(own[:, widest], kind="stable")], 2)
        groups = halves
    return [np.sort(group) for group in groups if len(group)]


@dataclass
class Part:
    """State of one part of some vectors: own entry, and bound and round by group of entries."""
    own: np.ndarray
    bound: np.ndarray
    stamp: np.ndarray

    @classmethod
    def fresh(cls, rows: int, groups: int) -> Part:
        return cls(np.zeros(rows, np.uint8), np.zeros((rows, groups), np.float32), np.zeros((rows, groups), np.uint8))

    @classmethod
    def read(cls, data: np.ndarray, groups: int) -> Part:
        return cls(data[:, 0].copy(), np.ascontiguousarray(data[:, 1:1 + 4 * groups]).view("<f4").copy(),
                   data[:, 1 + 4 * groups:].copy())

    def write(self) -> np.ndarray:
        return np.hstack([self.own[:, None], self.bound.astype("<f4").view(np.uint8), self.stamp])


def displacements(history: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """By round and group, how far the group's entries are now from where they were, at most."""
    moved = [np.sqrt(((history[-1] - earlier) ** 2.0).sum(axis=1)) for earlier in history]
    return np.array([[own[group].max() for group in groups] for own in moved])


def nearest_entries(points: np.ndarray, part: Part, history: list[np.ndarray],
                    groups: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Move `part` on to the latest codebook; return squared distances and the count of group searches.

    Ties go to the lower entry.
    """
    now, codebook, moved = len(history) - 1, history[-1], displacements(history, groups)
    before = part.own.astype(np.int64)
    home = np.empty(len(codebook), np.int64)
    for at, group in enumerate(groups):
        home[group] = at
    start = ((points - codebook[before]) ** 2).sum(axis=1)
    best, own, searched = start.copy(), before.copy(), 0
    runner_up = np.full(len(points), np.inf)
    size = (points**2).sum(axis=1)
    for at, group in enumerate(groups):
        # Bounds are single precision; the margins keep rounding from hiding a tie.
        reach = part.bound[:, at] * (1 - 1e-6) - moved[part.stamp[:, at], at] * (1 + 1e-6) - 1e-6
        rows = np.flatnonzero(np.maximum(reach, 0) ** 2 <= start)
        searched += len(rows)
        if not len(rows):
            continue
        entries = codebook[group]
        distance = size[rows, None] - 2 * (points[rows] @ entries.T) + (entries**2).sum(axis=1)
        distance[before[rows, None] == group] = np.inf
        near = np.argmin(distance, axis=1)
        least = distance[np.arange(len(rows)), near]
        better = (least < best[rows]) | ((least == best[rows]) & (group[near] < own[rows]))
        distance[np.arange(len(rows)), near] = np.inf
        winners = rows[better]
        best[winners], own[winners] = least[better], group[near[better]]
        runner_up[winners] = distance.min(axis=1)[better]
        part.bound[rows, at], part.stamp[rows, at] = np.sqrt(least), now
    # Bounds leave out the own entry: one that changed leaves its group, and the former one joins its own.
    changed = np.flatnonzero(own != before)
    part.bound[changed, home[own[changed]]] = np.sqrt(runner_up[changed])
    left = home[before[changed]]
    lowered = part.bound[changed, left] - moved[part.stamp[changed, left], left] * (1 + 1e-6)
    part.bound[changed, left] = np.minimum(lowered, np.sqrt(start[changed]))
    part.stamp[changed, left] = now
    part.own = own.astype(np.uint8)
    return best, searched


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Components by vector, part and place in the part."""
    flat = np.asarray(pc.list_flatten(batch.column("vector")), float)
    return flat.reshape(batch.num_rows, parts, -1)


def _assign(rows: DataFrame, history: list[list[np.ndarray]], groups: list[list[np.ndarray]]) -> DataFrame:
    """Every vector with its state after a search of the latest codebooks, its codes and its squared error."""
    parts, widths = len(groups), [1 + 5 * len(own) for own in groups]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, count = _points(batch, parts), batch.num_rows
            if batch.column("state").null_count:
                state = [Part.fresh(count, len(own)) for own in groups]
            else:
                data = np.frombuffer(b"".join(batch.column("state").to_pylist()), np.uint8).reshape(count, -1)
                state = [Part.read(own, len(group)) for own, group in
                         zip(np.split(data, np.cumsum(widths)[:-1], axis=1), groups)]
            error = sum(nearest_entries(points[:, at], state[at], history[at], groups[at])[0] for at in range(parts))
            joined = np.hstack([own.write() for own in state])
            codes = np.stack([own.own for own in state], axis=1)
            out = {"state": pa.array([row.tobytes() for row in joined], pa.binary()),
                   "codes": pa.array([row.tobytes() for row in codes], pa.binary()),
                   "error": pa.array(error.astype(np.int64))}
            yield pa.RecordBatch.from_arrays(
                [out[name] if name in out else batch.column(name) for name in batch.schema.names],
                names=batch.schema.names)

    return rows.mapInArrow(step, rows.schema)


def _next_codebooks(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry as the floored mean of the parts assigned to it; an unused one stays."""
    parts, width = len(codebooks), codebooks[0].shape[1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, 256, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _points(batch, parts)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
                for at in range(parts):
                    sums[at, :, 0] += np.bincount(codes[:, at], minlength=256)
                    for place in range(width):
                        sums[at, :, place + 1] += np.bincount(codes[:, at], points[:, at, place], 256).astype(np.int64)
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T.copy())], schema=pa.schema(
                [(name, pa.int64()) for name in names]))

    names = ["part", "entry", *(f"s{place}" for place in range(width + 1))]
    sums = (rows.select("vector", "codes").mapInArrow(total, ", ".join(f"{name} long" for name in names))
            .groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:])))
    out = [own.copy() for own in codebooks]
    for part, entry, count, *own in sums.collect():  # one row for each entry of each codebook
        out[part][entry] = [value // count for value in own]
    return out


def compress(vectors: DataFrame, keep: tuple[str, ...] = ("vec_id",), parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    vectors: vec_id, embedding (array of float or double), whose components become
    floor(1024 * x).  Returns the columns `keep` with codes (binary, one byte a part) and error
    (squared distance to the entries, summed over parts).  Codebooks start as the `entries`
    smallest vec_ids' vectors (at most 256; fewer rows give fewer entries) and are replaced by
    the floored means of the parts nearest to them, `rounds` times.  Rows without a usable vector
    are left out; of rows that repeat a vec_id, each counts.  An empty table gives no codebooks.
    Vectors of unequal length, of a length that `parts` doesn't divide, or with components of
    2048 or more in size are an error.
    """
    prepare(vectors.sparkSession)
    carried = [F.col(name).alias(f"kept{at}") for at, name in enumerate(keep)]
    rows = vectors.where(usable(F.col("embedding"))).select(
        *carried, F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("vector"),
        F.lit(None).cast("binary").alias("state"), F.lit(None).cast("binary").alias("codes"), F.lit(0).cast("long").alias("error"))
    final = lambda table: table.select(*(F.col(f"kept{at}").alias(name) for at, name in enumerate(keep)), "codes", "error")
    size = F.size("vector")
    short, long, large = rows.agg(F.min(size), F.max(size), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if short is None:
        return final(rows), []
    if short != long or long % parts or large >= LARGEST:
        raise ValueError(f"Vectors need one length that {parts} divides, and components below {LARGEST >> 10} in size")
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], float).reshape(len(first), parts, -1)
    history = [[np.ascontiguousarray(start[:, at])] for at in range(parts)]
    groups = [entry_groups(own[0]) for own in history]
    rows = rows.drop("id")
    for _ in range(rounds):
        rows = _assign(rows, history, groups).checkpoint()
        for own, latest in zip(history, _next_codebooks(rows, [own[-1] for own in history])):
            own.append(latest)
    return final(_assign(rows, history, groups)), [own[-1].astype(np.int64) for own in history]
