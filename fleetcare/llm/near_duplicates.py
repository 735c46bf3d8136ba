"""Near-duplicate documents: circulant MinHash candidates, confirmed on whole shingle sets.

1. A document becomes its set of distinct word shingles.  Documents with equal sets form
   one class, and only classes are compared, so exact copies cost one aggregation.
2. Two fixed permutations give all signature coordinates of a set: the first scatters its
   shingles over a table, the second, shifted by one more place for each coordinate, ranks
   them; a coordinate is the least rank.  Neighbouring coordinates form bands.
3. Each band value compares its classes with one of them, picked afresh for every band.
   Links are confirmed by exact Jaccard similarity.
4. Where a band value still spans several components, the classes outside its largest one
   are compared with all others there, so no candidate pair is left out for the size of its
   group, and none within a component is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm import words
from fleetcare.llm.components import connected_components
from fleetcare.llm.runtime import prepare

UNIVERSE_BITS = 22
# Band groups up to this size compare classes as joined pairs, larger ones in cells of
# CELL_ROWS by CELL_COLUMNS classes.  Both ways compare the same pairs.
PAIRED_MEMBERS = 24
CELL_ROWS, CELL_COLUMNS = 128, 512
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all circular shifts of the ranking one as a view."""
    if coordinates not in _tables:
        random, size = np.random.default_rng(7), 1 << UNIVERSE_BITS
        scatter = random.permutation(size).astype(np.uint32)
        ranks = random.permutation(size).astype(np.uint32)
        around = np.concatenate([ranks, ranks[:coordinates]])
        _tables[coordinates] = scatter, np.lib.stride_tricks.sliding_window_view(around, coordinates)
    return _tables[coordinates]


def _forget_permutations() -> None:
    """Idle Python workers would keep them."""
    _tables.clear()


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates of a non-empty set of shingle hashes."""
    scatter, shifts = _permutations(coordinates)
    least = np.full(coordinates, 1 << UNIVERSE_BITS, np.uint32)
    spots = scatter[shingles & np.uint64((1 << UNIVERSE_BITS) - 1)]
    for at in range(0, len(spots), 2048):
        np.minimum(least, shifts[spots[at:at + 2048]].min(axis=0), out=least)
    return least


def band_values(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of a set's signature; an empty set has no bands."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    coordinates = signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        out = words.mix(out * np.uint64(0xD1342543DE82EF95) + coordinates[:, row])
    return out.view(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    """Order-free hash of a set; 0 stands for the empty set."""
    if not len(shingles):
        return 0
    total = words.mix(np.array([words.mix(shingles).sum(dtype=np.uint64)], np.uint64)
                      + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0]) or 1


def _class(text: Column, width: int) -> Column:
    """The hash of each text's shingle set, which names its class."""
    @F.arrow_udf("long")
    def named(texts: pa.Array) -> pa.Array:
        parts = words.in_slices(texts, lambda part: [set_hash(own) for own in words.shingle_sets(part, width)])
        words.give_back()
        return pa.array([own for part in parts for own in part], pa.int64())

    return named(text)


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                sets = words.shingle_sets(batch.column("text"), width)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([set_hash(own) for own in sets], pa.int64()),
                    words.ragged([band_values(own, bands, rows) for own in sets], pa.int64()),
                ], names=["doc_id", "n_shingles", "class", "bands"])
        _forget_permutations()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        words.returning_memory(sign), "doc_id long, n_shingles long, class long, bands array<long>")


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(class, shingles) of the wanted classes, each read from its least document.

    Classes without a doc_id are found by their texts, among the rows that have none.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                sets = words.shingle_sets(batch.column("text"), width)
                same = pa.array([set_hash(own) for own in sets], pa.int64())
                found = pa.RecordBatch.from_arrays(
                    [batch.column("class"), words.ragged([own.view(np.int64) for own in sets], pa.int64())],
                    names=["class", "shingles"])
                yield found.filter(pc.equal(same, batch.column("class")))

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted.select(F.col("least_id").alias("doc_id"), "class"), "doc_id")
    unnamed = (docs.where("doc_id is null").select(_class(F.col("text"), width).alias("class"), "text")
               .join(wanted.where("least_id is null").select("class"), "class").dropDuplicates(["class"]))
    return (texts.select("class", "text").union(unnamed.select("class", "text")).mapInArrow(words.returning_memory(build), "class long, shingles array<long>")
            .dropDuplicates(["class"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets have at least `percent` of their union in common."""
    one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("class").alias("b"), F.col("shingles").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", shared.alias("shared"), (F.size("one") + F.size("two")).alias("sizes"))
            .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent)
            .select("a", "b"))


def _cells(many: DataFrame) -> DataFrame:
    """Deal each large band group out to cells of bounded size.

    A cell holds one block of the classes outside the group's largest component and one
    block of all its classes, so that each such pair meets in exactly one cell.
    """
    rows, columns = (F.ceil(F.col(name) / size) for name, size in (("others", CELL_ROWS), ("n", CELL_COLUMNS)))
    row, column = F.pmod(F.xxhash64("class"), rows), F.pmod(F.xxhash64("class"), columns)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    kept = ["band", "class", "size", "component", "main", "bands"]
    return (many.where("component <> main")
            .select(*kept, F.lit(True).alias("outside"), row.alias("row"), every(columns).alias("column"))
            .union(many.select(*kept, F.lit(False), column, every(rows))
                   .toDF(*kept, "outside", "column", "row")
                   .select(*kept, "outside", "row", "column")))


def _partners(percent: int):
    """In a cell, list for each outside class the others whose first common band this is."""
    def match(cell: pa.Table) -> pa.Table:
        band, row, column = (cell.column(name)[0].as_py() for name in ("band", "row", "column"))
        flag = np.array(cell.column("outside"))
        of = lambda name: np.array(cell.column(name))
        ids, sizes, component = of("class"), of("size"), of("component")
        main = component == of("main")
        bands = np.stack(cell.column("bands").to_pylist()).astype(np.int64)
        place = int(np.flatnonzero(bands[0] == band)[0])
        inside, met, names, lists = np.flatnonzero(~flag), set(), [], []
        for x in np.flatnonzero(flag).tolist():
            small, large = np.minimum(sizes[x], sizes[inside]), np.maximum(sizes[x], sizes[inside])
            near = inside[(small * 100 >= large * percent) & (component[inside] != component[x])
                          & (main[inside] | (ids[inside] < ids[x]))]
            near = near[~(bands[near, :place] == bands[x, :place]).any(axis=1)]
            if len(near):
                names.append(ids[x])
                lists.append(ids[near])
                met.update(ids[near].tolist())
        for other in sorted(met):
            names.append(other)
            lists.append(np.zeros(0, np.int64))
        fixed = lambda value: pa.array([value] * len(names), pa.int64())
        return pa.table([fixed(band), fixed(row), fixed(column), pa.array(names, pa.int64()),
                         words.ragged(lists, pa.int64())],
                        names=["band", "row", "column", "class", "partners"])
    return match


def _compare(percent: int):
    """Confirm the listed pairs of a cell on their whole sets."""
    def confirm(cell: pa.Table) -> pa.Table:
        ids, partners = cell.column("class").to_pylist(), cell.column("partners").to_pylist()
        # Sets are stored as signed numbers but sorted as unsigned ones, and are searched by that order.
        sets = dict(zip(ids, (np.asarray(own.values).view(np.uint64) for own in cell.column("shingles"))))
        order = {name: at for at, name in enumerate(sets)}
        flat = np.concatenate(list(sets.values()))
        bounds = np.cumsum([0, *(len(own) for own in sets.values())])
        sizes, left, right = np.diff(bounds), [], []
        for name, others in zip(ids, partners):
            if others:
                own = sets[name]
                spots = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                common = np.add.reduceat((own[spots] == flat).astype(np.int64), bounds[:-1])
                at = np.array([order[other] for other in others])
                linked = common[at] * 100 >= (len(own) + sizes[at] - common[at]) * percent
                right += np.array(others)[linked].tolist()
                left += [name] * int(linked.sum())
        return pa.table([pa.array(np.minimum(left, right), pa.int64()),
                         pa.array(np.maximum(left, right), pa.int64())], names=["a", "b"])
    return confirm


def _confirmed_in_cells(many: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the classes outside a large group's largest component, without a row for each pair."""
    cell = ["band", "row", "column"]
    listed = _cells(many).groupBy(*cell).applyInArrow(
        _partners(percent), "band long, row long, column long, class long, partners array<long>")
    return listed.join(sets, "class").groupBy(*cell).applyInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 28,
                    rows: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` hundredths.

    Takes doc_id and text; other columns are ignored.  Returns for each row doc_id,
    n_shingles (size of its set of `width`-word shingles, A-Z lower-cased), component_id (the
    least doc_id reachable over links) and kept (it is that document).  A text of fewer words
    is one shingle; one without words, or null, is linked with nothing and kept.  Rows that
    repeat a doc_id each get a result.  Rows without a doc_id are grouped like others but name
    no group; in a group without any doc_id, component_id is null and all rows are kept.

    With the default bands a pair at exactly 0.8 is missed with a chance of 2 in 100,000, and
    fewer the more alike it is.
    """
    return _verdicts(docs, width, percent, bands, rows).drop("class", "group")


def _verdicts(docs: DataFrame, width: int, percent: int, bands: int, rows: int) -> DataFrame:
    """The columns of near_duplicates, each row's class, and the group that its class is in."""
    prepare(docs.sparkSession)
    signed = _signatures(docs, width, bands, rows).checkpoint()
    classes = signed.where("class <> 0").groupBy("class").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size"),
        F.first("bands").alias("bands"))
    spots = classes.select("class", "least_id", "size", F.explode("bands").alias("band"))
    pivot = F.min_by(F.struct("class", "size"), F.xxhash64("class", "band"))
    shared = (spots.groupBy("band").agg(pivot.alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").select("band", "pivot"))
    members = spots.join(shared, "band").checkpoint()

    alike = F.least("size", "other") * 100 >= F.greatest("size", "other") * percent
    first = (members.where(F.col("class") != F.col("pivot.class"))
             .withColumn("other", F.col("pivot.size")).where(alike)
             .select(F.least("class", "pivot.class").alias("a"), F.greatest("class", "pivot.class").alias("b"))
             .distinct())
    sets = _whole_sets(docs, members.select("class", "least_id").distinct(), width).checkpoint()
    links = _confirmed(first, sets, percent).checkpoint()
    found = connected_components(links, "a", "b").checkpoint()

    placed = members.select("band", "class", "size").join(
        found.withColumnRenamed("vertex", "class"), "class", "left").select(
        "band", "class", "size", F.coalesce("component", "class").alias("component"))
    largest = (placed.groupBy("band", "component").agg(F.count("*").alias("n"))
               .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count("*").alias("parts"), F.sum("n").alias("n"),
                                    F.max("n").alias("most"))
               .where("parts > 1").withColumn("others", F.expr("n - most")).drop("parts", "most"))
    mixed = placed.join(largest, "band").checkpoint()
    few = mixed.where(F.col("n") <= PAIRED_MEMBERS)
    outside = few.where("component <> main").select(
        "band", F.col("class").alias("b"), F.col("size").alias("other"), F.col("component").alias("apart"))
    rest = (few.join(outside, "band")
            .where((F.col("component") != F.col("apart")) & alike
                   & ((F.col("component") == F.col("main")) | (F.col("class") < F.col("b"))))
            .select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    many = mixed.where(F.col("n") > PAIRED_MEMBERS).join(classes.select("class", "bands"), "class")
    late = _confirmed(rest, sets, percent).union(_confirmed_in_cells(many, sets, percent)).distinct().checkpoint()
    bridges = (late.join(found.toDF("a", "left"), "a", "left").join(found.toDF("b", "right"), "b", "left")
               .select(F.coalesce("left", "a").alias("left"), F.coalesce("right", "b").alias("right")))
    merged = connected_components(bridges, "left", "right").toDF("component", "joined")
    groups = (found.join(merged, "component", "left")
              .select(F.col("vertex").alias("class"), F.coalesce("joined", "component").alias("group"))
              .union(merged.join(found.select(F.col("vertex").alias("component")), "component", "left_anti")
                     .select("component", "joined")))

    named = classes.select("class", "least_id").join(groups, "class", "left").withColumn(
        "group", F.coalesce("group", "class"))
    least = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    answers = named.join(least, "group").select("class", "group", "component_id")
    lone = F.col("class") == 0
    component = F.when(lone, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "class").join(answers, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "class", F.coalesce("group", "class").alias("group"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 28,
                         rows: int = 5) -> DataFrame:
    """The documents, with all their columns, less all but one of each near-duplicate group.

    Different texts under one doc_id are judged each by itself; of rows of one group that
    repeat a kept doc_id one stays.  Rows without a doc_id all stay: nothing tells which of them
    a verdict is about.
    """
    verdicts = _verdicts(docs, width, percent, bands, rows).where("doc_id is not null").checkpoint()
    left = docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = verdicts.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.limit(1).count():
        return left.select(docs.columns)
    # Only rows that repeat a doc_id are matched by their text as well.
    stay = verdicts.where("kept").join(repeated, "doc_id", "left_semi").select(
        "doc_id", F.col("class").alias("_class"), F.col("group").alias("_group")).distinct()
    once = (docs.join(repeated, "doc_id", "left_semi").withColumn("_class", _class(F.col("text"), width))
            .join(stay, ["doc_id", "_class"]).dropDuplicates(["doc_id", "_group"]))
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
