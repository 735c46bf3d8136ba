"""Vector search, web archives and source mixing against plain definitions."""

from __future__ import annotations

import base64
import collections
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from fleetcare.llm import mixing, packing, vector_search, web_archive


def nearest(rows, k):
    known = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows
             if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for query, vector in known:
        if query % 10 == 0:
            scores = sorted((-int(vector @ other), i) for i, other in known if i != query and len(other) == len(vector))
            for rank, (score, i) in enumerate(scores[:k], 1):
                yield query, rank, i, -score


def test_top_products_equal_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(700, 16)) / 4
    vectors[100:400] = vectors[100]  # made up: one very common vector
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000, None), (1010, [float("nan")] * 16), (1020, [None] + [0.1] * 15), (None, [0.1] * 16), (1030, [0.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_products(table, table.where("vec_id % 10 = 0"), k=5, rows_per_block=150, queries_per_block=30)
    assert sorted(map(tuple, got.collect())) == sorted(nearest(rows, 5))
    assert vector_search.top_products(table.limit(0), table.limit(0)).count() == 0


def test_repeated_queries_are_answered_once(spark):
    random = np.random.default_rng(4)
    rows = [(i, vector.tolist()) for i, vector in enumerate(random.normal(size=(200, 8)))]
    table = spark.createDataFrame(rows + [rows[0]] * 12, "vec_id long, embedding array<double>")
    got = vector_search.top_products(table, table.where("vec_id = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == sorted(row for row in nearest(rows, 5) if row[0] == 0)


def test_archives_round_trip(spark, scratch_dir):
    html = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, "http://c/\r\nX: y", "a\r\n\r\nWARC/1.1\r\n\r\nb é"),
            (4, None, None), (5, "http://d/", ""), (None, "http://e/", "same"), (6, "http://f/", "x" * 300_000)]
    pages = spark.createDataFrame(html, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    web_archive.write_archives(pages, os.path.join(scratch_dir, "all"), records_per_file=2)
    got = {row["page_id"]: row for row in web_archive.read_archives(spark, os.path.join(scratch_dir, "all")).collect()}
    assert {key: row["refers_to"] for key, row in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: 4, None: 1, 6: None}
    for page, _, text in html:
        payload = (text or "").encode()
        assert got[page]["payload_bytes"] == len(payload) and got[page]["intact"]
        assert got[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    web_archive.write_archives(pages.limit(0), os.path.join(scratch_dir, "none"))
    assert web_archive.read_archives(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_each_source_stays_within_one_block_of_its_weight():
    weights = {"a": 0.5, "b": 0.31, "c": 0.1 + 1 / 30_011, "d": 0.0899, "e": 0.0001 - 1 / 30_011}
    slots, done = mixing.schedule(weights, 40_000), collections.Counter()
    order = {slot: name for name, own in slots.items() for slot in own}
    assert sorted(order) == list(range(40_000))
    for slot in range(40_000):
        done[order[slot]] += 1
        assert all(abs(done[name] - weight * (slot + 1)) < 1 for name, weight in weights.items())


def test_mixture_holds_every_document_and_the_weights(spark):
    rows = [(n, "big" if n % 10 else "small", 100) for n in range(20_000)] + [(20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs, F.col("size"), {"big": 0.5, "small": 0.4}, block_size=10_000).checkpoint()
    assert mixed.select("doc_id").distinct().count() == len(rows)
    counts = dict(mixed.groupBy("mix_source").agg(F.countDistinct("mix_slot")).collect())
    assert abs(counts["big"] / counts["small"] - 5 / 4) < 0.05
    assert mixed.groupBy("mix_slot").agg(F.countDistinct("mix_source").alias("n")).where("n > 1").count() == 0
    assert mixing.mix(docs.limit(0), F.col("size")).count() == 0


def test_text_shares_follow_the_weights_whatever_the_length_of_documents(spark):
    rows = ([(n, "long", 50_000) for n in range(60)] + [(100 + n, "short", 99) for n in range(20_000)]
            + [(50_000 + n, "tiny", 99) for n in range(5)])
    weights = {"long": 0.5, "short": 0.3, "tiny": 0.2}
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs, F.col("size"), weights, block_size=10_000).select(
        "doc_id", "source", "size", "mix_slot").collect()
    assert {row["doc_id"] for row in mixed} == {row[0] for row in rows}
    end = max(row["mix_slot"] for row in mixed) + 1
    for stop in (end // 3, end // 2, end):
        for name, weight in weights.items():
            text = sum(row["size"] + 1 for row in mixed if row["source"] == name and row["mix_slot"] < stop)
            assert abs(text - weight * stop * 10_000) < 10_000 + (50_001 if name == "long" else 100)


def test_equal_sources_weigh_the_same_however_many_there_are(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), (F.col("id") % 60).cast("string").alias("source"),
                                      F.lit(999).alias("size"))
    for block_size in (10_000, 100_000):
        mixed = mixing.mix(docs, F.col("size"), block_size=block_size, most_sources=20).checkpoint()
        assert mixed.select("doc_id").distinct().count() == 12_000
        end = mixed.agg(F.max("mix_slot")).first()[0] + 1
        for stop in (end // 2, end):
            text = [row["n"] * 1000 for row in mixed.where(F.col("mix_slot") < stop).groupBy("source").agg(
                F.count("*").alias("n")).collect()]
            assert len(text) == 60 and all(abs(own - stop * block_size / 60) < block_size + 1000 for own in text)


def test_a_tiny_corpus_is_not_repeated_to_fill_blocks(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"), F.lit(10).alias("size"), F.lit(1).alias("together"))
    mixed = mixing.mix(docs, F.col("size"))
    assert mixed.select("doc_id").distinct().count() == 50 and mixed.count() < 60


def test_runs_place_pieces_as_best_fit_one_at_a_time():
    random = np.random.default_rng(5)
    for _ in range(100):
        items = random.integers(1, 33, random.integers(0, 150)).tolist()
        used, gaps = set(), []
        for length, low, high, first, each, _ in packing.best_fit_runs(dict(collections.Counter(items)), 32):
            used.update(first + (rank - low) // each for rank in range(low, high))
        for item in sorted(items, reverse=True):
            room = [(gap, at) for at, gap in enumerate(gaps) if gap >= item]
            if room:
                gaps[min(room)[1]] -= item
            else:
                gaps.append(32 - item)
        assert len(used) == len(gaps)
