"""Vector codes, token round trips and target resampling against plain definitions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcare.llm import bpe, jobs, resampling, vector_codes

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the tests: nulls, blanks, repeated rows and ids, special tokens, odd spaces and long words.
TEXTS = [
    (1, "The quick brown fox, don't you think? It's 2024."), (2, None), (3, ""), (4, " \n\t "), (5, "One"), (5, "One"),
    (6, "a<|endoftext|>b <|startoftext|>"), (7, "ΣΑΣ ΌΣΟΣ İi I'LL ²½ ª ÷× é é ́x 中文 😀👍🏽"),
    (8, "\x85z \x1cq    y"), (9, "long" * 5000 + " " + "x " * 30_000), (None, "no id at all"), (10, "\x00 a\x0bb\x0cc"),
]


def plain_codes(rows, parts, entries, rounds):
    """One vector at a time: full k-means of each part with whole numbers."""
    kept = sorted((i, np.floor(1024 * np.array(v, float)).astype(int).tolist()) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width, codes, error, books = len(kept[0][1]) // parts, collections.defaultdict(str), collections.Counter(), []
    for part in range(parts):
        own = [v[part * width:(part + 1) * width] for _, v in kept]
        book = [list(v) for v in own[:entries]]
        for turn in range(rounds + 1):
            away = ((np.array(own)[:, None] - np.array(book)) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            if turn < rounds:
                for entry in set(near.tolist()):
                    mine = [v for v, at in zip(own, near) if at == entry]
                    book[entry] = [sum(column) // len(mine) for column in zip(*mine)]
        books += [str(value) for entry in book for value in entry]
        for at in range(len(own)):
            codes[at] += f"{near[at]:02x}"
            error[at] += int(away[at, near[at]])
    return [(i, codes[at], error[at]) for at, (i, _) in enumerate(kept)], ",".join(books)


def test_codes_equal_full_searches_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 8)) / 4
    vectors[300:600] = vectors[300]  # made up: one very common vector
    vectors[600:700] = np.round(vectors[600:700])  # and many ties
    rows = [(i, vector.tolist(), i % 3 or None) for i, vector in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [float("nan")] * 8, 1), (2003, [None] + [0.1] * 7, 1), (5, [0.5] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    coded, books = vector_codes.compress(table, parts=2, entries=40, rounds=5)
    want, listed = plain_codes(rows, 2, 40, 5)
    assert sorted((r["vec_id"], r["codes"].hex(), r["error"]) for r in coded.collect()) == sorted(want)
    assert ",".join(str(value) for own in books for value in own.ravel()) == listed
    few, _ = vector_codes.compress(table.where("vec_id < 7"), parts=2)
    assert {r["error"] for r in few.collect()} == {0}
    assert vector_codes.compress(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.1] * 6)], table.select("vec_id", "embedding").schema))


def test_bounds_spare_searches_and_never_change_the_result():
    random = np.random.default_rng(6)
    middles = random.integers(-900, 900, size=(60, 8))
    points = (middles[random.integers(0, 60, 4000)] + random.integers(-20, 20, size=(4000, 8))).astype(float)
    history = [points[:60].copy()]
    groups = vector_codes.entry_groups(history[0])
    part, searched = vector_codes.Part.fresh(len(points), len(groups)), []
    for _ in range(8):
        error, count = vector_codes.nearest_entries(points, part, history, groups)
        away = ((points[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (part.own == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()
        searched.append(count)
        history.append(np.array([np.floor(points[part.own == at].mean(axis=0)) if (part.own == at).any() else own
                                 for at, own in enumerate(history[-1])]))
    assert searched[0] == len(points) * len(groups) and searched[-1] < searched[0] / 3


def test_label_errors_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = jobs.vector_codes_of_rows(spark, folder).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = plain_codes(rows, 4, 256, 4)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == sorted(want)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(books.encode()).hexdigest()}
    label, total = {i: own for i, _, own in rows}, collections.Counter()
    for r in got:
        total[label[r["vec_id"]]] += r["error"]
    assert all(r["label_error"] == total[label[r["vec_id"]]] for r in got)


@pytest.mark.parametrize("block", [None, 60_000])
def test_ids_and_texts_equal_the_tokenizers_own(spark, data_dir, monkeypatch, block):
    small = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = small.union(spark.createDataFrame(TEXTS, small.schema)).repartition(3)
    if block:  # many blocks and lists, and ids returned in several batches
        monkeypatch.setattr(bpe, "BLOCK_BYTES", block)
    whole = Tokenizer.from_file(PATH)
    want = [(r["doc_id"], (ids := whole.encode(r["text"] or "", add_special_tokens=False).ids),
             whole.decode(ids, skip_special_tokens=False)) for r in docs.collect()]
    got = bpe.decode(bpe.encode(docs.withColumns({"words": F.lit(1), "block": F.lit("b"), "ids": F.lit(2)}), PATH), PATH).collect()
    assert sorted(((r["doc_id"], r["ids"], r["text"]) for r in got), key=repr) == sorted(want, key=repr)
    assert bpe.encode(docs.limit(0), PATH).count() == 0


def test_decoding_leaves_out_unknown_ids(spark):
    rows = spark.createDataFrame([(1, [320, 999_999, -1, 1125]), (2, []), (3, None)], "doc_id long, ids array<int>")
    pieces = Tokenizer.from_file(PATH)
    assert [r["text"] for r in bpe.decode(rows, PATH).orderBy("doc_id").collect()] == [
        f"{pieces.id_to_token(320)} {pieces.id_to_token(1125)}", "", ""]


def plain_buckets(text):
    own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(own), [zlib.crc32(f.encode()) % 10_000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]


def plain_draw(docs, target, percent=25, seed=7):
    s, t = collections.Counter(), collections.Counter()
    for _, text in docs:
        s.update(plain_buckets(text)[1])
    for text in target:
        t.update(plain_buckets(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for i, text in docs:
        count, buckets = plain_buckets(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, count, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[2], r[3]))
    drawn = long[:len(long) * percent // 100]
    return [(*r, at) for at, r in enumerate(drawn, 1)], rows


def test_draws_equal_the_definition(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    docs = read("documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(TEXTS, docs.schema)).repartition(3)
    ranked, rows = plain_draw([tuple(r) for r in docs.collect()], [r["text"] for r in read("benchmark").collect()])
    got = [tuple(r) for r in resampling.resample(docs, read("benchmark")).collect()]
    assert sorted((r for r in got if r[5]), key=lambda r: r[5]) == ranked
    assert sorted((r[:5] for r in got), key=repr) == sorted(rows, key=repr)
    assert resampling.resample(docs.limit(0), read("benchmark").limit(0)).count() == 0


def test_checksums_of_ranges_of_any_size():
    data = np.random.default_rng(1).integers(0, 256, 500, dtype=np.uint8)
    starts, sizes = np.array([0, 3, 3, 10, 100, 499]), np.array([0, 1, 5, 5, 300, 1])
    assert resampling.checksums(data, starts, sizes).tolist() == [
        zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, sizes)]


def test_texts_of_many_kinds_have_the_same_features():
    texts = [text for _, text in TEXTS] + ["Ab,cD 12-3 é ü", "ab", "cd"]
    buckets, text, counts = resampling.feature_buckets(pa.array(texts))
    for at, own in enumerate(texts):
        assert (counts[at], sorted(buckets[text == at].tolist())) == (plain_buckets(own)[0], sorted(plain_buckets(own)[1]))
