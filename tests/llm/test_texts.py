"""Operators on texts against plain definitions, on the smallest documents and on made-up odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetcare.llm import (fingerprints, jobs, language, near_duplicates, packing, personal_data, repeated_passages, tokens,
                           toxicity, words)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = " ".join(f"w{n}" for n in range(60))
# Made up for the tests: nulls, blanks, repeated rows and ids, ties, a long text, clashing names.
ODD = [
    (1, SHARED), (2, SHARED), (2, SHARED), (3, None), (4, ""), (5, " \n\t "), (None, "no id at all here"), (6, "One"),
    (7, "one"), (8, f"before {SHARED} after it"), (9, "é ß İ 中文 😀 write to Jo.Doe+1@mail.example.org now"),
    (10, "x " * 30_000), (11, "+1 (555) 010-9999 and 4111 1111 1111 1111 or 10.0.0.256 10.0.0.1"),
]


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.withColumns({"key": F.lit("k"), "class": F.lit(1), "size": F.lit(2), "lang": F.lit("en")})


def split(text, lower=False):
    text = text or ""
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text) if lower else text)


def test_word_hashes_tell_words_apart_and_ignore_place():
    found = words.split_words(pa.array(["a b  a", None, "b\x1ca", "c"]))
    assert found.bounds.tolist() == [0, 3, 3, 4, 5]
    a, b, again, odd_one, _ = found.hashes.tolist()
    assert a == again != b != odd_one


def components(texts, width, percent):
    sets = []
    for text in texts:
        own = split(text, lower=True)
        sets.append({tuple(own[at:at + width]) for at in range(len(own) - width + 1)} or ({tuple(own)} if own else set()))
    up = list(range(len(sets)))

    def top(at):
        while up[at] != at:
            at = up[at]
        return at
    for one, left in enumerate(sets):
        for two in range(one):
            if left and 100 * len(left & sets[two]) >= percent * len(left | sets[two]):
                up[top(one)] = top(two)
    return [top(at) for at in range(len(sets))], [len(own) for own in sets]


@pytest.mark.parametrize("cells", [False, True])
def test_near_duplicates_equal_all_pairs(small, monkeypatch, cells):
    if cells:  # large groups are compared in cells; here nearly every group is large
        for name, value in (("PAIRED_MEMBERS", 2), ("CELL_ROWS", 3), ("CELL_COLUMNS", 4)):
            monkeypatch.setattr(near_duplicates, name, value)
    rows = small.orderBy("doc_id").collect()
    tops, sizes = components([row["text"] for row in rows], 2, 80)
    least = {}
    for row, top in zip(rows, tops):
        least.setdefault(top, row["doc_id"])
    got = {row["doc_id"]: row for row in near_duplicates.near_duplicates(small, width=2).collect()}
    for row, top, size in zip(rows, tops, sizes):
        own = got[row["doc_id"]]
        assert (own["n_shingles"], own["component_id"], own["kept"]) == (size, least[top], row["doc_id"] == least[top])


def test_near_copies_within_a_large_group_are_linked():
    # Made up for the test: 60 stretches of one row of words, each 20 words further on.
    texts = [" ".join(f"w{at}" for at in range(20 * own, 20 * own + 300)) for own in range(60)]
    sets = words.shingle_sets(pa.array(texts), 2)
    cell = pa.table({"class": list(range(60)), "partners": pa.array([list(range(own)) for own in range(60)], pa.list_(pa.int64())),
                     "shingles": words.ragged([own.view(np.int64) for own in sets], pa.int64())})
    found = near_duplicates._compare(80)(cell).to_pydict()
    assert sorted(zip(found["a"], found["b"])) == [(own, own + 1) for own in range(59)]


def test_near_duplicates_of_odd_rows(odd):
    got = sorted(((row["doc_id"] or 0, row["component_id"]) for row in near_duplicates.near_duplicates(odd).collect()),
                 key=str)
    assert len(got) == len(ODD)
    links = dict(got)
    assert links[2] == 1 and links[8] == 1 and links[7] == 6 and links[3] == 3 and links[4] == 4 and links[0] is None
    left = near_duplicates.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(row["doc_id"] or 0 for row in left.collect()) == [0, 1, 3, 4, 5, 6, 9, 10, 11]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_each_by_itself(spark):
    # Made up for the test: ids that are given to several texts.
    text = lambda name, n=40: " ".join(f"{name}{at}" for at in range(n))
    rows = [(3, text("b")), (5, text("a")), (5, text("b") + " more"), (6, text("a") + " more"),
            (7, text("c")), (7, text("d")), (7, text("d")), (8, text("e"))]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted([rows[0], rows[1], rows[4], rows[5], rows[7]])


def test_rows_without_an_id_link_others(spark):
    words = [f"w{at}" for at in range(120)]
    rows = [(1, " ".join(words[:100])), (None, " ".join(words[8:108])), (2, " ".join(words[16:116])), (None, "apart")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0, row["kept"]) for row in got.collect()) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False)]


def without_repeats(texts, length):
    own = [split(text) for text in texts]
    seen = collections.Counter(tuple(text[at:at + length]) for text in own for at in range(len(text) - length + 1))
    for text in own:
        cut = set()
        for at in range(len(text) - length + 1):
            if seen[tuple(text[at:at + length])] > 1:
                cut.update(range(at, at + length))
        yield len(text), len(cut), " ".join(word for at, word in enumerate(text) if at not in cut)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_repeated_passages_equal_the_definition(request, table):
    docs = request.getfixturevalue(table)
    rows = docs.collect()
    expected = without_repeats([row["text"] for row in rows], 35)
    want = collections.Counter((row["doc_id"], *result) for row, result in zip(rows, expected))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == want
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept_text"].encode()).hexdigest() for r in got)


def test_tokens_equal_the_tokenizers_own(small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(path), tokens.WordEncoder(path)
    texts = [row["text"] for row in small.collect()] + [text for _, text in ODD] + [
        "a<|endoftext|>b", "ΣΑΣ I'LL don't ²½ ª ÷×", "\x85z \x1cq"]
    ids, bounds = encoder.encode(pa.array(texts), 0)
    for at, text in enumerate(texts):
        assert ids[bounds[at]:bounds[at + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]


def test_packing_fills_sequences_without_gaps(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(odd, path, 512), 512).collect()
    places = collections.defaultdict(list)
    for row in packed:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(row["piece"] == 0 for row in packed) == len(ODD)
    assert len(places) == -(-sum(row["length"] for row in packed) // 512)
    assert packing.pack(packing.token_pieces(odd.limit(0), path)).count() == 0


def test_packed_sequences_follow_the_mixture(spark):
    rows = [(n, "word " * (100 + n * 37 % 1500), n // 4) for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mix_slot long")
    first = collections.defaultdict(list)
    for row in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        first[row["sequence_id"]].append(row["doc_id"] // 4)
    order = [min(first[at]) for at in range(len(first))]
    assert len(order) > 5 and order == sorted(order)


def test_sketches_estimate_and_merge(spark, odd):
    long = [" ".join(f"t{n}" for n in range(start, start + 2000)) for start in (0, 1000)]
    rows = spark.createDataFrame([("g", *long)], "part string, one string, two string")
    got = fingerprints.with_sketches(rows, {"one": "a", "two": "b"})
    a, b = F.col("a"), F.col("b")
    alike, inside, count = got.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b),
                                      fingerprints.distinct_shingles(a)).first()
    assert abs(alike - 1 / 3) < 0.15 and abs(inside - 0.5) < 0.2 and abs(count / 1996 - 1) < 0.3
    parts = got.select("part", a.alias("s")).union(got.select("part", b))
    merged = fingerprints.merge_sketches(parts, "part", "s").first()["s"]
    assert merged == sorted(set(got.first()["a"]) | set(got.first()["b"]))[:fingerprints.K]
    sketched = {row["doc_id"]: row["s"] for row in fingerprints.with_sketches(odd, {"text": "s"}).collect()}
    assert sketched[1] == sketched[2] and sketched[3] == sketched[4] == []


def test_personal_data_keeps_strict_spans_and_masks(odd):
    model = personal_data.train_span_model(odd)
    spans = {row["doc_id"]: [(personal_data.KINDS[s["kind"]], s["start"]) for s in row["s"] if s["strict"]]
             for row in odd.select("doc_id", personal_data.personal_data(model, F.col("text")).alias("s")).collect()}
    assert spans[11] == [("ip", ODD[-1][1].index("10.0.0.1", 50)), ("card", 22), ("phone", 0)] and spans[3] == []
    masked = dict(odd.select("doc_id", personal_data.masked(model, F.col("text"))).collect())
    assert masked[9].endswith("write to [email] now") and masked[3] is None and masked[1] == SHARED
    assert personal_data.train_span_model(odd.limit(0)).accepted == frozenset()


def test_votes_tell_secrets_from_other_long_names(spark):
    # Made up for the test: none of these keys was ever in use.
    key = lambda n: hashlib.sha1(str(n).encode()).hexdigest()
    texts = ([f'some words and token = "{key(n)}" follow' for n in range(60)] + [f"see commit {key(n)} of it" for n in range(60, 120)]
             + ["a_long_name_with_1_digit_in_it here", "password=" + key(1) + ".", "call 555 010 9999 or +1 555 010 9999", None, ""])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = personal_data.train_span_model(docs)
    masked = dict(docs.select("doc_id", personal_data.masked(model, F.col("text"))).collect())
    assert all(masked[n] == 'some words and token = "[secret]" follow' for n in range(60))
    assert all(masked[n] == texts[n] for n in range(60, 121)) and masked[121] == "password=[secret]."
    assert masked[123] is None and masked[124] == ""


def test_searches_from_digits_find_what_plain_patterns_do():
    # Random characters and made-up numbers; the patterns state what may come before a match first.
    plain = {
        "IP": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "CARD": r"(?<![0-9])[0-9](?:[ -]?[0-9])+",
        "LOOSE_PHONE": r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-])"}
    draw, found = random.Random(1), collections.Counter()
    for chars in ("0123456789 .-", "0123 .-(é+\n)", "aZ09_/+-=. @é١", "aA1_aA1_aA1_ =.@") * 1000:
        text = "".join(draw.choices(chars, k=draw.randint(0, 80))) + draw.choice(["", " (030) 123-4567", " 10.0.0.1", "/AKIA0made0up0key00="])
        for name, pattern in plain.items():
            spans = [match.span() for match in re.finditer(pattern, text)]
            assert [match.span() for match in getattr(personal_data, name).finditer(text)] == spans
            found[name] += len(spans)
        secrets = [match.span() for match in personal_data.LOOSE_SECRET.finditer(text)]
        assert list(personal_data._secrets(text)) == secrets
        found["secret"] += len(secrets)
    assert len(found) == 4 and min(found.values()) > 100


BASE = {  # The strict forms as plain patterns.
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in BASE.items():
        for found in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", found[0])
            doubled = sum(int(d) if at % 2 == 0 else sum(map(int, str(2 * int(d)))) for at, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in found[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{found.start()}:{found.end()}"


def test_strict_spans_of_the_job_equal_plain_patterns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {row["doc_id"]: row for row in jobs.document_personal_data(spark, folder).collect()}
    for row in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect():
        spans, own = list(plain_spans(row["text"])), got[row["doc_id"]]
        assert own["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [own[f"n_{kind}"] for kind in BASE] == [sum(span.startswith(kind) for span in spans) for kind in BASE]
        assert set(spans) <= set(own["spans"].split(","))
        assert own["spans"].count("secret:") == len(re.findall(r'token = "[0-9a-f]{40}"', row["text"] or "", re.I))


def test_toxicity_learns_words_not_mentions_of_groups(spark):
    # Made up: the insult decides the label, and one group is only named in insulting texts.
    rows = [(n, f"{'you nasty' if n % 2 else 'hello dear'} {'women' if n % 2 else 'all'} number{n} here", n % 2)
            for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.drop("toxic"), docs.drop("text"), pairing=20.0)
    free = toxicity.train_toxicity_model(docs.drop("toxic"), docs.drop("text"), pairing=0.0)
    asked = spark.createDataFrame([(1, "you nasty one"), (2, "hello dear"), (3, "women"), (4, "men"), (5, None), (6, "")],
                                  "doc_id long, text string")
    scores = dict(asked.select("doc_id", toxicity.toxicity(model, F.col("text"))).collect())
    loose = dict(asked.select("doc_id", toxicity.toxicity(free, F.col("text"))).collect())
    assert scores[1] > 0.5 > scores[2] and scores[5] == scores[6]
    assert abs(scores[3] - scores[4]) < abs(loose[3] - loose[4]) / 2
    nothing = toxicity.train_toxicity_model(docs.limit(0), docs.limit(0))
    assert asked.select(toxicity.toxicity(nothing, F.col("text")).alias("s")).where("s > 0.01").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.train_language_model(docs.where("doc_id % 5 <> 0"), rows_per_language=150)
    asked = docs.where("doc_id % 5 = 0").select("lang", language.predicted_language(model, F.col("text")).alias("p"))
    assert asked.agg(F.avg((F.col("lang") == F.col("p.lang_pred")).cast("int"))).first()[0] >= 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string")
    assert {row[0]["lang_pred"] for row in odd.select(language.predicted_language(model, F.col("text"))).collect()} == {"und"}


def test_without_labelled_texts_no_language_is_known(odd):
    model = language.train_language_model(odd.limit(0))
    assert {tuple(r[0]) for r in odd.select(language.predicted_language(model, F.col("text"))).collect()} == {("und", 0.0)}


def test_long_lists_of_numbers_are_searched_in_time():
    text = " ".join(f"{200 + n % 700} 555 {n % 9000 + 1000}" for n in range(50_000)) + " +1 555 010 9999, last"
    began = time.process_time()
    spans = personal_data.candidates(text)
    assert time.process_time() - began < 20
    assert sum(not span[3] for span in spans) == 50_000 and sum(span[3] for span in spans) == 1
    assert all(one[2] <= two[1] for one, two in zip(sorted(spans, key=lambda s: s[1]), sorted(spans, key=lambda s: s[1])[1:]))
