"""Token ids of whole texts, and texts of token ids, with a tokenizer whose tokens end at white space.

Spark tasks split the texts into words.  A block of texts keeps its distinct words and, for
each place in a text, the number of the word there.  The distinct words of all blocks meet by
hash, so each is encoded once however often it occurs, and its ids go back to the blocks that
hold it, where they are joined to the places.  What is shuffled is the blocks' word lists, ids
and compressed places, never a row for each word of a text.

Decoding joins each id with its piece.  The vocabulary is the one side whose size is bounded,
so each task holds all of it, as in a broadcast join, and the ids stay where they are.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcare.llm import words
from fleetcare.llm.runtime import prepare
from fleetcare.sources.storage import run_folder, write_and_reload

# Text of a block; its distinct words and places are held in one task.
BLOCK_BYTES = 32 << 20
# The tokenizer gets many words in a line, with a mark between two, and some lines in a call.
MARK, WORDS_A_LINE, LINES_A_CALL = "\x01", 200, 50
# Words, or ids, of the texts returned in a batch, which bounds its memory.
WORDS_A_BATCH = 1 << 18


def packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed; bytes of one weight lie together."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def by_frequency(uses: np.ndarray) -> np.ndarray:
    """Words in descending order of use; places count them so, which compresses best."""
    return np.argsort(-uses.astype(np.int64), kind="stable")


def _block(ids: list, counts: list, places: list, hashes: list, texts: list, shards: int) -> pa.RecordBatch:
    """One row for a block: its rows' ids and word counts, the places, and distinct words by shard."""
    hashes, before = np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])
    first, number = words.distinct(hashes)
    places = np.concatenate([number[start + own].astype(np.uint32) for start, own in zip(before, places)])
    flat = [text for own in texts for text in own]
    shard, begins = np.unique((hashes[first] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), return_index=True)
    dealt, lists = [], []
    for at, begin, end in zip(shard.tolist(), begins.tolist(), [*begins[1:].tolist(), len(first)]):
        own = sorted(range(begin, end), key=lambda word: flat[first[word]])
        dealt += own
        lists.append({"shard": at, "words": zstandard.compress(b" ".join([flat[first[word]] for word in own]))})
    uses = np.bincount(places, minlength=len(first))[np.array(dealt, np.int64)]
    rank = np.empty(len(first), np.uint32)
    rank[np.array(dealt, np.int64)[by_frequency(uses)]] = np.arange(len(first))
    ids = pa.concat_arrays(ids)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([packed(np.concatenate(counts))]), pa.array([packed(rank[places])]),
         pa.array([packed(uses)]), pa.array([lists], pa.list_(pa.struct({"shard": pa.int64(), "words": pa.binary()})))],
        names=["doc_ids", "counts", "places", "uses", "words"])


def split_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of texts with their distinct words; `shards` is into how many lists these are dealt by hash."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [[], [], [], [], []], 0
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = words.split_words(batch.column("text"))
                first, places = words.distinct(found.hashes)
                data = found.data.tobytes()
                texts = [data[low:high] for low, high in zip(found.starts[first].tolist(), found.ends[first].tolist())]
                own = batch.column("doc_id"), np.diff(found.bounds), places.astype(np.uint32), found.hashes[first], texts
                for part, values in zip(held, own):
                    part.append(values)
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield _block(*held, shards)
                    held, size = [[], [], [], [], []], 0
        if held[0]:
            yield _block(*held, shards)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "doc_ids array<long>, counts binary, places binary, uses binary, "
               "words array<struct<shard: long, words: binary>>").withColumn("block", F.monotonically_increasing_id())


def encode_words(tokenizer: Tokenizer, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, one word after the other, and how many each has."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    if len(mark) != 1:
        raise ValueError("The tokenizer needs one token for a lone control character")
    # The few words that hold the mark go last, each by itself.
    order = sorted(range(len(distinct)), key=lambda at: MARK in distinct[at])
    plain = len(distinct) - sum(MARK in word for word in distinct)
    lines = [f" {MARK} ".join([distinct[at] for at in order[low:min(low + WORDS_A_LINE, plain)]])
             for low in range(0, plain, WORDS_A_LINE)]
    own = [np.zeros(0, np.uint32)]
    for low in range(0, len(lines), LINES_A_CALL):
        for line in tokenizer.encode_batch_fast(lines[low:low + LINES_A_CALL], add_special_tokens=False):
            own += [np.array(line.ids, np.uint32), np.array(mark, np.uint32)]
    ids = np.concatenate(own)
    ends = np.flatnonzero(ids == mark[0])
    sizes = np.diff(ends, prepend=-1) - 1
    rest = [tokenizer.encode(distinct[at], add_special_tokens=False).ids for at in order[plain:]]
    ids = np.concatenate([ids[ids != mark[0]], *(np.array(word, np.uint32) for word in rest)])
    sizes = np.concatenate([sizes, np.array([len(word) for word in rest], np.int64)])
    if plain == len(distinct):
        return ids, sizes
    back = np.argsort(order)
    return ids[words.spread((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row of `docs` (doc_id, text), as the tokenizer encodes the whole text.

    tokenizer: path of a tokenizer file that every executor can read, one that drops white
    space.  A null text has no ids.  Repeated rows and rows without a doc_id come out as often as
    they went in.  Special tokens are only those that the text spells out.
    """
    spark = docs.sparkSession
    prepare(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = write_and_reload(split_blocks(docs, size // BLOCK_BYTES + 1), run_folder(spark, "word-blocks"))

    def encode_shard(rows: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        texts = [zstandard.decompress(own).decode("utf-8", "replace") for own in rows.column("words").to_pylist()]
        lists = pc.split_pattern(pa.array(texts), " ")
        coded = lists.flatten().dictionary_encode()
        ids, sizes = encode_words(Tokenizer.from_file(tokenizer), coded.dictionary.to_pylist())
        begins, numbers = np.cumsum(sizes) - sizes, np.asarray(coded.indices)
        own = np.split(numbers, np.cumsum(np.asarray(pc.list_value_length(lists)))[:-1])
        return pa.table({"block": rows.column("block"), "shard": rows.column("shard"),
                         "sizes": [packed(sizes[at]) for at in own],
                         "ids": [packed(ids[words.spread(begins[at], sizes[at])]) for at in own]})

    lists = blocks.select("block", F.explode("words").alias("own")).select("block", "own.*")
    coded = lists.groupBy("shard").applyInArrow(encode_shard, "block long, shard long, sizes binary, ids binary")
    tables = coded.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "sizes", "ids"))).alias("coded"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts, places, uses = (unpacked(batch.column(name)[row].as_py()) for name in ("counts", "places", "uses"))
                table = batch.column("coded")[row].as_py() or []
                sizes = np.concatenate([np.zeros(0, np.uint32), *(unpacked(own["sizes"]) for own in table)])
                ids = np.concatenate([np.zeros(0, np.uint32), *(unpacked(own["ids"]) for own in table)]).view(np.int32)
                order = by_frequency(uses)
                begins, sizes = (np.cumsum(sizes, dtype=np.int64) - sizes)[order], sizes[order].astype(np.int64)
                word = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                names = batch.column("doc_ids")[row].values
                # Texts of so many words that their ids fill a batch.
                piece = word[1:] // WORDS_A_BATCH
                for low, high in itertools.pairwise([0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(counts)]):
                    own = places[word[low]:word[high]]
                    ends = np.concatenate([[0], np.cumsum(sizes[own])])[word[low:high + 1] - word[low]]
                    yield pa.RecordBatch.from_arrays([names.slice(low, high - low), pa.ListArray.from_arrays(
                        ends.astype(np.int32), ids[words.spread(begins[own], sizes[own])])], names=["doc_id", "ids"])

    return (blocks.drop("words").join(tables, "block", "left").select("doc_ids", "counts", "places", "uses", "coded")
            .mapInArrow(join, "doc_id long, ids array<int>"))


def pieces(tokenizer: str) -> Column:
    """The vocabulary as one constant array, each piece at the place of its id; a free id has an empty piece."""
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True)
    out = [""] * (max(vocabulary.values()) + 1)
    for piece, at in vocabulary.items():
        out[at] = piece
    return F.split(F.lit("\n".join(out)), "\n")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add `text`: the pieces of each row's `ids` in order, joined by a space as the tokenizer decodes.

    For tokenizers without a decoder of their own, whose pieces hold no line break.  Ids outside
    the vocabulary are left out, and null or empty ids give an empty text.
    """
    table = pieces(tokenizer)
    joined = F.transform("ids", lambda at: F.nullif(F.get(table, at), F.lit("")))
    return encoded.withColumn("text", F.concat_ws(" ", joined))
