"""Words and word shingles of Arrow text columns as 64-bit hashes, whole batches at a time.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Hashes depend on the
bytes alone, so they agree between tasks, executors and runs.  Two different words or
shingles share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def returning_memory(work):
    """Let a function of Arrow batches give freed memory back to the system when its task ends.

    Python workers live on for later tasks and would keep it, one beside the other.
    """
    def step(batches):
        yield from work(batches)
        give_back()

    return step


def give_back() -> None:
    """Drop this module's tables and return all freed memory."""
    _powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64."""
    if len(_powers["up"]) < length:
        for name, step in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            table = np.full(max(length, _CHUNK_BYTES + 1), step, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Hash and byte range of every word of a batch; `bounds[i]:bounds[i + 1]` are text i's."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) and each text's offset in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """Words of each text; `lower` reads A-Z as a-z.

    breaks: for each of the 256 byte values, whether it parts words; white space by default.
    """
    data, offsets = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes, hashes = _LOWER_CODES if lower else _CODES, np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[upto - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[at:upto] - low
        hashes[at:upto] = (sums[ends[at:upto] - low] - sums[begin]) * down[begin]
        at = upto
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `width` words from each word on, and whether they lie within one text."""
    count = len(words.hashes)
    if count < width:
        return np.zeros(count, np.uint64), np.zeros(count, bool)
    size = count - width + 1
    out = words.hashes[:size].copy()
    for step in range(1, width):
        out *= np.uint64(0xD1342543DE82EF95)
        out += words.hashes[step:step + size]
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    whole = np.arange(width, count + width) <= text_end
    hashes = np.zeros(count, np.uint64)
    hashes[:size] = mix(out)
    return hashes, whole


def shingle_sets(texts: pa.Array, width: int, lower: bool = True) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than `width` words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = split_words(texts, lower)
    hashes, _ = windows(words, width)
    sets = []
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= width:
            own = np.sort(hashes[low:high - width + 1])
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif high > low:
            value = 0
            for word in words.hashes[low:high].tolist():
                value = (value * 0xD1342543DE82EF95 + word) % 2**64
            sets.append(mix(np.array([value ^ (high - low)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value, in ascending order, stands first or later, and each value's number among them."""
    order = np.argsort(values)
    ordered = values[order]
    fresh = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(fresh) - 1
    return order[fresh], number


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def ragged(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrow list column with one array for each row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(part) for part in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20):
    """Cut a batch into runs of rows of about `most_bytes` of text, to bound working memory."""
    lengths = np.array(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    piece = np.cumsum(lengths) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges[:-1], edges[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def in_slices(texts: pa.Array, work, most_bytes: int = 2 << 20) -> list:
    """Apply `work` to runs of rows of a text column, of about `most_bytes` each."""
    batch = pa.RecordBatch.from_arrays([texts.cast(pa.large_string()).fill_null("")], names=["text"])
    return [work(part.column("text")) for part in slices(batch, "text", most_bytes)]
