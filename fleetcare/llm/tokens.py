"""Token ids of whole texts by a word-level tokenizer, encoding each distinct word once a batch."""

from __future__ import annotations

import json
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fleetcare.llm import words

# The tokenizer's own split of a text that has no white space; here a line break parts the words.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
# Pieces in a line given to the tokenizer, and lines in a call, whose working memory they bound.
_JOINED, _LINES = 200, 20
# Pieces whose ids a worker remembers between batches; beyond that it starts afresh.
MOST_KNOWN = 100_000
# Words whose ids are remembered by the words' hashes.
MOST_WORDS = 600_000
# Bytes of ASCII letters and of U+00C0-U+00FF in UTF-8, less the signs for times and division.
PLAIN = np.zeros(256, bool)
PLAIN[65:91] = PLAIN[97:123] = PLAIN[0x80:0xC0] = PLAIN[0xC3] = True
PLAIN[[0x97, 0xB7]] = False


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space.

    The ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`.  A distinct
    word is lower-cased and split here if all its characters are below U+0100, where both
    are free of context, and its pieces go to the tokenizer's merge model together; any other
    word goes to the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = [regex.escape(token["content"]) for token in described["added_tokens"]]
        self.apart = regex.compile("|".join([r"\s", r"[\x1c-\x1f]", *special]))
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._forget()
        self._forget_words()
        self.ends_word[[at for token, at in vocabulary.items() if token.endswith("</w>")]] = True

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where in the known pieces' ids each lower-cased piece is; new ones are encoded, many to a call."""
        fresh = list(dict.fromkeys(piece for piece in pieces if piece not in self.known))
        if len(self.known) + len(fresh) > MOST_KNOWN:
            self._forget()
            fresh = list(dict.fromkeys(pieces))
        if fresh:
            lines = [" ".join(fresh[at:at + _JOINED]) for at in range(0, len(fresh), _JOINED)]
            ids = np.concatenate([
                np.array(line.ids, np.uint32) for at in range(0, len(lines), _LINES)
                for line in self.merges.encode_batch_fast(lines[at:at + _LINES], add_special_tokens=False)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1 + len(self.ids)
            if len(ends) != len(fresh):
                raise ValueError("The tokenizer does not end every word with a token of its own")
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.bounds = np.concatenate([self.bounds, ends])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode_words(self, distinct: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words without space and 0x09-0x0D: all ids, and each word's begin and size.

        plain: which words hold letters below U+0100 only.
        """
        pieces = [word.lower() for word in compress(distinct, plain.tolist())]
        single, split, whole = len(pieces), [], []
        for at in np.flatnonzero(~plain).tolist():
            word = distinct[at]
            parted = (word.isascii() or max(word) < "\u0100") and not self.apart.search(word)
            (split if parted else whole).append(at)
        parts = PIECES.findall("\n".join([distinct[at] for at in split]).lower())
        breaks = np.flatnonzero(np.fromiter((part == "\n" for part in parts), bool, len(parts)))
        places = self._places(pieces + [part for part in parts if part != "\n"])

        begins, sizes = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        begins[plain] = self.bounds[places[:single]]
        sizes[plain] = self.bounds[places[:single] + 1] - begins[plain]
        flat, end = [self.ids], len(self.ids)
        if split:
            low = self.bounds[places[single:]]
            count = self.bounds[places[single:] + 1] - low
            after = np.cumsum(count)
            flat.append(self.ids[np.arange(after[-1]) + np.repeat(low - after + count, count)])
            last = np.append(breaks - np.arange(len(breaks)), len(count)) - 1
            sizes[split] = np.diff(after[last], prepend=0)
            begins[split] = end + after[last] - sizes[split]
            end += after[-1]
        for at in whole:
            flat.append(np.array(self.whole.encode(distinct[at], add_special_tokens=False).ids, np.uint32))
            begins[at], sizes[at] = end, len(flat[-1])
            end += sizes[at]
        return np.concatenate(flat), begins, sizes

    def _places_by_hash(self, found: words.Words) -> np.ndarray:
        """Where each word of a batch stands among the remembered ones; only new ones are read and encoded."""
        first, spot = words.distinct(found.hashes)
        hashes = found.hashes[first]
        place = np.searchsorted(self.hashes, hashes)
        new = self.hashes[np.minimum(place, len(self.hashes) - 1)] != hashes if len(self.hashes) else np.ones(len(first), bool)
        if len(self.hashes) + new.sum() > MOST_WORDS:
            self._forget_words()
            new[:] = True
        if new.any():
            fresh, data = first[new], found.data.tobytes()
            distinct = [data[low:high].decode("utf-8", "replace")
                        for low, high in zip(found.starts[fresh].tolist(), found.ends[fresh].tolist())]
            odd = np.concatenate([[0], np.cumsum(~PLAIN[found.data], dtype=np.int32)])
            flat, begins, sizes = self.encode_words(distinct, odd[found.ends[fresh]] == odd[found.starts[fresh]])
            own = np.cumsum(sizes) - sizes + len(self.word_ids)
            self.word_ids = np.concatenate([self.word_ids, flat[words.spread(begins, sizes)]])
            joined = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(joined)
            self.hashes = joined[order]
            self.begins = np.concatenate([self.begins, own])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            place = np.searchsorted(self.hashes, hashes)
        return place[spot]

    def _forget_words(self) -> None:
        self.hashes, self.word_ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each followed by the id `end`, and each text's offset in them."""
        found = words.split_words(texts)
        if not len(found.hashes):
            return np.full(len(texts), end, np.uint32), np.arange(len(texts) + 1)
        place = self._places_by_hash(found)
        lengths = self.sizes[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = before[found.bounds] + np.arange(len(found.bounds))
        stream = np.full(bounds[-1], end, np.uint32)
        target = np.arange(before[-1]) + np.repeat(
            np.arange(len(found.bounds) - 1), np.diff(before[found.bounds]))
        stream[target] = self.word_ids[words.spread(self.begins[place], lengths)]
        return stream, bounds
