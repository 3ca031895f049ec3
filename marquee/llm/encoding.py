"""Token ids of many texts at once, for tokenizers that drop white space and so encode word by word.

Words are looked up by hash in a table that each Python worker keeps, so a
word met before isn't encoded again; the tokenizer sees only new ones.  A word
and the punctuation that ends it are looked up apart, and A-Z as a-z, because
the tokenizer lower-cases and cuts there as well.
"""

from __future__ import annotations

import hashlib
import os
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from marquee.llm.words import Words, find_words, ranges, utf8

# Words whose tokens a Python worker remembers (about 100 bytes each).
KNOWN_WORDS = 1_000_000
_SLOTS = 1 << 22
_NEW_WORDS = 10_000              # encoded together
_AT_ONCE = 200_000               # words looked up together; all of them may be new

_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"""!"#$%&'()*+,-./:;=?@[]^_`{}~""")] = True      # without < | >, which special tokens hold
_LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
_LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# Lead byte of U+00C0 to U+00FF, which are letters but for the signs of multiplication and division.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)
# How a tokenizer that works on bytes writes a space.
_SPACE = "Ġ"
# Lead bytes of combining accents: J and j don't compose alike, so such words keep their case.
_ACCENT_LEADS = np.zeros(256, dtype=bool)
_ACCENT_LEADS[[0xCC, 0xCD]] = True


class WordEncoder:
    """Encodes slices of texts with the tokenizer of a file."""

    _encoders: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        # Every core has a task of its own; more threads would only take turns with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        apart = [i for word in ("Some", "wörds", ".,") for i in self._ids(word)]
        if self._ids("SOME \n wörds.,") != apart:
            raise ValueError("needs a tokenizer that drops white space, lower-cases, and cuts between letters and punctuation")
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        if self._encode_new(["some", "wörds", ".,"])[0].tolist() != apart:
            raise ValueError("needs a tokenizer that works on bytes")
        self._forget()

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The worker's encoder for this file, kept between tasks."""
        if path not in cls._encoders:
            cls._encoders[path] = cls(path)
        return cls._encoders[path]

    def _ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys = np.zeros(_SLOTS, dtype=np.uint64)        # hash of the word in each slot; 0: free
        self.word = np.zeros(_SLOTS, dtype=np.int32)         # and its number
        self.n_words = self.n_ids = 0
        self.start = np.zeros(KNOWN_WORDS, dtype=np.int64)   # of each word's ids
        self.count = np.zeros(KNOWN_WORDS, dtype=np.int32)
        self.ids = np.zeros(4 * KNOWN_WORDS, dtype=np.uint32)

    def _keep_first(self, n: int) -> None:
        """Forget all but the first ``n`` words; those met first are the common ones."""
        used = np.flatnonzero(self.keys)
        used = used[np.argsort(self.word[used])][:n]
        hashes, count = self.keys[used], self.count[:len(used)].copy()
        ids = self.ids[:int(count.sum())].copy()
        self._forget()
        self._remember(hashes, ids, count)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for unknown ones."""
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        held = self.keys[slot]
        found = np.where(held == hashes, self.word[slot], -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (_SLOTS - 1)
            held = self.keys[slot[left]]
            same = held == hashes[left]
            found[left[same]] = self.word[slot[left[same]]]
            left = left[~same & (held != 0)]
        return found

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """Add distinct unknown words."""
        numbers = np.arange(self.n_words, self.n_words + len(hashes))
        self.start[numbers] = self.n_ids + np.cumsum(count) - count
        self.count[numbers] = count
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), dtype=np.uint32)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.n_words, self.n_ids = self.n_words + len(hashes), self.n_ids + len(ids)
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        while len(slot):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]             # of several words for one slot, the last stays
            placed = free & (self.keys[slot] == hashes)
            self.word[slot[placed]] = numbers[placed]
            hashes, numbers, slot = hashes[~placed], numbers[~placed], (slot[~placed] + 1) & (_SLOTS - 1)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after the other, and how many each has."""
        # The tokenizer doesn't cut words of nothing but letters, so its model alone gives their ids, in half the time.
        # Only alphabets whose letters every version of Unicode agrees on, without the one that becomes two characters.
        plain = [word.isalpha() and max(word) < "ɐ" and "İ" not in word for word in words]
        normal = " ".join(compress(words, plain))
        if self.whole.normalizer:
            normal = self.whole.normalizer.normalize_str(normal)
        as_bytes = self.byte_letters.pre_tokenize_str(normal)
        tokenize = self.whole.model.tokenize
        of_plain = ([token.id for token in tokenize(word)] for word in (as_bytes[0][0].split(_SPACE) if as_bytes else []))
        others = [word for word, is_plain in zip(words, plain) if not is_plain]
        of_others = (e.ids for e in self.whole.encode_batch_fast(others, add_special_tokens=False))
        ids = [next(of_plain if is_plain else of_others) for is_plain in plain]
        return np.array(list(chain.from_iterable(ids)), dtype=np.uint32), np.array([len(own) for own in ids])

    def _pieces(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of what is looked up, and the first piece of each row (one more than rows)."""
        end, hashes = words.end.copy(), words.hash.copy()
        at = np.arange(len(end))
        for _ in range(5):                                   # closing marks, five at most
            at = at[_MARKS[data[end[at] - 1]] & (end[at] - 1 > words.start[at])]
            end[at] -= 1
        last = data[end - 1]
        latin = (end - words.start > 1) & (data[end - 2] == _LATIN_LEAD) & ~np.isin(last, _LATIN_SIGNS)
        cut = (end < words.end) & (_LETTERS_AND_DIGITS[last] | latin)
        odd = np.flatnonzero(_ACCENT_LEADS[data])
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for word in np.unique(np.searchsorted(words.start, np.r_[odd, special], side="right") - 1).tolist():
            own = data[words.start[word]:words.end[word]].tobytes()
            hashes[word] = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little") | 1
            cut[word] = False
        tails = np.flatnonzero(cut)
        hashes[tails] = words.hash_between(words.start[tails], end[tails])
        place = np.arange(len(end)) + np.cumsum(cut) - cut   # of each word among the pieces
        starts, ends, keys = (np.empty(len(end) + len(tails), dtype=t) for t in (np.int64, np.int64, np.uint64))
        starts[place], ends[place], keys[place] = words.start, np.where(cut, end, words.end), hashes
        starts[place[tails] + 1], ends[place[tails] + 1] = end[tails], words.end[tails]
        keys[place[tails] + 1] = words.hash_between(end[tails], words.end[tails])
        return starts, ends, keys, np.r_[place, len(starts)][words.first]

    def _known(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Number of each piece among the known words, after learning the new ones."""
        word = self._find(hashes)
        missing = np.flatnonzero(word < 0)
        if not len(missing):
            return word
        if self.n_words + len(missing) > KNOWN_WORDS:
            self._keep_first(KNOWN_WORDS // 2)
            missing = np.flatnonzero(self._find(hashes) < 0)
        new, at = np.unique(hashes[missing], return_index=True)
        for i in range(0, len(new), _NEW_WORDS):
            own = missing[at[i:i + _NEW_WORDS]]
            self._remember(new[i:i + _NEW_WORDS], *self._encode_new(
                [data[a:b].tobytes().decode("utf-8") for a, b in zip(start[own].tolist(), end[own].tolist())]))
        return self._find(hashes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (one more than texts); a null text has none."""
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        start, end, hashes, first = self._pieces(data, find_words(data, offsets, lower=True))
        parts, ends = [], [np.zeros(1, dtype=np.int64)]
        for i in range(0, len(start), _AT_ONCE):
            some = slice(i, i + _AT_ONCE)
            word = self._known(data, start[some], end[some], hashes[some])
            count = self.count[word].astype(np.int64)
            parts.append(self.ids[ranges(self.start[word], count)])
            ends.append(ends[-1][-1] + np.cumsum(count))
        return np.concatenate([np.zeros(0, dtype=np.uint32), *parts]), np.concatenate(ends)[first]

    def encode_each(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        ids, first = self.encode(texts)
        ids, first = ids.astype("<u4", copy=False), first.tolist()
        return [ids[a:b] for a, b in zip(first, first[1:])]
