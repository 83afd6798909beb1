"""Byte-pair encoding with word ends, counted and encoded in numpy.

Texts are cut into pre-tokens (words). The distinct words of a batch are held as
one ragged array of symbol ids. In each round every word applies its
lowest-ranked pair, all words at once, until no pair is left.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

NONE = np.iinfo(np.int64).max
CHUNK = 1 << 21  # characters handled at once
# Lower-cased Latin texts are cut into words by character classes; others by the tokenizer's own rules.
LATIN = re.compile(r"[\t-\r -~\xa1-\xac\xae-\u024f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]*")
SPACE, LETTER, DIGIT, OTHER = range(4)
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe


def _classes() -> np.ndarray:
    kind = np.full(0x2100, OTHER, np.int8)
    for c in range(0x250):
        kind[c] = SPACE if chr(c).isspace() else LETTER if chr(c).isalpha() else DIGIT if chr(c).isnumeric() else OTHER
    return kind


CLASS = _classes()
_RANDOM = np.random.default_rng(20240229)
LETTER_CODE = _RANDOM.integers(0, 1 << 64, 0x2100, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
with np.errstate(over="ignore"):
    POWER = np.cumprod(np.full(4096, BASE, dtype=np.uint64))


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable Latin-1, else the next one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def _word_starts(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the words in an array of code points."""
    kind = CLASS[code]
    before = np.r_[np.int8(SPACE), kind[:-1]]
    start = (kind != SPACE) & ((kind != before) | (kind == DIGIT))
    for i in np.flatnonzero((code == ord("'")) & start):
        tail = "".join(map(chr, code[i + 1 : i + 3]))
        if n := next((len(s) for s in SUFFIXES if tail.startswith(s)), 0):
            start[i + 1] = False
            if i + 1 + n < len(code) and kind[i + 1 + n] != SPACE:
                start[i + 1 + n] = True
    end = np.r_[start[1:] | (kind[1:] == SPACE), True] & (kind != SPACE)
    return np.flatnonzero(start), np.flatnonzero(end) + 1


class WordBpe:
    """A tokenizer file (``tokenizers`` JSON) of lower-casing word-end BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end, letters = spec["model"]["end_of_word_suffix"], _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._fill_table(np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.special_id = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def _encode_any(self, text: str) -> np.ndarray:
        """Ids of one text of any script; special tokens in it stand for themselves."""
        ids, at = [], 0
        for m in [*self.special.finditer(text), None]:
            part = self.library.normalizer.normalize_str(text[at : m.start() if m else len(text)])
            words = [part[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(part)]
            ids.append(self.encode_words(words)[0])
            if m:
                ids.append(np.array([self.special_id[m[0]]]))
                at = m.end()
        return np.concatenate(ids)

    def _fill_table(self, keys: np.ndarray) -> None:
        """Open-addressing table from a pair of ids to its rank."""
        self.slot_key = np.full(1 << 19, -1, np.int64)
        self.slot_rank = np.full(1 << 19, NONE, np.int64)
        rest = np.arange(len(keys))
        slot = self._slot(keys)
        while len(rest):
            free = self.slot_key[slot] == -1
            taken, pick = np.unique(slot[free], return_index=True)
            won = np.flatnonzero(free)[pick]
            self.slot_key[taken], self.slot_rank[taken] = keys[rest[won]], rest[won]
            left = np.ones(len(rest), bool)
            left[won] = False
            rest, slot = rest[left], (slot[left] + 1) & (len(self.slot_key) - 1)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (keys.view(np.uint64) * BASE >> np.uint64(45)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        slot = self._slot(key)
        found = self.slot_key[slot]
        rank = np.where(found == key, self.slot_rank[slot], NONE)
        rest = np.flatnonzero((found != key) & (found != -1))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & (len(self.slot_key) - 1)
            found = self.slot_key[slot[rest]]
            hit = found == key[rest]
            rank[rest[hit]] = self.slot_rank[slot[rest[hit]]]
            rest = rest[~hit & (found != -1)]
        return rank

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and where each word starts
        (one more entry at the end)."""
        if not words:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        data = [w.encode() for w in words]
        size = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        sym, word = self.inner[raw], np.repeat(np.arange(len(data)), size)
        last = np.cumsum(size) - 1
        sym[last] = self.final[raw[last]]
        # rank[i]: of the pair of symbols i and i + 1; none at the end of a word.
        rank = np.append(self._ranks(sym[:-1], sym[1:]), NONE)
        rank[last] = NONE
        done_sym, done_word = [], []
        while len(sym):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(least, np.diff(starts, append=len(word)))
            live = lowest != NONE
            done_sym.append(sym[~live])
            done_word.append(word[~live])
            sym, word, rank, lowest = sym[live], word[live], rank[live], lowest[live]
            hit = np.flatnonzero(rank == lowest)
            if not len(hit):
                break
            # Of overlapping pairs (a a a), take every other one from the left.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            sym[hit] = self.merged[rank[hit]]
            rank[hit] = rank[hit + 1]
            stay = np.ones(len(sym), bool)
            stay[hit + 1] = False
            now = hit - np.arange(len(hit))
            sym, word, rank = sym[stay], word[stay], rank[stay]
            touched = np.concatenate([now, now[now > 0] - 1])
            touched = touched[touched + 1 < len(sym)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self._ranks(sym[touched], sym[touched + 1])
        ids, owner = np.concatenate(done_sym), np.concatenate(done_word)
        return ids[np.argsort(owner, kind="stable")], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(data)))]

    def _encode_latin(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-cased Latin texts and the number of ids of each. Every
        distinct word is encoded once; words are told apart by a 64-bit hash."""
        joined = "\n".join(texts)
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        first, end = _word_starts(code)
        if not len(first):
            return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
        length = end - first
        with np.errstate(over="ignore"):
            place = np.arange(len(code)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(code)]))
            parts = LETTER_CODE[code] * POWER[place & 4095] * (2 * (place >> 12) + 1).astype(np.uint64)
            total = np.r_[np.uint64(0), np.cumsum(parts, dtype=np.uint64)]
            hashed = total[end] - total[first] + length.astype(np.uint64)
        _, sample, which = np.unique(hashed, return_index=True, return_inverse=True)
        ids, at = self.encode_words([joined[a:b] for a, b in zip(first[sample].tolist(), end[sample].tolist())])
        size = np.diff(at)[which]
        stop = np.cumsum(size)
        out = ids[np.repeat(at[which] - stop + size, size) + np.arange(stop[-1])]
        text_end = np.cumsum([len(t) + 1 for t in texts])
        upto = np.r_[0, stop][np.searchsorted(first, text_end)]
        return out, np.diff(np.r_[0, upto])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without added begin, end or special tokens."""
        out: list = [None] * len(texts)
        group: list[tuple[int, str]] = []
        room = CHUNK

        def flush() -> None:
            if group:
                ids, size = self._encode_latin([t for _, t in group])
                for (i, _), part in zip(group, np.split(ids, np.cumsum(size)[:-1])):
                    out[i] = part
                group.clear()

        for i, text in enumerate(texts):
            low = text.lower()  # a few capitals have small letters outside the classes
            if LATIN.fullmatch(low) and not self.special.search(text):
                group.append((i, low))
                room -= len(text) + 1
                if room <= 0:
                    flush()
                    room = CHUNK
            else:
                out[i] = self._encode_any(text)
        flush()
        return out
