"""Byte-pair merging of many words at once on ragged NumPy arrays.

All words of a batch lie behind one another in one array of symbols.  Each step looks up
the rank of every adjacent pair, finds the lowest rank within each word and merges that
pair everywhere in the word, so the number of steps is that of the deepest word and not
the sum over all words.  A word without a mergeable pair leaves the batch.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

NO_RANK = np.int64(1 << 40)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Vocabulary and merge ranks of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = model.get("end_of_word_suffix") or ""
        letters = _byte_characters()
        self.first = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.uint64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._build(keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _build(self, keys: np.ndarray) -> None:
        """An open-addressing table from pairs to ranks; an empty slot has rank ``NO_RANK``."""
        size = 1 << _SLOT_BITS
        self._keys = np.zeros(size + 64, np.uint64)
        self._ranks = np.full(size + 64, NO_RANK, np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist(), strict=True)):
            while self._ranks[slot] != NO_RANK and self._keys[slot] != key:
                slot += 1
            if self._ranks[slot] == NO_RANK:
                self._keys[slot], self._ranks[slot] = key, rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slot(keys)
        found = self._ranks[slots]
        open_ = np.flatnonzero((found != NO_RANK) & (self._keys[slots] != keys))
        while len(open_):
            slots[open_] += 1
            at = slots[open_]
            found[open_] = self._ranks[at]
            open_ = open_[(found[open_] != NO_RANK) & (self._keys[at] != keys[open_])]
        return found

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words behind one another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.first[text]
        word = np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[text[ends]]
        done_symbols, done_words = [], []
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            inside = np.flatnonzero(word[:-1] == word[1:])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            live = np.repeat(lowest < NO_RANK, lengths)
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
            hit = live & (rank == np.repeat(lowest, lengths))
            at = np.flatnonzero(hit)
            if len(at) > 1 and (np.diff(at) == 1).any():
                # A pair of equal symbols can overlap itself: keep every second one, from the left.
                runs = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                place = np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))
                at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            live[at + 1] = False
            symbols, word = symbols[live], word[live]
        if not done_words:
            return symbols, np.zeros(len(words), np.int64)
        order = np.argsort(np.concatenate(done_words), kind="stable")
        counts = np.bincount(np.concatenate(done_words), minlength=len(words))
        return np.concatenate(done_symbols)[order], counts


@lru_cache(maxsize=4)
def merge_table(path: str) -> MergeTable:
    """The table of a tokenizer file, built once per Python process."""
    return MergeTable(path)
