"""Finding where documents share runs of words with a few given texts.

The given texts' windows of ``k`` words form an inverted index. Documents are turned into
word numbers of the index's vocabulary, so almost all of their windows drop out at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
FOLD = _PLAIN.lower()  # one byte for each byte: small letters, ASCII punctuation as blanks
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


class WindowIndex:
    """Windows of ``k`` words of ``texts``; ``chosen`` may thin out the hashes of one text."""

    def __init__(self, texts: list[list[bytes]], k: int, chosen=None):
        self.k, self.vocabulary = k, _Vocabulary()
        for words in texts:
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary))
        self.numbers = [[self.vocabulary[w] for w in words] for words in texts]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, numbers in enumerate(self.numbers):
            hashes = self._hashes(np.array(numbers, np.int64))
            for place in range(len(hashes)) if chosen is None else chosen(hashes):
                self.places[int(hashes[place])].append((t, int(place)))
        self.known = np.array(sorted(self.places), np.uint64)

    def _hashes(self, numbers: np.ndarray) -> np.ndarray:
        total = np.zeros(max(0, len(numbers) - self.k + 1), np.uint64)
        for j in range(self.k if len(total) else 0):
            total = (total ^ (total >> np.uint64(31))) * _MIX + numbers[j : j + len(total)].astype(np.uint64)
        return total

    def shared(self, texts: list[bytes]) -> Iterator[tuple[int, list[int], list[tuple[int, int, int]]]]:
        """For each text with a shared window: its number, its words as numbers (-1: not in the
        index), and ``place, given text, place there`` of every window."""
        if not len(self.known):
            return
        number = self.vocabulary.__getitem__
        for i, text in enumerate(texts):
            numbers = np.fromiter(map(number, words_of(text)), np.int64)
            inside = np.r_[0, (numbers >= 0).cumsum()]
            at = np.flatnonzero(inside[self.k :] - inside[: -self.k] == self.k)
            if not len(at):
                continue
            hashes = self._hashes(numbers)[at]
            slot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            found = self.known[slot] == hashes
            hits = [
                (place, t, there)
                for place, h in zip(at[found].tolist(), hashes[found].tolist())
                for t, there in self.places[h]
            ]
            if hits:
                yield i, numbers.tolist(), hits
