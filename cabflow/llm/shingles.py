"""Word shingles of texts as sets of 64-bit hashes, equal on every machine."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MOST_WORDS = 500_000
PUNCTUATION = b"!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~"
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = h = xxh3_64_intdigest(word)
        return h


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()


def word_hashes(text: bytes | None, known: WordHashes) -> np.ndarray:
    """One hash per word. Words are split at ASCII white space; A-Z counts as a-z."""
    words = (text or b"").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, in text order; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = (runs ^ words[i : i + n]) * STEP
        runs ^= runs >> np.uint64(29)
    return mixed(runs)
