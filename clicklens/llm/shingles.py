"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
REMEMBERED_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well-spread bits


class WordHashes(dict):
    """Hash of each word; remembers the words of a task up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text with fewer words gives its whole sequence as one shingle; without words the set
    is empty.
    """
    # bytes.lower() and bytes.split() know ASCII letters and white space only, as wanted
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if len(found) < size:
        return hashes[:0] if not found else np.array([xxhash.xxh3_64_intdigest(b"short " + b" ".join(found))], np.uint64)
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = total * MIX + hashes[k : len(hashes) - size + 1 + k]
    total ^= total >> np.uint64(29)
    total *= MIX
    total ^= total >> np.uint64(32)
    return np.unique(total)
