"""Hashes of words for Python steps."""

from __future__ import annotations

import xxhash


class WordHashes(dict):
    """64-bit hashes of words met so far, the same in every process; emptied when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value
