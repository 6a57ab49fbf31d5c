"""Hashes of words for feature slots."""

from __future__ import annotations

from zlib import crc32

CACHED_WORDS = 200_000


class WordHashes(dict):
    """CRC-32 of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "surrogatepass"))
        return value
