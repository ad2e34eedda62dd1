"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_PER_CHUNK = 8192


def _build_translation_table(ascii_characters: str) -> bytes:
    """Build a byte table that keeps ``ascii_characters`` (lowercased) and non-ASCII bytes, and maps the rest to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in ascii_characters else SPACE
        for byte in range(256)
    ).lower()


LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit ``values``."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans using polynomial prefix sums. Spans must be in ascending order and start after offset 0."""
    size = int(ends[-1])
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(data[:size] * powers)
    inverse_powers = powers[size - starts] * pow(_HASH_BASE, -size, 1 << 64)
    return mix64((prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers)


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and replace non-ASCII punctuation and symbols with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


class TokenizedTexts:
    """A tokenized array of texts, with words indexed consecutively across all texts.

    Word i is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text t begins at byte
    ``text_starts[t]`` and has ``counts[t]`` words, indexed from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        self.bytes = np.frombuffer(self.data, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self.bytes != SPACE)) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        ends = (
            self.ends
            if prefix_bytes is None
            else np.minimum(self.ends, self.starts + prefix_bytes)
        )
        hashes = np.empty(len(ends), np.uint64)
        for chunk_start in range(0, len(ends), _WORDS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
            offset = self.starts[chunk_start] - 1
            hashes[chunk] = _hash_spans(
                self.bytes[offset:], self.starts[chunk] - offset, ends[chunk] - offset
            )
        return hashes

    def shingles(
        self, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each ``size``-word shingle that lies within a single text."""
        count = max(len(word_hashes) - size + 1, 0)
        shingle_hashes = word_hashes[:count]
        for offset in range(1, size):
            shingle_hashes = (
                shingle_hashes * _HASH_BASE + word_hashes[offset : offset + count]
            )
        shingle_starts = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return shingle_starts, shingle_hashes[shingle_starts]

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words from ``start`` to ``end`` (exclusive), joined by single spaces."""
        return (
            b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())
            if start < end
            else b""
        )
