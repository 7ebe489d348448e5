"""Text batches stored as flat arrays of bytes, code points or words. Nulls are treated as empty."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logtally.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from logtally.llm.kernels.hashing import PrefixHashes, mix

SPACE = 0x20


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""

    symbols: np.ndarray
    offsets: np.ndarray

    def values(self) -> np.ndarray:
        """Return one integer per element indexed by ``offsets``; equal elements get equal values."""
        return self.symbols

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each ``[start, end)`` slice."""
        min_start = starts.min(initial=len(self.symbols))
        content = self.symbols[min_start : ends.max(initial=0)].tobytes()
        spans = zip((starts - min_start).tolist(), (ends - min_start).tolist())
        return [content[start:end] for start, end in spans]

    def closed_by(self, terminator: int) -> "Texts":
        """Return a copy with ``terminator`` appended to each text."""
        offsets = self.offsets + np.arange(len(self.offsets))
        return Texts(np.insert(self.symbols, self.offsets[1:], terminator), offsets)


@dataclass(frozen=True)
class Words:
    """Texts split into space-terminated words. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    spellings: Texts
    offsets: np.ndarray

    def values(self) -> np.ndarray:
        """Return the hash of each word."""
        bounds = self.spellings.offsets
        return mix(PrefixHashes(self.spellings.symbols).of(bounds[:-1], bounds[1:]))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return each ``[start, end)`` range of words as one byte string."""
        return self.spellings.cut(
            self.spellings.offsets[starts], self.spellings.offsets[ends]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of all ``size``-word shingles, and the count per text.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
        starts = concat_ranges(self.offsets[:-1], counts)
        return starts, starts + np.repeat(np.minimum(lengths, size), counts), counts

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle and the shingle count per text."""
        starts, ends, counts = self.shingles(size)
        return mix(PrefixHashes(self.values()).of(starts, ends)), counts


def to_utf8(column: pa.Array) -> Texts:
    """Convert a string or binary column to a flat byte array with offsets."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    symbols = np.frombuffer(content or b"", np.uint8)
    return Texts(symbols[offsets[0] : offsets[-1]], offsets - offsets[0])


def as_binary(texts: Texts) -> pa.Array:
    """Convert texts to an Arrow binary array without copying. The inverse of ``to_utf8``."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.symbols)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts.offsets) - 1, buffers)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a string or binary column, replacing invalid UTF-8 with U+FFFD."""
    texts = to_utf8(column)
    contents = texts.cut(texts.offsets[:-1], texts.offsets[1:])
    return [content.decode(errors="replace") for content in contents]


def to_padded_code_points(strings: Sequence[str]) -> Texts:
    """Convert strings to code points, appending a space to each string."""
    symbols = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return Texts(symbols, lengths_to_offsets([len(string) + 1 for string in strings]))


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables with ``numpy.strings``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def is_word_byte(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09 to 0x0D)."""
    return (symbols != SPACE) & ((symbols < 0x09) | (symbols > 0x0D))


def split_words_by_mask(padded: Texts, in_word: np.ndarray) -> Words:
    """Split texts into runs of ``in_word`` symbols. Each text must end with a non-word symbol."""
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    symbols = np.where(in_word, padded.symbols, SPACE)[keep_mask]
    bounds = np.append(0, np.flatnonzero(symbols == SPACE) + 1)
    offsets = np.searchsorted(np.flatnonzero(keep_mask & ~in_word), padded.offsets)
    return Words(Texts(symbols, bounds), offsets)


def split_words(column: pa.Array) -> Words:
    """Split a string or binary column on ASCII whitespace, leaving the words unchanged."""
    padded = to_utf8(column).closed_by(SPACE)
    return split_words_by_mask(padded, is_word_byte(padded.symbols))
