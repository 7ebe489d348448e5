"""Count and rank the letter n-grams of texts, for n from 1 to 3."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from logtally.llm.kernels.arrays import concat_ranges, run_offsets
from logtally.llm.kernels.texts import (
    SPACE,
    all_characters,
    decode_strings,
    to_padded_code_points,
)

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts per group of texts, sorted by group and n-gram.

    Each n-gram is encoded by packing its code points into one integer, so there are no collisions.
    """

    groups: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    def most_frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's top n-grams as (group, n-gram, 0-based rank); smaller ones win ties."""
        total = len(self.counts)
        max_count = int(self.counts.max(initial=0))
        sort_keys = np.sort(
            (self.groups * max_count + max_count - self.counts) * total
            + np.arange(total)
        )
        ranks = concat_ranges(0, np.bincount(self.groups))
        top_indices = sort_keys[ranks < limit] % max(total, 1)
        return self.groups[top_indices], self.grams[top_indices], ranks[ranks < limit]


def count_ngrams(texts: pa.Array, groups: np.ndarray) -> NgramCounts:
    """Count the n-grams of lowercased, space-padded words. Words consist of letters only."""
    padded = to_padded_code_points(decode_strings(texts))
    code_points = np.flatnonzero(np.bincount(padded.symbols, minlength=SPACE + 1))
    # Dictionary-encode only the letters present to keep the keys small and the sort fast.
    alphabet = np.union1d([0, SPACE], _lowercase_letter_table()[code_points])
    radix, space_id = len(alphabet), 1
    key_type = np.uint32 if (int(groups.max()) + 1) * radix**3 < 2**32 else np.uint64
    letter_ids = np.zeros(code_points[-1] + 1, key_type)
    letter_ids[code_points] = np.searchsorted(
        alphabet, _lowercase_letter_table()[code_points]
    )

    letters = np.append(np.full(2, space_id, key_type), letter_ids.take(padded.symbols))
    third_last = letters[:-2]
    second_last = letters[1:-1]
    last = letters[2:]
    unigrams = (
        np.repeat((groups * radix**3).astype(key_type), np.diff(padded.offsets)) + last
    )
    bigrams = unigrams + second_last * radix
    trigrams = bigrams + third_last * radix**2
    ends_in_word = last != space_id
    follows_letter = second_last != space_id
    keys = [
        unigrams[ends_in_word],
        bigrams[ends_in_word | follows_letter],
        trigrams[follows_letter],
    ]
    keys = np.sort(np.concatenate(keys))

    runs = run_offsets(keys)
    quotient, grams = keys[runs[:-1]], 0
    for position in range(3):
        quotient, letter_id = np.divmod(quotient, key_type(radix))
        grams |= alphabet.take(letter_id) << position * _CODE_POINT_BITS
    return NgramCounts(quotient.astype(np.int64), grams, np.diff(runs))


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all else to a space."""
    characters = all_characters()
    table = np.where(
        np.strings.isalpha(characters),
        np.arange(len(characters), dtype=np.int32),
        SPACE,
    )
    capitals = np.flatnonzero(np.strings.istitle(characters) & (table != SPACE))
    table[capitals] = [ord(chr(capital).lower()[0]) for capital in capitals.tolist()]
    return table
