"""Batch tokenization that caches token ids per word when doing so cannot change the result."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logtally.llm.kernels.arrays import lengths_to_offsets, segment_ids, concat_ranges
from logtally.llm.kernels.hashing import mix
from logtally.llm.kernels.texts import (
    SPACE,
    Texts,
    as_binary,
    decode_strings,
    is_word_byte,
    to_utf8,
)
from logtally.llm.kernels.worker_memory import get_or_build

# Fixed-size word cache. Each slot holds a word shorter than _SLOT_BYTES with up to _SLOT_IDS ids.
MEMO_SLOTS = 2**20
_SLOT_BYTES = 24
_SLOT_IDS = 10

_WORDS_PER_CALL = 256


class Encoder:
    """Batch encoder that matches ``tokenizer.encode(text, add_special_tokens=False)`` on full texts.

    Byte-level BPE tokens never cross a word boundary. For those tokenizers, texts are split into
    words, and only the words missing from a fixed-size cache are tokenized.
    """

    def __init__(self, tokenizer_json: str):
        self._by_word = _splits_between_words(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's per-thread cache, which duplicates ours and outlives the tokenizer.
        if self._by_word and hasattr(model := self._tokenizer.model, "_resize_cache"):
            model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._keys = np.zeros((MEMO_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (MEMO_SLOTS, _SLOT_IDS), np.min_scalar_type(len(self._token_bytes))
        )
        self._counts = np.zeros(MEMO_SLOTS, np.int8)

    def encode(self, column: pa.Array) -> Texts:
        """Tokenize a column, returning ``Texts`` whose symbols are token ids."""
        if not self._by_word:
            return self._tokenize(decode_strings(column), is_pretokenized=False)
        texts = to_utf8(column)
        boundaries = _word_boundaries(texts)
        words = as_binary(Texts(texts.symbols, boundaries)).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        starts = encoded.offsets[indices]
        counts = np.diff(encoded.offsets)[indices]
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        return Texts(encoded.symbols[concat_ranges(starts, counts)], offsets)

    def _encode_words(self, words: pa.Array) -> Texts:
        """Return the token ids of distinct words. A newly cached word evicts its slot's entry."""
        keys, key_fits = _cache_keys(to_utf8(words))
        slots = sum(mix(part, seed) for seed, part in enumerate(keys.T)) % MEMO_SLOTS
        is_cached = key_fits & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        encoded_misses = self._tokenize_words(decode_strings(words.take(misses)))

        counts = self._counts[slots].astype(np.int64)
        counts[misses] = np.diff(encoded_misses.offsets)
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.uint32)
        ids[concat_ranges(offsets[misses], counts[misses])] = encoded_misses.symbols
        id_mask = np.arange(_SLOT_IDS) < counts[hits, None]
        ids[concat_ranges(offsets[hits], counts[hits])] = self._ids[slots[hits]][
            id_mask
        ]

        cacheable = misses[key_fits[misses] & (counts[misses] <= _SLOT_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = ids.take(
            offsets[to_cache, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        return Texts(ids, offsets)

    def _tokenize_words(self, words: list[str]) -> Texts:
        """Tokenize words in batches, then recover per-word offsets from the token byte lengths."""
        batches = [
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = self._tokenize(batches, is_pretokenized=True).symbols
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return Texts(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _tokenize(self, inputs: list, is_pretokenized: bool) -> Texts:
        encodings = self._tokenizer.encode_batch_fast(inputs, is_pretokenized, False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Texts(ids, lengths_to_offsets([len(encoding) for encoding in encodings]))


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return one encoder per Python worker and step, so its cache is reused across tasks."""
    return get_or_build(Encoder, tokenizer_json)


def _splits_between_words(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    added_texts = to_utf8(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and len(_word_boundaries(added_texts)) == len(added_texts.offsets)
    )


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Find offsets where a text ends, ASCII whitespace starts, or ``,`` or ``.`` follows a-z."""
    before = texts.symbols[:-1]
    after = texts.symbols[1:]
    is_boundary = np.zeros(len(texts.symbols) + 1, bool)
    is_boundary[1:-1] = (before > SPACE) & ~is_word_byte(after)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= before != 0xC2
    is_boundary[3:] &= (before[:-1] < 0xE1) | (before[:-1] > 0xE3)
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_boundary[1:-1] |= (before >= ord("a")) & (before <= ord("z")) & is_punctuation
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _cache_keys(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width key of each word's bytes and length, and a mask of the words that fit."""
    lengths = np.diff(words.offsets)
    lengths[lengths >= _SLOT_BYTES] = 0
    keys = np.zeros((len(lengths), _SLOT_BYTES), np.uint8)
    keys[segment_ids(lengths), concat_ranges(0, lengths)] = words.symbols[
        concat_ranges(words.offsets[:-1], lengths)
    ]
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths > 0
