"""Deduplicate passages using super-k-mer partitioning, keeping the first occurrence.

Consecutive word windows that share a minimiser are shuffled to its bucket as one packed string (see
``super_kmers``). Each bucket dictionary-encodes the words, sorts the encoded windows and flags every
occurrence after the first as a duplicate. Matching is exact, so hash collisions cannot affect it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.llm import super_kmers
from logtally.llm.batches import select_id_and_text, map_chunks
from logtally.llm.kernels import arrays
from logtally.llm.kernels.texts import as_binary, is_word_byte, split_words, to_utf8

WINDOW_WORDS = 20

_SEED_WORDS = 4
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: int, end: int>>, text string"
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    ``documents`` requires ``doc_id`` and ``text``; other columns are ignored. Duplicate rows count
    as one document and each get the same result. Words are split on ASCII whitespace and compared
    without normalization. Earlier means a smaller ``doc_id`` or a smaller offset in the same
    document, so the first of several identical documents stays intact.

    Returns, per document, ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    half-open word offsets, and the remaining ``text``. Words are removed with their trailing
    whitespace; all other whitespace is preserved. Null text is treated as empty, and text shorter
    than a window is unchanged.
    """
    return map_chunks(
        _mark_repeated_spans(select_id_and_text(documents), window_words),
        _remove_word_spans,
        _RESULT_SCHEMA,
    )


def dedupe_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all other columns.

    Documents that lose all their words are dropped. Those that lose none are unchanged, even if
    their text is null.
    """
    passthrough = F.struct("*").withField("text", F.col("text").isNotNull())
    texts = select_id_and_text(documents, passthrough.alias("others"))
    deduped = map_chunks(
        _mark_repeated_spans(texts, window_words),
        lambda chunk: _remove_word_spans(chunk).append_column(
            "others", chunk["others"]
        ),
        StructType.fromDDL(_RESULT_SCHEMA).add(
            "others", texts.schema["others"].dataType
        ),
    )
    is_fully_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    restored_row = F.col("others").withField(
        "text", F.when(F.col("others.text"), F.col("text"))
    )
    return (
        deduped.filter(~is_fully_removed)
        .select(restored_row.alias("document"))
        .select("document.*")
    )


def _mark_repeated_spans(texts: DataFrame, window_words: int) -> DataFrame:
    search = super_kmers.WindowSearch(
        split=split_words,
        window=window_words,
        seed=min(_SEED_WORDS, (window_words + 1) // 2),
        keep_first=True,
        repeated_windows=_flag_duplicate_windows,
    )
    return super_kmers.with_repeated_spans(texts, search)


def _flag_duplicate_windows(pieces: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask of windows that duplicate an earlier one, in the row order of ``pieces``."""
    words = split_words(pieces["text"])
    encoded = as_binary(words.spellings).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    itemsize = word_ids.itemsize
    window_keys = np.ndarray(
        len(word_ids) - window + 1, f"S{window * itemsize}", word_ids, strides=itemsize
    )
    window_keys = window_keys[
        arrays.concat_ranges(words.offsets[:-1], pieces["windows"].to_numpy())
    ]
    order = np.argsort(window_keys, kind="stable")
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~arrays.is_run_start(window_keys[order])
    return is_duplicate


def _remove_word_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = to_utf8(chunk["text"])
    in_word = is_word_byte(texts.symbols)
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[texts.offsets] = True
    word_starts = np.flatnonzero(np.append(in_word, True) & follows_boundary)
    first_word_idx = np.searchsorted(word_starts, texts.offsets)

    rows, starts, ends = super_kmers.merged_spans(chunk["spans"])
    end_bytes = np.minimum(
        word_starts[first_word_idx[rows] + ends], texts.offsets[rows + 1]
    )
    deduped_texts = super_kmers.remove_spans(
        texts, word_starts[first_word_idx[rows] + starts], end_bytes
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(first_word_idx),
            "n_removed": np.bincount(rows, ends - starts, len(chunk)).astype(np.int64),
            "spans": super_kmers.to_span_lists(rows, starts, ends, len(chunk)),
            "text": as_binary(deduped_texts).cast(pa.binary()).view(pa.string()),
        }
    )
