"""Pack tokenized documents into fixed-length sequences by concatenating and splitting.

The first pass tokenizes each partition and records every document's offset within it. Only the
per-partition totals are collected, and their prefix sums convert local offsets to global ones. The
second pass splits the token stream at multiples of the sequence length. No text or tokens are
shuffled until full sequences are assembled.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import iter_chunks, select_id_and_text, map_batches
from logtally.llm.kernels.texts import Texts, as_binary
from logtally.llm.kernels.tokenizing import get_encoder
from logtally.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
# Token IDs are stored as unsigned little-endian integers: ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    seq_len: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    ``documents`` requires ``doc_id`` and ``text``; other columns are ignored. Documents are
    concatenated in partition order, each terminated by ``end_id``, so a null or empty text yields
    only that token, and a duplicate row is packed twice. Only the last sequence can be short.
    ``tokenizer_file`` is the driver-local path of a JSON definition for the ``tokenizers`` library.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (binary, see ``ID_TYPE``).
    """
    if seq_len < 1:
        raise ValueError("a sequence needs at least one token")
    tokenized = _tokenize(select_id_and_text(documents), tokenizer_file, end_id)
    # Materialize so that both passes see the same partitions even if a task is retried.
    tokenized = materialize(tokenized, "tokens", compression="zstd")
    doc_start = F.col("part_offset") + F.col("local_offset")
    with_offsets = tokenized.join(
        F.broadcast(_partition_offsets(tokenized)), "part"
    ).withColumns({"first": doc_start, "end": doc_start + F.col("doc_tokens")})
    sequence_ids = F.expr(f"sequence(first div {seq_len:d}, (end - 1) div {seq_len:d})")
    sequence_start = F.col("sequence_id") * seq_len
    segment_start = F.greatest("first", sequence_start)
    offset_in_doc = segment_start - F.col("first")
    segment_len = F.least("end", sequence_start + seq_len) - segment_start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        segment_len.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.substring(
            "ids", offset_in_doc * ID_TYPE.itemsize + 1, segment_len * ID_TYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, seq_len: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments from ``pack_documents`` into training rows padded to ``seq_len`` tokens.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding) and ``boundaries``, which a
    trainer can use to mask cross-document attention.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, seq_len * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    # Broadcast the tokenizer: its vocabulary has a fixed size, and executors may not have the file.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_json = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_offset = 0
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            tokens = (
                get_encoder(tokenizer_json.value)
                .encode(chunk["text"])
                .closed_by(end_id)
            )
            id_bytes = tokens.symbols.astype(ID_TYPE, copy=False).view(np.uint8)
            ids = as_binary(Texts(id_bytes, tokens.offsets * ID_TYPE.itemsize))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "local_offset": chunk_offset + tokens.offsets[:-1],
                    "doc_tokens": np.diff(tokens.offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )
            chunk_offset += tokens.offsets[-1]

    schema = "doc_id bigint, local_offset bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, tokenize_partition, schema).withColumn(
        "part", F.spark_partition_id()
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return one row per partition with its global starting token offset."""
    token_counts = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    offsets = list(accumulate(token_counts.values(), initial=0))[:-1]
    table = pa.table(
        {
            "part": pa.array(token_counts, pa.int32()),
            "part_offset": pa.array(offsets, pa.int64()),
        }
    )
    return tokenized.sparkSession.createDataFrame(table)
