"""Serialize text pieces and their source metadata into one compressed row (parcel) per bucket."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from logtally.llm.kernels.arrays import lengths_to_offsets, run_offsets
from logtally.llm.kernels.texts import Texts, as_binary, to_utf8

PARCEL_SCHEMA = "bucket int, headers binary, texts binary"

# Metadata serialized with each piece. Only the piece's size is added, to keep the overhead low
# for single-piece parcels, which are the norm when there are millions of buckets.
HEADER_FIELDS = {
    "minimiser": "<u4",
    "anchor": "<i4",
    "doc_id": "<i8",
    "start": "<i4",
    "windows": "<i4",
}
_HEADER = np.dtype([*HEADER_FIELDS.items(), ("size", "<i4")])


def pack(pieces: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize pieces, already sorted by ``buckets``, into parcels. Null texts become empty."""
    texts = to_utf8(pieces["text"])
    offsets = run_offsets(buckets)
    fields = [pieces[name].to_numpy() for name in HEADER_FIELDS]
    headers = np.rec.fromarrays([*fields, np.diff(texts.offsets)], dtype=_HEADER)
    compress = zstandard.ZstdCompressor(level=5).compress

    def compress_segments(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array(map(compress, np.split(content, bounds[1:-1])), pa.binary())

    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "headers": compress_segments(
                np.frombuffer(headers, np.uint8), offsets * _HEADER.itemsize
            ),
            "texts": compress_segments(texts.symbols, texts.offsets[offsets]),
        }
    )


def unpack(parcels: Iterable[dict], batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Deserialize parcels into batches of pieces, each of roughly ``batch_bytes`` bytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    headers, texts = bytearray(), bytearray()
    for parcel in parcels:
        headers += decompress(parcel["headers"])
        texts += decompress(parcel["texts"])
        if len(headers) + len(texts) >= batch_bytes:
            yield _build_piece_batch(headers, texts)
            headers, texts = bytearray(), bytearray()
    yield _build_piece_batch(headers, texts)


def _build_piece_batch(headers: bytearray, texts: bytearray) -> pa.RecordBatch:
    fields = np.frombuffer(headers, _HEADER)
    text_array = as_binary(
        Texts(np.frombuffer(texts, np.uint8), lengths_to_offsets(fields["size"]))
    )
    return pa.record_batch(
        {name: fields[name] for name in HEADER_FIELDS} | {"text": text_array}
    )
