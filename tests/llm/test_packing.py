"""Tests that sequence packing preserves the exact token IDs of every document."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtally.llm import jobs
from logtally.llm.kernels import tokenizing
from logtally.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    random_text,
    read_document_texts,
    texts_with_duplicates,
)
from tests.support import collect_dicts

FRAGMENTS = [*"ab1.,'sé日😀 \n\t\r\x0b\x00\x1c\x85\xa0   　", "<|endoftext|>", "  "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


def assert_encodes_like(tokenizer, encoder, texts):
    tokens = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        list(ids) for ids in np.split(tokens.symbols, tokens.offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=400, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_tokenization_matches_reference_tokenizer(tokenizer, texts):
    encoder = tokenizing.get_encoder(
        Path(jobs.default_tokenizer()).read_text(encoding="utf-8")
    )
    assert_encodes_like(tokenizer, encoder, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_handles_full_cache_and_other_tokenizer_types(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 50)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = tokenizing.Encoder(path.read_text(encoding="utf-8"))
    for seed in (1, 2, 1):
        assert_encodes_like(
            Tokenizer.from_file(str(path)), encoder, [random_text(seed, 400), "", "A b"]
        )


@pytest.mark.parametrize("length", [1024, 37])
def test_sequences_contain_every_token_exactly_once(
    spark, as_if_huge, tokenizer, length
):
    texts = assign_doc_ids(texts_with_duplicates())
    pieces_df = pack_documents(
        documents(spark, texts), jobs.default_tokenizer(), length, end_id=9
    )
    sequences = collect_dicts(
        assemble_sequences(pieces_df, length, pad_id=70_000).orderBy("sequence_id")
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {length}

    unpacked = defaultdict(list)
    for row in sequences:
        ids = np.frombuffer(row["ids"], ID_TYPE).tolist()
        offset = 0
        for piece in row["boundaries"]:
            assert (piece["offset"], piece["start"]) == (
                offset,
                len(unpacked[piece["doc_id"]]),
            )
            unpacked[piece["doc_id"]] += ids[
                offset : (offset := offset + piece["length"])
            ]
        assert ids[offset:] == [70_000] * (length - row["n_tokens"])
    assert unpacked == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for doc_id, text in texts.items()
    }


def test_duplicate_row_is_packed_twice(spark):
    docs_df = documents(spark, {1: "a b c"})
    pieces = collect_dicts(
        pack_documents(docs_df.union(docs_df), jobs.default_tokenizer(), 4)
    )
    assert sorted((row["sequence_id"], row["length"]) for row in pieces) == [
        (0, 4),
        (1, 4),
    ]


def test_job_on_sample_corpus(spark, sample_dir, tokenizer):
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    position = 0
    for piece in collect_dicts(
        jobs.packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset")
    ):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 1024)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)
        position += piece["length"]
    assert position == sum(map(len, tokens_by_doc.values()))
