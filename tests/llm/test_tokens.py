"""Test token files and SentencePiece IDs against the reference libraries run on full texts."""

import hashlib
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gavel.llm import queries
from gavel.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from gavel.llm.token_files import TextEncoder, read_token_files, write_token_files
from gavel.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    sort_rows,
    write_tables,
)
from tests.rows import read_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_PATH = TOKENIZER_DIR / queries.BYTE_TOKENIZER
PIECE_PATH = TOKENIZER_DIR / queries.PIECE_MODEL
TOKENIZER = Tokenizer.from_file(str(BYTE_PATH))
SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(model_file=str(PIECE_PATH))

FRAGMENTS = st.sampled_from(
    [*"  \n\t\u00a0\u2003▁'stheé1.漢😀", " the", "<|endoftext|>", "a" * 50]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=30).map("".join) | st.text(), max_size=5)


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(PIECE_PATH.read_bytes())


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(BYTE_PATH.read_bytes())


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str | None]:
    corpus_texts = {
        row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")
    }
    return corpus_texts | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 150_000)], -50)
    )


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        documents=create_documents_df(spark, texts.items()),
    )


def byte_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(TEXTS)
def test_bpe_merges_match_sentencepiece(codec, batch):
    encoded = codec.encode(pa.array(batch, pa.string()), verify=False)
    assert encoded.to_pylist() == [
        SENTENCEPIECE_PROCESSOR.encode(text) for text in batch
    ]


@settings(deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(byte_ids, batch))


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("gavel.llm.token_files._CACHED_WORDS", 3)
    encoder = TextEncoder(BYTE_PATH.read_bytes())
    text = generate_prose(0, 50)
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == byte_ids(text)


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = TOKENIZER_DIR / "word_bpe_49k.json"
    text = "Two  WORDS, and more"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert (
        TextEncoder(path.read_bytes()).encode(pa.array([text]))[0].tolist() == expected
    )


def test_verification_rejects_incorrect_merges(monkeypatch):
    codec = PieceCodec(PIECE_PATH.read_bytes())
    monkeypatch.setattr(
        codec._agenda, "_entries", lambda left, _: np.full(left.shape, -1)
    )
    with pytest.raises(ValueError, match="differ from the library"):
        codec.encode(pa.array(["the"]))


def test_round_trip_report_matches_sentencepiece(spark, data_dir, texts):
    encoded = {
        doc_id: SENTENCEPIECE_PROCESSOR.encode(text or "")
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(SENTENCEPIECE_PROCESSOR.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert sort_rows(queries.piece_round_trips(spark, data_dir)) == sort_rows(expected)


def test_decoding_pieces_restores_original_text(spark):
    model_path = str(PIECE_PATH)
    rows = [
        (None, "no id"),
        *((1, text) for text in EDGE_CASE_TEXTS * 2 if "▁" not in (text or "")),
    ]
    decoded_df = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), model_path), model_path
    )
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    null_ids_df = create_small_df(
        spark, [(1, None), (2, [None, 272])], "doc_id int, ids array<bigint>"
    )
    assert sort_rows(decode_pieces(null_ids_df, model_path)) == [(1, ""), (2, "the")]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_token_file_index_matches_reference_tokenizer(spark, data_dir, texts):
    expected, offset = [], 0
    for doc_id in sorted(texts):
        ids = np.array([*byte_ids(texts[doc_id]), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sort_rows(queries.token_file_index(spark, data_dir)) == sort_rows(expected)


def test_memory_mapped_shards_form_contiguous_token_stream(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gavel.operators.ordered._MIN_SLICE_ROWS", 1)
    rows = [
        (None, "no id"),
        (0, "a"),
        (0, "a"),
        (0, "b"),
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    write_token_files(
        create_documents_df(spark, [(1, "an earlier run")]),
        str(BYTE_PATH),
        str(tmp_path),
        7,
    )
    write_token_files(
        create_documents_df(spark, rows[::-1]), str(BYTE_PATH), str(tmp_path), 7
    )

    shards = json.loads((tmp_path / "manifest.json").read_text())["shards"]
    token_stream, end_offsets = [], []
    for shard in shards:
        assert shard["base"] == len(token_stream)
        end_offsets += (
            shard["base"] + np.memmap(tmp_path / f"{shard['name']}.idx", "<u8")[1:]
        ).tolist()
        token_stream += np.memmap(
            tmp_path / f"{shard['name']}.bin", shard["dtype"]
        ).tolist()
    expected = [[*byte_ids(text), 7] for _, text in rows]
    assert len(shards) > 2 and token_stream == sum(expected, [])
    assert end_offsets == np.cumsum(list(map(len, expected))).tolist()
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(BYTE_PATH), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
