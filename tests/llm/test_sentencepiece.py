"""Tests comparing encoding, decoding and token counts with the ``sentencepiece`` library."""

import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from beatbook.llm.arrays import lengths_to_offsets
from beatbook.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from beatbook.llm.piece_model import SPACE_MARK, PieceModel
from beatbook.llm.token_counts import TokenCounter, with_token_counts
from beatbook.llm.vocabularies import SENTENCEPIECE_FILE
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_random_strings,
    read_sample_texts,
    get_tokenizer_path,
)

UNIGRAM, BPE = 1, 2


def encode_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece(piece: str, score: float = 0.0, kind: int = 1) -> bytes:
    return encode_field(
        1,
        encode_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def build_synthetic_model(seed: int, model_type: int, byte_fallback: bool) -> bytes:
    """Build a model with a tiny alphabet and few distinct scores, so ties and out-of-order merges are common."""
    rng = random.Random(seed)
    alphabet = f"abc{SPACE_MARK}"
    candidate_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product(alphabet, repeat=size)
    ]
    vocab = [
        *alphabet,
        *(piece for piece in candidate_pieces if rng.random() < 1.4 / len(piece)),
    ]
    pieces = [
        encode_piece("<unk>", kind=2),
        encode_piece("<s>", kind=3),
        encode_piece("</s>", kind=3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", kind=6)
        for byte in range(256 if byte_fallback else 0)
    ]
    pieces += [encode_piece(piece, -rng.randint(1, 6)) for piece in vocab]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    normalizer_spec = encode_field(
        3, encode_field(1, b"identity") + bytes([0x18, seed % 3 > 0, 0x20, seed % 2])
    )
    return b"".join(pieces) + trainer_spec + normalizer_spec


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    batch = pa.array(texts, pa.large_string())
    expected = reference.encode(texts, num_threads=1)
    ids, offsets = PieceEncoder(model)(batch)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert TokenCounter(model)(batch)["n_tokens"].tolist() == list(map(len, expected))
    assert PieceDecoder(model)(ids, offsets).to_pylist() == [
        reference.decode(token_ids) for token_ids in expected
    ]


def test_public_bpe_model_matches_sentencepiece(small_data):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        SPACE_MARK,
        "the",
        "in",
        "g",
        "er",
        "a",
        "=",
        "-",
        ".",
        "1",
        "é",
        "日",
        "🦩",
    ]
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_random_strings(0, parts, 3_000, 25)
        + read_sample_texts(small_data)
    )
    assert_matches_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes(), texts
    )


def test_long_words_match_sentencepiece():
    texts = ["a" * 300_000, *generate_random_strings(1, list("ACGT"), 40, 3_000)]
    assert_matches_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes(), texts
    )


@pytest.mark.parametrize(
    ("model_type", "byte_fallback"), list(product([UNIGRAM, BPE], [False, True]))
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    model_type, byte_fallback
):
    for seed in range(8):
        texts = generate_random_strings(seed, [*"aaabbbcc  ", "é", "日"], 300, 45)
        assert_matches_sentencepiece(
            build_synthetic_model(seed, model_type, byte_fallback), texts
        )


def test_decoding_random_ids_matches_sentencepiece():
    model_proto = get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes()
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([4, 262, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(3_000)
    ]
    ids = np.array([token_id for token_ids in sequences for token_id in token_ids])
    decoded = PieceDecoder(PieceModel(model_proto))(
        ids, lengths_to_offsets(np.array(list(map(len, sequences))))
    )
    assert decoded.to_pylist() == list(
        map(SentencePieceProcessor(model_proto=model_proto).decode, sequences)
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            encode_piece("<mask>", kind=4) + build_synthetic_model(0, UNIGRAM, False)
        )


def test_encodes_counts_and_decodes_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, f"a{SPACE_MARK}b"]
    reference = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_FILE))
    )
    expected = [reference.encode(text or "") for text in texts]
    docs_df = create_documents_df(spark, texts, n_tokens=texts, **{"a.b": texts})

    encoded_df = encode_pieces(docs_df, check_round_trip=True)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "a.b",
        "ids",
        "round_trip",
    ]
    assert column(encoded_df, "ids") == expected
    assert column(encoded_df, "round_trip") == [True] * len(EDGE_CASE_TEXTS) + [False]
    assert column(decode_pieces(encoded_df), "text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ] + ["a b"]
    assert column(with_token_counts(docs_df), "n_tokens") == list(map(len, expected))


def test_decodes_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -5, 10**12])], "doc_id int, ids array<bigint>"
    )
    assert column(decode_pieces(df), "text") == ["", "", " ⁇ " * 3]
