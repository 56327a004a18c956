import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from beatbook.llm import queries
from beatbook.llm.planes import PlaneCodec, from_planes, to_planes
from beatbook.llm.text_encoder import TextEncoder
from beatbook.llm.token_files import read_documents, read_range, write_tokens
from beatbook.llm.vocabularies import BYTE_BPE_FILE
from tests.compare import collect_dicts, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_strings,
    read_sample_table,
    get_tokenizer_path,
)


def encode_with_reference_tokenizer(
    texts: list, name: str = BYTE_BPE_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("largest", [0, 1, 255, 256, 50_256, 2**32 - 1, 2**64 - 1])
def test_plane_encoding_round_trips(bits, largest):
    values = np.random.default_rng(0).integers(
        0, largest, 1_000, np.uint64, endpoint=True
    )
    codec = PlaneCodec(bits)
    assert (codec.unpack(codec.pack(values)) == values).all()
    assert (from_planes(to_planes(values)) == values).all()


def test_corrupted_plane_raises_error():
    frame = bytearray(PlaneCodec().pack(np.arange(200))[0])
    frame[len(frame) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec().unpack([frame])


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    parts = [*"   \n\t\x1c\xa0\N{EM SPACE}é日1.'\r\x00\n", "the", "'s", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_strings(
        0, parts, 20_000, 14
    )
    ids, offsets = TextEncoder(get_tokenizer_path(name).read_bytes())(
        pa.array(texts, pa.large_string())
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, name)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_writes_documents_in_key_order(spark, tmp_path, set_conf, plane_bits):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids = [7 - 3 * i for i in range(len(EDGE_CASE_TEXTS))]
    output_dir = str(tmp_path / "tokens")
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, doc_ids, shard=doc_ids, start=doc_ids
    )
    write_tokens(
        docs_df, output_dir, chunk_ids=64, plane_bits=plane_bits, end_id=70_000
    )

    expected = [
        [*ids, 70_000]
        for ids in reversed(encode_with_reference_tokenizer(EDGE_CASE_TEXTS))
    ]
    rows = sorted(
        collect_dicts(read_documents(spark, output_dir)), key=lambda row: row["doc_id"]
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected))][:-1]

    stream = [token_id for ids in expected for token_id in ids]
    for start, stop in [
        (64, 128),
        (63, len(stream) - 3),
        (5, 5),
        (len(stream) - 1, len(stream) + 9),
    ]:
        parts = sorted(collect_tuples(read_range(spark, output_dir, start, stop)))
        assert [token_id for _, ids in parts for token_id in ids] == stream[start:stop]


def test_writes_all_rows_with_null_and_duplicate_keys(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, ["b b", "a", "c c c", "a"], [1, 1, None, 1]),
        str(tmp_path / "tokens"),
    )
    df = read_documents(spark, str(tmp_path / "tokens")).select(
        "start", "doc_id", "n_tokens"
    )
    assert sorted(collect_tuples(df)) == [(0, None, 4), (4, 1, 2), (6, 1, 2), (8, 1, 3)]


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "segments").mkdir()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(create_documents_df(spark, ["a"]), str(tmp_path))


def test_query_returns_offset_and_checksum_per_document(spark, small_data):
    docs = sorted(
        read_sample_table(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs,
        encode_with_reference_tokenizer([doc["text"] for doc in docs]),
        strict=True,
    ):
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert (
        sorted(collect_tuples(queries.stored_token_ids(spark, small_data))) == expected
    )
