"""Tests for matrix BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, physical_plan, with_extra_columns
from tillstream.llm import bpe, plans


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(plans.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.VOCABULARY_FILE), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u3000'sStrevmld1½.é\u0301中😀\x00",
    "'ll",
    "'re",
    "  ",
    " the",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=8))
def test_matches_tiktoken_at_pretokenization_boundaries(
    vocabulary, expected_ids, texts
):
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_matches_tiktoken_across_basic_multilingual_plane(vocabulary, expected_ids):
    texts = [
        f"{char}'s  {char}1"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_matches_tiktoken_for_all_length_buckets_and_oversized_pieces(
    vocabulary, expected_ids
):
    rng = random.Random(1)
    lengths = [*range(1, 40), 63, 64, 65, 128, 129, 511, 512, 513, 20_000]
    alphabets = ["a", "thein", "=-", "é中"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    texts.append("<|endoftext|>")
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_equal_ranks_merge_left_to_right():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    assert encode_texts(bpe.Vocabulary(ranks), ["aaaaa"]) == [[256, 256, ord("a")]]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="byte 0"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(odd_docs, vocabulary, expected_ids, packed):
    docs = with_extra_columns(odd_docs, "n_tokens", "_record", "decoded")
    rows = bpe.decode(bpe.encode(docs, vocabulary, packed=packed), vocabulary).collect()
    assert [bytes(row.decoded) for row in rows] == [
        (row[1] or "").encode() for row in EDGE_CASE_ROWS
    ]
    assert [row.n_tokens for row in rows] == [
        len(expected_ids(row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    assert {(row["_record"], row["a.b"]) for row in rows} == {("mine", "mine")}


def test_invalid_token_ids_decode_to_null(spark, vocabulary, expected_ids):
    id_lists = [None, [None], [-1], [10**6], [], expected_ids("ok")]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()]
    assert decoded == [None] * 4 + [b"", b"ok"]
    truncated_df = spark.sql("SELECT X'010000' AS token_ids")
    assert bpe.decode(truncated_df, vocabulary).first().decoded is None


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []


def test_corpus_digests_match_reference_in_single_udf_pass(
    spark, corpus_dir, corpus, expected_ids
):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    result = plans.token_round_trip(spark, corpus_dir)
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert sorted(map(tuple, result.collect())) == sorted(
        map(build_expected_row, corpus)
    )
