import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from corpus_rows import not_utf8, random_text, table, make_texts_df
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewright.llm import bpe
from candlewright.llm.perfect_hash import PerfectHash
from candlewright.llm.queries import VOCABULARY_FILE

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer.from_file(path), reference


def assert_same_tokens(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0'stlé٣1.字😀\x00", max_size=40), max_size=5))
def test_tokens_match_tiktoken(tokenizers, texts):
    assert_same_tokens(tokenizers, texts)


def test_long_texts_and_pre_tokens_match_tiktoken_with_small_cache(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2_000)
    monkeypatch.setattr(bpe, "_PIECE_BYTES", 5_000)
    rng = random.Random(1)
    texts = [random_text(rng, n_words) for n_words in (500, 0, 500, 30_000, 500)]
    assert_same_tokens(
        tokenizers, [*texts, "a" * 20_001, " " * 5_000 + "x", "<|endoftext|>"]
    )


def test_unicode_pre_tokenization_matches_tiktoken(tokenizers):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    blocks = (
        code_points[start : start + 2_048]
        for start in range(0, len(code_points), 2_048)
    )
    assert_same_tokens(
        tokenizers, ["".join(f"{chr(p)}'s" for p in block) for block in blocks]
    )


def test_merges_lowest_rank_first_and_skips_merges_for_exact_matches():
    tokenizer = bpe.Tokenizer(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 300}
    )
    ids = tokenizer.encode(pa.array(["abc", "aaa", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[97, 256], [258, 97], [300], list(b"xyzx")]
    edge_case_ids = pa.array(
        [[0], [300], None, [299], [301], [-1], [None], []], pa.list_(pa.int32())
    )[1:]
    assert tokenizer.decode(edge_case_ids).to_pylist() == [
        b"xyz",
        None,
        None,
        None,
        None,
        None,
        b"",
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 5_000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array([b"key%d" % i * (i % 4 + 1) for i in range(size)])
    perfect_hash = PerfectHash(keys)
    assert (
        sorted(perfect_hash.slots(keys))
        == list(perfect_hash.find(keys))
        == list(range(size))
    )
    assert list(perfect_hash.find(pa.array([b"", b"key", b"key0\x00"]))) == [-1] * 3


def test_handles_edge_case_rows(spark):
    tokenizer = bpe.Tokenizer(BYTE_VOCABULARY | {"é".encode(): 256})
    rows = [(None, None, "x"), (1, "", "x"), (2, "aé", "x"), (2, "aé", "x")]
    documents = table(spark, "doc_id long, text string, token_ids string", rows)
    actual = (
        bpe.decode(bpe.encode(documents, tokenizer), tokenizer).drop("text").collect()
    )
    assert actual == [
        (None, [], b""),
        (1, [], b""),
        *[(2, [97, 256], "aé".encode())] * 2,
    ]
    round_trip_df = bpe.round_trip(documents, tokenizer)
    assert round_trip_df.drop("text", "packed_ids").collect() == actual
    assert round_trip_df.collect()[-1].packed_ids == b"a\0\0\0\0\1\0\0"
    assert bpe.encode(make_texts_df(spark, []), tokenizer).collect() == []
    assert (
        bpe.round_trip(not_utf8(spark), tokenizer).first().decoded == "a\ufffd".encode()
    )
