"""Tests for the range coder, the tokenizer's fast path, and token files."""

from __future__ import annotations

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barlake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.tokenizing import PLAIN_LETTERS, TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def get_tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@pytest.mark.parametrize("n_ids", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 250_000])
def test_blocks_round_trip(n_ids, vocabulary):
    assert bits_per_id(np.random.default_rng(n_ids).integers(0, vocabulary, n_ids)) > 0


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.choice(4, 100_000, p=[0.97, 0.01, 0.01, 0.01])) < 0.5
    first, second = rng.integers(0, 16, (2, 60_000))
    # Only the random ids carry information, four bits each. Without context modelling, every id needs at least five bits.
    assert bits_per_id(np.column_stack([first, first + 16]).ravel()) < 3
    assert (
        bits_per_id(
            np.column_stack([first, second + 16, (first + second) % 16 + 32]).ravel()
        )
        < 4.2
    )


def test_rejects_corrupt_blocks():
    ids = np.random.default_rng(0).integers(0, 50, 60)
    block = encode_block(ids)
    # Simulate corruption by truncating the block or flipping one bit.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :]
        for i in range(len(block) - 8)
    ]
    for corrupt_block in [b"", block[:20], block[:-4], *flipped]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, is_wordwise):
    encoder = TextEncoder(get_tokenizer_path(name).read_text())
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    assert encoder.is_wordwise == is_wordwise
    rng = random.Random(0)
    fragments = [*"aB.,'!1 \n\x1c\x85  ́İΣé😀\0", "'S", "It", "한", "가"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    for texts in (
        random_texts,
        random_texts[::-1],
        [""],
        ["a<|endoftext|>.", "<|ENDOFTEXT|>"],
    ):
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        "a tie",
        "given twice",
        "given twice",
    ]
    doc_ids = [None, *range(-2, len(texts) - 6), 500, 500, 500]
    path = str(tmp_path / "tokens")
    docs = add_conflicting_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    write_token_files(
        docs, path, get_tokenizer_path(), end_id=1, block_ids=2_000, n_shards=3
    )
    assert len(list(Path(path).glob("part-*"))) == 3 < spark.read.parquet(path).count()

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
        sequences,
    )
    assert sorted(
        map(tuple, read_token_files(spark, path).collect()), key=lambda row: row[1]
    ) == list(expected)


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), get_tokenizer_path(), end_id=1
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


@pytest.mark.parametrize(
    "added", [[], ["ab"]], ids=["as published", "with a plain added token"]
)
def test_plain_word_ids_match_reference_tokenizer(added):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    rng = random.Random(0)
    tokenizer.add_tokens(added)
    text = " ".join(
        "".join(rng.choices(PLAIN_LETTERS, k=rng.randint(1, 40))) for _ in range(5_000)
    )
    encoder = TextEncoder(tokenizer.to_str())
    assert (encoder.spelling is None) == bool(added)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
