"""Token ids and counts against the vocabularies' own libraries, on made-up texts with odd characters."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from veil.llm import byte_bpe, token_counts
from veil.llm.packing import SPLIT_PATTERN

PARTS = ["'s", "'", "t", "re", "'ve", "ll", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "…", "　", "😀", "'S", "Σ", "\x85",
         "\x1c", "<|endoftext|>", "字", "ß", "é", "²", "x" * 70, "hello", "World", "\0",
         "\ua7cb", "\ua7dc", "\U00013808", "\U00010d50"]  # made up for the test


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    return ["", " ", "ab" * 20_000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(3_000)]


def test_ids_are_those_of_the_library_and_decode_to_the_text(texts):
    bpe = byte_bpe.ByteBpe(byte_bpe.tokenizer_file(byte_bpe.MULTILINGUAL_RANKS))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_parts_of_a_text_decode_by_their_offsets(texts):
    bpe = byte_bpe.ByteBpe(byte_bpe.tokenizer_file(byte_bpe.MULTILINGUAL_RANKS))
    rng = random.Random(5)
    for text, encoded in zip(texts, bpe.encode_with_offsets(texts), strict=True):
        raw = text.encode()
        start, end = sorted(rng.choices(range(len(raw) + 2), k=2))
        assert bpe.decode_range(encoded, start, end) == raw[start:end]
        assert bpe.decode(encoded.ids) == bpe.decode_range(encoded, 0, len(raw)) == raw


def test_special_strings_are_one_id():
    bpe = byte_bpe.ByteBpe(byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "one<|endoftext|> two"
    assert np.frombuffer(next(bpe.encode([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_are_those_of_the_library(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_VOCABULARY))
    counter = token_counts.TokenCounter(token_counts.tokenizer_file(token_counts.WORD_VOCABULARY))
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(list(texts)).tolist() == want


def test_jobs_take_null_texts_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "Hello there", "y"), (2, "Hello there", "y")], "doc_id long, text string, ids string")
    rows = byte_bpe.encode_and_decode(docs, byte_bpe.tokenizer_file(byte_bpe.MULTILINGUAL_RANKS)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens > 0, r.round_trip) for r in rows] == [(1, False, True), (2, True, True), (2, True, True)]
    assert rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    vocabulary = token_counts.tokenizer_file(token_counts.WORD_VOCABULARY)
    counted = token_counts.count_tokens(docs, vocabulary, limit=1).orderBy("doc_id").collect()
    assert [tuple(r) for r in counted] == [(1, 0, 0, False), (2, 11, 2, True), (2, 11, 2, True)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0
