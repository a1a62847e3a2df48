"""Test BPE encoding and decoding against the tokenizers library and a naive merge implementation."""

import functools
import hashlib
import itertools
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quotelab.llm import bpe
from quotelab.llm.bpe_words import (
    NON_PRINTABLE_BYTES,
    PRINTABLE_BYTES,
    MergeTable,
    PrefixEncoder,
)
from quotelab.llm.queries import VOCABULARY_FILE, read_text_table, token_digests
from tests.llm.corpus import (
    ZipfTextGenerator,
    collect_by_doc_id,
    get_executed_plan,
    table,
)

VOCABULARY_FILES = [VOCABULARY_FILE, "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's THEY'RE!'s  12,345.6 \r\n\n x ",
    "ΟΔΟΣ İstanbul ǅ ß é  \N{COMBINING ACUTE ACCENT} ﬁ 中文",
    "😀👍🏽 \x00\x1c\x85\xa0 \N{ZERO WIDTH SPACE}",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext </w> word</w>",
    "a" * 3001 + " " + "=" * 1000 + " " + "".join(ZipfTextGenerator(8).words(3000)),
]


@functools.cache
def load(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(path)


def encode_with_library(hf_tokenizer, texts):
    return [
        encoding.ids
        for encoding in hf_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_naive_bpe_for_random_merge_tables(seed):
    rng = random.Random(seed)
    vocabulary = {
        chr(code_point): token_id
        for token_id, code_point in enumerate([*PRINTABLE_BYTES, *NON_PRINTABLE_BYTES])
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in vocabulary and len(left + right) < 8:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append([left, right])

    def encode_naively(word):
        parts = list(word)
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(itertools.pairwise(parts))
            if pair in ranks
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [vocabulary[part] for part in parts]

    words = [
        "".join(rng.choices("aab", k=length))
        for length in [*range(1, 30)] * 5 + [200, 201]
    ]
    encoder = PrefixEncoder(MergeTable(vocabulary, merges, ""))
    assert encoder.encode(pa.array(words)).to_pylist() == [*map(encode_naively, words)]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_token_ids_match_library_across_unicode_scripts(name):
    tokenizer, hf_tokenizer = load(name)
    code_points = [
        *range(0x3200),
        *range(0x3200, 0xD800, 17),
        *range(0xE000, 0x20000, 13),
    ]
    texts = [
        " ".join(f"A{chr(point)}b {chr(point)}1" for point in chunk)
        for chunk in itertools.batched(code_points, 50)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        hf_tokenizer, texts
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_encode_and_decode_match_library_on_edge_cases(spark, name):
    tokenizer, hf_tokenizer = load(name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2, EDGE_CASE_TEXTS[2]),
        (None, None),
        (9, ZipfTextGenerator(9).text(100_000)),
    ]
    conflicting_columns_df = table(spark, rows).withColumns(
        {"token_ids": lit("old"), "decoded": lit(0)}
    )
    decoded_df = bpe.decode(bpe.encode(conflicting_columns_df, tokenizer), tokenizer)
    actual = decoded_df.collect()
    assert len(actual) == len(rows)
    assert [row.token_ids for row in actual] == encode_with_library(
        hf_tokenizer, [row.text for row in actual]
    )
    assert all(
        row.decoded == hf_tokenizer.decode(row.token_ids, skip_special_tokens=False)
        for row in actual
    )
    assert name == VOCABULARY_FILE or all(
        row.decoded == (row.text or "") for row in actual
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert (
        bpe.decode(bpe.encode(table(spark, []), tokenizer), tokenizer).collect() == []
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer, hf_tokenizer = load("byte_bpe_50k.json")
    partial_char_ids = hf_tokenizer.encode("😀").ids[:1]
    rows = [(0, None), (1, []), (2, [64, None, -1, 10**6, 65]), (3, partial_char_ids)]
    actual = collect_by_doc_id(
        bpe.decode(table(spark, rows, "doc_id long, token_ids array<int>"), tokenizer)
    )
    assert [actual[n].decoded for n in range(4)] == [
        "",
        "",
        "ab",
        hf_tokenizer.decode(partial_char_ids),
    ]


def test_token_digests_match_library_on_sample_data(spark, sample_dir):
    _, hf_tokenizer = load(VOCABULARY_FILE)
    documents = read_text_table(spark, sample_dir, "documents").collect()
    actual = collect_by_doc_id(token_digests(spark, sample_dir))
    for row, ids in zip(
        documents,
        encode_with_library(hf_tokenizer, [row.text for row in documents]),
        strict=True,
    ):
        texts = (
            " ".join(map(str, ids)),
            hf_tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert actual[row.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
