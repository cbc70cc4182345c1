"""Test byte-pair encoding against a naive implementation and the tokenizers library."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodreel.llm import bpe, queries
from moodreel.llm.bpe_trie import N_SYMBOLS, WORD_END, TrieEncoder
from tests.llm.support import assert_same_tuples, make_docs, generate_text, sha256_hex
from tests.support import collect_column, get_physical_plan, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"'''stmd  \n\t!?19aeZ",
    *[
        "'re",
        "'ll",
        "'VE",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "</w>",
        "S",
        "SS",
    ],
    *[
        "é",
        "é",
        "́",
        "̣",
        "İ",
        "Σ",
        "ΟΔΟΣ",
        "ß",
        "ǅ",
        "Å",
        "ﬁ",
        "中文",
        "한",
        "하",
        "😀",
        "½",
        "٣",
    ],
    *["\0", "\x1c", "\x85", "\xa0", "\xad", " ", "​", "﻿", "\U00010d50", "\U0010ffff"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


def encode_and_decode(tokenizer, texts):
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(zip(ids, tokenizer.decode_batch(ids, skip_special_tokens=False)))


def apply_merges_naive(word, merges):
    tokens = [*word[:-1], WORD_END + word[-1]]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [N_SYMBOLS + rank]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_trie_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    inner_tokens = [0, 1]
    word_end_tokens = [WORD_END, WORD_END + 1]
    merges = []
    while len(merges) < 25:
        pair = (
            rng.choice(inner_tokens[: rng.randint(2, 9)]),
            rng.choice(inner_tokens[:6] + word_end_tokens[:4]),
        )
        if pair not in merges:
            (inner_tokens if pair[1] in inner_tokens else word_end_tokens).append(
                N_SYMBOLS + len(merges)
            )
            merges.append(pair)
    words = [
        bytes(word)
        for size in range(1, 10)
        for word in itertools.product([0, 1], repeat=size)
    ]
    encoded = {word: list(tokens) for word, tokens in TrieEncoder(merges).encode(words)}
    assert encoded == {word: apply_merges_naive(word, merges) for word in words}


def test_edge_case_texts_match_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(4000)
    ]
    texts += [None, "", "a" * 100_001, "!?" * 20_000, generate_text(1, 150_000)]
    decoded = bpe.decode(bpe.encode(make_docs(spark, texts), vocabulary), vocabulary)
    actual = collect_tuples(decoded.select("doc_id", "token_ids", "decoded"), "doc_id")
    assert [
        text
        for text, row, expected in zip(texts, actual, encode_and_decode(library, texts))
        if row[1:] != expected
    ] == []


def test_unicode_scripts_match_reference_tokenizer(spark, vocabulary, library):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x34000, 61),
    ]
    texts = [
        " ".join(f"a{chr(cp)}!" for cp in code_points[start : start + 50])
        for start in range(0, len(code_points), 50)
    ]
    actual = collect_column(
        bpe.encode(make_docs(spark, texts), vocabulary), "token_ids", "doc_id"
    )
    assert [
        text
        for text, ids, (expected, _) in zip(
            texts, actual, encode_and_decode(library, texts)
        )
        if ids != expected
    ] == []


def test_readable_decoding_returns_normalized_words(spark, vocabulary):
    encoded = bpe.encode(
        make_docs(spark, ["It's  42 Größen\n😀<|endoftext|>", None]),
        vocabulary,
        id_bytes=2,
    )
    decoded = bpe.decode(encoded, vocabulary, id_bytes=2, readable=True)
    assert collect_column(decoded, "decoded", "doc_id") == [
        "it 's 4 2 größen 😀 <|endoftext|>",
        "",
    ]
    assert "Exchange" not in get_physical_plan(decoded)


def test_handles_edge_case_rows(spark, vocabulary):
    docs = make_docs(spark, [(None, "cat"), (1, "cat"), (1, "cat")])
    encoded = bpe.encode(
        docs.withColumns(dict.fromkeys(["Token_Ids", "n_tokens"], F.lit("clash"))),
        vocabulary,
    )
    assert encoded.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    assert collect_column(encoded, "n_tokens") == [1, 1, 1]
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).count() == 0
    ids = make_docs(
        spark,
        [(0, None), (1, [10**6, 0, None, -1, 1]), (2, [2])],
        "doc_id int, token_ids array<int>",
    )
    assert collect_column(bpe.decode(ids, vocabulary), "decoded", "doc_id") == [
        "",
        '! "',
        "#",
    ]


def test_rejects_unsupported_tokenizer_and_id_width(spark, vocabulary):
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    with pytest.raises(ValueError, match="do not fit"):
        bpe.encode(make_docs(spark, []), vocabulary, id_bytes=1)


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, tables_dir, sample_docs, library
):
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4").tobytes()),
            sha256_hex(decoded),
        )
        for (doc_id, _), (ids, decoded) in zip(
            sample_docs, encode_and_decode(library, [text for _, text in sample_docs])
        )
    ]
    assert_same_tuples(queries.token_round_trip(spark, tables_dir), expected)
