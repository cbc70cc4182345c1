"""Tests for character windows, sampling, the character n-gram model and text generation."""

import json
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from moodreel.models import char_model
from moodreel.models.ngrams import DISCOUNT, NGrams
from moodreel.operators import characters
from moodreel.plans import characters as queries
from moodreel.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_proportions,
    collect_dicts,
    collect_tuples,
    measure_peak_memory,
)


@pytest.fixture(scope="module")
def corpus(tables_dir):
    return {
        film_id: text.lower()
        for film_id, text in brute_force.transcripts(tables_dir).items()
    }


@pytest.fixture(scope="module")
def rhymes(spark):
    return make_texts_table(
        spark,
        [
            f"{n} the cat sat on the mat, the dog sat on the log. " * 20
            for n in range(12)
        ],
    )


def make_texts_table(spark, texts):
    return spark.createDataFrame(
        [(f"{n:03d}", text) for n, text in enumerate(texts)],
        "film_id string, text string",
    )


def get_expected_windows(texts):
    return sorted(
        (film_id, start, text[start : start + 40], text[start + 40])
        for film_id, text in texts.items()
        for start in range(0, len(text) - 40, 5)
    )


def test_sliding_windows_handle_varying_text_lengths(spark):
    chars = "".join(
        chr(0x1F600 + n) + "\n" + chr(0x100 + n) + "\N{COMBINING ACUTE ACCENT}"
        for n in range(80)
    )
    texts = [chars[:length] for length in range(300)]
    windows_df = characters.build_sliding_windows(
        make_texts_table(spark, [*texts, None]), "film_id"
    )
    expected = get_expected_windows({f"{n:03d}": text for n, text in enumerate(texts)})
    assert collect_tuples(windows_df, "film_id", "start_offset") == expected


def test_sliding_windows_with_custom_length_and_step(spark):
    text = "".join(map(str, range(200)))
    windows_df = characters.build_sliding_windows(
        make_texts_table(spark, [text]), "film_id", length=2, step=7
    ).drop("film_id")
    assert collect_tuples(windows_df, "start_offset") == [
        (n, text[n : n + 2], text[n + 2]) for n in range(0, len(text) - 2, 7)
    ]


def test_alphabet_indexes_distinct_code_points(spark):
    text = "b\0a😀\N{BYTE ORDER MARK}\n\N{REPLACEMENT CHARACTER}e\N{COMBINING ACUTE ACCENT}"
    alphabet_df = characters.fit_alphabet(
        make_texts_table(spark, ["a" * 9000 + text, "", None])
    )
    assert collect_tuples(alphabet_df, "char_id") == [
        (n, char, ord(char)) for n, char in enumerate(sorted(text))
    ]


def test_concatenate_texts_returns_pieces_with_offsets(spark):
    pieces_df = characters.concatenate_texts(
        make_texts_table(spark, [None, "", "a😀", None, "", "b"]), "film_id"
    ).drop("film_id")
    assert collect_tuples(pieces_df, "start_offset", "piece") == [
        (0, ""),
        (0, " a😀"),
        (3, " "),
        (4, " b"),
    ]


def test_temperature_sharpens_distribution(spark):
    windows_df = spark.createDataFrame(
        [("c", "x")] + [("c", "y")] * 4, "context string, next_char string"
    )
    rows = collect_dicts(
        characters.compute_next_char_distribution(windows_df), "next_char"
    )
    assert [(row["probability"], round(row["tempered"], 4)) for row in rows] == [
        (0.2, 0.0588),
        (0.8, 0.9412),
    ]


def test_samples_follow_temperature_scaled_distribution(spark, tables_dir):
    sample_counts_df = (
        queries.sample_next_chars(spark, tables_dir)
        .groupBy("context", "drawn_char")
        .count()
    )
    sample_counts = {
        (context, char): n for context, char, n in collect_tuples(sample_counts_df)
    }
    distribution = collect_dicts(queries.next_char_distribution(spark, tables_dir))
    context_totals = Counter()
    for row in distribution:
        context_totals[row["context"]] += row["n_windows"]
    assert sum(sample_counts.values()) == context_totals.total()
    for row in distribution:
        mean = context_totals[row["context"]] * row["tempered"]
        stddev = math.sqrt(mean * (1 - row["tempered"]))
        assert (
            abs(sample_counts.pop((row["context"], row["next_char"]), 0) - mean)
            <= 6 * stddev + 5
        )
    assert not sample_counts


def test_sampling_is_independent_of_partitioning(rhymes):
    def sample_chars(texts_df):
        windows_df = characters.build_context_windows(texts_df, "film_id", 1)
        distribution_df = characters.compute_next_char_distribution(windows_df)
        return sorted(
            collect_tuples(
                characters.sample_from_char_distribution(
                    windows_df, "film_id", distribution_df
                )
            )
        )

    assert sample_chars(rhymes.coalesce(1)) == sample_chars(rhymes.repartition(5))


def test_encoded_windows_decode_to_transcripts(spark, tables_dir, corpus):
    alphabet = sorted(set("".join(corpus.values())))
    rows = collect_tuples(queries.encode_char_windows(spark, tables_dir))
    decoded = [
        (film_id, start, "".join(alphabet[n] for n in ids), alphabet[target])
        for film_id, start, ids, target, _ in rows
    ]
    assert sorted(decoded) == get_expected_windows(corpus)
    assert_proportions((row[-1] for row in rows), characters.WINDOW_SPLITS)


def test_one_hot_encoding(spark):
    encoded_df = spark.createDataFrame(
        [([2, 0], 1)], "input_ids array<int>, target_id int"
    )
    (row,) = collect_dicts(characters.with_one_hot(encoded_df, 3))
    assert (row["inputs"], row["target"]) == (
        [[False, False, True], [True, False, False]],
        [False, True, False],
    )


def test_model_predicts_held_out_characters(spark, tables_dir, corpus):
    rows = collect_dicts(
        queries.train_char_model(spark, tables_dir), "film_id", "start_offset"
    )
    windows = get_expected_windows(corpus)
    targets = [(film_id, start, next_char) for film_id, start, _, next_char in windows]
    assert [
        (row["film_id"], row["start_offset"], row["next_char"]) for row in rows
    ] == targets
    assert all(0 < row["probability"] <= 1 for row in rows)
    assert len(
        {(window[2], row["best_char"]) for window, row in zip(windows, rows)}
    ) == len({w[2] for w in windows})
    assert_proportions((row["split"] for row in rows), characters.WINDOW_SPLITS)

    test_rows = [row for row in rows if row["split"] == "test"]
    unigram_probs = np.array(
        list(Counter(row["next_char"] for row in test_rows).values())
    ) / len(test_rows)
    assert np.mean([-math.log(row["probability"]) for row in test_rows]) <= 0.8 * -(
        unigram_probs @ np.log(unigram_probs)
    )
    assert np.mean([row["best_char"] == row["next_char"] for row in test_rows]) >= 0.3


def test_generated_text_resembles_corpus(spark, tables_dir, corpus):
    rows = collect_tuples(queries.generate_text(spark, tables_dir), "film_id")
    assert [row[:2] for row in rows] == sorted(
        (film_id, text[:40]) for film_id, text in corpus.items() if len(text) >= 40
    )
    assert all(text.startswith(seed) and len(text) == 1040 for _, seed, text in rows)
    continuations = [text[40:] for *_, text in rows]
    corpus_trigrams = {
        text[n : n + 3] for text in corpus.values() for n in range(len(text))
    }
    assert set("".join(continuations)) <= set("".join(corpus_trigrams))
    assert (
        np.mean(
            [
                text[n : n + 3] in corpus_trigrams
                for text in continuations
                for n in range(998)
            ]
        )
        >= 0.95
    )
    assert len(set(continuations)) >= 0.9 * len(continuations)


def test_smoothing_and_backoff_to_shorter_contexts():
    counts = pa.table(
        {"context": ["", "", "a"], "next_char": ["a", "b", "b"], "n": [3, 1, 2]}
    )
    model = NGrams(np.array([ord(char) for char in "abc"]), counts)
    contexts = (
        np.tile(ids, (3, 1)) for ids in model.encode(pa.array(["ca", "b", "?", ""]), 1)
    )
    after_a, after_b, after_unknown, at_start = (
        model.probabilities(ids, np.arange(3)) for ids in contexts
    )
    assert after_b == pytest.approx(
        np.array([3 - DISCOUNT, 1 - DISCOUNT, 0]) / 4 + DISCOUNT / 6
    )
    assert after_a == pytest.approx(
        np.array([0, 1 - DISCOUNT / 2, 0]) + DISCOUNT / 2 * after_b
    )
    assert list(after_unknown) == list(at_start) == list(after_b)


@pytest.mark.parametrize("temperature", [0.5, 1.0, 3.0])
def test_sparse_model_sampling_and_argmax_match_probabilities(temperature):
    text = "abracadabra abba"
    ngrams = Counter(
        (text[end - size : end], text[end])
        for end in range(2, len(text))
        for size in range(3)
    )
    counts = pa.table(
        [*zip(*ngrams), list(ngrams.values())], ["context", "next_char", "n"]
    )
    model = NGrams(np.array(sorted(map(ord, {*text, "z"}))), counts)
    quantiles = (np.arange(20_000) + 0.5) / 20_000
    for ids in model.encode(pa.array(["ab", "ra", "bb", "zb", "a?", "ca"]), 2):
        probs = model.probabilities(np.tile(ids, (7, 1)), np.arange(7))
        frequencies = np.bincount(
            model.sampler(temperature)(np.tile(ids, (len(quantiles), 1)), quantiles),
            minlength=7,
        ) / len(quantiles)
        assert frequencies == pytest.approx(
            probs ** (1 / temperature) / np.sum(probs ** (1 / temperature)), abs=1e-3
        )
        assert (probs.sum(), probs[model.likeliest(ids[None])[0]]) == pytest.approx(
            (1, probs.max())
        )


@pytest.fixture(scope="module")
def varied_model(spark):
    """Build a model with about 400,000 n-grams from synthetic random text."""
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrst", k=110_000))
    ngrams = Counter(
        text[end - size : end] for end in range(7, len(text)) for size in range(1, 8)
    )
    columns = {
        "context": [ngram[:-1] for ngram in ngrams],
        "next_char": [ngram[-1] for ngram in ngrams],
    }
    counts_df = spark.createDataFrame(pa.table({**columns, "n": list(ngrams.values())}))
    return char_model.CharModel(
        np.array(sorted(map(ord, set(text)))), materialize(counts_df, "counts"), 6
    )


def forbid_on_executors(monkeypatch, method_name):
    original = getattr(NGrams, method_name)

    def driver_only_wrapper(*args):
        if TaskContext.get():
            raise RuntimeError(f"A task ran {method_name}")
        return original(*args)

    monkeypatch.setattr(NGrams, method_name, driver_only_wrapper)


def test_broadcast_model_smoothing_runs_only_on_driver(
    spark, varied_model, monkeypatch
):
    windows_df = spark.createDataFrame(
        [("abcdef", "g"), ("t", "t"), ("zz", "a")], ["context", "next_char"]
    )
    expected = collect_dicts(
        char_model.predict(windows_df, replace(varied_model, max_broadcast_ngrams=0)),
        "context",
    )
    forbid_on_executors(monkeypatch, "_next_level")
    assert (
        collect_dicts(char_model.predict(windows_df, varied_model), "context")
        == expected
    )


def test_broadcast_model_temperature_scaling_runs_only_on_driver(
    spark, varied_model, monkeypatch
):
    seeds_df = spark.createDataFrame(
        [(1, "abcdef"), (2, "zz"), (3, None)], ["key", "seed_text"]
    )
    expected = collect_dicts(
        char_model.generate(
            seeds_df, "key", replace(varied_model, max_broadcast_ngrams=0), length=2
        ),
        "key",
    )
    forbid_on_executors(monkeypatch, "_temper")
    assert (
        collect_dicts(
            char_model.generate(seeds_df, "key", varied_model, length=2), "key"
        )
        == expected
    )


def test_decode_peak_memory_is_under_twice_output_size():
    model = NGrams(
        np.array([ord("a"), ord("b")]),
        pa.table({"context": [""], "next_char": ["a"], "n": [1]}),
    )
    ids = np.repeat(np.arange(4000, dtype=np.int32)[:, None] % 2, 1000, axis=1)
    texts, peak_bytes = measure_peak_memory(lambda: model.decode(ids))
    assert texts == ["a" * 1000, "b" * 1000] * 2000
    assert peak_bytes < 2 * ids.size
