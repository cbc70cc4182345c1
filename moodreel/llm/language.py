"""Word-level language identification for code-switched text, aggregated into a document-level prediction.

The conditional random field in `crf` is fitted on a bounded sample of labelled documents. Each has a single label,
so runs of their words are concatenated into synthetic code-switched chains. The model has a fixed size per language,
apart from a lexicon bounded by the sample. It is a dictionary of arrays, which `models.arrays.save_arrays` can store.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.randomness import uniform
from moodreel.llm import batches, crf, words
from moodreel.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    sanitize_text,
    with_computed_columns,
)
from moodreel.models.arrays import Arrays

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
PASSAGE_CHARS = 1500
CHAIN_WORDS = 256
TRAINING_STEPS = 40
MIN_LEXICON_COUNT = 5

_CHAINS_PER_STEP = 256
_RUNS_PER_CHAIN = 4
_MEAN_RUN_WORDS = 16
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
) -> Arrays:
    """Fit a model on `text` and `lang`, using a random passage of `passage_chars` from up to `sample_rows` rows.

    The sample is stratified equally by language. Rows with a null label or no letters are ignored, and duplicate
    rows count once. If there is no usable training data, the model has no languages.
    """
    passages = _sample_passages(labelled_docs, sample_rows, passage_chars, seed)
    tokens = _split(passages["text"])
    nonempty_rows = np.flatnonzero(np.diff(tokens.bounds))
    languages, labels = np.unique(
        np.array(passages["lang"].take(nonempty_rows).to_pylist(), str),
        return_inverse=True,
    )
    starts = tokens.bounds[nonempty_rows]
    lengths = np.diff(tokens.bounds)[nonempty_rows]

    keys, key_indices = np.unique(crf.word_keys(tokens.distinct), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)), np.int64)
    np.add.at(counts, (key_indices[tokens.ids], np.repeat(labels, lengths)), 1)
    in_lexicon = counts >= MIN_LEXICON_COUNT
    model = crf.init_model(
        len(languages), keys[in_lexicon.any(axis=1)], in_lexicon[in_lexicon.any(axis=1)]
    )
    if len(languages):
        crf.train(
            model,
            _generate_training_batches(
                tokens, starts, lengths, labels, np.random.default_rng(seed)
            ),
        )
    return model | {"languages": languages}


def identify_languages(
    docs: DataFrame, model: Arrays, chain_words: int = CHAIN_WORDS
) -> DataFrame:
    """Predict the language of every word in `text`. Predictions do not depend on other rows or columns.

    Adds `lang_pred` (the language with the highest expected fraction of words), `score` (that fraction) and
    `lang_spans` (runs of words with the same most likely language, as code point offsets). Long texts are processed
    in full, as consecutive chains of `chain_words` words.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties
    are broken alphabetically. Rows are labelled independently, including duplicates. Existing columns with the
    output names are overwritten, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: _predict_languages(texts, broadcast_model.value, chain_words),
        _PREDICTION_SCHEMA,
    )


def _sample_passages(
    labelled_docs: DataFrame, sample_rows: int, passage_chars: int, seed: int
) -> pa.Table:
    docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    lang_counts = (
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_rows)
        .collect()
    )
    rates = [
        (lang, sample_rows / len(lang_counts) / count) for lang, count in lang_counts
    ]
    with_rates = docs.join(
        F.broadcast(
            docs.sparkSession.createDataFrame(rates, "lang string, rate double")
        ),
        "lang",
    )

    # Scale by the sampling rate so that the limit downsamples all languages equally.
    draw = uniform(seed, "language sample", "text") / F.col("rate")
    max_offset = F.greatest(F.length("text") - passage_chars, F.lit(0))
    start = (uniform(seed, "language passage", "text") * max_offset).cast("int") + 1
    passage = F.substring("text", start, passage_chars).alias("text")
    sampled = with_rates.filter(draw < 1).select(draw.alias("draw"), "lang", passage)
    return (
        sampled.distinct().orderBy("draw", "lang", "text").limit(sample_rows).toArrow()
    )


def _generate_training_batches(
    tokens: words.Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Yield batches of chains built from runs of words in random passages, sampling languages uniformly."""
    weights = 1 / np.bincount(labels)[labels]
    for _ in range(TRAINING_STEPS):
        passage_ids = rng.choice(
            len(labels), _CHAINS_PER_STEP * _RUNS_PER_CHAIN, p=weights / weights.sum()
        )
        run_lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, len(passage_ids)), lengths[passage_ids]
        )
        positions = concat_ranges(
            starts[passage_ids] + rng.integers(lengths[passage_ids] - run_lengths + 1),
            run_lengths,
        )
        batch_words = tokens.distinct.take(tokens.ids[positions]).dictionary_encode()
        yield batch_words, np.repeat(
            labels[passage_ids], run_lengths
        ), lengths_to_bounds(run_lengths)[::_RUNS_PER_CHAIN]


def _split(texts: pa.Array | pa.ChunkedArray) -> words.Words:
    """Tokenize texts into runs of letters and combining marks, dropping tokens that contain no letter."""
    data, bounds = batches.flatten_bytes(texts)
    classes = words.classify_characters(
        data, lambda character: unicodedata.category(character)[0] in "LM"
    )
    tokens = words.split_at_boundaries(
        data, bounds, classes, words.mark_class_boundaries(classes, bounds)
    )
    distinct = tokens.distinct.cast(pa.large_string())
    if pc.all(pc.utf8_is_alpha(distinct)).as_py():
        return tokens
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(distinct, r"\PM").to_numpy(zero_copy_only=False)[
            tokens.ids
        ]
    )
    valid_bounds = np.searchsorted(valid_indices, tokens.bounds)
    return words.Words(
        tokens.starts[valid_indices],
        tokens.ends[valid_indices],
        valid_bounds,
        tokens.ids[valid_indices],
        distinct,
    )


def _predict_languages(
    texts: pa.Array, model: Arrays, chain_words: int
) -> list[pa.Array]:
    lang_codes = pa.array([*model["languages"].tolist(), UNDETERMINED])
    tokens = _split(texts if len(model["languages"]) else pa.repeat("", len(texts)))
    word_counts = np.diff(tokens.bounds)
    doc_labels = np.full(len(texts), len(lang_codes) - 1)
    doc_scores = np.zeros(len(texts))
    word_labels = np.zeros(0, np.int64)
    if len(tokens.ids):
        n_chains = -(-word_counts // chain_words)
        chain_starts = (
            np.repeat(tokens.bounds[:-1], n_chains)
            + concat_ranges(np.zeros_like(n_chains), n_chains) * chain_words
        )
        emissions = crf.compute_emission_scores(
            crf.extract_features(tokens.distinct, model), model
        )
        marginals, _ = crf.forward_backward(
            emissions,
            tokens.ids,
            np.append(chain_starts, len(tokens.ids)),
            model["transitions"],
        )
        nonempty_rows = np.flatnonzero(word_counts)
        lang_fractions = (
            np.add.reduceat(marginals, tokens.bounds[nonempty_rows])
            / word_counts[nonempty_rows, None]
        )
        # Round off floating-point noise, which depends on the other rows in the batch.
        doc_labels[nonempty_rows], doc_scores[nonempty_rows] = lang_fractions.argmax(
            axis=1
        ), lang_fractions.max(axis=1).round(6)
        word_labels = marginals.argmax(axis=1)

    span_bounds = np.union1d(batches.run_bounds(word_labels), tokens.bounds)
    start, end = words.to_code_point_spans(
        *batches.flatten_bytes(texts),
        tokens.starts[span_bounds[:-1]],
        tokens.ends[span_bounds[1:] - 1]
    )
    spans = batches.build_struct_lists(
        np.searchsorted(span_bounds, tokens.bounds),
        start=start,
        end=end,
        lang=lang_codes.take(word_labels[span_bounds[:-1]]),
    )
    return [lang_codes.take(doc_labels), pa.array(doc_scores), spans]
