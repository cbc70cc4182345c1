"""Encode text to token ids and decode it again, using a lowercasing BPE vocabulary with end-of-word suffixes.

Results match the `tokenizers` library for the same tokenizer file. That library is used only for Unicode handling:
per-character casing and classification, and NFC normalization where needed. Pre-tokenization is implemented here and
merging in `bpe_trie`. No shuffle is required; the vocabulary is broadcast, and its size depends only on the file.
"""

import gc
import json
import os
import re
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from moodreel.llm import words
from moodreel.llm.batches import (
    as_list,
    binary_array,
    flatten_bytes,
    sanitize_text,
    with_computed_columns,
)
from moodreel.llm.bpe_trie import TrieEncoder

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
WORD_CACHE_SIZE = 400_000

# The normalization and pre-tokenization settings that a tokenizer file must specify.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]

_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def load_vocabulary(path: str | None = None) -> dict:
    """Load a local tokenizer file, defaulting to DEFAULT_TOKENIZER_FILE in the TOKENIZER_DIR directory.

    Returns `merges` and `ids` by internal token index, the ids of the `special` tokens, and token `names` by id.
    """
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
    )
    model = config["model"]
    steps = (config["normalizer"] or {}).get("normalizers", [])
    pattern = (
        (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
    )
    word_suffix = model.get("end_of_word_suffix")
    if (
        not word_suffix
        or [step["type"] for step in steps] != NORMALIZERS
        or pattern != {"Regex": SPLIT_PATTERN}
    ):
        raise ValueError("Only lower-casing byte-level BPE with word ends is supported")

    tokens = [
        character + suffix
        for suffix in ("", word_suffix)
        for character in _bytes_to_unicode()
    ]
    token_to_index = {token: index for index, token in enumerate(tokens)}
    merges = []
    for left, right in (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ):
        if (
            left not in token_to_index
            or right not in token_to_index
            or left + right in token_to_index
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        merges.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: name for name, token_id in (model["vocab"] | special_tokens).items()
    }
    return {
        "merges": merges,
        "ids": [model["vocab"][token] for token in token_to_index]
        + list(special_tokens.values()),
        "special": special_tokens,
        "names": [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ],
    }


def encode(
    docs_df: DataFrame, vocabulary: dict, id_bytes: int | None = None
) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids` and the token count `n_tokens`.

    The ids are an array or, if `id_bytes` is set, packed little-endian integers of that width. Special tokens in the
    text are recognized, but none are added. Null and empty texts have no tokens, and there is no limit on text or
    word length. Rows are encoded independently, including duplicates. Existing columns with the output names are
    replaced, and empty input returns no rows.
    """
    compute = _make_encoder(docs_df.sparkSession, vocabulary, id_bytes)
    return with_computed_columns(
        docs_df, sanitize_text(), compute, _encoded_schema(id_bytes)
    )


def decode(
    df: DataFrame, vocabulary: dict, id_bytes: int | None = None, readable: bool = False
) -> DataFrame:
    """Decode `token_ids`, as produced by `encode` with the same `id_bytes`, into a `decoded` column.

    These tokenizer files define no decoder, so the output is the token strings joined by spaces. With `readable`, it
    is the normalized words instead. Unknown and null ids are skipped, and null `token_ids` decode to an empty string.
    """
    ids = F.coalesce(
        "token_ids", F.lit(b"") if id_bytes else F.array().cast("array<int>")
    )
    return with_computed_columns(
        df,
        ids,
        _make_decoder(df.sparkSession, vocabulary, id_bytes, readable),
        "decoded string",
    )


def encode_and_decode(
    docs_df: DataFrame, vocabulary: dict, id_bytes: int | None = None
) -> DataFrame:
    """Round-trip each text through `encode` and `decode` in one Python worker, to inspect the model's input."""
    encode_chunk = _make_encoder(docs_df.sparkSession, vocabulary, id_bytes)
    decode_chunk = _make_decoder(
        docs_df.sparkSession, vocabulary, id_bytes, readable=False
    )

    def compute(texts: pa.Array) -> list[pa.Array]:
        token_ids, n_tokens = encode_chunk(texts)
        return [token_ids, n_tokens, *decode_chunk(token_ids)]

    return with_computed_columns(
        docs_df,
        sanitize_text(),
        compute,
        f"{_encoded_schema(id_bytes)}, decoded string",
    )


def _encoded_schema(id_bytes: int | None) -> str:
    return f"token_ids {'binary' if id_bytes else 'array<int>'}, n_tokens bigint"


def _make_encoder(
    spark: SparkSession, vocabulary: dict, id_bytes: int | None
) -> Callable:
    if id_bytes and len(vocabulary["names"]) > 256**id_bytes:
        raise ValueError(f"The ids do not fit into {id_bytes} bytes")
    state_bc = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in state_bc.value:
            # A previous job's encoder has reference cycles and would otherwise stay in memory alongside the new one.
            gc.collect()
            state_bc.value["encoder"] = _TextEncoder(state_bc.value["vocabulary"])
        ids, offsets = state_bc.value["encoder"].encode(texts)
        if id_bytes:
            return [
                binary_array(ids.astype(f"<u{id_bytes}"), offsets).cast(pa.binary()),
                pa.array(np.diff(offsets)),
            ]
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            pa.array(np.diff(offsets)),
        ]

    return encode_chunk


def _make_decoder(
    spark: SparkSession, vocabulary: dict, id_bytes: int | None, readable: bool
) -> Callable:
    id_to_token = _readable_tokens(vocabulary) if readable else vocabulary["names"]
    tokens_bc = spark.sparkContext.broadcast(
        pa.array([*id_to_token, None], pa.binary())
    )

    def decode_chunk(values: pa.Array) -> list[pa.Array]:
        if id_bytes:
            data, offsets = flatten_bytes(values)
            ids = data.view(f"<u{id_bytes}")
            offsets = offsets // id_bytes
        else:
            ids = values.flatten().fill_null(-1).to_numpy()
            offsets = values.offsets.to_numpy()
        tokens = tokens_bc.value.take(
            np.minimum(ids.astype(np.uint32, copy=False), len(tokens_bc.value) - 1)
        )
        offsets = offsets - offsets[0]
        if tokens.null_count:
            offsets = offsets - np.searchsorted(
                pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
            )
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if readable:
            joined = pc.binary_join(token_lists, b"").to_pylist()
            return [
                pa.array(
                    [
                        text.decode(errors="replace").removesuffix(" ")
                        for text in joined
                    ],
                    pa.string(),
                )
            ]
        return [pc.binary_join(token_lists, b" ").view(pa.string())]

    return decode_chunk


class _TextEncoder:
    """Normalizes and pre-tokenizes texts, then encodes uncached words with the trie encoder."""

    def __init__(self, vocabulary: dict):
        self._trie = TrieEncoder(vocabulary["merges"])
        self._ids = np.array(vocabulary["ids"], np.int32)
        # Normalized text is lowercase, so uppercase words are safe placeholders for special tokens.
        self._stand_ins = {
            name: "S" * count for count, name in enumerate(vocabulary["special"], 1)
        }
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._removers = [
            pre_tokenizers.Split(Regex(pattern), "removed")
            for pattern in _CLASS_PATTERNS
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts with per-text offsets."""
        batch_words = self._split(self._normalize(texts))
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        n_cached = len(self._words)
        # Dictionary indices follow first occurrence, so cached words keep theirs and new words are appended.
        indexed = pa.concat_arrays(
            [self._words, batch_words.distinct]
        ).dictionary_encode()
        new_words = as_list(indexed.dictionary[n_cached:])
        tokens = dict(self._trie.encode(new_words))
        self._words = indexed.dictionary
        self._encodings = pa.concat_arrays(
            [self._encodings, self._packed([tokens[word] for word in new_words])]
        )
        data, offsets = flatten_bytes(
            self._encodings.take(indexed.indices[n_cached:]).take(batch_words.ids)
        )
        return data.view(np.int32), offsets[batch_words.bounds] // 4

    def _forget(self) -> None:
        self._words = pa.array(self._stand_ins.values(), pa.large_binary())
        self._encodings = self._packed(
            [[index] for index in range(-len(self._words), 0)]
        )

    def _packed(self, token_lists: list[list[int]]) -> pa.Array:
        list_array = pa.array(token_lists, pa.list_(pa.int32()))
        return binary_array(
            self._ids[list_array.values.to_numpy()], list_array.offsets.to_numpy()
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        # Python special-cases final sigma, and its Unicode tables may lack the newest uppercase letters.
        to_lower = normalizers.Lowercase().normalize_str
        to_nfc = normalizers.NFC().normalize_str
        non_ascii = words.find_non_ascii_characters(flatten_bytes(texts)[0])[
            2
        ].dictionary.to_pylist()
        overrides = {
            char: to_lower(char)
            for char in non_ascii
            if char == "Σ" or to_lower(char) != char.lower()
        }

        def normalize_part(text: str) -> str:
            text = text if unicodedata.is_normalized("NFC", text) else to_nfc(text)
            for upper, lower in overrides.items():
                text = text.replace(upper, lower)
            return text.lower()

        def normalize(text: str) -> str:
            parts = enumerate(self._special.split(text))
            return " ".join(
                [
                    self._stand_ins[part] if index % 2 else normalize_part(part)
                    for index, part in parts
                ]
            )

        return pa.array([normalize(text) for text in as_list(texts)], pa.large_string())

    def _split(self, texts: pa.Array) -> words.Words:
        """Split texts as SPLIT_PATTERN does: into runs of one character class, single numerals and contractions."""
        data, offsets = flatten_bytes(texts)
        classes = words.classify_characters(data, self._classify)
        is_boundary = words.mark_class_boundaries(classes, offsets)
        numerals = np.flatnonzero(classes == _NUMBER)
        is_boundary[numerals[data[numerals] & 0xC0 != 0x80]] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        remaining_bytes = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
        )
        for contraction in CONTRACTIONS:
            starts = apostrophes[remaining_bytes >= len(contraction)]
            for i, byte in enumerate(contraction.encode()):
                starts = starts[data[starts + i] == byte]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
        return words.split_at_boundaries(data, offsets, classes, is_boundary)

    def _classify(self, char: str) -> int:
        matches = (
            class_id
            for class_id, splitter in enumerate(self._removers)
            if not splitter.pre_tokenize_str(char)
        )
        return next(matches, _OTHER)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, and the rest get code points from 256 up."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def _readable_tokens(vocabulary: dict) -> list[bytes | None]:
    token_bytes = [
        bytes([byte]) + suffix for suffix in (b"", b" ") for byte in range(256)
    ]
    for left, right in vocabulary["merges"]:
        token_bytes.append(token_bytes[left] + token_bytes[right])
    id_to_bytes = dict(
        zip(
            vocabulary["ids"],
            token_bytes + [f"{name} ".encode() for name in vocabulary["special"]],
        )
    )
    return [id_to_bytes.get(token_id) for token_id in range(len(vocabulary["names"]))]
