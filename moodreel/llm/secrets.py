"""Detect and redact credentials by known patterns and by entropy, using only Spark expressions.

Each row is processed independently, so there is no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import let, prefix_sums
from moodreel.llm.batches import sanitize_text
from moodreel.llm.expressions import replace_spans
from moodreel.operators.layout import with_pushdown_barrier

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose trailing `group` is a secret if at least `min_chars` long. Every match contains one of `cues`."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    cues: tuple[str, ...] = ("",)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: a run of `alphabet` is a secret if any `window` in it reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
        cues=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_chars=18, cues=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{16,}", min_chars=16),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_bits=3.6
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)
# Known false positives of the entropy check. A pattern must match the whole candidate.
ALLOW_LIST = (
    r"[0-9]+",
    r"(?:[A-Za-z][a-z]*+|[A-Z]++)",
    r"(?:[/_+-]++|[A-Za-z][a-z]{2,}+[0-9]{0,4}+|(?<![A-Za-z0-9])(?:[A-Z]++|[A-Z]?[a-z]*+)[0-9]*+(?![A-Za-z0-9]))++",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"sha(?:256|384|512)-.*",
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",
)

# Fixed-point scale for entropy, so sliding the window accumulates no rounding error.
_UNITS_PER_BIT = 2**30
_SPANS_TYPE = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan all of `text` and add `secrets`: spans (`kind`, `start`, `end`) in code points, sorted by start, then kind.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap. The allow list applies
    only to entropy findings, never to pattern matches. A span covers just the secret, which suits redaction. With
    `whole_matches` it covers the full pattern match, so an assignment starts at its name.

    Null and empty texts have no spans, and runtime is roughly linear in text length. Every row is scanned
    independently, including duplicates. An existing `secrets` column is replaced, and empty input returns no rows.
    """
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def make_entropy_check(char_class: CharacterClass) -> Callable[[Column], Column]:
        return lambda token: ~token.rlike(f"^(?:{allow_regex})$") & (
            max_window_entropy(token, char_class) >= char_class.min_bits
        )

    rules = [(secret_pattern, lambda _: F.lit(True)) for secret_pattern in patterns]
    for char_class in char_classes:
        token_pattern = SecretPattern(
            char_class.kind,
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
            char_class.window,
        )
        rules.append((token_pattern, make_entropy_check(char_class)))

    def find_all_spans(text: Column) -> Column:
        spans = F.sort_array(
            F.concat(
                *(
                    _find_match_spans(text, rank, *rule, whole_matches)
                    for rank, rule in enumerate(rules)
                )
            )
        )
        return F.transform(
            spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return with_pushdown_barrier(
        docs.drop("secrets"), "secrets", let(sanitize_text(), find_all_spans)
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace the `secrets` spans in `text`, merging overlaps. Texts without secrets, including null, are unchanged."""
    return docs.withColumn(
        "text", replace_spans(F.col("text"), F.col("secrets"), placeholder)
    )


def max_window_entropy(token: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of a token in the class's alphabet.

    For counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w. Each step updates the counts of
    the outgoing and incoming characters and adjusts the sum for those two. Returns null if no window fits.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = F.array(
        *(
            F.lit(after - before).cast("bigint")
            for before, after in zip(terms, terms[1:])
        )
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(counts, total, min_total).cast(
            "struct<counts: array<int>, total: bigint, least: bigint>"
        )

    def min_window_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = F.get(symbols, position - window)
            counts = acc["counts"]
            change = deltas[counts[incoming]] - F.when(
                position >= window, deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = acc["total"] + F.when(incoming.eqNullSafe(outgoing), 0).otherwise(
                change
            )
            counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - i.eqNullSafe(outgoing).cast("int"),
            )
            return make_state(
                counts,
                total,
                F.when(position >= window - 1, F.least(acc["least"], total)),
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        return F.aggregate(
            F.transform(symbols, lambda _, position: position),
            initial_state,
            slide_window,
        )["least"]

    chars = F.regexp_extract_all(token, F.lit("."), 0)
    char_indices = F.transform(
        chars, lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    return math.log2(window) - let(char_indices, min_window_sum) / (
        window * _UNITS_PER_BIT
    )


def _find_match_spans(
    text: Column,
    rank: int,
    secret_pattern: SecretPattern,
    predicate: Callable[[Column], Column],
    whole_matches: bool,
) -> Column:
    """Find one pattern's secret spans. Spark regexes return no offsets, so sum the lengths of matches and gaps."""
    pattern = F.lit(secret_pattern.pattern)
    empty_spans = F.array().cast(_SPANS_TYPE)

    def build_span(match: Column, value: Column, end: Column) -> Column:
        start = end - F.length(match if whole_matches else value)
        fields = {
            "start": start,
            "rank": F.lit(rank),
            "kind": F.lit(secret_pattern.kind),
            "end": end,
        }
        is_secret = (F.length(value) >= secret_pattern.min_chars) & predicate(value)
        return F.when(
            is_secret, F.struct(*(field.alias(name) for name, field in fields.items()))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, pattern, secret_pattern.group)
            if secret_pattern.group
            else matches
        )
        parts = F.arrays_zip(matches, values, ends).cast(
            "array<struct<match: string, value: string, end: bigint>>"
        )
        spans = F.transform(
            parts, lambda part: build_span(part["match"], part["value"], part["end"])
        )
        return F.when(F.size(matches) > 0, F.filter(spans, F.isnotnull)).otherwise(
            empty_spans
        )

    has_cue = F.exists(
        F.lit(list(secret_pattern.cues)), lambda cue: F.contains(text, cue)
    )
    return F.when(
        has_cue, let(F.regexp_extract_all(text, pattern, 0), locate_matches)
    ).otherwise(empty_spans)
