"""Lemmatization and removal of person names and stop words, using a lexicon with one row per lower-case word form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.text import extract_words
from moodreel.operators.layout import with_pushdown_barrier
from moodreel.operators.lookups import TokenLookup

# Placeholder lemma that some lexicons assign to every pronoun.
PRONOUN_LEMMA = "-pron-"


def get_stop_words(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's stop words as a single-column DataFrame."""
    return lexicon.filter("is_stop").select("word_form")


def lemmatize(
    df: DataFrame,
    row_key: Sequence[str],
    tokens: Column,
    lexicon: DataFrame,
    output_col: str,
    drop_persons: bool = False,
) -> DataFrame:
    """Add the lemmas of `tokens`, preserving order. Tokens are lower-cased for lookup; unknown ones are unchanged."""
    lemma_lookup = TokenLookup(
        lexicon.select("word_form", F.struct("lemma", "is_person"))
    )
    tokenized = df.withColumn("_tokens", tokens)
    annotated = lemma_lookup.translate(
        tokenized, row_key, F.transform("_tokens", F.lower), "_forms"
    )

    def resolve_lemma(token: Column, entry: Column) -> Column:
        return F.when(entry["is_person"] & drop_persons, None).otherwise(
            F.coalesce(entry["lemma"], token)
        )

    lemmas = F.array_compact(F.zip_with("_tokens", "_forms", resolve_lemma))
    return with_pushdown_barrier(annotated, output_col, lemmas).select(
        *df.columns, output_col
    )


def remove_stop_words(
    df: DataFrame,
    row_key: Sequence[str],
    tokens: Column,
    lexicon: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add `output_col` containing `tokens` with stop words removed. Matching is case-sensitive."""
    stop_word_lookup = TokenLookup(
        get_stop_words(lexicon).withColumn("is_stop", F.lit(True))
    )
    flagged = stop_word_lookup.translate(
        df.withColumn("_tokens", tokens), row_key, F.col("_tokens"), "_is_stop"
    )
    masked_tokens = F.zip_with(
        "_tokens", "_is_stop", lambda token, is_stop: F.when(is_stop.isNull(), token)
    )
    return flagged.select(*df.columns, F.array_compact(masked_tokens).alias(output_col))


def with_title_lemmas(
    entries: DataFrame, row_key: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Add `title_lemmas`: the lower-case lemmas of all words in `title`."""
    lower_lexicon = lexicon.withColumn("lemma", F.lower("lemma"))
    return lemmatize(
        entries,
        row_key,
        F.transform(extract_words(F.col("title")), F.lower),
        lower_lexicon,
        "title_lemmas",
    )


def with_title_terms(
    entries: DataFrame, row_key: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Add `title_lemmas` and `title_terms`, the same lemmas with pronouns and stop words removed."""
    lemmatized = with_title_lemmas(entries, row_key, lexicon)
    return remove_stop_words(
        lemmatized,
        row_key,
        F.array_remove("title_lemmas", PRONOUN_LEMMA),
        lexicon,
        "title_terms",
    )


def extract_transcript_lemmas(transcripts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each film's `lemmas` without person names; `filtered_lemmas` also omits stop words and single characters."""
    key = ["film_id"]
    lemmatized = lemmatize(
        transcripts,
        key,
        extract_words(F.col("transcript")),
        lexicon,
        "lemmas",
        drop_persons=True,
    )
    multi_char_lemmas = F.filter("lemmas", lambda lemma: F.length(lemma) > 1)
    return remove_stop_words(
        lemmatized.select(*key, "lemmas"),
        key,
        multi_char_lemmas,
        lexicon,
        "filtered_lemmas",
    )
