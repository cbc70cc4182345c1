"""Pruned dictionaries and document-term matrices of counts or TF-IDF weights.

Each document's terms are counted and weighted within a single row. Only the per-term totals are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import array_sum, let, value_counts
from moodreel.operators.lookups import TokenLookup
from moodreel.operators.ordering import order_groups, rank_top_n
from moodreel.sources.scratch import materialize

# Document frequency bounds for a term: a minimum document count and a maximum fraction of all documents.
MIN_DOCUMENTS = 30
MAX_DOCUMENT_SHARE = 0.5
DICTIONARY_SIZE = 1500


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix with one row per document, including empty documents.

    `terms` is the dictionary, with a 0-based `term_id`. `documents` has `film_id` and `cells`, an array of
    `(term_id, term, weight)`.
    """

    terms: DataFrame
    documents: DataFrame

    def long_form(self) -> DataFrame:
        """Return one `(film_id, term, term_id, weight)` row per cell."""
        # With a plain `inline`, Spark would evaluate `cells` a second time just to filter out empty arrays.
        cells = self.documents.select("film_id", F.inline_outer("cells")).filter(
            F.col("term_id").isNotNull()
        )
        return cells.select("film_id", "term", "term_id", "weight")


def build_bags_of_words(documents: DataFrame, tokens_col: str) -> DataFrame:
    """Materialize each film's `bag` of words: a `(value, n)` count for each distinct token in `tokens_col`."""
    return materialize(
        documents.select("film_id", value_counts(F.col(tokens_col)).alias("bag")),
        "bags",
    )


def compute_term_statistics(bags: DataFrame) -> DataFrame:
    """Return `(term, n_documents, n_occurrences)` for every term."""
    return (
        bags.select(F.inline("bag"))
        .groupBy(F.col("value").alias("term"))
        .agg(F.count("*").alias("n_documents"), F.sum("n").alias("n_occurrences"))
    )


def prune_dictionary(
    bags: DataFrame,
    size: int | None = DICTIONARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
    max_share: float = MAX_DOCUMENT_SHARE,
    n_bags: int | None = None,
) -> DataFrame:
    """Filter terms by document frequency and assign ids, most frequent first, to the top `size` (all if None).

    If the document count is known, pass it as `n_bags` here and to `tfidf_matrix` to avoid recounting.
    """
    max_documents = max_share * (n_bags or bags.count())
    filtered_terms = compute_term_statistics(bags).filter(
        F.col("n_documents").between(min_documents, max_documents)
    )
    order_by = [F.desc("n_documents"), "term"]
    if size is None:
        rows, ordering = order_groups(
            materialize(filtered_terms, "terms"), [], order_by
        )
        indexed_terms = ordering.position(rows, "term_id")
    else:
        indexed_terms = rank_top_n(filtered_terms, order_by, size, "term_id", first=0)
    return indexed_terms.select(
        "term", F.col("term_id").cast("int"), "n_documents", "n_occurrences"
    )


def count_matrix(bags: DataFrame, dictionary: DataFrame) -> TermMatrix:
    """Count the occurrences of each dictionary term in each document."""
    terms = materialize(dictionary, "dictionary")
    return TermMatrix(terms, _compute_weighted_counts(bags, terms, F.lit(1.0)))


def tfidf_matrix(
    bags: DataFrame, dictionary: DataFrame, n_bags: int | None = None
) -> TermMatrix:
    """Compute TF-IDF as count * (ln((1 + N) / (1 + document frequency)) + 1), L2-normalized per document.

    N is the total number of documents. MLlib's IDF omits the final + 1, so it would produce different weights.
    """
    terms = materialize(dictionary, "dictionary")
    idf = F.log((1 + (n_bags or bags.count())) / (1 + F.col("n_documents"))) + 1
    l2_norm = F.sqrt(
        array_sum(F.transform("cells.weight", lambda weight: weight * weight))
    )

    def normalize_cells(norm: Column) -> Column:
        return F.transform(
            "cells", lambda cell: cell.withField("weight", cell["weight"] / norm)
        )

    return TermMatrix(
        terms,
        _compute_weighted_counts(bags, terms, idf).withColumn(
            "cells", let(l2_norm, normalize_cells)
        ),
    )


def check_dictionary_coverage(
    bags: DataFrame, words: Sequence[str], **dictionaries: DataFrame
) -> DataFrame:
    """Return each word with a membership flag per named dictionary and its `n_documents` before pruning."""
    is_requested = F.col("term").isin(*words)
    coverage = bags.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(words))).alias("term")
    )
    coverage = coverage.join(
        compute_term_statistics(bags).filter(is_requested), "term", "left"
    )
    for name, dictionary in dictionaries.items():
        coverage = coverage.join(
            dictionary.filter(is_requested).select(
                "term", F.col("term_id").alias(name)
            ),
            "term",
            "left",
        )
    flags = [F.col(name).isNotNull().alias(name) for name in dictionaries]
    return coverage.select(
        F.col("term").alias("word"),
        *flags,
        F.zeroifnull("n_documents").alias("n_documents")
    )


def _compute_weighted_counts(
    bags: DataFrame, terms: DataFrame, factor: Column
) -> DataFrame:
    def build_cell(term_count: Column, entry: Column) -> Column:
        weight = term_count["n"] * entry["factor"]
        fields = F.struct(
            entry["term_id"].alias("term_id"),
            term_count["value"].alias("term"),
            weight.alias("weight"),
        )
        return F.when(entry.isNotNull(), fields)

    term_lookup = TokenLookup(
        terms.select("term", F.struct("term_id", factor.alias("factor")))
    )
    with_entries = term_lookup.translate(
        bags, ["film_id"], F.col("bag.value"), "entries"
    )
    return with_entries.select(
        "film_id",
        F.array_compact(F.zip_with("bag", "entries", build_cell)).alias("cells"),
    )
