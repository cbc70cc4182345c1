"""Reports on the film catalogue, whose entries are keyed by `(page_id, entry_no)`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.operators.ordering import rank_top_n
from moodreel.operators.vocabulary import get_most_frequent_tokens

ENTRY_KEY = ("page_id", "entry_no")

# Keywords that are common in formulaic titles.
STOCK_KEYWORDS = ("christmas", "love", "prince", "royal", "wedding")


def filter_by_keywords(
    entries: DataFrame, keywords: Sequence[str] = STOCK_KEYWORDS, min_matches: int = 2
) -> DataFrame:
    """Keep entries with at least `min_matches` distinct keywords in `title_lemmas`; add the matches as `keywords`."""
    matched_keywords = F.array_intersect(F.lit(list(keywords)), "title_lemmas")
    return entries.withColumn("keywords", matched_keywords).filter(
        F.size("keywords") >= min_matches
    )


def get_top_terms(entries: DataFrame, terms: Column, n: int = 20) -> DataFrame:
    """Return the `n` most frequent `terms`, ranked from 1, with ties broken by first occurrence."""
    return get_most_frequent_tokens(entries, terms, ENTRY_KEY, n).toDF(
        "term_rank", "term", "n_occurrences"
    )


def count_monthly_releases(
    entries: DataFrame, series_filters: Mapping[str, Column], after_year: int
) -> DataFrame:
    """Count releases per month for each named filter, labelling each month by its last day.

    Each series spans its own first to last release, with missing months filled with 0. The `after_year` filter
    (exclusive) is applied after gap filling, so a series may begin with zeros.
    """
    matched_series = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in series_filters.items())
        )
    )
    counts = (
        entries.filter(F.col("release_date").isNotNull())
        .select(
            F.explode(matched_series).alias("series"),
            F.trunc("release_date", "month").alias("month"),
        )
        .groupBy("series", "month")
        .agg(F.count("*").alias("n_titles"))
    )
    all_months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = counts.groupBy("series").agg(F.explode(all_months).alias("month"))
    return (
        calendar.filter(F.year("month") > after_year)
        .join(counts, ["series", "month"], "left")
        .select(
            "series",
            F.last_day("month").alias("month_end"),
            F.zeroifnull("n_titles").alias("n_titles"),
        )
    )


def get_head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last `n` rows with their `side` and 1-based `sort_position`, avoiding a full sort."""
    head = rank_top_n(df, order_by, n, "from_end").select(
        F.lit("head").alias("side"),
        F.col("from_end").cast("bigint").alias("sort_position"),
        *df.columns
    )
    n_rows = df.agg(F.count("*")).scalar()
    tail = rank_top_n(df, [F.desc(name) for name in order_by], n, "from_end").select(
        F.lit("tail").alias("side"),
        (n_rows + 1 - F.col("from_end")).alias("sort_position"),
        *df.columns
    )
    return head.unionByName(tail)
