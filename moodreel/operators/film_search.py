"""Resolve film IDs and subtitle links from recorded film and subtitle search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodreel.functions.films import title_variants
from moodreel.operators.catalog import ENTRY_KEY
from moodreel.operators.lookups import join_lookup
from moodreel.sources.scratch import materialize

YEAR_TOLERANCE = 1


def select_best_hits(candidates: DataFrame) -> DataFrame:
    """Select the candidate `film_id` and the `required_year`, if any, for each search query.

    A single distinct hit is accepted without validation. Otherwise, the first hit whose title equals the query
    (case-insensitive) is selected, subject to a year check. Using one aggregation keeps frequent queries cheap.
    """
    hit = F.struct("hit_rank", "film_id", "title", "release_year")
    is_single_hit = F.min(hit) == F.max(hit)
    nulls_last_key = F.struct(
        "hit_rank",
        F.isnull("film_id"),
        "film_id",
        F.isnull("release_year"),
        "release_year",
    )
    title_match = F.min(
        F.when(F.lower("title") == F.lower("query_text"), nulls_last_key)
    )
    return candidates.groupBy("query_text").agg(
        F.when(is_single_hit, F.min(hit)["film_id"])
        .otherwise(title_match["film_id"])
        .alias("film_id"),
        F.when(~is_single_hit, title_match["release_year"]).alias("required_year"),
    )


def resolve_ids(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Resolve each catalogue entry to a `film_id` and its query, `matched_text`. Both are null if unmatched.

    If the original title has hits, that result is final. Otherwise, fall back to the first variant that yields an ID.
    """
    hits = materialize(
        select_best_hits(candidates).withColumn("has_hits", F.lit(True)), "hits"
    )
    attempts = entries.select(
        *ENTRY_KEY,
        "title",
        "release_date",
        F.posexplode(title_variants(F.col("title"))).alias("attempt", "query_text")
    )
    year_matches = F.col("required_year").isNull() | F.col("required_year").between(
        F.year("release_date") - YEAR_TOLERANCE, F.year("release_date") + YEAR_TOLERANCE
    )
    is_match = F.col("film_id").isNotNull() & year_matches
    is_final = is_match | ((F.col("attempt") == 0) & F.col("has_hits"))
    match_result = F.when(
        is_match, F.struct("film_id", F.col("query_text").alias("matched_text"))
    )
    return (
        join_lookup(attempts, hits, ["query_text"])
        .groupBy(*ENTRY_KEY, "title", "release_date")
        .agg(
            F.min_by(match_result, F.when(is_final, F.col("attempt"))).alias("outcome")
        )
        .select(*ENTRY_KEY, "title", "release_date", "outcome.*")
    )


def select_download_links(hits: DataFrame, language: str = "en") -> DataFrame:
    """Return `(film_id, download_link, hit_rank)` for each film's last hit with a link in `language`; nulls if none."""
    is_usable = (F.col("lang") == language) & F.col("download_link").isNotNull()
    last_hit = F.max(F.when(is_usable, F.struct("hit_rank", "download_link")))
    return (
        hits.groupBy("film_id")
        .agg(last_hit.alias("last"))
        .select("film_id", "last.download_link", "last.hit_rank")
    )


def merge_links(
    existing_links: DataFrame, hits: DataFrame, language: str = "en"
) -> DataFrame:
    """Upsert links from `hits` into a previous `select_download_links` result, without overwriting non-null links."""
    linked = existing_links.filter(F.col("download_link").isNotNull())
    pending = existing_links.filter(F.col("download_link").isNull()).select("film_id")
    flagged_hits = join_lookup(
        hits, linked.select("film_id", F.lit(True).alias("is_linked")), ["film_id"]
    )
    unlinked_hits = flagged_hits.filter(F.col("is_linked").isNull()).unionByName(
        pending, allowMissingColumns=True
    )
    return linked.unionByName(select_download_links(unlinked_hits, language))
