"""Resolve a crawl's not-modified revisit records to their original content.

A crawler that receives "304 Not Modified" stores only that response. Its content comes from the latest earlier full
response for the same URL, provided their validators match, with the headers updated as a cache would (RFC 9111).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import let
from moodreel.llm.warc import canonical_url, get_header
from moodreel.operators.ordering import order_groups
from moodreel.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. Excludes headers that describe the stored payload or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_HEADERS_TYPE = "array<struct<name: string, value: string>>"


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which has the output schema of `warc.parse_records`.

    A full response has status 200, a payload, and is not truncated. Returns `record_id`, `target_uri`, `warc_date`,
    `canonical_url`, the `original_id` and `original_date` of the latest strictly earlier one, and a `resolution`:

    - `resolved`: the validators match, or neither record has any. Only then are `headers` and `payload` populated.
    - `validator_mismatch`: the validators differ, so the resource changed in a capture missing from the crawl.
    - `unvalidated`: the two records have no validator type in common.
    - `no_earlier_response`, or `unusable` for a revisit without a valid URL or date.

    Responses without a URL or date are skipped, and null headers are treated as empty. Timestamp ties are broken by
    the greatest `record_id`, then by content hash. Duplicate revisits each produce a row, while duplicate responses
    count once. Payloads are never truncated. Other columns are ignored, and empty input returns no rows.

    The as-of join is a running maximum over ranges of (URL, time), so a hot URL is spread over many tasks. It runs
    on keys only, and payloads are shuffled once, afterwards.
    """
    is_full = (
        (F.col("status") == 200)
        & F.isnotnull("payload")
        & ~F.col("is_truncated").eqNullSafe(True)
    )
    is_unmodified = F.col("profile").endswith(NOT_MODIFIED_PROFILE) | (
        F.isnull("profile") & (F.col("status") == 304)
    )
    is_response = F.col("warc_type") == "response"
    candidates = records.filter(
        is_response & is_full | (F.col("warc_type") == "revisit") & is_unmodified
    ).select(
        "record_id",
        "target_uri",
        "warc_date",
        canonical_url(F.col("target_uri")).alias("canonical_url"),
        is_response.alias("is_response"),
        F.coalesce("headers", F.array().cast(_HEADERS_TYPE)).alias("headers"),
        F.when(is_response, F.col("payload")).alias("payload"),
        F.xxhash64("headers", "payload").alias("content_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    materialized = materialize(candidates, "records")

    originals = materialized.filter("is_response").select(
        "row", "record_id", "warc_date", "headers", "payload"
    )
    originals = originals.toDF(
        "original_row", "original_id", "original_date", "stored_headers", "payload"
    )
    joined = _with_latest_response(materialized.drop("payload")).join(
        originals.hint("shuffle_hash"), "original_row", "left"
    )
    resolution = (
        F.when(F.isnull("canonical_url") | F.isnull("warc_date"), "unusable")
        .when(F.isnull("original_date"), "no_earlier_response")
        .otherwise(check_validators(F.col("stored_headers"), F.col("headers")))
    )
    headers = merge_headers(
        F.col("stored_headers"), F.col("headers"), permitted_headers
    )
    is_resolved = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        *(
            "record_id",
            "target_uri",
            "warc_date",
            "canonical_url",
            "resolution",
            "original_id",
            "original_date",
        ),
        F.when(is_resolved, headers).alias("headers"),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def check_validators(stored: Column, revisit: Column) -> Column:
    """Compare the validators in the stored and 304 headers and return the resolution.

    ETag takes precedence over Last-Modified. A weak ETag in the 304 matches a weak or strong stored ETag, while a
    strong ETag matches only a strong one.
    """

    def get_resolution(validators: Column) -> Column:
        old_etag, old_date, new_etag, new_date = (validators[i] for i in range(4))
        is_match = F.coalesce(
            (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
            new_date == old_date,
        )
        all_null = F.isnull(F.coalesce(old_etag, old_date, new_etag, new_date))
        return (
            F.when(is_match | all_null, "resolved")
            .when(~is_match, "validator_mismatch")
            .otherwise("unvalidated")
        )

    return let(
        F.array(
            *(
                get_header(headers, name)
                for headers in (stored, revisit)
                for name in ("etag", "last-modified")
            )
        ),
        get_resolution,
    )


def merge_headers(
    stored: Column, revisit: Column, permitted: Sequence[str] = PERMITTED_HEADERS
) -> Column:
    """Append all permitted `revisit` headers to the `stored` headers, dropping stored headers with the same name."""

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates, _normalize_header_name)
        return F.concat(
            F.filter(
                stored,
                lambda header: ~F.array_contains(
                    updated_names, _normalize_header_name(header)
                ),
            ),
            updates,
        )

    return let(
        F.filter(
            revisit,
            lambda field: _normalize_header_name(field).isin(
                *map(str.lower, permitted)
            ),
        ),
        apply_updates,
    )


def _normalize_header_name(field: Column) -> Column:
    return F.lower(F.coalesce(field["name"], F.lit("")))


def _with_latest_response(records: DataFrame) -> DataFrame:
    """Return the revisits with `original_row`. Unmatched ones use their own row id to avoid null join key skew."""
    has_url_and_date = F.isnotnull("canonical_url") & F.isnotnull("warc_date")
    # Revisits sort first on equal timestamps, so they match only strictly earlier responses.
    events, ordering = order_groups(
        records.filter(has_url_and_date | ~F.col("is_response")),
        ["canonical_url"],
        ["warc_date", "is_response", "row"],
        0,
    )
    response = F.when(
        F.col("is_response"), F.struct("warc_date", "record_id", "content_hash", "row")
    )
    revisits = ordering.max_before(events, "latest", response).filter(
        ~F.col("is_response")
    )
    return revisits.withColumn("original_row", F.coalesce("latest.row", "row"))
