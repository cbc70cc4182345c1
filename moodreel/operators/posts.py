"""Encode feed objects as queue messages, and decode queue messages into typed posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions import strict_json
from moodreel.functions.times import (
    format_message_time,
    parse_feed_time,
    parse_message_time,
)
from moodreel.operators.layout import with_pushdown_barrier

# Default hashtag and language filters for the listener.
TRACKED_TAGS = ("got", "gameofthrones")
LANGUAGE = "en"


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Flatten each nested feed object into a typed row.

    No rows are dropped. `defect` is null for valid posts and otherwise holds the reason: 'no_id' or 'bad_time'.
    """
    created_at = parse_feed_time(F.col("created_at"))
    coordinates = F.col("coordinates.coordinates")
    return feed.select(
        "capture_id",
        "id",
        "lang",
        F.col("retweeted_status.id").alias("retweeted_id"),
        F.zeroifnull("favorite_count").alias("favorite_count"),
        F.zeroifnull("retweet_count").alias("retweet_count"),
        F.zeroifnull(F.get(coordinates, 1)).alias("coordinates_latitude"),
        F.zeroifnull(F.get(coordinates, 0)).alias("coordinates_longitude"),
        F.col("place.country_code").alias("place"),
        F.col("author.id").alias("user_id"),
        created_at.alias("created_at"),
        project_entities(F.col("entities.hashtags"), "text").alias("hashtags"),
        project_entities(F.col("entities.user_mentions"), "screen_name").alias(
            "usermentions"
        ),
        F.coalesce("extended_tweet.full_text", "full_text", "text").alias("text"),
        "received_at",
        feed_rejection_reason().alias("defect"),
    )


def feed_rejection_reason() -> Column:
    """Return the rejection reason for a feed object, or null if it is a valid post."""
    return F.when(F.col("id").isNull(), "no_id").when(
        parse_feed_time(F.col("created_at")).isNull(), "bad_time"
    )


def get_valid_posts(feed: DataFrame) -> DataFrame:
    """Flatten the feed and return only the valid posts."""
    return flatten_feed(feed).filter(F.col("defect").isNull()).drop("defect")


def project_entities(entities: Column, name_field: str) -> Column:
    """Project hashtags or mentions to their name and `startindex`. A null array becomes an empty array."""
    projected = F.transform(
        entities,
        lambda entity: F.struct(
            entity[name_field].alias(name_field),
            F.get(entity["indices"], 0).alias("startindex"),
        ),
    )
    return F.coalesce(projected, F.array())


def distinct_hashtags() -> Column:
    """Return the distinct lowercase hashtags of a flattened post."""
    return F.array_distinct(
        F.array_compact(F.transform("hashtags", lambda tag: F.lower(tag["text"])))
    )


def is_tracked(tags: Sequence[str]) -> Column:
    """Check whether a flattened post has any of `tags`, which are case-insensitive and may have a leading '#'."""
    normalized_tags = [tag.removeprefix("#").lower() for tag in tags]
    return F.arrays_overlap(distinct_hashtags(), F.lit(normalized_tags))


def encode_messages(posts: DataFrame) -> DataFrame:
    """Serialize flattened posts as queue deliveries, keyed by post id and using `received_at` as the publish time."""
    body = F.struct(
        "text",
        "user_id",
        "id",
        format_message_time(F.col("created_at")).alias("posted_at"),
    )
    return posts.select(
        F.col("capture_id").alias("delivery_id"),
        F.col("id").cast("string").alias("message_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
        F.col("received_at").alias("publish_ts"),
        F.col("received_at").alias("delivered_at"),
    )


def decode_bodies(deliveries: DataFrame) -> DataFrame:
    """Add `status` and the body's `id`, `user_id`, `text` and `posted_at` to each delivery.

    `status` is the first match of 'bad_json', 'no_text', 'bad_time' and 'ok'. Body fields are null unless it is 'ok'.
    """
    parsed = strict_json.parse_object(
        F.col("body"), "id", "user_id", "text", "posted_at"
    )
    typed_post = F.struct(
        strict_json.as_integer(F.col("_json.id")).alias("id"),
        strict_json.as_integer(F.col("_json.user_id")).alias("user_id"),
        strict_json.as_string(F.col("_json.text")).alias("text"),
        parse_message_time(strict_json.as_string(F.col("_json.posted_at"))).alias(
            "posted_at"
        ),
    )
    decoded = with_pushdown_barrier(
        with_pushdown_barrier(deliveries, "_json", parsed), "_post", typed_post
    ).withColumn(
        "status",
        F.when(F.col("_json").isNull(), "bad_json")
        .when(F.col("_post.text").isNull(), "no_text")
        .when(F.col("_post.posted_at").isNull(), "bad_time")
        .otherwise("ok"),
    )
    validated = decoded.withColumn(
        "_post", F.when(F.col("status") == "ok", F.col("_post"))
    )
    return validated.select(*deliveries.columns, "status", "_post.*")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw deliveries rejected by `decode_bodies`, with the rejection `reason`."""
    return decoded.filter(F.col("status") != "ok").select(
        "delivery_id",
        "message_key",
        "body",
        "publish_ts",
        "delivered_at",
        F.col("status").alias("reason"),
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by`. Partial aggregation before the shuffle avoids skew from hot keys."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*key_cols).agg(first_row.alias("_first")).select("_first.*")
