"""Schemas and readers for the input tables. Table `name` is stored as the Parquet file or folder `name.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_posts": """
        capture_id bigint, received_at timestamp, id bigint, lang string, created_at string,
        text string, full_text string, extended_tweet struct<full_text: string>,
        favorite_count bigint, retweet_count bigint, retweeted_status struct<id: bigint>,
        author struct<id: bigint>, place struct<country_code: string>,
        coordinates struct<coordinates: array<double>>,
        entities struct<hashtags: array<struct<text: string, indices: array<int>>>,
                        user_mentions: array<struct<screen_name: string, indices: array<int>>>>
    """,
    "post_messages": """
        delivery_id bigint, message_key string, body string, publish_ts timestamp, delivered_at timestamp
    """,
    "post_archive": "id string, text string, user_id string, sentiment double, posted_at timestamp",
    "labeled_posts": """
        line_no bigint, sentiment int, id bigint, time_text string, query_text string, username string, text string
    """,
    "word_vector_lines": "line_no bigint, line_text string",
    "lexicon": "word_form string, lemma string, is_person boolean, is_stop boolean, polarity double",
    "listing_pages": "page_id bigint, url string, html string",
    "title_candidates": "query_text string, hit_rank int, film_id string, title string, release_year int",
    "subtitle_links": "film_id string, hit_rank int, lang string, download_link string",
    "subtitle_files": "file_name string, file_bytes binary",
    "run_log_lines": "study_id bigint, folder string, file_name string, line_no bigint, line_text string",
    "image_files": "file_path string, height int, width int, channels int, pixel_bytes binary",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The streaming file source treats a plain path as a folder. A glob pattern also matches a single file.
    return stream_folder(spark, f"{tables_dir}/{{{name}.parquet}}", name)


def stream_folder(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
