"""Check that each query expressible in SQL returns the same rows as its DuckDB reference statement."""

import pytest

from moodreel.plans import (
    archive,
    characters,
    feed,
    sentiment,
    subtitles,
    training_logs,
)
from moodreel.plans.sql import load_statement
from tests.support import assert_same_rows, collect_dicts, run_sql

QUERIES = [
    feed.flatten_posts,
    feed.decode_messages,
    feed.hashtag_sentiment,
    feed.stream_ingest_posts,
    feed.stream_feed_counts,
    feed.stream_dedup_messages,
    feed.stream_score_messages,
    feed.stream_window_sentiment,
    feed.feed_to_sentiment_trend,
    archive.sentiment_trend,
    archive.trend_markers,
    archive.score_stats,
    archive.standardize_scores,
    archive.distinct_posts_by_minute,
    archive.query_post_archive,
    archive.stream_minute_trend,
    archive.approx_top_terms,
    archive.tokenize_posts,
    sentiment.fit_post_vocabulary,
    sentiment.encode_post_sequences,
    sentiment.read_word_vectors,
    sentiment.embedding_matrix,
    sentiment.predict_sentiment,
    sentiment.score_batches,
    sentiment.evaluate_sentiment_model,
    subtitles.collect_subtitle_links,
    subtitles.pending_subtitle_downloads,
    characters.join_corpus_text,
    characters.corpus_alphabet,
    characters.char_windows,
    characters.next_char_distribution,
    training_logs.read_epoch_logs,
    training_logs.append_jsonl_log,
    training_logs.stream_append_epoch_logs,
    training_logs.experiment_loss_curves,
    training_logs.checkpoint_epochs,
    training_logs.mean_epoch_duration,
    training_logs.experiment_grid_best,
    training_logs.mean_epoch_loss,
    training_logs.read_run_logs,
    training_logs.vanilla_accuracy_envelopes,
    training_logs.pretrained_accuracy_envelopes,
    training_logs.lr_sweep_curves,
    training_logs.early_stop_epochs,
    training_logs.plateau_schedule,
]


@pytest.fixture(scope="module")
def results(spark, start_all, any_dir):
    return start_all(
        lambda query: (
            collect_dicts(query(spark, any_dir)),
            run_sql(any_dir, load_statement(query.__name__)),
        )
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(results, query):
    actual, expected = results.pop(query).result()
    assert list(actual[0]) == list(expected[0])
    assert_same_rows(actual, expected)
