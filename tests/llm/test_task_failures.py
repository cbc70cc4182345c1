"""Tests that operators that shuffle or write data return the same results after task retries."""

from moodreel.llm.near_duplicates import find_near_duplicate_groups
from moodreel.llm.repeats import remove_repeats
from moodreel.llm.training_order import write_training_order
from tests.llm.support import assert_same_tuples, make_docs, generate_text
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.llm.test_repeats import collect_results, remove_repeats_brute_force
from tests.llm.test_training_order import shard_bytes
from tests.test_task_failures import inject_task_failure

DOCS = [(i, f"{generate_text(i % 7, 120)} {i % 3}") for i in range(40)]


def test_near_duplicate_groups_are_unaffected_by_task_retries(spark):
    result_df = find_near_duplicate_groups(inject_task_failure(make_docs(spark, DOCS)))
    assert_same_tuples(result_df, cluster_brute_force(DOCS, percent=80))


def test_remove_repeats_is_unaffected_by_task_retries(spark):
    result_df = remove_repeats(
        inject_task_failure(make_docs(spark, DOCS)), shard_bytes=8000
    )
    assert collect_results(inject_task_failure(result_df)) == list(
        remove_repeats_brute_force(DOCS, 100)
    )


def test_training_shards_are_unaffected_by_task_retries(spark, tmp_path):
    encoded_df = make_docs(spark, DOCS).selectExpr(
        "doc_id", "binary(text) AS token_ids"
    )
    for name, df in {
        "retried": inject_task_failure(encoded_df),
        "undisturbed": encoded_df,
    }.items():
        write_training_order(
            df, str(tmp_path / name), "key", len(DOCS), 0, 1, 256, shard_sequences=50
        )
    assert (
        shard_bytes(tmp_path / "retried") == shard_bytes(tmp_path / "undisturbed") != {}
    )
