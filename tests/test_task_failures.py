"""Tests that task failures and retries do not change results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodreel.jobs import films
from moodreel.operators import labels
from moodreel.operators.ordering import order_groups
from moodreel.sources.tables import read_table
from tests import brute_force
from tests.support import collect_tuples


def inject_task_failure(df):
    """Return the same rows, but fail each task's first attempt after it yields its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_stage_table_rows_are_written_exactly_once(spark, tables_dir, tmp_path):
    files = inject_task_failure(read_table(spark, tables_dir, "subtitle_files"))
    transcripts = collect_tuples(
        films.clean_transcripts(files, str(tmp_path)), "film_id"
    )
    assert transcripts == sorted(brute_force.transcripts(tables_dir).items())


def test_split_assignment_is_deterministic_across_retries(spark, tables_dir):
    posts = read_table(spark, tables_dir, "labeled_posts").select("line_no")
    retried, baseline = (
        collect_tuples(labels.with_split(df), "line_no")
        for df in (inject_task_failure(posts), posts)
    )
    assert retried == baseline


@pytest.mark.parametrize("max_group_rows", [100, 10_000])
def test_positions_have_no_gaps_or_duplicates(spark, max_group_rows):
    df, ordering = order_groups(
        inject_task_failure(spark.range(5000)), [], [F.desc("id")], max_group_rows
    )
    positions = ordering.position(inject_task_failure(df), "position").select(
        "position", "id"
    )
    assert collect_tuples(positions, "position") == [(n, 4999 - n) for n in range(5000)]
