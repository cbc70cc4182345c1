"""Tests for film ID resolution, catalog reports and the restartable corpus job."""

import calendar
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from moodreel.functions.films import title_variants
from moodreel.jobs import films
from moodreel.operators.catalog import (
    STOCK_KEYWORDS,
    get_head_and_tail,
    count_monthly_releases,
)
from moodreel.operators.film_search import resolve_ids
from moodreel.plans import catalog
from moodreel.plans.sql import load_statement
from moodreel.sources.stored import load_table
from moodreel.sources.tables import read_table
from tests import brute_force
from tests.brute_force import select_fields
from tests.support import (
    apply_column_function,
    assert_same_rows,
    make_table,
    collect_dicts,
    run_sql,
    collect_tuples,
)


def test_resolved_film_ids_match_brute_force(spark, any_dir):
    assert_same_rows(
        collect_dicts(catalog.resolve_film_ids(spark, any_dir)),
        brute_force.resolved_catalog(any_dir),
    )


def test_title_variants(spark):
    assert apply_column_function(
        spark, title_variants, ["Snow (Frost)[22]", "A [1] B [2]", "Plain"]
    ) == [
        ["Snow (Frost)[22]", "Snow (Frost)", "Snow"],
        ["A [1] B [2]", "A"],
        ["Plain"],
    ]


def test_resolve_ids_applies_candidate_selection_rules(spark):
    candidates = [
        *[("single", 1, "01", "Other", 1950)] * 2,
        ("late", 1, "02", "LATE", 2010),
        ("late", 2, "03", "late", 2017),
        ("near", 1, None, "near", 2017),
        ("near", 1, "04", "Near", 2018),
        ("near[1]", 1, None, None, None),
        ("single (x)", 1, "05", "a", 2017),
        ("single (x)", 2, "06", "b", 2017),
    ]
    release_date = date(2017, 3, 1)
    expected = {
        ("single", release_date): ("01", "single"),
        ("late", release_date): (None, None),
        ("near", release_date): ("04", "near"),
        ("near", None): (None, None),
        ("near[1]", release_date): (None, None),
        ("near[2]", release_date): ("04", "near"),
        ("single (x)", release_date): (None, None),
        ("single (x)[3]", release_date): ("01", "single"),
        ("unknown", release_date): (None, None),
    }
    entries_df = spark.createDataFrame(
        [(1, entry_no, *entry) for entry_no, entry in enumerate(expected)],
        "page_id bigint, entry_no int, title string, release_date date",
    )
    resolved = collect_dicts(
        resolve_ids(entries_df, make_table(spark, "title_candidates", candidates)),
        "entry_no",
    )
    assert [(row["film_id"], row["matched_text"]) for row in resolved] == list(
        expected.values()
    )


def test_corpus_joins_catalog_with_links_and_transcripts(spark, any_dir):
    links = {
        row["film_id"]: row["download_link"]
        for row in run_sql(any_dir, load_statement("collect_subtitle_links"))
    }
    expected = [
        {
            **select_fields(
                entry, "page_id", "entry_no", "title", "release_date", "film_id"
            ),
            "download_link": links.get(entry["film_id"]),
            "transcript": brute_force.transcripts(any_dir).get(entry["film_id"]),
        }
        for entry in brute_force.resolved_catalog(any_dir)
    ]
    assert_same_rows(collect_dicts(catalog.film_corpus_build(spark, any_dir)), expected)


def test_corpus_job_reuses_completed_stages_and_reruns_partially_written_stage(
    spark, tables_dir, tmp_path
):
    table_names = [
        "listing_pages",
        "title_candidates",
        "subtitle_links",
        "subtitle_files",
    ]
    input_dfs = [read_table(spark, tables_dir, name) for name in table_names]
    expected = collect_dicts(films.build_corpus(*input_dfs, str(tmp_path / "unbroken")))

    work_dir = tmp_path / "stopped"
    films.build_catalog(input_dfs[0], str(work_dir))
    (work_dir / "ids/v000001").mkdir(parents=True)
    # Simulate a partial file left by an interrupted write.
    (work_dir / "ids/v000001/part-0.parquet").write_bytes(b"PAR1 cut off")
    assert_same_rows(
        collect_dicts(
            films.build_corpus(input_dfs[0].limit(0), *input_dfs[1:], str(work_dir))
        ),
        expected,
    )

    n_null_dates = sum(entry["release_date"] is None for entry in expected)
    assert load_table(spark, f"{work_dir}/unparsed_dates").count() == n_null_dates > 0


def test_build_catalog_replaces_existing_catalog(spark, tables_dir, tmp_path):
    pages_df = read_table(spark, tables_dir, "listing_pages")
    assert films.build_catalog(pages_df, str(tmp_path)).count() > 0
    films.build_catalog(pages_df.limit(0), str(tmp_path))
    assert load_table(spark, f"{tmp_path}/catalog").count() == 0


def test_keyword_matches(spark, any_dir):
    expected = []
    for entry in brute_force.catalog(any_dir):
        lemmas = brute_force.title_lemmas(any_dir, entry["title"])
        keywords = [keyword for keyword in STOCK_KEYWORDS if keyword in lemmas]
        if len(keywords) > 1:
            entry_fields = select_fields(entry, "page_id", "entry_no", "title")
            expected.append(
                {**entry_fields, "title_lemmas": lemmas, "keywords": keywords}
            )
    assert_same_rows(
        collect_dicts(catalog.title_keyword_matches(spark, any_dir)), expected
    )


def test_top_title_terms(spark, any_dir):
    entries = sorted(
        brute_force.catalog(any_dir),
        key=lambda entry: (entry["page_id"], entry["entry_no"]),
    )
    lemmas = [
        lemma
        for entry in entries
        for lemma in brute_force.title_lemmas(any_dir, entry["title"])
    ]
    counts = Counter(
        x
        for x in lemmas
        if x != "-pron-" and not brute_force.get_lexicon_value(any_dir, x, "is_stop")
    )
    expected = [(rank, *pair) for rank, pair in enumerate(counts.most_common(20), 1)]
    assert (
        collect_tuples(catalog.top_title_terms(spark, any_dir), "term_rank") == expected
    )


def test_monthly_release_counts(spark, any_dir):
    expected = []
    for series, keyword in (("all", ""), ("christmas", "Christmas")):
        dates = [
            entry["release_date"]
            for entry in brute_force.catalog(any_dir)
            if keyword in entry["title"]
        ]
        counts = Counter(12 * day.year + day.month - 1 for day in dates if day)
        for month_index in range(max(min(counts), 12 * 2010), max(counts) + 1):
            year = month_index // 12
            month = month_index % 12 + 1
            expected.append(
                (
                    series,
                    date(year, month, calendar.monthrange(year, month)[1]),
                    counts[month_index],
                )
            )
    assert (
        collect_tuples(
            catalog.monthly_release_counts(spark, any_dir), "series", "month_end"
        )
        == expected
    )


def test_monthly_counts_zero_fill_leading_months_and_omit_empty_series(spark):
    entries_df = spark.createDataFrame(
        [(date(2009, 11, 5),), (date(2010, 2, 1),), (None,)], "release_date date"
    )
    counts_df = count_monthly_releases(
        entries_df, {"all": F.lit(True), "none": F.lit(False)}, after_year=2009
    )
    assert collect_tuples(counts_df, "month_end") == [
        ("all", date(2010, 1, 31), 0),
        ("all", date(2010, 2, 28), 1),
    ]


def test_head_and_tail(spark, any_dir):
    columns = ("release_date", "page_id", "entry_no", "title")
    dated_entries = [
        select_fields(entry, *columns)
        for entry in brute_force.catalog(any_dir)
        if entry["release_date"]
    ]
    sorted_entries = sorted(dated_entries, key=lambda entry: tuple(entry.values()))
    ranked = [
        {"sort_position": position, **entry}
        for position, entry in enumerate(sorted_entries, 1)
    ]
    expected = [{"side": "head", **row} for row in ranked[:5]] + [
        {"side": "tail", **row} for row in ranked[-5:]
    ]
    assert_same_rows(collect_dicts(catalog.catalog_head_tail(spark, any_dir)), expected)


def test_head_and_tail_overlap_for_small_table(spark):
    rows = collect_tuples(get_head_and_tail(spark.range(2), ["id"]), "side", "id")
    assert rows == [("head", 1, 0), ("head", 2, 1), ("tail", 1, 0), ("tail", 2, 1)]
