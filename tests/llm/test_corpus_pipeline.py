"""Test the corpus pipeline stages individually and end to end. The documents and the credential are synthetic."""

import pytest

import corpus_pipeline
from moodreel.llm import bpe
from moodreel.llm.tables import SCHEMAS
from moodreel.sources.stored import load_table
from tests.llm.support import make_docs, generate_text, with_conflicting_columns
from tests.support import collect_column, collect_dicts

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tü"),
    "bb": ("str", "ech", "um", "pf"),
    "cc": ("жи", "ра", "до"),
}
BENCHMARK_ITEM = generate_text("item", 20, SYLLABLES["aa"])
CONFLICTING_COLUMNS = [
    "doc",
    "score",
    "lang_pred",
    "kept",
    "id_hash",
    "n_hit",
    "secrets",
    "n_tokens",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    languages = list(SYLLABLES) * 4
    rows = [
        (doc_id, generate_text(doc_id, 150, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (20, None, "aa"),
        (21, "", None),
        (22, "12 34 !?", "aa"),
        (
            23,
            " ".join(
                generate_text(23, 30, syllables) for syllables in SYLLABLES.values()
            ),
            None,
        ),
        (30, rows[1][1], "bb"),
        (31, f"{rows[2][1]} до", "cc"),
        (
            40,
            f"{generate_text(40, 50, SYLLABLES['aa'])} {BENCHMARK_ITEM.capitalize()}.",
            "aa",
        ),
        (
            50,
            f"{generate_text(50, 50, SYLLABLES['aa'])} password = made-up-for-tests",
            None,
        ),
        (None, generate_text(60, 100_000, SYLLABLES["bb"]), "bb"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_docs(spark, [(*row, None, None) for row in rows], SCHEMAS["documents"])
    with_conflicting_columns(docs, *CONFLICTING_COLUMNS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], SCHEMAS["benchmark"]
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_each_stage_and_rerun_reuses_outputs(
    spark, corpus_dir, tmp_path
):
    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_outputs = [
        load_table(spark, f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    clean_ids = [None, *range(12)]
    assert [collect_column(docs, "doc_id", "doc_id") for docs in stage_outputs] == [
        [None, 0, *range(12), 30, 31, 40, 50],
        [*clean_ids, 40, 50],
        *[[*clean_ids, 50]] * 3,
    ]
    source = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert all(docs.schema == source.schema for docs in stage_outputs[:-1])
    [redacted] = collect_dicts(stage_outputs[3].exceptAll(source))
    assert redacted["text"].endswith("password = [SECRET]") and redacted[
        "n_chars"
    ] == len(redacted["text"])
    decoded = bpe.decode(
        result.filter("doc_id = 50"), bpe.load_vocabulary(), readable=True
    ).first()["decoded"]
    assert decoded.endswith("password = [ secret ]")

    corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert [path.name for path in tmp_path.glob("*/*")] == ["v000001"] * 5


def test_near_duplicate_threshold_is_80_percent_jaccard(spark, corpus_dir):
    shingle_counts = [("a", 100), ("a", 80), ("b", 100), ("b", 79)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(count + 4))
        for prefix, count in shingle_counts
    ]
    deduplicated = corpus_pipeline.keep_one_per_group(
        spark, make_docs(spark, list(enumerate(texts))), corpus_dir
    )
    assert collect_column(deduplicated, "doc_id", "doc_id") == [0, 2, 3]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_null_rows(spark, corpus_dir, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage_fn(
            spark, make_docs(spark, [], SCHEMAS["documents"]), corpus_dir
        ).collect()
        == []
    )
    rows = [(*row, None, None, None) for row in [(None, None), (1, ""), (2, "kalo")]]
    docs = make_docs(spark, rows, SCHEMAS["documents"])
    texts = collect_column(stage_fn(spark, docs, corpus_dir), "text", "doc_id")
    assert texts == (["kalo"] if name == "language_id" else [None, "", "kalo"])
