"""Test set sketches and connected components, and check near-duplicate groups against an all-pairs comparison."""

import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from moodreel.functions.randomness import splitmix64_mix
from moodreel.llm import queries, set_sketch
from moodreel.llm.batches import lengths_to_bounds
from moodreel.llm.components import connected_components
from moodreel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_same_tuples,
    make_docs,
    generate_text,
    with_conflicting_columns,
)

STRICT_SIMILARITY = SimilarityConfig.at_least(85)


def build_sketches(sets, n_registers=252):
    hashes = splitmix64_mix(np.concatenate(sets).astype(np.uint64))
    return set_sketch.sketch_sets(
        hashes, lengths_to_bounds(list(map(len, sets))), n_registers
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def cluster_brute_force(docs, percent=85):
    shingles = {}
    for doc_id, text in docs:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(first, second):
        n_shared = (
            len(first & second) if 100 * len(first) >= percent * len(second) else 0
        )
        return n_shared and 100 * n_shared >= percent * (
            len(first) + len(second) - n_shared
        )

    pairs = itertools.combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    )
    roots = find_connected_components(
        shingles,
        [
            (src, dst)
            for src, dst in pairs
            if is_near_duplicate(shingles[src], shingles[dst])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_docs():
    """Generate near-threshold copies with and without their original, an edit chain, and texts sharing a passage."""
    rng = random.Random(0)

    def mutate_text(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [mutate_text(generate_text(1, 140), rng.randint(0, 4)) for _ in range(120)]
    texts += [mutate_text(generate_text(2, 130), 2) for _ in range(120)]
    texts += itertools.accumulate([1] * 40, mutate_text, initial=generate_text(3, 100))
    shared_prefix_texts = [
        f"{generate_text(4, 120)} {generate_text(seed, 30)}" for seed in range(100, 160)
    ]
    texts += shared_prefix_texts + [
        mutate_text(text, 1) for text in shared_prefix_texts[:10]
    ]
    texts += [
        mutate_text(generate_text(seed, 200), rng.randint(0, 4))
        for seed in range(200, 240)
        for _ in range(3)
    ]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


def test_sketches_merge_and_estimate_cardinality():
    first, second, union, empty = build_sketches(
        [np.arange(3000), np.arange(2000, 9000), np.arange(9000), np.arange(0)]
    )
    assert np.array_equal(set_sketch.merge_sketches(first, second), union)
    assert np.array_equal(set_sketch.merge_sketches(first, empty), first)
    assert set_sketch.estimate_cardinality(np.array([first, union])) == pytest.approx(
        [3000, 9000], rel=0.2
    )


@pytest.mark.parametrize(
    ("only_first", "shared", "only_second"),
    [(15, 170, 15), (2, 17, 1), (0, 300, 300), (50, 0, 90)],
)
def test_joint_estimate_is_unbiased_and_registers_are_independent(
    only_first, shared, only_second
):
    starts = np.arange(400) * 1000
    first = build_sketches([start + np.arange(only_first + shared) for start in starts])
    second = build_sketches(
        [start + only_first + np.arange(shared + only_second) for start in starts]
    )
    true_jaccard = shared / (only_first + shared + only_second)
    sizes = (only_first + shared, shared + only_second)
    estimates = set_sketch.estimate_similarity(first, second, *sizes)
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert (
        estimates.std()
        <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 252) + 0.002
    )
    assert (first == second).reshape(-1, 7).all(axis=1).mean() == pytest.approx(
        true_jaccard**7, abs=0.015
    )
    assert (
        np.mean(
            set_sketch.exceeds_similarity(0.84, first, second, *sizes)
            == (estimates > 0.84)
        )
        > 0.99
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(200), 200)),
        *((node, 999) for node in range(200, 400)),
    ]
    edges += [
        (rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(300)
    ] + [(5, 5), edges[0]]
    roots = find_connected_components(set(itertools.chain(*edges)), edges)
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_tuples(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_lsh_bands_are_derived_from_threshold():
    assert SimilarityConfig.at_least(80) == SimilarityConfig()
    assert (STRICT_SIMILARITY.n_bands, STRICT_SIMILARITY.band_registers) == (36, 7)
    for percent in (0, 1, 101):
        with pytest.raises(ValueError):
            SimilarityConfig.at_least(percent)


@pytest.mark.parametrize("percent", [30, 50, 70, 80, 90, 100])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(percent):
    similarity = SimilarityConfig.at_least(percent)
    n_exclusive = (100 - percent) // 2
    starts = np.arange(2000) * 1000
    first, second = (
        build_sketches(
            [start + offset + np.arange(n_exclusive + percent) for start in starts],
            similarity.n_registers,
        )
        for offset in (0, n_exclusive)
    )
    assert (
        (first == second)
        .reshape(len(starts), similarity.n_bands, -1)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert similarity.may_link(
        first, second, n_exclusive + percent, n_exclusive + percent
    ).all()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        STRICT_SIMILARITY,
        replace(STRICT_SIMILARITY, paired_members=2, tile_bytes=12_000),
    ],
)
def test_groups_match_brute_force_across_configs(spark, similarity):
    docs = make_near_duplicate_docs()
    actual = find_near_duplicate_groups(make_docs(spark, docs), similarity)
    assert_same_tuples(actual, cluster_brute_force(docs, similarity.percent))


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(spark):
    # Each pair has a unique suffix. With so few registers, many pairs collide only in buckets shared by all documents.
    text = " ".join(f"w{i}" for i in range(204))
    texts = [
        f"{text} {' '.join(f'p{pair}-{n}' for n in range(40))}{suffix}"
        for pair in range(40)
        for suffix in ("", " x")
    ]
    docs = list(enumerate([text, *texts]))
    high_collision_config = replace(
        STRICT_SIMILARITY,
        n_bands=4,
        band_registers=1,
        paired_members=2,
        tile_bytes=20_000,
    )
    assert len({row[2] for row in cluster_brute_force(docs)}) == 41
    assert_same_tuples(
        find_near_duplicate_groups(make_docs(spark, docs), high_collision_config),
        cluster_brute_force(docs),
    )


def test_threshold_boundary_case_folding_and_short_texts(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_numbered_text("a", 104),
        make_numbered_text("a", 89),
        make_numbered_text("b", 104),
        make_numbered_text("b", 88),
        "One  TWO",
        "one\vtwo\r\n",
    ]
    docs = list(
        enumerate(
            [
                *texts,
                "one two three",
                "É",
                "é",
                "one\xa0two",
                "x " * 5,
                "x " * 50,
                "x " * 4,
            ]
        )
    )
    assert [row[2] for row in cluster_brute_force(docs)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
    ]
    assert_same_tuples(
        find_near_duplicate_groups(make_docs(spark, docs), STRICT_SIMILARITY),
        cluster_brute_force(docs),
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_004)))
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(
        make_docs(spark, [*rows, (6, f"x {long_text}")]), "node", "root", "doc", "kept"
    )
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 1, 4, False),
        *[(4, 1, 4, True)] * 3,
    ]
    expected += [(None, 1, None, True), (5, 300_000, 5, True), (6, 300_001, 5, False)]
    assert_same_tuples(find_near_duplicate_groups(docs), expected)
    assert_same_tuples(
        drop_near_duplicates(docs),
        [(*row, *["clash"] * 4) for row in rows[:3] + rows[5:]],
    )
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, tables_dir, sample_docs):
    assert_same_tuples(
        queries.near_duplicate_documents(spark, tables_dir),
        cluster_brute_force(sample_docs),
    )
