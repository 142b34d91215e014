"""Test HNSW search and embedding deduplication against brute force on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adtally.llm import hnsw
from adtally.llm.embedding_dedup import EmbeddingDedup
from adtally.llm.hnsw import WIDTH, layer_sizes
from tests.llm import brute_force
from tests.llm.builders import table
from tests.support import normalize_rows, collect_sorted

SCHEMA = "vec_id long, embedding array<double>, label int"


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _perturb_vectors(rng, centres, distance):
    return _normalize_vectors(
        centres + distance * _normalize_vectors(rng.standard_normal(centres.shape))
    )


def test_hnsw_finds_nearest_neighbours_with_high_recall():
    rng = np.random.default_rng(1)
    vectors, queries = np.split(
        _normalize_vectors(rng.standard_normal((3200, 24))), [3000]
    )
    layers = hnsw.build(vectors)
    assert [len(layer) for layer in layers] == [1, 12, 188, 3000]
    true_neighbours = np.argsort(-queries @ vectors.T)[:, :10]

    def compute_recall(beam_width):
        neighbours, _ = hnsw.search(layers, vectors, queries, beam_width)
        return np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(true_neighbours, neighbours)
            ]
        )

    assert compute_recall(10) < compute_recall(64) and compute_recall(64) > 0.97


@pytest.mark.parametrize("shard_size", [700, 16_384])
def test_dedup_has_no_false_positives_and_high_recall(spark, shard_size):
    rng = np.random.default_rng(2)
    base = _normalize_vectors(rng.standard_normal((1200, 48)))
    near_threshold = _perturb_vectors(
        rng, base[:300], rng.uniform(0.17, 0.23, (300, 1))
    )
    small_clusters = _perturb_vectors(rng, base[300:330].repeat(6, axis=0), 0.13)
    large_cluster = _perturb_vectors(rng, base[[400] * 600], 0.14)
    vectors = np.vstack(
        [base, near_threshold, small_clusters, large_cluster, large_cluster[[0] * 99]]
    )
    rows = [
        (n, vector, 1) for n, vector in enumerate(rng.permutation(vectors).tolist())
    ]

    # The initial beam width is too small, so reaching the target recall depends on the audit.
    dedup = EmbeddingDedup(shard_size=shard_size, beam=1)
    actual = collect_sorted(dedup.groups(table(spark, SCHEMA, rows)))
    expected = brute_force.cosine_groups(rows)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (
            actual_row[1] <= expected_row[1]
            and expected[actual_row[2]][2] == expected_row[2]
        )
    exact_matches = [
        actual_row == expected_row
        for actual_row, expected_row in zip(actual, expected)
        if 0 < expected_row[1] < 10
    ]
    assert np.mean(exact_matches) > 0.98
    assert sum(row[1] for row in actual) > 0.99 * sum(row[1] for row in expected)


def test_recall_audit_recovers_all_pairs_when_graph_has_no_edges(spark, monkeypatch):
    def build_edgeless_graph(vectors):
        return [np.full((n, WIDTH), -1, np.int32) for n in layer_sizes(len(vectors))]

    monkeypatch.setattr(hnsw, "build", build_edgeless_graph)
    rng = np.random.default_rng(3)
    pairs = _perturb_vectors(
        rng, _normalize_vectors(rng.standard_normal((150, 16))).repeat(2, axis=0), 0.1
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(pairs.tolist())]
    groups_df = EmbeddingDedup(shard_size=200).groups(table(spark, SCHEMA, rows))
    assert collect_sorted(groups_df) == brute_force.cosine_groups(rows)


def test_edge_case_rows_match_brute_force(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    vectors = [
        *invalid,
        *invalid,
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [-3.0, -4.0],
    ]
    vectors += [[3.0, 4.0, 0.0], [2.0], [5.0]]
    vectors += [[math.cos(n / 6), -math.sin(n / 6)] for n in range(5)]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (vec_id, [3.0, 4.0], label) for vec_id, label in [(12, 1), (None, 1), (50, 2)]
    ]
    rows += [(51, [3.0, 4.0], None), (52, [3.0, 4.0], None)]
    input_df = table(spark, SCHEMA, rows).withColumns(
        {"kept": lit(0), "digest": lit(0)}
    )
    assert collect_sorted(EmbeddingDedup().groups(input_df)) == normalize_rows(
        brute_force.cosine_groups(rows)
    )


def test_empty_input_returns_no_groups(spark):
    groups_df = EmbeddingDedup().groups(table(spark, SCHEMA, []))
    assert (
        groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and groups_df.collect() == []
    )
