"""Test MaxScore top-k retrieval against brute-force scoring on synthetic vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from adtally.llm import maxscore
from tests.llm import brute_force
from tests.llm.builders import table
from tests.support import collect_sorted

SCHEMA = "vec_id long, terms map<long, long>"


@pytest.mark.parametrize(
    "vocabulary, most_terms, weights",
    [
        (16, 16, range(-40, 41)),
        (300, 9, range(1, 50)),
        (6, 4, (-1, 0, 1)),
        (4000, 3, (-2, 5)),
    ],
    ids=["dense", "sparse", "ties", "few matches"],
)
def test_top_k_results_match_brute_force(spark, vocabulary, most_terms, weights):
    rng = random.Random(vocabulary)

    def generate_vector():
        terms = rng.sample(range(vocabulary), rng.randint(0, most_terms))
        return {term: rng.choice(weights) for term in terms}

    items = [(vec_id, generate_vector()) for vec_id in range(-50, 650)]
    queries = [*items[::9], (999, {-7: 3})]
    input_dfs = (table(spark, SCHEMA, rows) for rows in (queries, items))
    matches_df = maxscore.find_top_matches(*input_dfs, shard_size=150, block_size=30)
    assert collect_sorted(matches_df) == sorted(brute_force.top_matches(queries, items))


def test_frequent_low_weight_term_is_probed_only_for_candidates(monkeypatch):
    # Term 0 is in all 1000 rows, and term 1 in the first ten.
    sizes = np.array([2] * 10 + [1] * 990)
    terms = np.concatenate([np.arange(size) for size in sizes])
    index = maxscore.InvertedIndex(terms, 1 + 99 * terms, np.append(0, sizes.cumsum()))
    probed_rows, original_probe = [], index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda rows, *args: probed_rows.extend(rows) or original_probe(rows, *args),
    )
    rows, scores = index.search(np.array([0, 1]), np.array([1, 1]), np.arange(1000), 3)
    assert (rows.tolist(), scores.tolist()) == ([0, 1, 2], [101] * 3)
    assert set(probed_rows) == set(range(10))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [1e30, 0.0]),
        (None, [1.0]),
    ]
    rows += [(5, None), (6, [1.0, None]), (7, [math.nan]), (8, [-math.inf])]
    vectors_df = table(spark, "vec_id long, embedding array<float>", rows)
    terms = maxscore.quantised_terms(col("embedding"))
    items_df = vectors_df.withColumns(
        {"terms": terms, "score": lit(0), "shard": lit(0)}
    )
    assert collect_sorted(
        maxscore.find_top_matches(items_df.filter("vec_id NOT IN (3, 4)"), items_df)
    ) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 128 * 256),
        (1, 3, 2, 128 * 256),
        (1, 4, 3, 0),
        (2, 1, 4, 2**63 - 1),
        (2, 2, 1, 128 * 256),
        (2, 3, 3, 0),
    ]


def test_handles_empty_input_and_vectors_without_terms(spark):
    no_terms_df = table(spark, SCHEMA, [(1, {}), (2, {3: None})])
    empty_df = table(spark, SCHEMA, [])
    assert collect_sorted(maxscore.find_top_matches(no_terms_df, no_terms_df)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
    assert maxscore.find_top_matches(no_terms_df, empty_df).collect() == []
    assert maxscore.find_top_matches(empty_df, no_terms_df).collect() == []
