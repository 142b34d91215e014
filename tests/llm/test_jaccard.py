"""Test the Jaccard similarity join against brute-force pairwise comparison on synthetic text."""

import random
from collections import Counter
from itertools import chain

import pytest
from pyspark.sql.functions import lit

from adtally.llm.jaccard import JaccardJoin
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import normalize_rows, collect_sorted


def _assert_matches_brute_force(spark, docs, join):
    expected = brute_force.jaccard_groups(docs, join.percent, join.width)
    link_counts = Counter(
        chain.from_iterable(brute_force.jaccard_links(docs, join.percent, join.width))
    )
    expected_with_counts = [
        (*group, link_counts[row]) for row, group in enumerate(expected)
    ]
    docs_df = table(spark, "doc_id long, text string", docs)
    assert collect_sorted(join.groups(docs_df)) == normalize_rows(expected)
    assert collect_sorted(join.groups(docs_df, count_links=True)) == normalize_rows(
        expected_with_counts
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A\x0b\x0cB ",
        "a\x1cb",
        "b a",
        "É",
        "é",
    ]
    # Sharing 60 of 80 shingles meets the threshold, even across two size bands; 59 of 80 does not.
    texts += [" ".join(words[:84]), " ".join(words[:64])]
    texts += [" ".join(words[100:184]), " ".join(words[100:163])]
    texts += [" ".join(words[start : start + 60]) for start in range(200, 340, 6)]
    docs = [*enumerate(texts), (None, "x"), (None, generate_text(1, 50)), (3, "x")]
    docs += [
        (900, generate_text(2, 50)),
        (900, generate_text(3, 90)),
        (-5, generate_text(2, 50)),
        (901, generate_text(3, 89)),
    ]
    _assert_matches_brute_force(spark, docs, JaccardJoin())


@pytest.mark.parametrize("tile_size", [3000, 1 << 20])
def test_finds_all_pairs_with_large_groups_and_shared_passages(spark, tile_size):
    rng = random.Random(1)
    original = generate_text(1, 120)
    passage = generate_text(2, 100)
    texts = [
        replace_random_words(original, rng.randrange(7), seed) for seed in range(150)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(5, 40))}"
        for seed in range(100, 220)
    ]
    texts += [generate_text(3, 80)] * 100 + [
        generate_text(seed, 60) for seed in range(300, 340)
    ]
    rng.shuffle(texts)
    _assert_matches_brute_force(
        spark, list(enumerate(texts)), JaccardJoin(tile_size=tile_size)
    )


@pytest.mark.parametrize("percent, width", [(50, 1), (80, 2)])
def test_custom_threshold_and_shingle_width_on_small_vocabulary(spark, percent, width):
    rng = random.Random(width)
    vocabulary = [str(n) for n in range(60 if width == 1 else 5)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(16))) for _ in range(400)]
    _assert_matches_brute_force(
        spark, list(enumerate(texts)), JaccardJoin(percent, width, tile_size=4000)
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    docs = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (9, text),
        (3, "own"),
        (3, "own"),
        (4, None),
    ]
    docs += [(6, None), (None, text)]
    conflicting_cols = {
        name: lit("kept") for name in ("component_id", "size", "_listed", "_rank")
    }
    docs_df = table(spark, "doc_id long, text string", docs).withColumns(
        conflicting_cols
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (None,),
    ]


def test_empty_input_returns_no_groups(spark):
    groups_df = JaccardJoin().groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id"]
        and groups_df.collect() == []
    )


def test_empty_input_returns_no_link_counts(spark):
    groups_df = JaccardJoin().groups(documents(spark, []), count_links=True)
    assert groups_df.dtypes[-1] == ("n_links", "bigint") and groups_df.collect() == []
