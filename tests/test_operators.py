"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, create_map, desc, lit

from adtally.operators import components
from adtally.operators.components import connected_components
from adtally.operators.joins import fits_broadcast, merge_by_key, with_group_aggregates
from adtally.operators.lookback import Lookback
from adtally.operators.nesting import nest_json
from adtally.operators.ranking import (
    first_or_last_per_group,
    rank_by_count,
    top_with_totals,
)
from adtally.operators.similarity import find_similar_sets
from adtally.operators.spells import merge_slots_into_sessions, aggregate_time_slots
from adtally.operators.ttl import assign_ttl
from tests.awkward import APPS
from tests.support import (
    assert_same_rows,
    compact_json,
    make_df,
    normalize_rows,
    collect_sorted,
)

SKEWED_SCHEMA = "key string, item bigint, amount bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None, *"abcdefghijklmnopqrs"]
    return [(rng.choice(keys), item, rng.randrange(1, 9)) for item in range(600)]


def test_with_group_aggregates_adds_totals_to_every_row(spark, skewed):
    rows = skewed + skewed[:20]
    totals = Counter()
    for key, _, amount in rows:
        totals[key] += amount
    result = with_group_aggregates(
        make_df(spark, SKEWED_SCHEMA, rows), ["key"], {"total": F.sum("amount")}
    )
    assert collect_sorted(result) == normalize_rows(
        (*row, totals[row[0]]) for row in rows
    )


def test_top_with_totals_sums_over_entire_group(spark, skewed):
    expected = []
    for key in {row[0] for row in skewed}:
        group = sorted(
            (row for row in skewed if row[0] == key), key=lambda row: (-row[2], row[1])
        )
        total = sum(amount for _, _, amount in group)
        expected += [
            (key, row[1], rank, total) for rank, row in enumerate(group[:3], start=1)
        ]
    order = [desc("amount"), asc("item")]
    totals = {"sum": col("amount")}
    result = top_with_totals(
        make_df(spark, SKEWED_SCHEMA, skewed), ["key"], order, 3, totals
    )
    assert collect_sorted(result, "key", "item", "rank", "sum") == normalize_rows(
        expected
    )


def test_rank_by_count_assigns_consecutive_ranks_by_descending_count(spark, skewed):
    ranked_df = rank_by_count(
        make_df(spark, SKEWED_SCHEMA, skewed), ["key"], "amount", "item"
    )
    expected = []
    for key in {row[0] for row in skewed}:
        amounts = sorted((row[2] for row in skewed if row[0] == key), reverse=True)
        expected += [
            (key, rank, amount) for rank, amount in enumerate(amounts, start=1)
        ]
    assert collect_sorted(ranked_df, "key", "rank", "amount") == normalize_rows(
        expected
    )


@pytest.mark.parametrize(
    ("latest", "expected"),
    [(True, ["y", None, "q", None]), (False, ["y", "z", "q", None])],
)
def test_first_or_last_per_group_is_deterministic_with_ties_and_nulls(
    spark, latest, expected
):
    rows = [("a", None, 5), ("a", "x", 5), ("a", "y", 5), ("b", None, 9), ("b", "z", 1)]
    rows += [("b", "zz", None), ("c", "p", None), ("c", "q", None), ("d", None, None)]
    df = make_df(spark, "key string, value string, time bigint", rows)
    result = first_or_last_per_group(df, ["key"], "value", ["time"], latest=latest)
    assert collect_sorted(result, "key", "value") == list(zip("abcd", expected))


def test_merge_by_key_performs_null_safe_outer_join(spark):
    names_df = make_df(spark, "key string, name string", [("a", "x"), (None, "n")])
    sizes_df = make_df(spark, "key string, size bigint", [("b", 2), (None, 3)])
    merged_df = merge_by_key([names_df, sizes_df], "key")
    assert collect_sorted(merged_df) == [
        ("a", "x", None),
        ("b", None, 2),
        (None, "n", 3),
    ]
    with pytest.raises(ValueError, match="name"):
        merge_by_key([names_df, names_df], "key")


def test_fits_broadcast_checks_size_in_bytes(spark):
    df = make_df(spark, "text string", [("x" * 1000,)])
    assert fits_broadcast(df, limit_bytes=2000)
    assert not fits_broadcast(df, limit_bytes=1000)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_nest_json_matches_sorted_compact_json(spark, depth):
    rng = random.Random(depth)
    paths = {
        (rng.choice(["k", "l", None]), *rng.choices(APPS, k=depth)) for _ in range(400)
    }
    paths.add(("only nulls", *[None] * depth))
    rows = [
        (*path, rng.choice([None, "[x]", 'say "\\"'])) for path in normalize_rows(paths)
    ]
    documents = defaultdict(dict)
    for key, *names, value in rows:
        level = documents[key]
        for position, name in enumerate(names, start=1):
            if name is None:
                break
            level = level.setdefault(name, value if position == depth else {})

    level_cols = [f"level{position}" for position in range(depth)]
    df = make_df(
        spark,
        ", ".join(f"{name} string" for name in ["key", *level_cols, "leaf"]),
        rows,
    )
    assert dict(nest_json(df, ["key"], level_cols, ["leaf"]).collect()) == {
        key: compact_json(document) for key, document in documents.items()
    }


def test_nest_json_sorts_numeric_and_map_keys_lexicographically(spark):
    leaf = create_map(lit("b"), "id", lit("a"), lit(None))
    df = spark.range(9, 11).select(lit("k").alias("key"), "id", leaf.alias("leaf"))
    document = nest_json(df, ["key"], ["id"], ["leaf"]).first().leaf
    assert document == '{"10":{"a":null,"b":10},"9":{"a":null,"b":9}}'


def test_nest_json_rejects_duplicate_keys(spark):
    df = make_df(
        spark, "key string, a string, b string, leaf bigint", [("k", "x", "y", 1)] * 2
    )
    with pytest.raises(Exception, match="repeat a key"):
        nest_json(df, ["key"], ["a", "b"], ["leaf"]).collect()


@pytest.mark.parametrize("full_window", [False, True])
def test_assign_ttl_handles_boundary_timestamps(spark, full_window):
    times = [None, -(2**63), -604820, -604819, 899, 900, 1000, 1001, 2**63 - 1]
    df = make_df(
        spark, "ifa string, seen bigint", [(str(time), time) for time in times]
    )
    unexpired_df = assign_ttl(
        df, now=1000, interval_start=900, time="seen", full_window=full_window
    )
    inactive_rows = (
        [(-604819, 1), (899, 605719)] if full_window else [(-604819, -2), (899, -2)]
    )
    assert collect_sorted(unexpired_df, "seen", "ttl") == [
        *inactive_rows,
        (900, 605720),
        (1000, 605820),
    ]


def test_assign_ttl_requires_interval_start_before_now(spark):
    with pytest.raises(ValueError, match="not before now"):
        assign_ttl(spark.range(1), now=1000, interval_start=1000)


def test_lookback_totals_span_block_boundaries(spark):
    rng = random.Random(2)
    times = {key: rng.sample(range(-90, 90), 50) for key in "ab"}
    rows = [(key, time, rng.randrange(5)) for key in times for time in times[key]]
    lookback = Lookback("key", "time", reach=10)
    df = make_df(spark, "key string, time bigint, amount bigint", rows)
    result = lookback.apply(
        df,
        before=lookback.total("amount", 10, 1),
        recent=lookback.total("amount", 3, 0),
    )

    def sum_between(key, start, end):
        return sum(
            amount for k, time, amount in rows if k == key and start <= time <= end
        )

    assert collect_sorted(result, "key", "time", "before", "recent") == normalize_rows(
        (key, t, sum_between(key, t - 10, t - 1), sum_between(key, t - 3, t))
        for key, t, _ in rows
    )
    with pytest.raises(ValueError, match="not within"):
        lookback.total("amount", 11, 0)


def test_session_ends_only_when_gap_is_exceeded(spark):
    events_df = make_df(
        spark, "key string, t bigint", [("k", t) for t in (-11, -1, 9, 9, 20, 30, 41)]
    )
    sessions_df = merge_slots_into_sessions(
        aggregate_time_slots(events_df, ["key"], "t", 10), "key", 10
    )
    assert collect_sorted(sessions_df.drop("key")) == [
        (1, -11, 9, 4),
        (2, 20, 30, 2),
        (3, 41, 41, 1),
    ]


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, node) for node in range(1000, 1400)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *star, (7000, 7001), (7001, 7000), (9, 9)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-1, *range(1000, 1400)],
        list(range(301)),
        [7000, 7001],
    ]


def test_connected_components_contracts_stars_in_one_iteration(spark, monkeypatch):
    seeds = []
    choose_parents = components._choose_parents
    monkeypatch.setattr(
        components,
        "_choose_parents",
        lambda edges, seed: seeds.append(seed) or choose_parents(edges, seed),
    )
    edges_df = spark.range(20, 5000).select(
        (col("id") % 20).alias("a"), col("id").alias("b")
    )
    labels_df = (
        connected_components(edges_df).select(col("node") % 20, "component").distinct()
    )
    assert [star == label % 20 for star, label in labels_df.collect()] == [
        True
    ] * 20 and seeds == [0]


def _jaccard_similarities(sets):
    pairs = combinations(sorted(sets.items()), 2)
    return {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in pairs
    }


def _make_memberships_df(spark, sets):
    rows = [(name, member) for name, members in sets.items() for member in members]
    return make_df(spark, "name bigint, member bigint", rows + rows[:50])


def test_find_similar_sets_is_exact_for_small_sets_with_skewed_members(spark):
    rng = random.Random(3)
    sizes = [2] * 300 + [rng.choice([1, 3, 5, 8, 18, 40]) for _ in range(150)]
    sets = {
        name: {-1, *rng.sample(range(200), size)} for name, size in enumerate(sizes)
    }
    exact = _jaccard_similarities(
        {name: members for name, members in sets.items() if len(members) >= 3}
    )
    result = find_similar_sets(
        _make_memberships_df(spark, sets), "name", "member", 0.15, min_size=3
    )
    assert_same_rows(
        result.collect(), [(*pair, s) for pair, s in exact.items() if s >= 0.15]
    )


def test_find_similar_sets_approximates_similarity_for_large_sets(spark):
    sets = {name: set(range(name * 730, name * 730 + 2000)) for name in range(25)}
    exact = _jaccard_similarities(sets)
    result = find_similar_sets(
        _make_memberships_df(spark, sets), "name", "member", 0.15
    ).collect()
    assert {(a, b) for a, b, _ in result} == {
        pair for pair, s in exact.items() if s >= 0.15
    }
    assert all(abs(similarity - exact[a, b]) < 0.08 for a, b, similarity in result)
