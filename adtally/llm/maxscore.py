"""Exact top-k search by inner product over inverted indexes, one per shard.

See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from adtally.llm.frames import hash_bucket, is_finite
from adtally.llm.tasks import flatten_lists
from adtally.operators.ranking import top_per_group
from adtally.sinks.scratch import materialize

_LONG = np.iinfo(np.int64)
# Batch size for probing non-essential terms. Candidates are pruned after each batch.
_PROBE_TERMS = 3
# With more tiles than this, each task processes several tiles sequentially.
_MAX_TASKS = 100_000


def quantised_terms(vector: Column, scale: int = 256) -> Column:
    """Quantise a dense vector to a map of index to floor(``scale`` * x), or null if not finite."""
    entries = transform(vector, lambda x, i: struct(i, floor(x.cast("double") * scale)))
    return when(is_finite(vector), map_from_entries(entries))


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    shard_size: int = 16_384,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` items: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``terms``, a map of integer terms to signed integer weights.
    The score is the inner product (0 if no terms are shared), clamped to the range of a long. Ties
    are broken by the smaller id. Items with the query's own id are excluded. Rows with a null id or
    map are ignored, and null weights count as 0. Duplicate items are separate matches. Queries that
    share an id share one ranking, and identical queries are deduplicated.

    Each shard of about ``shard_size`` items is paired with each block of about ``block_size``
    queries in one task, which emits ``k`` rows per query. Nothing is broadcast.
    """
    items, num_shards = _assign_groups(_to_postings(items), shard_size, "shard")
    queries, num_blocks = _assign_groups(
        _to_postings(queries).distinct(), block_size, "block"
    )

    def replicate_to_tiles(
        df: DataFrame, group_col: str, num_groups: int
    ) -> GroupedData:
        replicated = df.withColumn(
            group_col, explode(sequence(lit(0), lit(num_groups - 1)))
        )
        tile = col("shard").cast("long") * num_blocks + col("block")
        num_tasks = min(num_shards * num_blocks, _MAX_TASKS)
        assigned = replicated.withColumns(
            {"task": (tile % num_tasks).cast("int"), "tile": tile}
        )
        return assigned.repartitionById(num_tasks, "task").groupBy("task", "tile")

    tiles = replicate_to_tiles(queries, "shard", num_shards).cogroup(
        replicate_to_tiles(items, "block", num_blocks)
    )
    hits = tiles.applyInArrow(
        lambda query_block, item_shard: _search_shard(query_block, item_shard, k),
        "query_id long, vec_id long, score long",
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _to_postings(df: DataFrame) -> DataFrame:
    nonzero_terms = map_filter("terms", lambda _, weight: weight != 0).cast(
        "map<long, long>"
    )
    valid_df = df.select(
        col("vec_id").cast("long"), nonzero_terms.alias("map")
    ).dropna()
    return valid_df.select(
        "vec_id", map_keys("map").alias("terms"), map_values("map").alias("weights")
    )


def _assign_groups(
    df: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Spread rows, even duplicates, over groups of about ``group_size``; also return the count."""
    materialized = materialize(df.withColumn(group_col, monotonically_increasing_id()))
    num_groups = max(1, math.ceil(materialized.count() / group_size))
    return (
        materialized.withColumn(group_col, hash_bucket(num_groups, group_col)),
        num_groups,
    )


class InvertedIndex:
    """A shard's postings, sorted by term and row, with each term's weight bounds."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.size = len(offsets) - 1
        order = np.argsort(terms, kind="stable")
        self._vocabulary, starts = np.unique(terms[order], return_index=True)
        self._starts = np.append(starts, len(terms))
        self._rows = np.repeat(np.arange(self.size), np.diff(offsets))[order]
        self._weights = weights[order]
        term_ids = np.repeat(np.arange(len(starts)), np.diff(self._starts))
        self._keys = term_ids * self.size + self._rows
        self._lowest = np.minimum.reduceat(self._weights, starts).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, starts).clip(min=0)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate rows and their scores, breaking ties by input order."""
        terms, weights, suffix_bounds = self._plan(terms, weights)
        scores = np.zeros(self.size, weights.dtype)

        # A term is essential while it and the remaining terms could raise an unseen row to the
        # threshold, which is the k-th best fully evaluated score.
        threshold, num_essential = -math.inf, 0
        while num_essential < len(terms) and suffix_bounds[num_essential] >= threshold:
            postings = slice(*self._starts[terms[num_essential] :][:2])
            np.add.at(
                scores,
                self._rows[postings],
                self._weights[postings] * weights[[num_essential]],
            )
            num_essential += 1
            if num_essential.bit_count() == 1 and len(candidates) > k:
                top_rows = candidates[np.argpartition(scores[candidates], -k)[-k:]]
                remaining_scores = self._probe(
                    top_rows, terms[num_essential:], weights[num_essential:]
                )
                if (
                    kth_score := (scores[top_rows] + remaining_scores).min()
                ) > _LONG.min:
                    threshold = max(threshold, min(kth_score, _LONG.max))

        rows, scores = candidates, scores[candidates]
        for start in range(num_essential, len(terms), _PROBE_TERMS):
            competitive = scores + suffix_bounds[start] >= threshold
            rows = rows[competitive]
            batch = slice(start, start + _PROBE_TERMS)
            scores = scores[competitive] + self._probe(
                rows, terms[batch], weights[batch]
            )

        meets_threshold = scores >= threshold
        rows = rows[meets_threshold]
        scores = scores[meets_threshold].clip(_LONG.min, _LONG.max)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k].astype(np.int64)

    def _plan(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return known terms and weights by descending score bound, and the bounds' suffix sums."""
        positions = np.searchsorted(self._vocabulary, terms)
        in_vocabulary = positions < np.searchsorted(
            self._vocabulary, terms, side="right"
        )
        terms = positions[in_vocabulary]
        weights = weights[in_vocabulary]
        min_weights = self._lowest[terms]
        max_weights = self._highest[terms]
        if (
            np.abs(weights.astype(float)) @ (max_weights.astype(float) - min_weights)
            >= 2.0**62
        ):
            # Fall back to Python integers to avoid int64 overflow.
            weights = weights.astype(object)
        bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = np.argsort(bounds, kind="stable")
        return terms[order][::-1], weights[order][::-1], np.cumsum(bounds[order])[::-1]

    def _probe(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the partial scores of ``rows`` for ``terms`` by binary search in the postings."""
        keys = terms[:, None] * self.size + rows
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return weights @ np.where(
            self._keys[positions] == keys, self._weights[positions], 0
        )


def _search_shard(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(items):
        items = items.sort_by("vec_id")
        ids = items["vec_id"].to_numpy()
        index = InvertedIndex(
            flatten_lists(items["terms"])[0], *flatten_lists(items["weights"])
        )
        terms, (weights, offsets) = flatten_lists(queries["terms"])[0], flatten_lists(
            queries["weights"]
        )
        for query_id, start, stop in zip(
            queries["vec_id"].to_numpy(), offsets, offsets[1:]
        ):
            candidates = np.flatnonzero(ids != query_id)
            rows, scores = index.search(
                terms[start:stop], weights[start:stop], candidates, k
            )
            hits.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
