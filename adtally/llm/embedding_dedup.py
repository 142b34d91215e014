"""Near-duplicate detection for embeddings, using one HNSW index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from adtally.functions.columns import zero_if_null
from adtally.llm import hnsw
from adtally.llm.frames import (
    hash_bucket,
    is_finite,
    find_min_reachable_ids,
    repartition_and_group,
    with_component,
)
from adtally.llm.tasks import flatten_lists
from adtally.operators.joins import lookup_join
from adtally.sinks.scratch import materialize

_BLOCKING_KEYS = ["label", "dimensions"]
# Above this beam width, a brute-force scan of the shard is cheaper and is used instead.
_MAX_BEAM_WIDTH = 128


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``cosine``.

    Each label is hash-partitioned into shards of about ``shard_size`` distinct vectors. Every pair
    of its shards is compared once, in a task that holds only those two. The beam width starts at
    ``beam`` and doubles until the search reaches the target ``recall`` on ``audit_size`` real
    queries and as many synthetic ones. The final fallback is a full scan of the shard, so the
    target is always met.
    """

    cosine: float = 0.98
    shard_size: int = 16_384
    beam: int = 16
    recall: float = 0.995
    audit_size: int = 256

    def groups(self, embeddings_df: DataFrame) -> DataFrame:
        """Assign each (``vec_id``, ``embedding``, ``label``) row to a near-duplicate group.

        ``n_links`` is the number of other rows linked directly, ``component_id`` is the minimum id
        in the row's connected component, and ``kept`` is true if that is the row's own id. Each
        task counts its links and reduces them to a spanning forest, so a large group is never
        materialized as pairs.

        A row has no links if its id or label is null, or its vector is null, empty, all zeros or
        has a null or non-finite element. Vectors of different dimensions never link. Duplicate rows
        link to each other, and rows with the same id belong to the same component.
        """
        vector = col("embedding").cast("array<double>")
        is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
        is_valid &= col("vec_id").isNotNull() & col("label").isNotNull()
        digest = array(*(xxhash64(lit(seed), "label", vector) for seed in range(2)))
        vectors_df = embeddings_df.select(
            "vec_id",
            "label",
            vector.alias("vector"),
            when(is_valid, digest).alias("digest"),
        )

        index_df = materialize(
            self._index(vectors_df.filter(col("digest").isNotNull()))
        )
        matches_df = materialize(self._query_all_shards(index_df))
        link_counts_df = matches_df.groupBy("digest").agg(F.sum("links").alias("links"))
        distinct_df = index_df.join(link_counts_df, "digest", "left").select(
            "digest",
            col("vec_id").alias("first_id"),
            (col("copies") - 1 + zero_if_null("links")).alias("n_links"),
        )
        members_df = materialize(
            lookup_join(
                vectors_df.select("vec_id", "digest"), distinct_df, ["digest"], "left"
            )
        )
        links_df = matches_df.select("vec_id", "root_id").union(
            members_df.select("vec_id", "first_id")
        )
        return with_component(
            members_df, "vec_id", find_min_reachable_ids(links_df.toDF("a", "b"))
        ).select(
            "vec_id",
            zero_if_null("n_links").alias("n_links"),
            "component_id",
            col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
        )

    def _index(self, vectors_df: DataFrame) -> DataFrame:
        """Return each distinct vector with its shard, position and per-layer HNSW neighbours."""
        distinct_df = materialize(
            vectors_df.groupBy("digest", "label", "vector")
            .agg(
                F.min("vec_id").cast("long").alias("vec_id"), count("*").alias("copies")
            )
            .withColumn("dimensions", F.size("vector"))
        )
        n_shards = ceil(count("*") / self.shard_size).alias("shards")
        sharded_df = lookup_join(
            distinct_df,
            distinct_df.groupBy(*_BLOCKING_KEYS).agg(n_shards),
            _BLOCKING_KEYS,
        )
        sharded_df = sharded_df.withColumn(
            "shard", hash_bucket(col("shards"), "digest")
        )
        schema = f"{sharded_df.schema.toNullable().toDDL()}, position long, neighbours array<int>"
        return repartition_and_group(sharded_df, *_BLOCKING_KEYS, "shard").applyInArrow(
            _build_shard, schema
        )

    def _query_all_shards(self, index_df: DataFrame) -> DataFrame:
        """Return the ``links`` count and union-find ``root_id`` per linked vector and shard pair."""
        pairs_df = index_df.withColumn(
            "other", explode(sequence(lit(0), col("shards") - 1))
        )
        pairs_df = pairs_df.withColumn("pair", sort_array(array("shard", "other")))
        settings = (self.cosine, self.beam, self.recall, self.audit_size)
        return repartition_and_group(pairs_df, *_BLOCKING_KEYS, "pair").applyInArrow(
            lambda table: _link_shards(table, *settings),
            "digest array<long>, vec_id long, links long, root_id long",
        )


class _Vectors:
    """Holds full-precision vectors for verification and float32 unit vectors for search."""

    def __init__(self, matrix: np.ndarray) -> None:
        # Scaling by a power of two is lossless and avoids overflow and underflow in the norms.
        self.exact = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
        self.norms = np.linalg.norm(self.exact, axis=1)
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)

    @classmethod
    def of(cls, table: pa.Table) -> _Vectors:
        return cls(flatten_lists(table["vector"])[0].reshape(len(table), -1))


class _ShardIndex:
    """The HNSW index of one shard, used for range search at a cosine similarity threshold."""

    def __init__(self, table: pa.Table, threshold: float) -> None:
        self.vectors = _Vectors.of(table)
        self.cosine = threshold
        neighbours, offsets = flatten_lists(table["neighbours"])
        adjacency = neighbours.reshape(-1, hnsw.WIDTH)
        row_ends = offsets[1:] // hnsw.WIDTH
        sizes = hnsw.layer_sizes(len(table))
        self.layers = [
            adjacency[row_ends[:size] - len(sizes) + depth]
            for depth, size in enumerate(sizes)
        ]

    def scan(self, queries: _Vectors, rows: np.ndarray) -> np.ndarray:
        """Return the brute-force (query, node) match mask for the queries at indices ``rows``."""
        dot_products = queries.exact[rows] @ self.vectors.exact.T
        return (
            dot_products / np.outer(queries.norms[rows], self.vectors.norms)
            >= self.cosine
        )

    def search(self, queries: _Vectors, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's verified matches, padded with -1, and whether its beam is saturated."""
        if beam > _MAX_BEAM_WIDTH:
            return np.empty((len(queries.units), 0), np.int32), np.ones(
                len(queries.units), bool
            )
        graph = (self.layers, self.vectors.units)
        nodes = np.vstack(
            [
                hnsw.search(*graph, batch, beam)[0]
                for batch in _split_batches(queries.units)
            ]
        )
        for candidates in nodes.T:
            dot_products = np.einsum(
                "ij,ij->i", queries.exact, self.vectors.exact[candidates]
            )
            candidates[
                dot_products / (queries.norms * self.vectors.norms[candidates])
                < self.cosine
            ] = -1
        return nodes, 2 * (nodes >= 0).sum(axis=1) >= beam

    def audited_beam(
        self, queries: _Vectors, beam: int, recall: float, sample_size: int
    ) -> int:
        """Double ``beam`` until a sample of queries reaches the target ``recall``, and return it.

        Real queries may have no matches at all, so synthetic ones are generated just inside the
        threshold around nodes of the shard. Queries with a saturated beam are excluded, since they
        fall back to a full scan anyway.
        """
        rng = np.random.default_rng(0)
        centres = rng.choice(self.vectors.units, sample_size).astype(float)
        noise = rng.standard_normal(centres.shape)
        noise *= (
            0.99
            * np.sqrt(1 - self.cosine**2)
            / np.linalg.norm(noise, axis=1, keepdims=True)
        )
        sample_queries = _Vectors(
            np.vstack([rng.choice(queries.exact, sample_size), centres + noise])
        )
        batches = _split_batches(np.arange(len(sample_queries.exact)))
        true_counts = np.concatenate(
            [self.scan(sample_queries, rows).sum(axis=1) for rows in batches]
        )
        while True:
            nodes, is_saturated = self.search(sample_queries, beam)
            if (nodes[~is_saturated] >= 0).sum() >= recall * true_counts[
                ~is_saturated
            ].sum():
                return beam
            beam *= 2

    def links(
        self, queries: _Vectors, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of linked (query, node) positions. A self-join yields each pair once."""
        nodes, is_saturated = self.search(queries, beam)
        is_self_join = queries is self.vectors
        a, columns = np.nonzero((nodes >= 0) & ~is_saturated[:, None])
        b = nodes[a, columns]
        if is_self_join:
            keep_mask = (a != b) & ~is_saturated[b]
            a, b = np.unique(np.sort([a[keep_mask], b[keep_mask]], axis=0), axis=1)
        yield a, b

        # A saturated beam may have dropped matches, so fall back to a full scan of the shard.
        for rows in _split_batches(np.flatnonzero(is_saturated), 64):
            is_match = self.scan(queries, rows)
            if is_self_join:
                is_match &= ~is_saturated | (
                    np.arange(len(is_saturated)) > rows[:, None]
                )
            a, b = np.nonzero(is_match)
            yield rows[a], b


def _split_batches(rows: np.ndarray, batch_size: int = hnsw.BATCH) -> list[np.ndarray]:
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _build_shard(table: pa.Table) -> pa.Table:
    table = table.take(pc.sort_indices(pc.list_element(table["digest"], 0)))
    layers = hnsw.build(_Vectors.of(table).units)
    neighbours = [
        np.concatenate([layer[node] for layer in layers if node < len(layer)])
        for node in range(len(table))
    ]
    table = table.append_column("position", pa.array(np.arange(len(table))))
    return table.append_column("neighbours", pa.array(neighbours))


def _link_shards(
    table: pa.Table, threshold: float, beam: int, recall: float, sample_size: int
) -> pa.Table:
    """Query the second shard's index with the first shard's vectors, or self-join a single shard."""
    table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
    shard_offset = pc.index(table["shard"], table["shard"][-1]).as_py()
    index = _ShardIndex(table[shard_offset:], threshold)
    queries = _Vectors.of(table[:shard_offset]) if shard_offset else index.vectors

    copies = table["copies"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for a, b in index.links(
        queries, index.audited_beam(queries, beam, recall, sample_size)
    ):
        b = b + shard_offset
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        _union_pairs(roots, a, b)
    columns = [
        table["digest"],
        table["vec_id"],
        link_counts,
        table["vec_id"].take(roots),
    ]
    return pa.table(columns, ["digest", "vec_id", "links", "root_id"]).filter(
        link_counts > 0
    )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run vectorized union-find on the pairs, updating ``roots`` with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
