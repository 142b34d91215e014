"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Sets are compared in tiles within a size band. In each tile, hashed bitmaps give an upper bound on
the overlap of two sets, and only pairs that can still reach the threshold have their sorted arrays
intersected (Sandes, Teodoro and Melo, "Bitmap filter", 2020). To avoid comparing all pairs in a
band, three filters prune the candidates without false negatives:

1. A document with too many shingles unique to it cannot match any other.
2. Identical texts are deduplicated to a single representative.
3. Prefix filtering: similar sets share one of their rarest shingles (Xiao et al., "Efficient
   Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from adtally.functions.columns import zero_if_null
from adtally.llm.frames import (
    filter_by_id,
    hash_bucket,
    find_min_reachable_ids,
    repartition_and_group,
    unique_column_name,
    with_component,
)
from adtally.llm.jaccard_tiles import count_tile_matches, find_spanning_links
from adtally.llm.shingles import shingle_set
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import top_per_group
from adtally.sinks.scratch import materialize

# The first filter samples this multiple of the largest fraction of unshared shingles in a match.
_COUNTED_MARGIN = 1.6
# Fixed per-set overhead, in shingles. It bounds the number of small sets in a tile.
_SET_WEIGHT = 256
_POOL_KEYS = ["leader", "band"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    ``tile_size`` is the number of shingles per block; a task holds two blocks at a time. It does
    not affect the result.
    """

    percent: int = 75
    width: int = 5
    tile_size: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.tile_size) < 1:
            raise ValueError(f"the settings of {self} are out of range")

    def groups(self, docs_df: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id).

        ``count_links`` adds ``n_links``, the exact number of other rows linked directly. Pairs are
        counted within each tile and never materialized, but unlike grouping, counting takes n * n
        comparisons for n distinct near-duplicates of one text.

        Texts that are null or contain no words have no links. Rows with the same id form one node
        regardless of their texts, but each has its own links. A row with a null id has no links and
        no component. Shingles are compared by their 64-bit hashes.
        """
        docs_df = docs_df.select("doc_id", "text")
        flagged_df = materialize(self._find_loners(docs_df))
        singletons_df = flagged_df.filter("alone").select(
            "doc_id", "size", col("doc_id")
        )
        candidates_df = materialize(
            filter_by_id(
                docs_df, flagged_df.filter("NOT alone").select("doc_id"), "semi"
            )
        )

        sets_df = materialize(self._distinct_sets(candidates_df))
        canonical_df = sets_df.drop("shingles").withColumnRenamed("doc_id", "first_id")
        members_df = lookup_join(
            candidates_df.select("doc_id", _text_digest()), canonical_df, ["digest"]
        )
        members_df = materialize(members_df.drop("digest"))
        duplicate_links_df = (
            members_df.filter("size > 0").select("doc_id", "first_id").toDF("a", "b")
        )

        can_link = (col("size") > 0) & col("doc_id").isNotNull()
        sets_df = sets_df.filter(can_link)
        pools_df = self._shared_pools(sets_df)
        links_df = self._spanning_links(pools_df, sets_df)
        labelled_df = with_component(
            members_df,
            "doc_id",
            find_min_reachable_ids(links_df.union(duplicate_links_df)),
        )
        columns = ["doc_id", col("size").alias("n_shingles"), "component_id"]
        if not count_links:
            return labelled_df.select(*columns).union(singletons_df)

        link_counts_df = lookup_join(
            labelled_df, self._link_counts(pools_df, sets_df), ["set_id"], "left"
        )
        n_links = when(can_link, col("copies") - 1 + zero_if_null("links")).otherwise(0)
        result_df = link_counts_df.select(*columns, n_links.alias("n_links"))
        return result_df.union(singletons_df.select("*", lit(0)))

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each near-duplicate group, with its columns unchanged.

        Ties on id are broken by ``text`` in descending order. Rows with a null id are always kept.
        """
        id_counts_df = (
            self.groups(docs_df).groupBy("doc_id", "component_id").count().dropna()
        )
        duplicates_df = materialize(
            id_counts_df.filter("doc_id != component_id OR count > 1")
        )
        retained_df = filter_by_id(docs_df, duplicates_df.select("doc_id"), "anti")
        tied_ids_df = duplicates_df.filter("doc_id = component_id").select("doc_id")
        if tied_ids_df.isEmpty():
            return retained_df
        rank_column = unique_column_name(docs_df, "_rank")
        tied_docs_df = filter_by_id(docs_df, tied_ids_df, "semi")
        top_ranked_df = top_per_group(
            tied_docs_df, ["doc_id"], [desc("text")], 1, rank_column
        )
        return retained_df.union(top_ranked_df.drop(rank_column))

    def _find_loners(self, docs_df: DataFrame) -> DataFrame:
        """Flag each id as ``alone`` if it provably has no links; flagged ids also get their ``size``.

        The check only needs corpus-wide shingle frequencies for a fraction of the hash range.
        Documents that it cannot rule out proceed to the exact join.
        """
        sample_fraction = min(1.0, _COUNTED_MARGIN * (100 - self.percent) / 100)
        sets_df = docs_df.select(
            "doc_id", shingle_set(col("text"), self.width, sample_fraction).alias("set")
        )
        shingles_df = sets_df.select(
            "doc_id", "set.size", explode("set.shingles").alias("shingle")
        )
        # Truncate hashes to shrink the shuffle. A collision only makes both shingles look shared.
        frequencies_df = shingles_df.groupBy(shiftrightunsigned("shingle", 16)).agg(
            count("*").alias("uses"),
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
        )
        unique_by_doc = frequencies_df.filter("uses = 1").groupBy("doc_id")
        unique_by_doc = unique_by_doc.agg(
            count("*").alias("own"), F.max("size").alias("size")
        )
        too_few_shared = 100 * (col("size") - col("own")) < self.percent * col("size")
        is_singleton = coalesce((col("count") == 1) & too_few_shared, lit(False))
        id_counts_df = docs_df.groupBy("doc_id").count()
        return id_counts_df.join(unique_by_doc, "doc_id", "left").select(
            "doc_id", "size", is_singleton.alias("alone")
        )

    def _distinct_sets(self, docs_df: DataFrame) -> DataFrame:
        """Return one shingle set per distinct text, with a ``set_id``, minimum id and ``copies``."""
        texts_df = docs_df.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), count("doc_id").alias("copies")
        )
        sets_df = texts_df.withColumn("set", shingle_set(col("text"), self.width))
        set_id = monotonically_increasing_id().alias("set_id")
        return sets_df.select(
            set_id, "doc_id", "copies", _text_digest(), "set.size", "set.shingles"
        )

    def _pools(self, sets_df: DataFrame) -> DataFrame:
        """Assign sets to (``leader``, ``band``) candidate pools so any two similar sets share one.

        All sets with a given shingle in their prefix go to the pool of one leader among them.
        Near-duplicates get the same leader for most shingles, so each set is in few pools. A set is
        replicated to every power-of-two size band that could hold a match no larger than itself.
        """
        shingles_df = sets_df.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shared_df = lookup_join(
            shingles_df,
            shingles_df.groupBy("shingle").count().filter("count > 1"),
            ["shingle"],
        )
        # The rank of the rarest shingle that two sets share is an upper bound on their overlap.
        frequency_window = Window.partitionBy("set_id").orderBy(
            desc("count"), "shingle"
        )
        rank, size = col("rank"), col("size")
        ranked_df = shared_df.withColumn(
            "rank", row_number().over(frequency_window).cast("long")
        )
        ranked_df = ranked_df.withColumn(
            "reach", F.max(rank).over(Window.partitionBy("set_id"))
        )
        prefixes_df = materialize(
            ranked_df.filter(100 * rank >= self.percent * size).drop("count")
        )

        def can_link(other_size: Column) -> Column:
            return (100 + self.percent) * rank >= self.percent * (size + other_size)

        buckets_df = prefixes_df.groupBy("shingle").agg(
            count("*").alias("sets"),
            F.min(when(can_link(size), size)).alias("smallest"),
            F.max(shiftleft("reach", 32) + hash_bucket(2**32, "set_id")).alias(
                "leader"
            ),
        )
        joined_df = lookup_join(
            prefixes_df, buckets_df.filter("sets > 1").dropna(), ["shingle"]
        )
        members_df = joined_df.filter(can_link(col("smallest"))).select(
            "leader", "set_id", "size"
        )
        bands = sequence(_size_band(ceil(size * self.percent / 100)), _size_band(size))
        return members_df.distinct().withColumn("band", explode(bands))

    def _shared_pools(self, sets_df: DataFrame) -> DataFrame:
        """Return the rows of pools with more than one set, adding each pool's ``blocks`` count."""
        pools_df = materialize(self._pools(sets_df))
        pool_sizes_df = pools_df.groupBy(*_POOL_KEYS).agg(
            count("*").alias("sets"), self._blocks().alias("blocks")
        )
        return lookup_join(pools_df, pool_sizes_df.filter("sets > 1"), _POOL_KEYS)

    def _spanning_links(self, pools_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return enough verified links (``a``, ``b``) to span every connected component."""
        # A single-block pool needs only one tile. Larger pools are hash-partitioned with two seeds,
        # which is enough to connect a large cluster of near-duplicates at linear cost.
        buckets = array(
            *(hash_bucket(col("blocks"), lit(seed), "set_id") for seed in range(2))
        )
        assignments_df = pools_df.select(
            *_POOL_KEYS, "set_id", array_distinct(buckets).alias("tiles")
        )
        links_df = materialize(
            self._compare(
                assignments_df, sets_df.withColumn("component_id", col("doc_id"))
            )
        )
        if pools_df.filter("blocks > 1").isEmpty():
            return links_df

        large_pools_df = pools_df.filter("blocks > 1").join(
            sets_df.select("set_id", "doc_id"), "set_id"
        )
        large_pools_df = materialize(
            with_component(large_pools_df, "doc_id", find_min_reachable_ids(links_df))
        )
        return links_df.union(self._compare(self._open_tiles(large_pools_df), sets_df))

    def _open_tiles(self, large_pools_df: DataFrame) -> DataFrame:
        """Assign a tile to each block pair in a pool, unless both are in its largest component."""
        component_sizes_df = large_pools_df.groupBy(*_POOL_KEYS, "component_id").count()
        largest_df = component_sizes_df.groupBy(*_POOL_KEYS).agg(
            F.max(struct("count", "component_id")).alias("main")
        )
        is_outside_main = col("component_id") != col("main.component_id")
        flagged_df = lookup_join(large_pools_df, largest_df, _POOL_KEYS).withColumn(
            "open", is_outside_main
        )
        block_counts_df = flagged_df.groupBy(*_POOL_KEYS).agg(
            self._blocks(col("open")).alias("open_blocks"),
            self._blocks(~col("open")).alias("main_blocks"),
        )
        n_open_blocks = col("open_blocks")
        n_main_blocks = col("main_blocks")
        block = when(col("open"), hash_bucket(n_open_blocks, "set_id"))
        block = block.otherwise(n_open_blocks + hash_bucket(n_main_blocks, "set_id"))
        n_paired_blocks = when(col("open"), n_open_blocks + n_main_blocks).otherwise(
            n_open_blocks
        )
        tiles = _tile_ids(block, n_paired_blocks, n_open_blocks + n_main_blocks)
        joined_df = lookup_join(flagged_df, block_counts_df.dropna(), _POOL_KEYS)
        return joined_df.select(
            *_POOL_KEYS, "set_id", "component_id", tiles.alias("tiles")
        )

    def _blocks(self, condition: Column | bool = True) -> Column:
        """Aggregate the number of blocks needed by sets matching ``condition``; null if none match."""
        return ceil(
            F.sum(when(lit(condition), col("size") + _SET_WEIGHT)) / self.tile_size
        )

    def _compare(self, assignments_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Replicate each set to its ``tiles`` and find spanning links within each tile."""
        exploded_df = assignments_df.join(sets_df, "set_id").select(
            *_POOL_KEYS,
            explode("tiles").alias("tile"),
            "doc_id",
            "component_id",
            "shingles",
        )
        percent = self.percent
        tiles = exploded_df.groupBy(*_POOL_KEYS, "tile")
        return tiles.applyInArrow(
            lambda table: find_spanning_links(table, percent), "a long, b long"
        )

    def _link_counts(self, pools_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Count each linked set's ``links`` to rows with other texts, over all block pairs per pool."""
        # The collected array is bounded, since a set is in no more pools than it has shingles.
        leaders = collect_set("leader").over(Window.partitionBy("set_id"))
        earlier_pools = sort_array(
            F.filter("leaders", lambda leader: leader < col("leader"))
        )
        n_blocks = col("blocks")
        block = hash_bucket(n_blocks, "set_id")
        assignments_df = pools_df.withColumn("leaders", leaders).select(
            *_POOL_KEYS,
            "set_id",
            block.alias("block"),
            _tile_ids(block, n_blocks, n_blocks).alias("tiles"),
            earlier_pools.alias("earlier_pools"),
            (_size_band(col("size")) == col("band")).alias("in_band"),
        )
        joined_df = assignments_df.join(
            sets_df.select("set_id", "copies", "shingles"), "set_id"
        )
        tiles = repartition_and_group(
            joined_df.withColumn("tile", explode("tiles")).drop("tiles"),
            *_POOL_KEYS,
            "tile",
        )
        percent = self.percent
        counts_df = tiles.applyInArrow(
            lambda table: count_tile_matches(table, percent), "set_id long, links long"
        )
        return counts_df.groupBy("set_id").agg(F.sum("links").alias("links"))


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _size_band(size: Column) -> Column:
    return length(F.bin(size))


def _tile_ids(block: Column, n_paired_blocks: Column, n_blocks: Column) -> Column:
    """Return the tile ids that pair ``block`` with the first ``n_paired_blocks`` of ``n_blocks``."""
    other_blocks = sequence(lit(0), n_paired_blocks - 1)
    return transform(
        other_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
