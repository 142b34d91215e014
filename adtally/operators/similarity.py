"""Set similarity join using bottom-k sketches and prefix filtering.

See Broder, "On the resemblance and containment of documents" (1997), and Xiao et al., "Efficient
similarity joins for near duplicate detection" (WWW 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from adtally.operators.joins import lookup_join, with_group_aggregates
from adtally.operators.ranking import top_per_group
from adtally.sinks.scratch import materialize

# Sets that share a member are compared in tiles of about this size to spread the work across tasks.
_TILE_SIZE = 256

# Standard errors by which a sampled pair may fall short of the threshold and still be reported.
_SAMPLING_MARGIN = 2.5


@dataclass(frozen=True)
class _OverlapThreshold:
    """Minimum number of hashes two sketches must share to be reported as similar."""

    threshold: float
    sketch_size: int

    @property
    def when_sampled(self) -> int:
        """Minimum overlap for sets whose union exceeds the sketch size."""
        expected = self.threshold * self.sketch_size
        std_error = math.sqrt(expected * (1 - self.threshold))
        return max(1, math.ceil(expected - _SAMPLING_MARGIN * std_error))

    def for_union(self, size: Column) -> Column:
        # The tolerance stops float error from rounding up a product such as 0.15 * 100.
        return least(ceil(size * self.threshold - 1e-9), lit(self.when_sampled))

    def for_sizes(self, size_a: Column, size_b: Column) -> Column:
        return self.for_union((size_a + size_b) / (1 + self.threshold))


def find_similar_sets(
    memberships: DataFrame,
    set_id_col: str,
    member_col: str,
    threshold: float,
    min_size: int = 1,
    sketch_size: int = 512,
) -> DataFrame:
    """Return pairs of sets (``a`` < ``b``) whose Jaccard ``similarity`` is at least ``threshold``.

    Each set is reduced to its ``sketch_size`` smallest member hashes, so the cost after the first
    pass is independent of set size. Results are exact for pairs whose union fits in a sketch.
    For larger pairs the standard error is ``sqrt(J (1 - J) / k)``, and the cutoff is lowered to
    give about 99% recall for pairs exactly at the threshold.
    """
    if not 0 < threshold <= 1 or min_size > sketch_size:
        raise ValueError("threshold must be in (0, 1] and min_size at most sketch_size")
    overlap = _OverlapThreshold(threshold, sketch_size)
    sketches = materialize(
        _build_sketches(memberships, set_id_col, member_col, min_size, sketch_size)
    )

    pairs = _find_candidate_pairs(sketches, overlap, min_size)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, sketches.toDF(side, f"hashes_{side}"), [side])
    # The smallest hashes of the union are a uniform sample of it, and both sketches are complete
    # up to the largest sampled hash.
    sample = F.slice(sort_array(array_union("hashes_a", "hashes_b")), 1, sketch_size)
    intersection = array_intersect(array_intersect("hashes_a", "hashes_b"), "sample")
    overlap_counts = pairs.withColumn("sample", sample).select(
        "a", "b", F.size(intersection).alias("both"), F.size("sample").alias("either")
    )
    return overlap_counts.filter(
        col("both") >= overlap.for_union(col("either"))
    ).select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        (col("both") / col("either")).alias("similarity"),
    )


def _build_sketches(
    memberships: DataFrame,
    set_id_col: str,
    member_col: str,
    min_size: int,
    sketch_size: int,
) -> DataFrame:
    """Build a bottom-k sketch (``id``, ``hashes``) per set, with hashes sorted rarest first."""
    hashed = memberships.select(
        col(set_id_col).alias("id"), xxhash64(member_col).alias("hash")
    )
    bottom_k = top_per_group(hashed.distinct(), ["id"], [col("hash")], sketch_size)
    with_frequencies = with_group_aggregates(bottom_k, ["hash"], {"sets": count("*")})
    rarest_first = sort_array(collect_list(struct("sets", "hash")))["hash"]
    sketches = with_frequencies.groupBy("id").agg(rarest_first.alias("hashes"))
    return sketches.filter(F.size("hashes") >= min_size)


def _find_candidate_pairs(
    sketches: DataFrame, overlap: _OverlapThreshold, min_size: int
) -> DataFrame:
    """Return all sketch pairs that can reach the minimum overlap, with few false positives.

    If a pair must share n hashes, up to n - 1 can be excluded from a sketch's prefix without
    missing the pair. The excluded suffix holds the most frequent hashes, so a member of nearly
    every set only generates candidates among sets small enough to be similar on that member alone.
    """
    size = F.size("hashes")
    # Side a is the smaller sketch of a pair, so a larger fraction of its hashes must overlap.
    smaller = _explode_prefixes(sketches, "a", overlap.for_sizes(size, size), overlap)
    overlap_lower_bound = greatest(
        overlap.for_union(size), overlap.for_sizes(lit(min_size), size)
    )
    larger = _explode_prefixes(sketches, "b", overlap_lower_bound, overlap)

    tile_counts = smaller.groupBy("hash").agg(
        ceil(count("*") / _TILE_SIZE).alias("tiles")
    )
    # The join fans out, so fix the partition count to stop AQE from coalescing by input size.
    num_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_tile(prefixes: DataFrame, tile: Column) -> DataFrame:
        tiled = (
            lookup_join(prefixes, tile_counts, ["hash"])
            .withColumn("tile", tile)
            .drop("tiles")
        )
        return tiled.repartition(num_partitions, "hash", "tile")

    smaller = repartition_by_tile(smaller, pmod(xxhash64("a"), "tiles"))
    larger = repartition_by_tile(larger, explode(sequence(lit(0), col("tiles") - 1)))

    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
    min_overlap = overlap.for_sizes(size_a, size_b)
    return (
        smaller.join(larger, ["hash", "tile"])
        .filter(is_ordered & (size_a >= min_overlap))
        .groupBy(
            "a",
            "b",
            (min_overlap - greatest("withheld_a", "withheld_b")).alias("needed"),
        )
        .count()
        .filter(col("count") >= col("needed"))
        .select("a", "b")
    )


def _explode_prefixes(
    sketches: DataFrame, side: str, min_overlap: Column, overlap: _OverlapThreshold
) -> DataFrame:
    # For large sketches, cap the suffix at half the minimum overlap. The other half must then
    # match in the prefixes, which prunes most pairs before their full sketches are joined.
    suffix_length = least(min_overlap - 1, lit(overlap.when_sampled // 2)).cast("int")
    return sketches.select(
        col("id").alias(side),
        F.size("hashes").alias(f"size_{side}"),
        suffix_length.alias(f"withheld_{side}"),
        explode(F.slice("hashes", 1, F.size("hashes") - suffix_length)).alias("hash"),
    )
