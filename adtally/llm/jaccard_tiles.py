"""Per-task kernels of the Jaccard join. A tile is a bounded table of similarly sized sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.tasks import flatten_lists, lengths_to_offsets


class _Tile:
    """A tile's shingle sets, sorted by ascending size, with their bitmap signatures."""

    def __init__(self, table: pa.Table, threshold_pct: int) -> None:
        self.rows = table.take(pc.sort_indices(pc.list_value_length(table["shingles"])))
        hashes, offsets = flatten_lists(self.rows["shingles"])
        self.sets = np.split(hashes, offsets[1:-1])
        self.sizes = np.diff(offsets)
        self._percent = threshold_pct
        self._bitmaps = _bitmaps(hashes, self.sizes)
        self._smallest_partner = np.searchsorted(
            100 * self.sizes, threshold_pct * self.sizes
        )

    def column(self, name: str) -> np.ndarray:
        """Return a copy of a column, in the same order as the sets."""
        return self.rows[name].to_numpy().copy()

    def large_enough(self, probe: int) -> np.ndarray:
        """Return the indices of the sets before ``probe`` that pass the length filter."""
        return np.arange(self._smallest_partner[probe], probe)

    def plausible(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass the bitmap filter.

        Each bit that differs between two bitmaps implies a shingle found in only one of the sets.
        """
        diff_bits = np.bitwise_count(self._bitmaps[candidates] ^ self._bitmaps[probe])
        return candidates[
            self.similar(probe, candidates, diff_bits.sum(axis=1, dtype=np.int64))
        ]

    def similar(
        self, probe: int, candidates: np.ndarray, diff_sizes: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, given their symmetric difference sizes."""
        total = self.sizes[probe] + self.sizes[candidates]
        overlap = (total - diff_sizes) // 2
        return 100 * overlap >= self._percent * (total - overlap)


def find_spanning_links(table: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a tile's edges that merge two components, skipping pairs already connected."""
    tile = _Tile(table, threshold_pct)
    ids, components = map(tile.column, ("doc_id", "component_id"))
    edges = []
    for probe, probe_set in enumerate(tile.sets):
        candidates = tile.large_enough(probe)
        candidates = tile.plausible(
            probe, candidates[components[candidates] != components[probe]]
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            candidate_set = tile.sets[candidate]
            overlap = np.count_nonzero(_isin_sorted(candidate_set, probe_set))
            if tile.similar(
                probe, candidate, len(probe_set) + len(candidate_set) - 2 * overlap
            ):
                edges.append((ids[candidate], ids[probe]))
                components[components == components[probe]] = components[candidate]
                candidates = candidates[components[candidates] != components[probe]]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def count_tile_matches(table: pa.Table, threshold_pct: int) -> pa.Table:
    """For each set, sum the ``copies`` of its matches, excluding pairs counted in another tile.

    A pair can appear in many tiles. To avoid double counting, it is counted only in the first pool
    the two sets share, in the band of the smaller set, and in the tile for exactly their blocks.
    """
    tile = _Tile(table, threshold_pct)
    blocks, copies, in_band = map(tile.column, ("block", "copies", "in_band"))
    single_block = blocks.min() == blocks.max()
    earlier_pools = tile.rows["earlier_pools"].combine_chunks()
    residuals = _diff_from_majority(tile.sets)
    lengths = residuals.value_lengths().to_numpy()

    match_counts = np.zeros(len(table), np.int64)
    for probe in range(len(table)):
        candidates = tile.large_enough(probe)
        candidates = candidates[
            in_band[candidates] & (single_block | (blocks[candidates] != blocks[probe]))
        ]
        candidates = tile.plausible(
            probe,
            candidates[_intersection_sizes(earlier_pools, probe, candidates) == 0],
        )
        diff_sizes = (
            lengths[probe]
            + lengths[candidates]
            - 2 * _intersection_sizes(residuals, probe, candidates)
        )
        matches = candidates[tile.similar(probe, candidates, diff_sizes)]
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
    return pa.table([tile.rows["set_id"], match_counts], ["set_id", "links"]).filter(
        match_counts > 0
    )


def _bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, with at least four bits per shingle."""
    bits = np.zeros((len(sizes), 64 * (sizes.max() // 16 + 1)), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), hashes % bits.shape[1]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_from_majority(sets: list[np.ndarray]) -> pa.ListArray:
    """Return each set's symmetric difference from the shingles found in a majority of the sets.

    These residuals preserve pairwise symmetric differences and are short for near-duplicates.
    """
    hashes, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    majority = hashes[2 * frequencies > len(sets)]
    residuals = [
        np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets
    ]
    return pa.array(residuals, pa.list_(pa.int64()))


def _intersection_sizes(
    lists: pa.ListArray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the values that the sorted list at ``probe`` shares with each candidate list."""
    probe_values = lists[probe].values.to_numpy()
    if not len(probe_values) or not len(candidates):
        return np.zeros(len(candidates), np.int64)
    candidate_values, offsets = flatten_lists(lists.take(candidates))
    return np.diff(
        lengths_to_offsets(_isin_sorted(candidate_values, probe_values))[offsets]
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values
