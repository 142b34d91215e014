"""Word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from adtally.llm.tasks import map_values, lengths_to_offsets


def shingle_set(text: Column, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct with the distinct shingle count (``size``) and sampled hashes (``shingles``).

    Each shingle has ``width`` words, after ASCII lowercasing and splitting on ASCII whitespace. A
    shorter text yields one shingle, and null or blank text yields none. Sampling keeps the same
    ``sample_fraction`` of the hash space for every text.
    """

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        hash_sets = _hash_shingles(texts, width)
        sampled = [
            hashes[(hashes & 0xFFFF) < sample_fraction * 0x10000]
            for hashes in hash_sets
        ]
        offsets = lengths_to_offsets(np.array([len(hashes) for hashes in sampled]))
        shingles = pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(sampled)
        )
        sizes = pa.array([len(hashes) for hashes in hash_sets], pa.int64())
        return pa.StructArray.from_arrays([sizes, shingles], ["size", "shingles"])

    return map_values(text, build_shingle_structs, "size long, shingles array<long>")


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pc.ascii_split_whitespace(normalized)
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ]

    # Zero-pad each text so that windows do not cross texts and a short text still fills one.
    word_counts = words.value_lengths().to_numpy()
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes + padded[offset:][: len(window_hashes)]
        ) * np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(32)

    lengths = np.maximum(word_counts - width + 1, 1) * (
        pc.binary_length(normalized).to_numpy() > 0
    )
    starts = lengths_to_offsets(word_counts + width - 1)
    signed_hashes = window_hashes.view(np.int64)
    return [
        _distinct(signed_hashes[start : start + length])
        for start, length in zip(starts, lengths)
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
