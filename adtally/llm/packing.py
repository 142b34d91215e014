"""Best-fit packing of tokenised documents into fixed-capacity training sequences.

A document is split only if it is longer than a sequence. See Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from adtally.functions.columns import as_column, zero_if_null, evaluate_once
from adtally.llm.bpe import ID_BYTES, count_ids, encode_texts, library_merger, pack_id
from adtally.llm.frames import hash_bucket, unique_column_name
from adtally.sinks.scratch import materialize

CAPACITY = 2048

# Packing stops when a level merges less than this fraction of its items.
_MIN_GAIN = 0.001
_PLACEMENT_SCHEMA = "item long, group long, bin long, offset long, filled long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    separator: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, packed ``token_ids``.

    Each text is tokenised in full and followed by ``separator``, so a null or empty text yields one
    token. A document longer than ``capacity`` is split into full pieces, with the remainder in the
    first piece. Each row is a separate document, even if its id is null or duplicated.
    """
    encoded = encode_texts(
        docs.select("doc_id", "text"), tokenizer_file, library_merger
    )
    terminated = encoded.select(
        "doc_id", concat("token_ids", lit(pack_id(separator))).alias("ids")
    )
    num_tokens = count_ids(col("ids"))

    def build_piece(ids: Column, end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        start = end - length
        token_ids = substring(ids, start * ID_BYTES + 1, length * ID_BYTES).alias(
            "token_ids"
        )
        return struct(
            index.alias("piece"),
            start.alias("start"),
            length.alias("length"),
            token_ids,
        )

    ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    # Reading a binary column copies it, so read it once per document instead of once per piece.
    pieces = evaluate_once(
        col("ids"), lambda ids: transform(ends, lambda end, i: build_piece(ids, end, i))
    )
    return terminated.select("doc_id", inline(pieces))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_size: int = 50_000,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous, 0-based ``offset`` to rows with a ``length`` column.

    Pieces are distributed evenly over groups of about ``group_size``, and each group is packed with
    best-fit decreasing. Bins that reach ``fill_threshold`` are final. The rest become the items of
    the next level, which merges several groups, until one group remains or the gain is negligible.

    A null length counts as 0, and a length above ``capacity`` fails the job.
    """
    item_col = unique_column_name(pieces, "_item")
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.withColumn(item_col, monotonically_increasing_id())
    )
    items = materialized.select(
        col(item_col).alias("item"), zero_if_null("length").alias("length")
    )
    num_items = items.count()
    items = items.withColumn(
        "group", hash_bucket(_num_groups(num_items, group_size), "item")
    )

    levels = []
    is_underfull = col("filled") < fill_threshold * capacity
    while True:
        num_groups = _num_groups(num_items, group_size)
        grouped = items.withColumn("group", col("group") % num_groups).groupBy("group")
        level = grouped.applyInArrow(
            lambda group: _pack_best_fit(group, capacity), _PLACEMENT_SCHEMA
        )
        levels.append(materialize(level))
        if num_groups == 1:
            break
        bins = levels[-1].filter(col("item") == col("bin"))
        num_bins, num_underfull = bins.agg(count("*"), count_if(is_underfull)).first()
        if num_underfull < 2 or num_bins > (1 - _MIN_GAIN) * num_items:
            break
        items = bins.filter(is_underfull).select(
            "item", col("filled").alias("length"), "group"
        )
        num_items = num_underfull

    placements = _resolve_placements(levels).toDF(item_col, "sequence_id", "offset")
    packed_pieces = materialized.join(placements.hint("shuffle_hash"), item_col)
    return packed_pieces.select(
        *map(as_column, pieces.columns), "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``doc_ids``, ``offsets``, packed ``token_ids``.

    The number of pieces in a sequence is bounded by its capacity, so groups stay small.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _num_groups(num_items: int, group_size: int) -> int:
    return max(1, math.ceil(num_items / group_size))


def _pack_best_fit(items: pa.Table, capacity: int) -> pa.Table:
    """Assign each item to the fullest bin it fits in. A bin's id is the id of its first item."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy().tolist()
    if lengths[0] > capacity:
        raise ValueError(
            f"a piece of {lengths[0]} tokens does not fit a sequence of {capacity}"
        )

    open_bins: list[tuple[int, int]] = []
    bin_indices, offsets, filled = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for index, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, index)
        )
        bin_indices[index], offsets[index] = bin_index, capacity - free_space
        filled[bin_index] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    columns = [
        items["item"],
        items["group"],
        items["item"].take(bin_indices),
        offsets,
        filled[bin_indices],
    ]
    return pa.table(columns, ["item", "group", "bin", "offset", "filled"])


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each piece's final bin and offset by propagating them back from the last level."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        joined = level.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        placements = joined.select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + zero_if_null("outer_offset")).alias("offset"),
        )
    return placements
