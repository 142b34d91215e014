"""Sharding with jump consistent hashing, using only DataFrame functions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from adtally.functions.columns import as_column, zero_if_null
from adtally.llm.frames import unique_column_name
from adtally.sinks.scratch import materialize

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 0xFFFFFFFF

# A key needs ln(num_shards) jumps on average. Even with 2**31 shards, the probability that any
# of the 2**64 keys exceeds this limit is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard of a 64-bit ``key``, matching the paper's code. Null keys return null."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be positive and fit an int, not {num_shards}"
        )

    def make_state(shard: Column, target: Column, random: Column) -> Column:
        return struct(
            shard.alias("shard"), target.alias("target"), random.alias("random")
        )

    def jump(state: Column, _: Column) -> Column:
        factor = lit(float(2**31)) / (shiftrightunsigned(state.random, 33) + 1)
        next_state = make_state(
            state.target, floor((state.target + 1) * factor), _next_random(state.random)
        )
        return when(state.target < num_shards, next_state).otherwise(state)

    zero = lit(0).cast("long")
    iterations = array_repeat(zero, min(num_shards, _MAX_JUMPS))
    final_state = aggregate(
        iterations, make_state(zero, zero, _next_random(key.cast("long"))), jump
    )
    return when(key.isNotNull(), final_state.shard.cast("int"))


def _next_random(value: Column) -> Column:
    """Compute ``value * _MULTIPLIER + 1`` modulo 2**64.

    Uses 32-bit halves because ANSI arithmetic raises on overflow instead of wrapping.
    """
    mult_high, mult_low = divmod(_MULTIPLIER + 2**31, 2**32)
    mult_low -= 2**31
    low = value.bitwiseAND(_LOW_32_MASK)
    high = shiftrightunsigned(value, 32)
    low_term = low * mult_low + 1
    cross_terms = (low * mult_high).bitwiseAND(_LOW_32_MASK) + (
        high * mult_low
    ).bitwiseAND(_LOW_32_MASK)
    return shiftleft(cross_terms + shiftright(low_term, 32), 32).bitwiseOR(
        low_term.bitwiseAND(_LOW_32_MASK)
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard of a key of any type, hashed as a string. Null is a distinct key.

    Adding a shard moves an equal share of the keys to it and reassigns no other keys.
    """
    return jump_hash(xxhash64(as_column(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, key: str, num_shards: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by ``key``, then by the tie-breaker columns ``ties``, nulls first. Duplicate
    rows share a shard but get distinct slots. No task has to hold a whole shard or all rows of one
    key: rows are range-partitioned, sorted and numbered within each partition, then offset by the
    row counts of the preceding partitions.
    """
    source_col, partition_col, row_id_col, offset_col = (
        unique_column_name(df, name)
        for name in ("_source", "_part", "_position", "_shift")
    )
    sort_cols = ["shard", *map(as_column, [key, *ties])]
    numbered = materialize(
        df.withColumns(
            {"shard": shard_for_key(key, num_shards), source_col: spark_partition_id()}
        )
        .repartitionByRange(*sort_cols, source_col)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
        .drop(source_col)
    )

    preceding_window = (
        Window.partitionBy("shard")
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats = numbered.groupBy("shard", partition_col).agg(
        count("*").alias("rows"), F.min(row_id_col).alias("first")
    )
    offsets = partition_stats.select(
        "shard",
        partition_col,
        (zero_if_null(F.sum("rows").over(preceding_window)) - col("first")).alias(
            offset_col
        ),
    )
    # Safe to broadcast: there are at most (partitions + shards) offsets, regardless of the data.
    joined = numbered.join(broadcast(offsets), ["shard", partition_col])
    output_cols = [
        as_column(name)
        for name in numbered.drop(partition_col, row_id_col, "slot").columns
    ]
    return joined.select(
        *output_cols, (col(row_id_col) + col(offset_col)).alias("slot")
    )


def write_shards(
    df: DataFrame, output_dir: str, key: str, num_shards: int, ties: Sequence[str] = ()
) -> None:
    """Write ``assign_shards`` output to a new ``output_dir`` as Parquet partitioned by ``shard``.

    Each file is sorted by slot, and a large shard is written by multiple tasks. Empty shards have
    no directory.
    """
    sharded = assign_shards(df, key, num_shards, ties).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir)


def find_rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows reassigned by adding shards, with their ``old_shard`` and new ``shard``.

    A fraction 1 - ``num_shards`` / ``new_num_shards`` of the keys move, all to the added shards.
    """
    if new_num_shards < num_shards:
        raise ValueError(f"{num_shards} shards cannot grow to {new_num_shards}")
    sharded = df.withColumns(
        {
            "old_shard": shard_for_key(key, num_shards),
            "shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded.filter(col("shard") >= num_shards)
