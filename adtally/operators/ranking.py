"""Ranking and top-N selection within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
    when,
)

from adtally.functions.columns import as_column, zero_if_null
from adtally.operators.joins import row_salt, with_group_aggregates


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in column ``rank``.

    For limits of up to 1,000, Spark applies the limit both before and after the shuffle, so each
    input task shuffles at most ``n`` rows per group regardless of the group's size.
    """
    rank_window = Window.partitionBy(*map(as_column, keys)).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(rank_window)).filter(col(rank) <= n)


def top_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    totals: Mapping[str, Column],
    rank: str = "rank",
) -> DataFrame:
    """Like ``top_per_group``, but also add the sum of each of ``totals`` over the whole group.

    The sums need every row, so groups are first ranked and summed within salt buckets. Only each
    bucket's top rows reach the second stage, which reads the partial sums from the rank-1 rows.
    """

    def rank_and_sum(
        input_df: DataFrame, group_cols: Sequence[str], sum_inputs: Mapping[str, Column]
    ) -> DataFrame:
        rank_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.sum(expr).over(group_window) for name, expr in sum_inputs.items()
        }
        ranked = input_df.withColumns({rank: row_number().over(rank_window), **sums})
        return ranked.filter(col(rank) <= n)

    top_per_bucket = rank_and_sum(
        df.withColumn("_salt", row_salt(df)), [*keys, "_salt"], totals
    )
    partial_sums = {name: when(col(rank) == 1, col(name)) for name in totals}
    return rank_and_sum(top_per_bucket, keys, partial_sums).drop("_salt")


def first_or_last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    by: Sequence[str],
    *,
    latest: bool = True,
) -> DataFrame:
    """Return the latest (or earliest) row of each group, ordered by the ``by`` columns.

    Unlike ``max_by``, this is deterministic: ties are broken by the greatest non-null
    ``value_col``. Rows with a null timestamp rank last and are selected only if there is no other.
    """
    direction = desc_nulls_last if latest else asc_nulls_last
    order_by = [
        *(direction(as_column(name)) for name in by),
        as_column(value_col).desc_nulls_last(),
    ]
    return top_per_group(df, keys, order_by, 1, rank="_rank").drop("_rank")


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, item_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` to each item in a group, ordered by ``count_col`` descending.

    Tie-breaking is arbitrary but deterministic. To avoid sorting a whole group in one task, rows
    are numbered within (count, salt) buckets and offset by the total size of the preceding buckets.
    """
    bucket_keys = [*keys, count_col, "_cell"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_col), "_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = with_group_aggregates(
        df.withColumn("_cell", row_salt(df.select(item_col))),
        bucket_keys,
        {"_size": count("*")},
        refine=lambda buckets: buckets.withColumn(
            "_ahead", zero_if_null(F.sum("_size").over(preceding_window))
        ),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(item_col)
    )
    return with_offsets.select(
        *df.columns, (col("_ahead") + rank_in_bucket).alias("rank")
    )
