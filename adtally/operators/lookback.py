"""Rolling sums and as-of values over per-key time series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, last

from adtally.functions.columns import zero_if_null
from adtally.functions.times import period_number


@dataclass(frozen=True)
class Lookback:
    """Window functions per ``key`` with a maximum lookback of ``reach`` seconds.

    The input is *ticks*: rows pre-aggregated to one, or a few, per key and second. Each time series
    is partitioned into blocks of ``reach`` seconds, and each block also gets a copy of the previous
    one. A window partition therefore spans at most two blocks (1.2 million seconds for a one-week
    lookback), regardless of the key's traffic or the length of the history.
    """

    key: str
    time: str
    reach: int

    def total(self, value: Column | str, oldest: int, newest: int) -> Column:
        """Sum ``value`` over the ticks ``newest`` to ``oldest`` seconds before the current row.

        Uses the difference of two running sums, which Spark updates incrementally, whereas a
        sliding frame is recomputed for every row.
        """
        if not 0 <= newest <= oldest <= self.reach:
            raise ValueError(
                f"ages {newest} to {oldest} are not within 0 to {self.reach}"
            )
        running_sum = F.sum(value)
        return zero_if_null(running_sum.over(self._aged(newest))) - zero_if_null(
            running_sum.over(self._aged(oldest + 1))
        )

    def latest(self, value: Column | str, newest: int = 0) -> Column:
        """Return the last non-null ``value`` at least ``newest`` seconds before the current row.

        A value within ``reach`` is always found; older values are not guaranteed to be.
        """
        return last(value, ignorenulls=True).over(self._aged(newest))

    def apply(self, ticks: DataFrame, **columns: Column) -> DataFrame:
        """Add ``columns`` built with ``total`` and ``latest``. Each may reference earlier ones."""
        blocks = ticks.withColumn(
            "_block", explode(array(self._block, self._block + 1))
        )
        for name, column in columns.items():
            blocks = blocks.withColumn(name, column)
        return blocks.filter(col("_block") == self._block).drop("_block")

    def long_silences(self, ticks: DataFrame, gap_start_col: str) -> DataFrame:
        """Return ticks that follow a gap longer than ``reach``, with its start in ``gap_start_col``."""
        block_bounds = ticks.groupBy(self.key, self._block.alias("_block")).agg(
            F.min(self.time).alias(self.time), F.max(self.time).alias("_last")
        )
        previous_time = lag("_last").over(
            Window.partitionBy(self.key).orderBy("_block")
        )
        gaps = block_bounds.select(
            self.key, self.time, previous_time.alias(gap_start_col)
        )
        return gaps.filter(col(gap_start_col) < col(self.time) - self.reach)

    @property
    def _block(self) -> Column:
        return period_number(self.time, self.reach)

    def _aged(self, min_age: int) -> WindowSpec:
        window = Window.partitionBy(self.key, "_block").orderBy(self.time)
        return window.rangeBetween(Window.unboundedPreceding, -min_age)
