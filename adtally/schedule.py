"""The feature job's schedule and the mapping from runs to output partitions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

PARTITION_KEYS = ("year", "month", "day", "hour", "minute")

_EPOCH = datetime(1970, 1, 1)
_INSTANT = re.compile(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)", re.ASCII)


@dataclass(frozen=True, order=True)
class RunInstant:
    """A run's UTC timestamp in epoch seconds, which ends its seven-day lookback window.

    The window, output path and catalog partition are all derived from this value, so they are
    consistent regardless of the Spark session time zone.
    """

    unixtime: int

    @classmethod
    def parse(cls, text: str | None) -> RunInstant:
        """Parse ``YYYY-MM-DDTHH:MM:SS``; raise ``ValueError`` for anything else."""
        match = _INSTANT.fullmatch(text or "")
        if not match:
            raise ValueError(
                f"run instant {text!r} is not written as YYYY-MM-DDTHH:MM:SS"
            )
        try:
            timestamp = datetime(*map(int, match.groups()))
        except ValueError as error:
            raise ValueError(
                f"run instant {text!r} is not a real time: {error}"
            ) from None
        return cls((timestamp - _EPOCH) // timedelta(seconds=1))

    @classmethod
    def from_partition(cls, path: str) -> RunInstant:
        """Parse a partition path as the start of its minute; raise ``ValueError`` if invalid."""
        values = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
        missing_keys = [key for key in PARTITION_KEYS if key not in values]
        if missing_keys:
            raise ValueError(f"{path!r} lacks the partition keys {missing_keys}")
        run = cls.parse("{year}-{month}-{day}T{hour}:{minute}:00".format_map(values))
        if run.partition != path:
            raise ValueError(f"{path!r} is not laid out as {run.partition!r}")
        return run

    @property
    def window_start(self) -> int:
        """Start of the lookback window in epoch seconds. Both window bounds are inclusive."""
        return self.unixtime - WEEK

    @property
    def date(self) -> str:
        """The UTC date as ``YYYY-MM-DD``."""
        return str(self)[:10]

    @property
    def partition_values(self) -> dict[str, str]:
        """Zero-padded value of each partition key."""
        return dict(zip(PARTITION_KEYS, re.split("[-T:]", str(self))))

    @property
    def partition(self) -> str:
        """Partition path of this run, relative to the table location."""
        return "/".join(
            f"{key}={value}" for key, value in self.partition_values.items()
        )

    def shifted(self, seconds: int) -> RunInstant:
        """Return this instant shifted forward by ``seconds``."""
        return RunInstant(self.unixtime + seconds)

    def covers(self, time_column: str = "request_unixtime") -> Column:
        """Return a predicate for whether ``time_column`` (epoch seconds) is in the run's window."""
        return col(time_column).between(self.window_start, self.unixtime)

    def __str__(self) -> str:
        return (_EPOCH + timedelta(seconds=self.unixtime)).isoformat()


@dataclass(frozen=True)
class Schedule:
    """Runs at ``offset + k * period`` epoch seconds; by default at :05, :20, :35 and :50."""

    period: int = 15 * MINUTE
    offset: int = 5 * MINUTE

    def latest_run(self, unixtime: Column) -> Column:
        """Return the latest run time at or before ``unixtime``."""
        return unixtime - pmod(unixtime - self.offset, lit(self.period))

    def next_run(self, unixtime: Column) -> Column:
        """Return the earliest run time at or after ``unixtime``."""
        return self.latest_run(unixtime + (self.period - 1))
