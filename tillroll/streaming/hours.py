"""Track the hours affected by a micro-batch, so hourly reports can be recomputed incrementally."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.functions.times import SECONDS_PER_HOUR, period_index
from tillroll.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class Hours:
    """A set of UTC hours, stored as hours since the epoch. Tables passed to it must be partitioned by date."""

    numbers: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> "Hours":
        """Collect the distinct hours of a timestamp column. The result size is bounded only by the time range."""
        return cls(
            frozenset(
                row[0]
                for row in df.select(_epoch_hour(timestamp_col)).distinct().collect()
            )
            - {None}
        )

    def widened(self, before: int = 0, after: int = 0) -> "Hours":
        """Return a copy that also includes ``before`` preceding and ``after`` following hours for each hour."""
        return Hours(
            frozenset(
                hour + offset
                for hour in self.numbers
                for offset in range(-before, after + 1)
            )
        )

    def hold(self, timestamp_col: str) -> Column:
        """Return a predicate that is true when the timestamp falls within one of these hours."""
        return _epoch_hour(timestamp_col).isin(sorted(self.numbers))

    def read(self, table: PartitionedTable, timestamp_col: str) -> DataFrame:
        """Read the rows for these hours, scanning only the matching date partitions."""
        return table.read(self._days()).filter(self.hold(timestamp_col))

    def replace(
        self, table: PartitionedTable, timestamp_col: str, df: DataFrame
    ) -> None:
        """Replace the rows for these hours in ``table`` with ``df``."""
        if self.numbers:
            unchanged_df = table.read(self._days()).filter(~self.hold(timestamp_col))
            table.rewrite(self._days(), unchanged_df.unionByName(df))

    def _days(self) -> set[str]:
        """Return the date partitions for these hours. Uses NumPy because Python dates stop at the year 9999."""
        return {str(np.datetime64(hour // 24, "D")) for hour in self.numbers}


def _epoch_hour(timestamp_col: str) -> Column:
    return period_index(col(timestamp_col), SECONDS_PER_HOUR)
