"""Time-range filters and interval joins."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, MINUTE, seconds_between, shift_time, time_slot

RETENTION_YEARS = 3
_SLOTS_PER_INTERVAL = 32
_NUM_SALTS = 64
# Maximum ranges per filter. Above this, the closest ranges are merged, so their gaps are read too.
_RANGES_PER_FILTER = 32
# From ten minutes to twenty years, in seconds.
SLOT_WIDTHS = tuple(10 * MINUTE * _SLOTS_PER_INTERVAL**level for level in range(5))


def filter_recent_rows(
    df: DataFrame, time_col: str, now: Column, seconds: int
) -> DataFrame:
    """Keep rows with a timestamp at or after ``now`` minus ``seconds``, with no upper bound."""
    return df.filter(F.col(time_col) >= shift_time(now, seconds=-seconds))


class TimeRanges:
    """A small set of ranges covering each day's earliest to latest timestamp in a DataFrame.

    Ranges are padded by ``before`` and ``after`` seconds. Their filter is pushed down to the scan,
    which skips files and row groups outside them. The same pass can also collect the distinct
    values of ``label`` into ``labels``; it should have low cardinality per day.
    """

    def __init__(
        self,
        df: DataFrame,
        time_col: str,
        before: int = 0,
        after: int = 0,
        label: Column | None = None,
    ):
        epoch_seconds = F.unix_seconds(time_col)
        keys = [time_slot(time_col, DAY), *([] if label is None else [label])]
        daily_bounds = (
            df.groupBy(keys).agg(F.min(epoch_seconds), F.max(epoch_seconds)).collect()
        )
        self.labels = (
            set() if label is None else {value for _, value, _, _ in daily_bounds}
        )
        starts = sorted(first - before for *_, first, _ in daily_bounds)
        ends = sorted(last + 1 + after for *_, last in daily_bounds)
        gaps = [(starts[i] - ends[i - 1], i) for i in range(1, len(daily_bounds))]
        split_indices = sorted(
            i for gap, i in sorted(gaps)[1 - _RANGES_PER_FILTER :] if gap > 0
        )
        index_ranges = (
            pairwise([0, *split_indices, len(daily_bounds)]) if daily_bounds else []
        )
        self._ranges = [(starts[first], ends[end - 1]) for first, end in index_ranges]

    def contain(self, time_col: str) -> Column:
        """Build a predicate that is true when ``time_col`` falls within any of the ranges."""
        predicates = [
            f"`{time_col}` >= timestamp_seconds({start}) AND `{time_col}` < timestamp_seconds({end})"
            for start, end in self._ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def months(self) -> set[int]:
        """Return the months that the ranges overlap, encoded as year * 100 + month."""
        seconds = np.array(
            [(start, end - 1) for start, end in self._ranges], "datetime64[s]"
        )
        epoch_months = seconds.astype("datetime64[M]").astype(int).tolist()
        months = {
            month for first, last in epoch_months for month in range(first, last + 1)
        }
        return {(1970 + month // 12) * 100 + month % 12 + 1 for month in months}


def is_expired(time_col: str, now: Column, years: int = RETENTION_YEARS) -> Column:
    """Return whether at least ``years`` calendar years have passed since a row's timestamp."""
    return shift_time(time_col, years=years) <= now


def interval_join(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    slot_widths: Sequence[int] = SLOT_WIDTHS,
    salted_by: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the intervals that contain it, with inclusive bounds.

    Each interval is exploded into the time slots it overlaps, using the smallest width that needs
    only a few, and each point into one slot per width. This turns the range join into an equi-join
    that compares a point only with nearby intervals. If many points share a timestamp, pass columns
    that distinguish them as ``salted_by`` to distribute them across tasks.
    """
    duration = seconds_between(start_col, end_col)
    width = F.col("_width")
    valid_widths = [
        F.when(duration <= _SLOTS_PER_INTERVAL * size, size) for size in slot_widths
    ]
    binned = (
        intervals.filter(F.col(start_col) <= F.col(end_col))
        .withColumn("_width", F.coalesce(*valid_widths, F.lit(slot_widths[-1])))
        .withColumn(
            "_slot",
            F.explode(
                F.sequence(time_slot(start_col, width), time_slot(end_col, width))
            ),
        )
    )
    join_keys = ["_slot", "_width"]
    if salted_by:
        join_keys.append("_salt")
        binned = binned.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        points = points.withColumn(
            "_salt", F.pmod(F.hash(*salted_by), F.lit(_NUM_SALTS))
        )
    return (
        points.withColumn("_width", F.explode(F.lit(list(slot_widths))))
        .withColumn("_slot", time_slot(time_col, width))
        .join(binned, join_keys)
        .filter(F.col(time_col).between(F.col(start_col), F.col(end_col)))
        .drop(*join_keys)
    )
