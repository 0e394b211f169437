"""Tiered time partitioning that limits write amplification in tables of time windows.

A period is a time partition, identified by its start in epoch seconds and ending at the start of the next period.
Periods near the latest window span ten seconds. One minute after a minute ends, its periods are compacted into one,
and likewise for ten-minute and one-hour spans. A live micro-batch therefore rewrites only a few windows, and each row
is compacted only a few times.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from chatgauge.functions.times import HOUR, MINUTE

SHORTEST_PERIOD = 10

_SHORT_SPANS = (SHORTEST_PERIOD, MINUTE, 10 * MINUTE, HOUR)
# Use this quantile of a commit's timestamps as the current time, so a few rows with clock skew cannot shift it.
_PRESENT_SHARE = 0.99
# The longest period that a live job rewrites within the current hour.
_MAX_LIVE_PERIOD_SECONDS = 10 * MINUTE


@dataclass(frozen=True)
class RewritePlan:
    """The existing periods a commit replaces, and the start times of the target periods for the merged rows."""

    replaced: list[int]
    starts: list[int]


def plan_rewrite(
    existing: Sequence[int], time_ranges: Sequence[tuple[int, int, int]], max_span: int
) -> RewritePlan:
    """Plan a commit against the sorted ``existing`` periods. Fully compacted periods span ``max_span`` seconds.

    ``time_ranges`` summarises the commit's rows as short ``(first_second, last_second, row_count)`` ranges.
    """
    if not time_ranges:
        return RewritePlan([], [])
    starts, ends, row_counts = zip(*sorted(time_ranges))
    quantile_time = ends[
        bisect_right(list(accumulate(row_counts)), _PRESENT_SHARE * sum(row_counts))
    ]
    current_time = quantile_time - quantile_time % SHORTEST_PERIOD
    short_spans = [
        span for span in _SHORT_SPANS if span < max_span and max_span % span == 0
    ]

    def get_compacted_start(start: int) -> int:
        buckets = ((start - start % span, span) for span in (*short_spans, max_span))
        return min(
            (
                bucket_start
                for bucket_start, span in buckets
                if bucket_start + 2 * span <= current_time
            ),
            default=start,
        )

    to_compact = [start for start in existing if get_compacted_start(start) != start]
    recent_bounds = [
        current_time,
        *(current_time - span - current_time % span for span in short_spans),
    ]
    aligned_bounds = (
        bound
        for start, end in zip(starts, ends)
        for bound in range(start - start % max_span, end + 1, max_span)
    )
    bounds = sorted(
        {*map(get_compacted_start, existing), *recent_bounds, *aligned_bounds}
    )
    targets = {
        bound
        for start, end in (*zip(starts, ends), *zip(to_compact, to_compact))
        for bound in bounds[bisect_right(bounds, start) - 1 : bisect_right(bounds, end)]
    }
    replaced = {
        *to_compact,
        *(_find_period_start(existing, bound) for bound in targets),
    } - {None}
    return RewritePlan(
        sorted(replaced),
        [
            bound
            for bound in bounds
            if bound in targets or _find_period_start(existing, bound) in replaced
        ],
    )


def rewrites_long_period(existing: Sequence[int], plan: RewritePlan) -> bool:
    """Return whether the plan replaces any of the sorted ``existing`` periods that spans more than ten minutes."""
    long_periods = {
        start
        for start, end in pairwise(existing)
        if end - start > _MAX_LIVE_PERIOD_SECONDS
    }
    return not long_periods.isdisjoint(plan.replaced)


def _find_period_start(starts: Sequence[int], timestamp: int) -> int | None:
    index = bisect_right(starts, timestamp)
    return starts[index - 1] if index else None
