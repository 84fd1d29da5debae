"""Bin packing on a histogram of item sizes: dominance reduction followed by best-fit decreasing.

The number of distinct sizes is at most the bin capacity, and equally filled bins are handled as one range. Runtime
and plan size are therefore bounded by the capacity rather than the item count, while all items are still packed as
a single problem instance.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assigns ``per_bin`` items of ``size``, starting at ``offset``, to each of ``bins`` bins from ``first_bin`` on."""

    size: int
    per_bin: int
    first_bin: int
    bins: int
    offset: int


def _find_dominant_completion(
    size_counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return the item sizes of a dominant completion for a bin's free space, or None if none is found.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of its items.
    As in Martello and Toth's reduction, only completions of up to two items are considered.
    """
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(size_counts[: free_space + 1], 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the largest preceding item that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if candidates[-1] >= (larger + smaller).max():
        return candidates[-1:].tolist()
    if pair_indices[-1] >= 0 and smaller[-1] == smaller.max():
        return [int(larger[-1]), int(smaller[-1])]
    return None


def fix_dominant_bins(size_counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield bins that belong to some optimal packing, as (item counts by size, number of such bins).

    ``size_counts`` holds the item count for each size up to the capacity and is decremented in place. Removing items
    only eliminates alternatives, so a set stays dominant while its items remain, and other sets may become dominant
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    """
    capacity, changed = len(size_counts) - 1, True
    while changed:
        changed = False
        for size in np.flatnonzero(size_counts)[::-1].tolist():
            while size_counts[size]:
                size_counts[size] -= 1
                completion = _find_dominant_completion(size_counts, capacity - size)
                size_counts[size] += 1
                if completion is None:
                    break
                bin_contents = Counter([size, *completion])
                num_bins = min(
                    int(size_counts[item_size]) // count
                    for item_size, count in bin_contents.items()
                )
                for item_size, count in bin_contents.items():
                    size_counts[item_size] -= num_bins * count
                changed = True
                yield bin_contents, num_bins


def best_fit_decreasing(
    size_counts: np.ndarray, next_bin: int = 0
) -> Iterator[Placement]:
    """Place each item, largest first, in the fullest bin that has room for it."""
    capacity = len(size_counts) - 1
    # Bin ranges as (free space, first bin, bin count), fullest first. The last has enough empty bins for all items.
    bin_ranges = [(capacity, next_bin, int(size_counts.sum()))]
    for size in np.flatnonzero(size_counts)[::-1].tolist():
        remaining = int(size_counts[size])
        while remaining:
            free_space, first_bin, available_bins = bin_ranges.pop(
                bisect.bisect_left(bin_ranges, (size,))
            )
            per_bin = min(free_space // size, remaining)
            num_bins = min(remaining // per_bin, available_bins)
            yield Placement(size, per_bin, first_bin, num_bins, capacity - free_space)
            remaining -= num_bins * per_bin
            bisect.insort(
                bin_ranges, (free_space - per_bin * size, first_bin, num_bins)
            )
            if num_bins < available_bins:
                bisect.insort(
                    bin_ranges,
                    (free_space, first_bin + num_bins, available_bins - num_bins),
                )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all items, given a histogram of sizes from 1 to ``capacity``. Bins are numbered from 0."""
    size_counts = np.zeros(capacity + 1, np.int64)
    size_counts[list(histogram)] = list(histogram.values())
    placements, next_bin = [], 0
    for bin_contents, num_bins in fix_dominant_bins(size_counts):
        offset = 0
        for size, count in bin_contents.items():
            placements.append(Placement(size, count, next_bin, num_bins, offset))
            offset += size * count
        next_bin += num_bins
    return [*placements, *best_fit_decreasing(size_counts, next_bin)]
