"""Linear partitioning of indivisible groups, minimizing the size of the largest partition.

Groups occupy contiguous byte ranges. The search only looks up the group containing a given byte
offset, so the sequence never has to be collected to the driver.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class GroupLayout:
    """Layout of `count` groups spanning `total` bytes, with a maximum group size of `largest`.

    `span_at(offset, stride)` returns the start and end of the group containing a byte offset. The
    stride is a hint for the expected distance between subsequent lookups.
    """

    count: int
    total: int
    largest: int
    span_at: Callable[[int, int], tuple[int, int]]

    def floor(self, offset: int, stride: int) -> int:
        """Return the last group boundary at or before `offset`."""
        return self.total if offset >= self.total else self.span_at(offset, stride)[0]

    def ceiling(self, offset: int, stride: int) -> int:
        """Return the first group boundary at or after `offset`."""
        return 0 if offset <= 0 else self.span_at(offset - 1, stride)[1]


def find_min_capacity(layout: GroupLayout, n_partitions: int) -> int:
    """Return the minimum partition capacity at which greedy packing fits all groups."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_partitions):
            offset = layout.floor(offset + capacity, capacity)
        return offset == layout.total

    # The result is usually close to the lower bound. An exponential search from there keeps all
    # probes near the same few offsets.
    lower_bound = max(layout.largest, -(-layout.total // n_partitions))
    step = 1
    while not is_feasible(lower_bound + step):
        step *= 2
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + step), True, key=is_feasible
    )


def find_split_offsets(
    layout: GroupLayout, n_partitions: int, capacity: int
) -> list[int]:
    """Return the start offset of each partition after the first, keeping all within `capacity`.

    Greedy packing could leave the last partitions empty, so each split uses the feasible boundary
    closest to an even share of the remaining bytes.
    """
    n_partitions = min(n_partitions, layout.count)
    earliest, latest = [layout.total], [layout.total]
    for _ in range(n_partitions - 1):
        earliest.append(layout.ceiling(earliest[-1] - capacity, -capacity))
        latest.append(layout.floor(latest[-1] - 1, capacity))
    splits = [0]
    for n_remaining in range(n_partitions - 1, 0, -1):
        start = splits[-1]
        target_size = (layout.total - start) // (n_remaining + 1)
        nearest = min(
            layout.span_at(start + target_size, target_size),
            key=lambda x: abs(x - start - target_size),
        )
        low = max(earliest[n_remaining], layout.ceiling(start + 1, target_size))
        high = min(latest[n_remaining], layout.floor(start + capacity, target_size))
        splits.append(min(max(nearest, low), high))
    return splits[1:]
