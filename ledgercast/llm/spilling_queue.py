"""A task-local priority queue that bounds the number of items in memory by spilling to disk."""

from __future__ import annotations

import heapq
import os
import pickle
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count
from tempfile import TemporaryFile
from typing import Any, NamedTuple

# Number of same-generation runs merged into one run of the next generation. This bounds the number of open files.
MERGE_WIDTH = 16
PAGE_ITEMS = 512


class _SortedRun(NamedTuple):
    first: Any
    number: int
    generation: int
    rest: Iterator


class SpillingQueue:
    """A min-heap that spills its larger half to disk as a sorted run whenever it exceeds ``capacity`` items.

    Runs are anonymous temporary files in Spark's local spill directory. They do not outlive the queue, and a
    retried task builds its own, so losing an executor loses no data.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity, self._numbers = capacity, count()
        self._heap: list = []
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._heap or self._runs)

    @property
    def first(self) -> Any:
        """Return the smallest item without removing it."""
        return self._runs[0].first if self._is_on_disk() else self._heap[0]

    def push(self, item: Any) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._capacity:
            sorted_items = sorted(self._heap)
            n_retained = self._capacity // 2
            self._heap = sorted_items[:n_retained]
            self._add_run(sorted_items[n_retained:], 0)

    def pop(self) -> Any:
        """Remove and return the smallest item."""
        if not self._is_on_disk():
            return heapq.heappop(self._heap)
        run = heapq.heappop(self._runs)
        if (next_item := next(run.rest, None)) is not None:
            heapq.heappush(self._runs, run._replace(first=next_item))
        return run.first

    def _is_on_disk(self) -> bool:
        return bool(self._runs) and (
            not self._heap or self._runs[0].first < self._heap[0]
        )

    def _add_run(self, items: Iterable, generation: int) -> None:
        reader = _spill_to_disk(items)
        heapq.heappush(
            self._runs,
            _SortedRun(next(reader), next(self._numbers), generation, reader),
        )
        runs_to_merge = [run for run in self._runs if run.generation == generation]
        if len(runs_to_merge) == MERGE_WIDTH:
            self._runs = sorted(
                run for run in self._runs if run.generation != generation
            )
            self._add_run(
                heapq.merge(*(chain([run.first], run.rest) for run in runs_to_merge)),
                generation + 1,
            )


def _spill_to_disk(items: Iterable) -> Iterator:
    """Write all items to a temporary file on the first ``next`` call, then read them back one page at a time."""
    with TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    ) as file:
        for page in batched(items, PAGE_ITEMS):
            pickle.dump(page, file)
        # Drop the reference, or the generator would keep every item in memory until it is exhausted.
        del items
        file_size = file.tell()
        file.seek(0)
        while file.tell() < file_size:
            yield from pickle.load(file)
