"""Branch-and-bound search for the index that saves the most query time on a table."""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from slowfleet.scaling.python_tasks import register_pickle_by_value

# MySQL's limit.
MAX_INDEX_COLUMNS = 16
# Assumed row reduction factor of a range predicate.
RANGE_FACTOR = 3
# A branch is pruned unless its upper bound exceeds the best value by this factor.
TOLERANCE = 1.02


class IndexDemand(NamedTuple):
    """A query group's predicates on the table. `saved` is the fraction of its time saved by earlier proposals."""

    equal: dict[str, float]
    ranged: list[str]
    table_rows: float
    baseline: float
    saved: float
    time_us: float

    def gain(self, factor: float) -> float:
        """Estimate the additional time saved by an index that reduces the rows scanned by `factor`."""
        return self.time_us * max(
            1 - self.baseline / min(factor, self.table_rows) - self.saved, 0
        )

    def greatest_gain(self) -> float:
        """Return the gain of an index that covers every predicate."""
        equality_factor = math.prod(sorted(self.equal.values())[-MAX_INDEX_COLUMNS:])
        return self.gain(
            equality_factor * RANGE_FACTOR if self.ranged else equality_factor
        )


class _IndexCandidate(NamedTuple):
    """A candidate index with its value, an upper bound for its extensions, and the demands they could improve."""

    value: float
    bound: float
    columns: tuple[str, ...]
    open_demands: list[tuple[IndexDemand, float]]


def best_index(table: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the table's best index as (*table, columns, time saved).

    Each input row is (equality columns, their reduction factors, *remaining `IndexDemand` fields).
    """
    demands = [
        IndexDemand(dict(zip(columns, factors)), *rest)
        for columns, factors, *rest in rows
    ]
    best = _IndexCandidate(
        0, math.inf, (), [(demand, 1.0) for demand in demands if demand.greatest_gain()]
    )
    stack, visited = [best], {}
    while stack:
        index = stack.pop()
        # Permutations of the same columns have the same open demands, so only expand the best ordering so far.
        if index.value <= visited.get(frozenset(index.columns), -1):
            continue
        visited[frozenset(index.columns)] = index.value
        best = max(best, index, key=lambda candidate: candidate.value)
        if len(index.columns) < MAX_INDEX_COLUMNS and index.bound > best.value * (
            1 if index is best else TOLERANCE
        ):
            stack += sorted(
                _extend_index(index),
                key=lambda candidate: (candidate.bound, candidate.value),
            )
    yield *table, list(best.columns), best.value


def _extend_index(index: _IndexCandidate) -> Iterator[_IndexCandidate]:
    by_column = defaultdict(list)
    for demand, factor in index.open_demands:
        for column in {*demand.equal, *demand.ranged}.difference(index.columns):
            by_column[column].append(
                (
                    demand,
                    demand.gain(factor),
                    factor * demand.equal.get(column, RANGE_FACTOR),
                )
            )
    for column, demands in sorted(by_column.items(), reverse=True):
        value = index.value + sum(
            demand.gain(factor) - prev_gain for demand, prev_gain, factor in demands
        )
        open_demands = [
            (demand, factor) for demand, _, factor in demands if column in demand.equal
        ]
        bound = value + sum(
            demand.greatest_gain() - demand.gain(factor)
            for demand, factor in open_demands
        )
        yield _IndexCandidate(
            value, float(f"{bound:.12g}"), (*index.columns, column), open_demands
        )


register_pickle_by_value(__name__)
