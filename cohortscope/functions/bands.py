"""Numeric intervals and binning."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.functions.expressions import array_of


@dataclass(frozen=True)
class Interval:
    """A numeric range from `low` (inclusive) to `high` (inclusive only if `closed`)."""

    low: float
    high: float
    closed: bool = True

    def contains(self, value: Column) -> Column:
        """Return whether the value is in range; false for NaN and null for null input."""
        within_upper_bound = value <= self.high if self.closed else value < self.high
        return (value >= self.low) & within_upper_bound

    def keep(self, value: Column) -> Column:
        """Return the value if it is in range, otherwise null."""
        return F.when(self.contains(value), value)


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled bins with inclusive lower and exclusive upper edges."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bands need at least one label, and one more edge than labels"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"band edges must increase: {self.edges}")

    @property
    def positions(self) -> range:
        """The 1-based bin indices."""
        return range(1, len(self.labels) + 1)

    def position(self, value: Column) -> Column:
        """Return the value's 1-based bin index, or null if it is out of range."""
        bin_index = F.when(value < self.edges[0], None)
        for position, upper in zip(self.positions, self.edges[1:]):
            bin_index = bin_index.when(value < upper, position)
        return bin_index

    def label_at(self, position: Column) -> Column:
        """Return the label for a 1-based bin index."""
        return F.try_element_at(array_of(self.labels), position)

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if it is out of range."""
        return self.label_at(self.position(value))
