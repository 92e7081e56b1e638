"""Expanding-window cross-validation: train up to a cutoff and validate on the next interval."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.clock import moment
from clickmill.schema import TRAIN, VALID


@dataclass(frozen=True)
class Fold:
    """A train/validation split on `click_time`. `valid_hours` limits validation to those hours."""

    number: int
    train_end: str
    valid_end: str
    valid_hours: tuple[int, ...] | None = None

    @property
    def is_train(self) -> Column:
        """Whether the click is at or before `train_end`."""
        return F.col("click_time") <= moment(self.train_end)

    @property
    def is_valid(self) -> Column:
        """Whether the click is in the validation set. Both time bounds are exclusive."""
        click_time = F.col("click_time")
        in_range = (click_time > moment(self.train_end)) & (
            click_time < moment(self.valid_end)
        )
        if self.valid_hours is None:
            return in_range
        return in_range & F.hour(click_time).isin(*self.valid_hours)

    @property
    def role(self) -> Column:
        """The row's role: 'train', 'valid', or null if it is outside the fold."""
        return F.when(self.is_train, TRAIN).when(self.is_valid, VALID)


def expanding_folds(
    bounds: Sequence[str], valid_hours: Sequence[int] | None = None
) -> list[Fold]:
    """Build one fold for each pair of consecutive bounds, numbered from 0."""
    times = [datetime.fromisoformat(bound) for bound in bounds]
    if len(times) < 2 or any(start >= end for start, end in pairwise(times)):
        raise ValueError(
            f"folds need two or more ascending time bounds, got {list(bounds)}"
        )
    hours = None if valid_hours is None else tuple(valid_hours)
    return [Fold(index, *pair, hours) for index, pair in enumerate(pairwise(bounds))]


def assign_folds(clicks: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each click into one row per fold that contains it, in a single scan.

    Prepends the `fold` and `role` columns.
    """
    roles = [
        F.struct(F.lit(fold.number).alias("fold"), fold.role.alias("role"))
        for fold in folds
    ]
    return clicks.select(F.inline(F.array(*roles)), "*").filter(
        F.col("role").isNotNull()
    )
