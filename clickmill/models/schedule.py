"""Checkpointing, learning rate decay and early stopping for network training."""

import math
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.scores import log_loss
from clickmill.schema import LABEL

LR_DECAY_FACTOR = 0.1


@dataclass
class PlateauDetector:
    """Triggers when `epochs` consecutive losses fail to beat the best by more than `margin`."""

    epochs: int
    margin: float
    best: float = math.inf
    waited: int = 0

    def runs_out(self, loss: float) -> bool:
        """Record an epoch's loss. Return True on a plateau, which resets the patience counter."""
        if loss < self.best - self.margin:
            self.best, self.waited = loss, 0
            return False
        self.waited = (self.waited + 1) % self.epochs
        return self.waited == 0


@dataclass
class TrainingSchedule:
    """Uses each epoch's validation loss to checkpoint, decay the learning rate or stop early."""

    rate_rule: PlateauDetector = field(
        default_factory=lambda: PlateauDetector(epochs=10, margin=1e-4)
    )
    stop_rule: PlateauDetector = field(
        default_factory=lambda: PlateauDetector(epochs=15, margin=1e-5)
    )
    lowest_loss: float = math.inf
    n_rate_cuts: int = 0
    saved: bool = False
    stopped: bool = False

    def observe(self, loss: float) -> None:
        """Update `saved` (set on a new lowest loss), `n_rate_cuts` and `stopped`."""
        self.saved = loss < self.lowest_loss
        self.lowest_loss = min(loss, self.lowest_loss)
        self.n_rate_cuts += self.rate_rule.runs_out(loss)
        self.stopped = self.stop_rule.runs_out(loss)


def replay_schedule(scores_df: DataFrame) -> DataFrame:
    """Return the schedule's decisions for each `epoch` of each `run_name`, until the run stops.

    `scores_df` holds labelled validation scores. They are aggregated to one loss per epoch first,
    so the sequential replay only processes a few rows per run.
    """
    column_types = {
        "run_name": "string",
        "epoch": "int",
        "val_loss": "double",
        "n_rate_cuts": "int",
        "saved": "boolean",
        "stopped": "boolean",
    }

    def replay_run(losses: pd.DataFrame) -> pd.DataFrame:
        schedule, history = TrainingSchedule(), []
        for row in losses.sort_values("epoch").itertuples(index=False):
            schedule.observe(row.val_loss)
            history.append(
                (*row, schedule.n_rate_cuts, schedule.saved, schedule.stopped)
            )
            if schedule.stopped:
                break
        return pd.DataFrame(history, columns=list(column_types))

    return (
        scores_df.groupBy("run_name", "epoch")
        .agg(F.avg(log_loss(F.col("score"), F.col(LABEL))).alias("val_loss"))
        .groupBy("run_name")
        .applyInPandas(
            replay_run,
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        )
    )
