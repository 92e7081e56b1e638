"""Per-row evaluation metrics that compare a predicted score with its label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only a score strictly above the threshold predicts a conversion. For log loss, scores are
# clipped to [SCORE_CLIP, 1 - SCORE_CLIP].
DECISION_THRESHOLD = 0.5
SCORE_CLIP = 1e-7


def log_loss(score: Column, label: Column) -> Column:
    """Return the negative natural log of the clipped probability assigned to the true label."""
    clipped = F.least(F.greatest(score, F.lit(SCORE_CLIP)), F.lit(1 - SCORE_CLIP))
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def is_correct(score: Column, label: Column) -> Column:
    """Return whether the predicted class matches the label."""
    return (score > DECISION_THRESHOLD) == (label == 1)
