"""Deterministic split of rows into training, test and scoring subsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST, SCORE = "train", "test", "score"

_HOLDOUT_MODULUS = 5


def subset(id_col: str, label_col: str) -> Column:
    """Return 'score' if the label is null, 'test' if the ID is divisible by five, else 'train'."""
    is_held_out = F.col(id_col) % _HOLDOUT_MODULUS == 0
    return F.when(F.isnull(label_col), SCORE).when(is_held_out, TEST).otherwise(TRAIN)
