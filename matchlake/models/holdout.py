"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag test rows by `game_id`, so all rows of a match fall in the same split on every run."""
    return F.col("game_id") % HOLDOUT_MODULUS == 0
