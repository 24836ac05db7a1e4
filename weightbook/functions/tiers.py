"""Size tiers of index weights."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published tier labels (small, medium, large) and their inclusive upper bounds on weight, in percent.
TIER_UPPER_BOUNDS = {"pequena": 0.1, "media": 1.0, "grande": float("inf")}
# The service reports weights to three decimal places.
WEIGHT_STEP = 0.001


def size_tier(
    weight: Column, upper_bounds: Mapping[str, float] = TIER_UPPER_BOUNDS
) -> Column:
    """Return the label of the lowest tier whose upper bound is at least ``weight``, or null for a null weight."""
    return F.coalesce(
        *(
            F.when(weight <= upper_bounds[label], label)
            for label in sorted(upper_bounds, key=upper_bounds.get)
        )
    )
