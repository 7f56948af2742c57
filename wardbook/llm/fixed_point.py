"""Vectors as whole numbers, so that their sums and products are exact in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts beyond it count as that: inner products of vectors of up to a thousand parts then fit 64 bits.
LARGEST = 2.0**26


def fixed_point(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every part as a whole number; null if any part is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    part = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(finite, F.transform(vector, part))
