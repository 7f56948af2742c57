"""Column expressions that clean raw text values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Treat the empty string as a missing value; keep everything else as is."""
    return F.when(c != "", c)
