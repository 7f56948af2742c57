"""Broadcast a join side only after checking how big it is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is sent to every executor only when it has at most this many
# rows.  Catalogues of specialties and drugs stay far below it at any data
# size; larger sides are left to the planner (sort-merge join, or an adaptive
# broadcast when the measured shuffle output turns out small).
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``limit`` rows.

    ``rows`` is a known upper bound on the row count (for example the size
    of the catalogue ``df`` was derived from, recorded when it was loaded);
    without it the check counts at most ``limit + 1`` rows, so it stops
    early on a big side and never pulls data to the driver.  Sides that are
    neither catalogues nor bounded by one get no hint: the planner's
    statistics and adaptive execution's measured shuffle sizes decide.
    """
    n = rows if rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
