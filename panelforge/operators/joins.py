"""Join helpers that broadcast only sides with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound we broadcast: a month calendar of a few centuries fits
# easily, a table that grows with the universe never qualifies.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``limit``.

    ``row_bound`` must be an upper bound derived from the data's shape (for
    example the number of months in a span), not a guess. Above the limit the
    join is left to the optimizer, which picks a shuffle join.
    """
    return F.broadcast(df) if row_bound <= limit else df
