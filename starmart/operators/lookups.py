"""Key lookups against small dimensions, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar-day dimension has at most 366 rows per year of data; this bound is
# far above any real date range and still a few megabytes when broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs a job, so pass a materialised (checkpointed or cached) table.
    Above the bound the plain DataFrame is returned and Spark plans a shuffle
    join instead.
    """
    rows = dim.count()
    return F.broadcast(dim) if rows <= max_rows else dim
