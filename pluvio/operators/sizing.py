"""Join-side sizing.

Dimension-like inputs (the place catalogue and what is derived from it) are
broadcast only after their row count has been checked against a bound; above
the bound the join is left to the planner, which shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts explicitly.  Catalogue-derived
# sides hold one row per place (a few thousand); this bound leaves ample room
# while keeping the broadcast well under executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (each task counts its own rows)."""
    return df.count() <= max_rows


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | bool | None = None
) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    ``bound`` is an input with at least as many rows as ``df`` (for a side derived from
    the catalogue, the raw catalogue table); counting it instead of ``df`` avoids
    computing ``df`` twice.  It may also be the result of :func:`fits` on such an input,
    already taken, so one check serves every side derived from the same input.
    """
    if isinstance(bound, bool):
        small = bound
    else:
        small = fits(df if bound is None else bound, max_rows)
    return F.broadcast(df) if small else df
